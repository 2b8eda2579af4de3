"""Chat template compiler: parses source into an AST, folds constants and compiles to closures.

A template is text with the following tags. A ``-`` just inside a tag's delimiter strips the
whitespace on that side::

    {{ expression }}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}       exactly once, at the top level
    {% generation %} ... {% endgeneration %}             text included in the training loss

Expressions use a subset of Python syntax: literals, the supplied constants, ``VARIABLES`` (inside
the loop), ``FUNCTIONS``, ``+ - %``, comparisons, ``and or not`` and ``x if c else y``. There is no
``eval`` or attribute lookup, so a template cannot access Python objects and its running time is
bounded by its size.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

VARIABLES = ("message.role", "message.text", "loop.index0", "loop.first", "loop.last")
FUNCTIONS = {
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "trim": str.strip,
}

_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
_TAG_PATTERN = re.compile(
    rf"""(?:\s*\{{(?P<trimmed>[{{%])-|\{{(?P<plain>[{{%]))
    (?P<content>(?:{_QUOTED_PATTERN}|[^'"])*?)
    (?:-[}}%]\}}\s*|[}}%]\}})""",
    re.VERBOSE | re.DOTALL,
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


class Output:
    """Buffer of rendered text that tracks the code point spans written by generation blocks."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        """Append text."""
        self.pieces.append(text)
        self.length += len(text)


Variables = Mapping[str, Any]
Renderer = Callable[[Variables, Output], None]


class Template(NamedTuple):
    """Separate renderers for the prefix, loop body and suffix, so turns render incrementally."""

    opening: Renderer
    turn: Renderer
    closing: Renderer


class Constant(NamedTuple):
    value: Any


class Variable(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable[..., Any]
    arguments: tuple[Node, ...]


class Conditional(NamedTuple):
    """An ``if`` tag, whose branches are blocks, or a conditional expression."""

    condition: Node
    then: Node
    otherwise: Node


class Block(NamedTuple):
    """A sequence of nodes rendered in order."""

    parts: tuple[Node, ...]


class Generation(NamedTuple):
    body: Node


Node = Constant | Variable | Call | Conditional | Block | Generation


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Template:
    """Compile template source into renderers, with ``constants`` available by name."""
    return Template(
        *(_compile_renderer(fold(tree)) for tree in parse(source, constants or {}))
    )


def parse(source: str, constants: Mapping[str, Any]) -> tuple[Block, Block, Block]:
    """Parse a template into ASTs for the sections before, inside and after the message loop."""
    tokens = _tokenize(source)
    global_scope = {name: Constant(value) for name, value in constants.items()}
    opening, _, loop_header = _parse_block(tokens, global_scope, "for")
    if loop_header.split() != ["message", "in", "messages"]:
        raise TemplateError("the loop must read 'for message in messages'")
    turn = _parse_block(
        tokens, global_scope | {name: Variable(name) for name in VARIABLES}, "endfor"
    )[0]
    return opening, turn, _parse_block(tokens, global_scope, "the end")[0]


def fold(node: Node) -> Node:
    """Apply constant folding to an AST and merge adjacent text constants."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"a constant expression fails: {error}") from error
        case Conditional(condition, then, otherwise):
            condition = fold(condition)
            if isinstance(condition, Constant):
                return fold(then if condition.value else otherwise)
            return Conditional(condition, fold(then), fold(otherwise))
        case Generation(body):
            return Generation(fold(body))
        case Block(parts):
            merged: list[Node] = []
            for part in map(fold, parts):
                for child in part.parts if isinstance(part, Block) else [part]:
                    if (
                        merged
                        and isinstance(child, Constant)
                        and isinstance(merged[-1], Constant)
                    ):
                        child = Constant(f"{merged.pop().value}{child.value}")
                    merged.append(child)
            return Block(tuple(merged))
    return node


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens. A statement's kind is its leading keyword."""
    position = 0
    for tag in _TAG_PATTERN.finditer(source):
        yield "plain text", source[position : tag.start()]
        position = tag.end()
        if "{" in (tag["trimmed"], tag["plain"]):
            yield "an expression", tag["content"]
        else:
            yield re.fullmatch(r"\s*(\w*)(.*)", tag["content"], re.DOTALL).groups()
    yield "plain text", source[position:]
    yield "the end", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node], *terminators: str
) -> tuple[Block, str, str]:
    """Parse up to one of ``terminators``. Return the block and that token's kind and content."""
    parts: list[Node] = []
    while True:
        kind, content = next(tokens)
        if kind in terminators:
            return Block(tuple(parts)), kind, content
        if kind == "plain text":
            if "{{" in content or "{%" in content:
                raise TemplateError(f"a tag is not closed in {content!r}")
            parts += [Constant(content)] if content else []
        elif kind == "an expression":
            parts.append(_parse_expression(content, scope))
        elif kind == "if":
            parts.append(_parse_conditional(content, tokens, scope))
        elif kind == "generation":
            parts.append(Generation(_parse_block(tokens, scope, "endgeneration")[0]))
        else:
            raise TemplateError(
                f"expected {' or '.join(terminators)}, but found {kind or content}"
            )


def _parse_conditional(
    condition: str, tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node]
) -> Conditional:
    then, terminator, next_condition = _parse_block(
        tokens, scope, "elif", "else", "endif"
    )
    if terminator == "elif":
        otherwise = _parse_conditional(next_condition, tokens, scope)
    else:
        otherwise = (
            _parse_block(tokens, scope, "endif")[0]
            if terminator == "else"
            else Block(())
        )
    return Conditional(_parse_expression(condition, scope), then, otherwise)


_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Require an integer, since Python's % would also allow string formatting with unbounded width.
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.And: lambda *values: next((value for value in values if not value), values[-1]),
    ast.Or: lambda *values: next((value for value in values if value), values[-1]),
}


def _parse_expression(source: str, scope: Mapping[str, Node]) -> Node:
    def build_call(function: Callable[..., Any], *arguments: ast.expr) -> Call:
        return Call(function, tuple(map(convert, arguments)))

    def convert(node: ast.expr) -> Node:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(node) in scope:
                return scope[ast.unparse(node)]
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return build_call(FUNCTIONS[name], argument)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
                if type(op) in _OPERATORS:
                    return build_call(_OPERATORS[type(op)], left, right)
            case ast.BoolOp(op, values):
                return build_call(_OPERATORS[type(op)], *values)
            case ast.UnaryOp(ast.Not(), value):
                return build_call(operator.not_, value)
            case ast.Tuple(items) | ast.List(items):
                return build_call(lambda *values: values, *items)
            case ast.IfExp(condition, then, otherwise):
                return Conditional(
                    convert(condition), convert(then), convert(otherwise)
                )
        raise TemplateError(f"{ast.unparse(node)} is unknown or not allowed here")

    try:
        return convert(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source.strip()!r} is not an expression") from error


def _compile_renderer(node: Node) -> Renderer:
    match node:
        case Block(parts):
            renderers = tuple(map(_compile_renderer, parts))

            def render_block(variables: Variables, output: Output) -> None:
                for renderer in renderers:
                    renderer(variables, output)

            return render_block
        case Generation(body):
            render_body = _compile_renderer(body)

            def render_generation(variables: Variables, output: Output) -> None:
                start = output.length
                n_prior_spans = len(output.spans)
                render_body(variables, output)
                # Replace any nested spans with the enclosing span.
                output.spans[n_prior_spans:] = [(start, output.length)]

            return render_generation
        case Conditional(condition, then, otherwise):
            predicate = _compile_evaluator(condition)
            then_fn = _compile_renderer(then)
            else_fn = _compile_renderer(otherwise)
            return lambda variables, output: (
                then_fn if predicate(variables) else else_fn
            )(variables, output)
    evaluator = _compile_evaluator(node)
    return lambda variables, output: output.write(str(evaluator(variables)))


def _compile_evaluator(node: Node) -> Callable[[Variables], Any]:
    match node:
        case Variable(name):
            return operator.itemgetter(name)
        case Call(function, arguments):
            evaluators = tuple(map(_compile_evaluator, arguments))
            return lambda variables: function(
                *[evaluator(variables) for evaluator in evaluators]
            )
        case Conditional():
            predicate, then_fn, else_fn = map(_compile_evaluator, node)
            return lambda variables: (then_fn if predicate(variables) else else_fn)(
                variables
            )
    return lambda variables: node.value
