"""Rewrite valid JSON objects that exceed the limits of Spark's parser.

The parser rejects numbers over 1,000 digits and nesting over 1,000 levels. The rewritten object is
valid if and only if the original is, and keeps its top-level strings, booleans and short numbers.
"""

from __future__ import annotations

_PARSER_LIMIT = 1000
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'

# Match a bracket outside string literals, plus everything up to the next such bracket.
_SEGMENT_PATTERN = rf'(?s)[\[\]{{}}](?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+'

# Rewrite each segment as a fragment of its container, substituting null for any child it closes.
_SEGMENTS_SQL = """transform(pieces, (piece, place) -> named_struct(
    'place', place,
    'opens', left(piece, 1) IN ('[', '{'),
    'text', concat(
        if(left(piece, 1) IN ('[', '{'), piece, ' null ' || substr(piece, 2)),
        CASE left(get(pieces, place + 1), 1) WHEN ']' THEN '],' WHEN '}' THEN '},' ELSE '' END
    )
))"""

# Derive a bracket's depth from its overall index and its index among opening or closing brackets.
# Sorting by depth makes the segments of each container contiguous.
_SORT_BY_DEPTH_SQL = """sort_array(concat(
    transform(filter(stretches, s -> s.opens),
        (s, n) -> named_struct('depth', 2 * n + 1 - s.place, 'place', s.place, 'text', s.text)),
    transform(filter(stretches, s -> NOT s.opens),
        (s, n) -> named_struct('depth', s.place - 2 * n - 1, 'place', s.place, 'text', s.text))
))"""

# Flatten the nested containers into an array under an empty key so they are still validated.
_SHALLOW_OBJECT_SQL = r"""CASE
    WHEN sorted[0].depth = 0 AND sorted[0].place = size(sorted) - 1
        AND sorted[0].text RLIKE r'^ null [ \t\r\n]*\z'
    THEN concat(
        '{"":[', array_join(filter(sorted, s -> s.depth > 1).text, ''), 'null],',
        substr(trim(TRAILING ',' FROM array_join(filter(sorted, s -> s.depth = 1).text, '')), 2)
    )
END"""


def enforce_parser_limits(column: str) -> str:
    """Build SQL that truncates long numbers to 40 digits and flattens deep JSON in ``column``."""
    truncated_sql = (
        f"regexp_replace({column}, r'({_STRING_PATTERN})|([0-9]{{40}})[0-9]++', '$1$2')"
    )
    return rf"""CASE
        WHEN octet_length({column}) <= {_PARSER_LIMIT} THEN {column}
        WHEN regexp_count({column}, r'[\[{{]') < {_PARSER_LIMIT} THEN {truncated_sql}
        WHEN {column} RLIKE r'^[ \t\r\n]*\{{' THEN {_nullify_nested_fields(truncated_sql)}
    END"""


def _nullify_nested_fields(json_sql: str) -> str:
    """Build SQL that replaces nested fields with null, in near-linear time at any depth."""
    steps = {
        "pieces": _SEGMENTS_SQL,
        "stretches": _SORT_BY_DEPTH_SQL,
        "sorted": _SHALLOW_OBJECT_SQL,
    }
    # A single-element array binds each result to a lambda variable, so it is evaluated only once.
    result_sql = f"array(regexp_extract_all({json_sql}, r'{_SEGMENT_PATTERN}', 0))"
    for lambda_var, step_sql in steps.items():
        result_sql = f"transform({result_sql}, {lambda_var} -> {step_sql})"
    return f"{result_sql}[0]"
