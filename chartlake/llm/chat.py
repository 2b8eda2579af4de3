"""Format conversations as training text with a loss mask, and parse them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import map_batches, map_groups
from chartlake.llm.chat_template import Output, compile_template
from chartlake.operators.joins import lookup_join
from chartlake.operators.ranking import with_group_row_number
from chartlake.operators.staging import materialize

_ESCAPE_PATTERN = re.compile(r"\\(?:\\|([0-9]+);)")
_PARTS_SCHEMA = """conv_id bigint, part bigint, n_parts bigint, n_turns bigint, formatted string,
    loss_spans array<struct<start: int, stop: int>>"""
_DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint"""


class ChatFormat:
    r"""A compiled chat template whose named ``markers`` are protected against injection.

    Roles and texts are escaped before rendering so they cannot contain a marker: backslashes are
    doubled, and the first character of each marker is replaced with ``\<code point>;``.
    """

    def __init__(
        self, source: str, markers: Mapping[str, str], **constants: Any
    ) -> None:
        if not all(
            re.fullmatch(r"[^\\0-9;][^\\]*", marker) for marker in markers.values()
        ):
            raise ValueError(
                "a marker may not be empty, hold a backslash, or start with 0-9 or ;"
            )
        self.template = compile_template(source, {**markers, **constants})
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in markers.values()
        )
        self._special = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape markers and backslashes in ``text``. Reversed by ``unescape``."""
        return self._special.sub(
            lambda match: r"\\" if match[0] == "\\" else rf"\{ord(match[0])};", text
        )

    def render(
        self, turns: Sequence[tuple[str, str]], offset: int = 0, remaining: int = 0
    ) -> Output:
        """Render (role, text) pairs preceded by ``offset`` turns and followed by ``remaining``."""
        output = Output()
        if not offset:
            self.template.opening({}, output)
        for index, (role, text) in enumerate(turns, offset):
            variables = {
                "message.role": self.escape(role),
                "message.text": self.escape(text),
                "loop.index0": index,
                "loop.first": index == 0,
                "loop.last": index == offset + len(turns) + remaining - 1,
            }
            self.template.turn(variables, output)
        if not remaining:
            self.template.closing({}, output)
        return output


TAGGED_TURNS = ChatFormat(
    r"""
    {%- for message in messages -%}
        {{ turn_start + message.role + text_start }}
        {%- if message.role == trained_role -%}
            {% generation %}{{ message.text }}{% endgeneration %}
        {%- else -%}
            {{ message.text }}
        {%- endif -%}
        {{ turn_end + "\n" }}
    {%- endfor -%}
    """,
    markers={"turn_start": "<turn>", "text_start": "<text>", "turn_end": "</turn>"},
    trained_role="assistant",
)
_TAGGED_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def unescape(text: str) -> str:
    """Restore a role or text escaped by ``ChatFormat.escape``."""
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(int(match[1])) if match[1] else "\\", text
    )


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = TAGGED_TURNS,
    *,
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each ``conv_id`` as ``formatted`` text, with ``loss_spans`` as code point offsets.

    Conversations longer than ``turns_per_part`` are rendered across multiple tasks into
    ``n_parts`` rows; concatenate them in ``part`` order to get the full text. All others produce
    one row with ``is_whole`` set. Filtering on that column skips rendering the long conversations.

    Turns are ordered by ``turn`` (nulls last), ``role`` and ``text``, with null roles and texts
    treated as empty. Duplicate rows count as separate turns. Null ids form a single conversation.
    """
    string_cols = (
        F.make_valid_utf8(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")
    )
    df = turns_df.select(F.col("conv_id").cast("bigint"), "turn", *string_cols)
    sort_cols = [F.asc_nulls_last("turn"), "role", "text"]

    def render_group(group: pa.RecordBatch) -> Iterator[tuple]:
        conv_id, part, total_turns = (
            group[name][0].as_py() for name in ("conv_id", "part", "length")
        )
        total_turns = total_turns or len(group)
        offset = part * turns_per_part
        messages = list(
            zip(group["role"].to_pylist(), group["text"].to_pylist(), strict=True)
        )
        output = chat_format.render(messages, offset, total_turns - offset - len(group))
        n_parts = -(-total_turns // turns_per_part)
        yield conv_id, part, n_parts, len(group), "".join(output.pieces), output.spans

    def render_parts(parts_df: DataFrame, is_whole: bool) -> DataFrame:
        formatted_df = map_groups(
            parts_df, ["conv_id", "part"], render_group, _PARTS_SCHEMA, sort_cols
        )
        return formatted_df.withColumn("is_whole", F.lit(is_whole))

    lengths_df = df.groupBy("conv_id").agg(F.count("*").alias("length"))
    multipart_df = materialize(lengths_df.filter(F.col("length") > turns_per_part))
    df = lookup_join(df, multipart_df, "conv_id", "left", match_nulls=True)
    single_part_df = render_parts(
        df.filter("length IS NULL").selectExpr("*", "0L AS part"), is_whole=True
    )
    if multipart_df.isEmpty():
        return single_part_df

    # Duplicate rows are interchangeable, so salt them with their source partition id to avoid skew.
    salted_df = df.filter("length > 0").withColumn("origin", F.spark_partition_id())
    numbered_df = with_group_row_number(salted_df, ["conv_id"], [*sort_cols, "origin"])
    parts_df = numbered_df.selectExpr(
        *df.columns, f"(position - 1) DIV {turns_per_part} AS part"
    )
    return single_part_df.union(render_parts(parts_df, is_whole=False))


def compute_round_trip_digests(parts_df: DataFrame) -> DataFrame:
    """Parse conversations in the ``TAGGED_TURNS`` format and hash the recovered training content.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the ``loss_chars`` code points in the loss spans. Both use unescaped text. Hashing is
    sequential, so the parts of a long conversation are streamed through a single task in order.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conversation in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conversation:
                formatted_chars += len(part["formatted"])
                for role, text in _TAGGED_TURN_PATTERN.findall(part["formatted"]):
                    turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    n_turns += 1
                for span in part["loss_spans"]:
                    loss_text = unescape(
                        part["formatted"][span["start"] : span["stop"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def compute_digests(df: DataFrame) -> DataFrame:
        return map_batches(
            df.select("conv_id", "formatted", "loss_spans"),
            hash_batches,
            _DIGESTS_SCHEMA,
        )

    multipart_df = parts_df.filter("NOT is_whole").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "part")
    return compute_digests(parts_df.filter("is_whole")).union(
        compute_digests(sorted_df)
    )
