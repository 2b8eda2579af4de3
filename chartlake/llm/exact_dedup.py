"""Exact text deduplication using most-significant-digit radix partitioning instead of hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import drop_rejected, deduplicate_by_key, text_or_empty
from chartlake.operators.joins import lookup_join, union_all
from chartlake.operators.staging import materialize


def exact_duplicates(
    docs_df: DataFrame, *, first_digit: int = 64, growth: int = 32
) -> DataFrame:
    """Return ``keep_id``, ``group_size`` and a ``kept`` flag for each ``doc_id``.

    Byte-identical texts are duplicates, and the maximum id in each group is kept. Documents are
    grouped by length and their leading ``first_digit`` bytes, then split on subsequent bytes until
    a group has one member or no bytes remain. The digit width grows by a factor of ``growth`` per
    pass, so long texts need few passes, and each pass shuffles only the remaining bytes of
    unresolved documents. Groups are partially aggregated before each shuffle and never collected.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids are resolved
    by keeping the maximum text.
    """
    if first_digit < 1 or growth < 1:
        raise ValueError("first_digit and growth must be at least 1")
    unresolved_df = deduplicate_by_key(docs_df.select("doc_id", "text")).select(
        "doc_id",
        F.octet_length(text_or_empty()).alias("group"),
        text_or_empty().cast("binary").alias("unread"),
    )
    resolved_dfs, digit_bytes = [], first_digit
    while True:
        groups_df = materialize(_split_groups(unresolved_df, digit_bytes))
        resolved_dfs.append(groups_df.filter("decided"))
        unresolved_df = groups_df.filter("NOT decided")
        if unresolved_df.isEmpty():
            break
        digit_bytes = min(digit_bytes * growth, 2**30)
    return union_all(resolved_dfs).selectExpr(
        "doc_id", "group AS keep_id", "group_size", "doc_id = group AS kept"
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by id and text with ``exact_duplicates``, retaining null-id rows."""
    return drop_rejected(docs_df, exact_duplicates(docs_df))


def _split_groups(members_df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each ``group`` on the next ``digit_bytes`` bytes, labeling subgroups by maximum id."""
    digits_df = members_df.selectExpr(
        "doc_id",
        "group",
        f"substring(unread, 1, {digit_bytes}) AS digit",
        f"substring(unread, {digit_bytes + 1}) AS unread",
    )
    shared_prefixes_df = (
        digits_df.groupBy("group", "digit")
        .agg(F.max("doc_id").alias("largest"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(
        digits_df, shared_prefixes_df, ["group", "digit"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(largest, doc_id) AS group",
        "coalesce(size, 1) AS group_size",
        "size IS NULL OR length(unread) = 0 AS decided",
        "if(decided, NULL, unread) AS unread",
    )
