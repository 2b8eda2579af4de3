"""Conventions for document text, ids and word splitting shared by all operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the maximum ``content_col`` for each ``key``.

    If there are no duplicate keys, only the key column is shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    row = F.struct("*")
    packed_df = df.select(
        key, row.alias("row"), F.struct(content_col, F.to_json(row)).alias("order")
    )
    return (
        packed_df.groupBy(key)
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def drop_rejected(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag in ``results_df`` is false, preserving all columns.

    The output is deduplicated by ``doc_id``. Rows with a null id match no result and are retained.
    """
    rejected_df = results_df.filter("NOT kept").select("doc_id")
    deduplicated_df = deduplicate_by_key(docs_df)
    retained_df = deduplicated_df.join(rejected_df, "doc_id", "left_anti")
    return docs_df.filter("doc_id IS NULL").unionByName(retained_df)
