"""Test radix-partitioned exact deduplication against a group-by on the full text."""

from __future__ import annotations

from itertools import product

from chartlake.llm import queries
from chartlake.llm.exact_dedup import exact_duplicates
from tests.llm.support import DOCUMENT_SCHEMA, run_reference_sql
from tests.support import assert_same_rows, fail_first_attempt, collect_sorted_rows


def test_query_matches_reference_sql(spark, sample_delivery):
    expected = run_reference_sql(sample_delivery, "exact_duplicate_groups", "documents")
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_delivery), expected)


def test_only_byte_identical_texts_are_duplicates(spark, frame, corpus):
    long_text = "é" * 1_200_000
    texts = [
        None,
        "",
        " ",
        "\0",
        "a",
        "A",
        "a ",
        "a\0",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    texts += ["x" * size + suffix for size in (63, 64, 2111, 2112) for suffix in "ab"]
    texts += [long_text + "a", long_text + "b"]
    corpus_dir = corpus(
        documents=frame(DOCUMENT_SCHEMA, enumerate(texts + texts[::2] + ["a"] * 20, -5))
    )
    expected = run_reference_sql(corpus_dir, "exact_duplicate_groups", "documents")
    assert_same_rows(queries.exact_duplicate_groups(spark, corpus_dir), expected)


def test_bytewise_partitioning_is_correct_after_task_retries(frame, many_tasks):
    texts = ["".join(letters) for letters in product("ab", repeat=3)]
    docs = fail_first_attempt(frame(DOCUMENT_SCHEMA, enumerate(texts * 2)).coalesce(2))
    groups = exact_duplicates(docs, first_digit=1, growth=1)
    assert collect_sorted_rows(groups) == [
        (doc_id, doc_id % 8 + 8, 2, doc_id >= 8) for doc_id in range(16)
    ]
