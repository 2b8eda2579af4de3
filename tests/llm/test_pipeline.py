"""Test the corpus pipeline on synthetic documents with low-quality text, exact duplicates and near duplicates."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from chartlake.operators.staging import materialize
from tests.llm.support import replace_random_words, generate_text
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, frame, corpus):
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, 200) for doc_id in range(100, 190)}
    low_quality = {
        doc_id: f"{generate_text(rng, 1)}$$$ " * 150 for doc_id in range(200, 220)
    } | {220: None, 221: ""}
    exact_duplicates = {doc_id - 100: clean[doc_id] for doc_id in range(100, 110)}
    near_duplicates = {
        doc_id + 200: replace_random_words(rng, clean[doc_id], 2)
        for doc_id in range(105, 115)
    }
    texts = clean | low_quality | exact_duplicates | near_duplicates
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (None, "No id.", "en", "a")]
    extra_columns = ("row", "kept", "position", "taken", "order", "a.b")
    docs = frame(DOCUMENT_SCHEMA, rows).selectExpr(
        "*", *(f"'x' AS `{name}`" for name in extra_columns)
    )
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *low_quality][::2]]
    corpus_dir = corpus(labels=frame(LABEL_SCHEMA, labels))

    columns, ids_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id"))
        )

    assert ids_by_stage[0] == Counter(
        [None, *clean, *exact_duplicates, *near_duplicates]
    )
    assert ids_by_stage[1] == Counter([None, *clean, *near_duplicates])
    assert ids_by_stage[2] == Counter([None, *clean])
    source_counts = Counter(doc_id % 3 for doc_id in ids_by_stage[3].elements())
    assert [source_counts[n] for n in range(3)] == pytest.approx(
        [56.25, 22.5, 11.25], abs=0.5
    )
    assert (
        ids_by_stage[4] == ids_by_stage[3] and docs.filter("NOT round_trip").isEmpty()
    )


def test_empty_input_returns_no_tokens(spark, frame, corpus):
    corpus_dir = corpus(
        documents=frame(DOCUMENT_SCHEMA, []), labels=frame(LABEL_SCHEMA, [])
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir)) == []
