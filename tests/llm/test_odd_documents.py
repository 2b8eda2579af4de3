"""Test how each operator handles null and duplicate ids, extra columns and empty input."""

from __future__ import annotations

import pyarrow as pa
import pytest

from chartlake.llm import queries, toxicity
from chartlake.llm.exact_dedup import exact_duplicates
from chartlake.llm.licenses import scan_licenses
from chartlake.llm.near_dedup import near_duplicates
from chartlake.llm.quality import score_quality
from tests.support import collect_sorted_rows, run_cases_concurrently

ROWS = [
    (None, "no id"),
    (1, "twice"),
    (1, "twice"),
    (2, "a b"),
    (2, "twice"),
    (3, None),
    (4, ""),
]
CONFLICTING_COLUMN_NAMES = (
    "id",
    "group",
    "size",
    "kept",
    "words",
    "host",
    "features",
    "n_tokens",
    "all",
    "row",
)


def judge_toxicity(docs, labels):
    chain = toxicity.train_chain(
        toxicity.sample_labelled_examples(docs, labels, ["toxic"]), ["toxic"]
    )
    return toxicity.score_toxicity(docs, chain)


def judge_quality(docs, labels):
    return score_quality(docs, labels, **queries.document_site_columns())


ALL_ROW_IDS = [None, 1, 1, 2, 2, 3, 4]
DISTINCT_IDS = [1, 2, 3, 4]

# Each case is (operator, expected doc ids, column to check, expected values).
CASES = {
    "tokens": (
        lambda docs, _: queries.get_token_table(docs),
        ALL_ROW_IDS,
        "round_trip",
        [True] * 7,
    ),
    "licenses": (
        lambda docs, _: scan_licenses(docs),
        ALL_ROW_IDS,
        "n_words",
        [2, 1, 1, 1, 2, 0, 0],
    ),
    "toxicity": (judge_toxicity, ALL_ROW_IDS, "toxic_score", [0.5] * 7),
    "quality": (judge_quality, DISTINCT_IDS, "kept", [True, True, False, False]),
    "exact": (
        lambda docs, _: exact_duplicates(docs),
        DISTINCT_IDS,
        "keep_id",
        [2, 2, 4, 4],
    ),
    "near": (
        lambda docs, _: near_duplicates(docs),
        DISTINCT_IDS,
        "component_id",
        [1, 1, 3, 4],
    ),
    "mix": (
        lambda docs, _: queries.build_default_curriculum(docs),
        DISTINCT_IDS,
        "taken",
        [1, 1, 0, 0],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark):
    def create_df(columns: tuple[str, ...], rows: list[tuple]):
        return spark.createDataFrame(
            pa.table([*map(list, zip(*rows, strict=True))], columns)
        )

    extra_columns = [
        "string(NULL) AS source",
        "string(NULL) AS lang",
        *(f"'x' `{c}`" for c in CONFLICTING_COLUMN_NAMES),
    ]
    docs = create_df(("doc_id", "text"), ROWS).selectExpr("*", *extra_columns)
    invalid_labels = [(None, 1, 1), (1, None, None), (2, 7, 7), (99, 1, 1)]
    labels = create_df(("doc_id", "quality", "toxic"), invalid_labels)

    def run_case(name: str):
        return [CASES[name][0](df, labels).toArrow() for df in (docs, docs.limit(0))]

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_operator_handles_edge_case_rows_and_empty_input(results, name):
    _, expected_ids, column, expected_values = CASES[name]
    edge_case_result, empty_input_result = results[(name,)].result()
    assert collect_sorted_rows(edge_case_result, "doc_id", column) == list(
        zip(expected_ids, expected_values, strict=True)
    )
    assert collect_sorted_rows(empty_input_result) == []
