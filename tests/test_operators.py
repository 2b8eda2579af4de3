"""Test the generic operators against pure-Python references on multi-partition input."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.operators import changes, keys, ranking
from chartlake.operators.joins import lookup_join, anti_join_aggregated
from tests.support import fail_first_attempt, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

_random = random.Random(3)
ROWS = [
    (
        _random.choice(["hot", "hot", "b", "", None]),
        n,
        _random.choice([0, 0, 5, n, None]),
    )
    for n in _random.sample(range(5000), 3000)
]


@pytest.fixture
def rows(frame):
    return frame("label string, n bigint, value bigint", ROWS).repartition(3)


def test_global_row_numbers_are_contiguous_after_task_retries(rows):
    numbered_df = ranking.with_global_row_number(
        fail_first_attempt(rows), [F.desc("n")]
    )
    descending_values = sorted((n for _, n, _ in ROWS), reverse=True)
    assert collect_sorted_rows(numbered_df, "position", "n") == list(
        enumerate(descending_values, 1)
    )


@pytest.mark.parametrize("count", [1, 7, 1100])
def test_top_n_per_group(rows, count):
    top_n_df = ranking.top_n_per_group(rows, ["label"], ["n"], count)
    expected = [
        (label, position, n)
        for label, group in groupby(collect_sorted_rows(rows), key=lambda row: row[0])
        for position, (_, n, _) in enumerate(group, 1)
        if position <= count
    ]
    assert collect_sorted_rows(top_n_df, "label", "position", "n") == expected


def test_running_total(rows):
    totals_df = ranking.with_running_total(rows, ["n"], "n", "total")
    sorted_values = sorted(n for _, n, _ in ROWS)
    assert collect_sorted_rows(totals_df, "n", "total") == list(
        zip(sorted_values, accumulate(sorted_values), strict=True)
    )


@pytest.mark.parametrize("quantile", [0, 0.3, 0.75, 0.9, 1])
def test_exact_quantile_of_values_with_many_ties(rows, quantile):
    expected = np.quantile([value for *_, value in ROWS if value is not None], quantile)
    assert ranking.exact_quantile(rows, "value", quantile).first()[0] == pytest.approx(
        expected
    )


def test_lookup_join_matches_null_keys_only_when_enabled(frame):
    left_df = frame(
        "key string, a int", [("x", 1), ("x", 2), ("y", 3), ("", 4), (None, 5)]
    )
    right_df = frame("key string, b int", [("x", 10), (None, 20)])
    assert collect_sorted_rows(lookup_join(left_df, right_df, "key")) == [
        ("x", 1, 10),
        ("x", 2, 10),
    ]
    assert collect_sorted_rows(
        lookup_join(left_df, right_df, "key", "left_anti"), "a"
    ) == [(3,), (4,), (5,)]
    assert collect_sorted_rows(
        anti_join_aggregated(left_df, right_df, ["key"]), "a"
    ) == [(3,), (4,), (5,)]
    assert collect_sorted_rows(
        lookup_join(left_df, right_df, "key", match_nulls=True), "a"
    ) == [(1,), (2,), (5,)]


def test_upsert_labels_rows_with_change_type(frame):
    target_df = frame("key int, value string", [(1, "a"), (2, None), (3, "c")])
    updates_df = frame("key int, value string", [(1, None), (2, None), (4, "d")])
    assert collect_sorted_rows(changes.upsert(target_df, updates_df, ["key"])) == [
        (1, None, "updated"),
        (2, None, "unchanged"),
        (3, "c", "unchanged"),
        (4, "d", "inserted"),
    ]


def test_applying_computed_changes_reproduces_new_table(frame):
    old_df = frame(
        "key int, value string", [(None, "a"), (1, "b"), (2, None), (3, "d")]
    )
    new_df = frame(
        "key int, value string", [(None, "A"), (1, "b"), (2, None), (4, None)]
    )
    changes_df = changes.compute_changes(old_df, new_df, ["key"])
    assert collect_sorted_rows(changes_df) == [
        (None, "A", "updated"),
        (3, "d", "deleted"),
        (4, None, "inserted"),
    ]
    assert collect_sorted_rows(
        changes.apply_changes(old_df, changes_df, ["key"])
    ) == collect_sorted_rows(new_df)


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_swapped_nulls(frame):
    exact_duplicates = [("copy", "x", None)] * 3
    swapped_nulls = [("swap", "x", None), ("swap", None, "x"), ("swap", None, "x")]
    ignored_rows = [("single", "x", "x"), (None, "x", "x"), (None, "x", "x")]
    df = frame(
        "key string, a string, b string",
        exact_duplicates + swapped_nulls + ignored_rows,
    )
    assert collect_sorted_rows(keys.find_duplicate_keys(df, ["key"])) == [
        ("copy", 3, 1),
        ("swap", 3, 2),
    ]
    with pytest.raises(keys.DuplicateKeyError, match="things repeats its key"):
        keys.require_unique(df, ["key"], "things")
