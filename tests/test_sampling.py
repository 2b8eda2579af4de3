"""Test that weighted sampling follows the weights and is independent of partitioning and row order."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from chartlake.jobs.discovery import (
    weighted_draws_with_replacement,
    weighted_sample_per_group,
)
from chartlake.operators.sampling import (
    sample_with_replacement,
    sample_without_replacement,
)
from tests.support import (
    assert_same_rows,
    fail_first_attempt,
    query,
    query_records,
    collect_sorted_rows,
)


def assert_frequencies(observed_counts: Counter, probabilities: dict) -> None:
    num_draws = observed_counts.total()
    assert observed_counts.keys() <= probabilities.keys()
    for outcome, p in probabilities.items():
        assert abs(observed_counts[outcome] - num_draws * p) <= 4 * math.sqrt(
            num_draws * p * (1 - p)
        ), outcome


def test_samples_expected_number_of_distinct_eligible_tracks_per_genre(spark, delivery):
    sampled_rows = collect_sorted_rows(weighted_sample_per_group(spark, delivery))
    eligible = query(delivery, "SELECT track_genre, track_id, popularity FROM tracks")
    eligible = {row for row in collect_sorted_rows(eligible) if (row[2] or 0) > 0}
    genre_sizes = Counter(genre for genre, _, _ in eligible)
    expected_draws = {
        (genre, n + 1)
        for genre, size in genre_sizes.items()
        for n in range(min(size, 50))
    }
    assert {(genre, draw_no) for genre, draw_no, _, _ in sampled_rows} == expected_draws
    assert len(
        {(genre, *track) for genre, _, *track in sampled_rows} & eligible
    ) == len(expected_draws)


def test_sample_without_replacement_matches_sequential_draw_probabilities(frame):
    weights = {"a": 1, "b": 3, "c": 6, "zero": 0, "negative": -1, "unknown": None}
    df = frame(
        "trial int, key string, name string, weight int",
        [
            (n, f"{name}{n}", name, weight)
            for n in range(3000)
            for name, weight in weights.items()
        ],
    )
    sampled_df = sample_without_replacement(df, "key", "weight", ["trial"], 2, seed=1)
    pairs = defaultdict(tuple)
    for trial, _, name in collect_sorted_rows(sampled_df, "trial", "draw_no", "name"):
        pairs[trial] += (name,)
    assert_frequencies(
        Counter(pairs.values()),
        {
            (first, second): weights[first]
            / 10
            * weights[second]
            / (10 - weights[first])
            for first, second in permutations("abc", 2)
        },
    )


def test_sample_with_replacement_follows_fractional_weights(frame, many_tasks):
    weights = {f"k{n}": n / 7 for n in range(1, 12)} | {"hot": 5.0}
    ineligible_rows = [("zero", 0.0), ("negative", -2.0), ("unknown", None)]
    df = frame("key string, weight double", [*weights.items(), *ineligible_rows])
    sampled_rows = collect_sorted_rows(
        sample_with_replacement(df, "key", "weight", 20_000, seed=1)
    )
    probabilities = {
        key: weight / sum(weights.values()) for key, weight in weights.items()
    }
    assert [draw_no for draw_no, _, _ in sampled_rows] == list(range(1, 20_001))
    assert {key: p for _, key, p in sampled_rows} == pytest.approx(probabilities)
    assert_frequencies(Counter(key for _, key, _ in sampled_rows), probabilities)


def test_samples_tracks_by_popularity_and_regions_by_audience_weight(spark, delivery):
    sampled_rows = collect_sorted_rows(weighted_draws_with_replacement(spark, delivery))
    tracks = query_records(delivery, "FROM tracks WHERE popularity > 0")
    assert len(sampled_rows) == (2000 if tracks else 0)
    if tracks:
        popularity = {track["track_id"]: track["popularity"] for track in tracks}
        weights = np.array(list(popularity.values()))
        sampled_weights = np.array(
            [popularity[track_id] for _, track_id, _, _ in sampled_rows]
        )
        assert [p for _, _, p, _ in sampled_rows] == pytest.approx(
            sampled_weights / weights.sum()
        )
        standard_error = math.sqrt(np.cov(weights, fweights=weights) / 2000)
        assert (
            abs(sampled_weights.mean() - np.average(weights, weights=weights))
            <= 4 * standard_error
        )

        audience_share_sql = (
            "SELECT region, audience_weight / sum(audience_weight) OVER () FROM markets"
        )
        assert_frequencies(
            Counter(row[3] for row in sampled_rows),
            dict(collect_sorted_rows(query(delivery, audience_share_sql))),
        )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sample_without_replacement(
            df, "key", "weight", ["part"], 9, seed
        ),
        lambda df, seed: sample_with_replacement(df, "key", "weight", 50, seed),
    ],
    ids=["without replacement", "with replacement"],
)
def test_sample_depends_on_seed_not_partitioning_or_retries(frame, many_tasks, draw):
    df = frame(
        "key int, part int, weight int", [(n, n % 2, n % 17) for n in range(400)]
    )
    repartitioned_df = fail_first_attempt(
        df.repartition(3, "weight").sortWithinPartitions("weight")
    )
    assert_same_rows(draw(repartitioned_df, 5), draw(df.coalesce(1), 5))
    assert collect_sorted_rows(draw(df, 6)) != collect_sorted_rows(draw(df, 5))
