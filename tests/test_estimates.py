"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from chartlake.jobs import estimates
from tests.awkward import RUN_DAY
from tests.support import query, collect_sorted_rows, write_landing_data


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a multi-file dataset whose cardinality is too high for the sketches to be exact."""
    landing_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(2)
    ids = [f"n{number}" for number in range(20_000)]
    for part in range(3):
        # Each of these tracks accounts for 0.3% to 0.7% of a file's 40,000 events.
        near_threshold_ids = [
            f"heavy{n}" for n in range(120, 281, 10) for _ in range(n)
        ]
        rare_ids = [f"rare{part}-{n}" for n in range(40_000 - len(near_threshold_ids))]
        events = [
            {
                "track_id": track_id,
                "region": "Spain",
                "event_type": "stream",
                "event_timestamp": RUN_DAY - timedelta(days=rng.randrange(10)),
                "stream_duration_sec": int(rng.lognormvariate(8, 2)),
            }
            for track_id in near_threshold_ids + rare_ids
        ]
        chart_rows = [
            {"track_id": key, "region": "Spain", "streams": rng.getrandbits(30)}
            for key in ids
        ]
        write_landing_data(landing_dir, live_events=events, chart_history=chart_rows)
    return write_landing_data(
        landing_dir,
        markets=[{"region": "Spain"}],
        tracks=[{"track_id": key, "artist_id": key} for key in ids],
        artists=[{"artist_id": key} for key in ids],
    )


@pytest.fixture(params=["sample_delivery", "awkward", "empty_delivery", "crowded"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate: int, values: list[int], quantile: float) -> None:
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.01 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_popularity_thresholds_within_error_bounds(spark, source):
    exact_sql = """
        SELECT region, list(total)
        FROM (
            SELECT region, artist_id, sum(streams)::BIGINT AS total
            FROM chart_history JOIN tracks USING (track_id) JOIN artists USING (artist_id)
            WHERE streams IS NOT NULL
            GROUP BY ALL
        )
        GROUP BY region
    """
    approx_rows = collect_sorted_rows(estimates.popular_artists_approx(spark, source))
    for actual, (region, totals) in zip(
        approx_rows, collect_sorted_rows(query(source, exact_sql)), strict=True
    ):
        threshold = actual[2]
        assert actual == (
            region,
            len(totals),
            threshold,
            sum(n >= threshold for n in totals),
        )
        assert_near_quantile(threshold, totals, 0.75)


def test_distinct_track_counts_within_error_bounds(spark, source):
    exact_sql = """
        SELECT region, level, date_trunc(level, timezone('UTC', event_timestamp))::DATE,
               count(*), count(DISTINCT track_id)
        FROM live_events, unnest(['day', 'month', 'quarter', 'year']) AS levels (level)
        GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(estimates.distinct_tracks_approx(spark, source))
    for actual, expected in zip(
        approx_rows, collect_sorted_rows(query(source, exact_sql)), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert abs(actual[-1] - expected[-1]) <= 0.05 * expected[-1] + 2


def test_duration_quartiles_within_error_bounds(spark, source):
    exact_sql = """
        SELECT region, platform, count(*), list(stream_duration_sec)
        FROM live_events
        WHERE event_type = 'stream' AND stream_duration_sec IS NOT NULL
        GROUP BY ALL
    """
    approx_rows = collect_sorted_rows(
        estimates.listen_duration_quantiles_approx(spark, source)
    )
    for actual, expected in zip(
        approx_rows, collect_sorted_rows(query(source, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3]
        for estimate, quantile in zip(actual[3:], (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, expected[3], quantile)


def test_heavy_hitter_tracks_within_error_bounds(spark, source):
    exact_sql = """
        SELECT region, track_id, count(*), (sum(count(*)) OVER (PARTITION BY region))::BIGINT
        FROM live_events SEMI JOIN markets USING (region)
        WHERE event_type = 'stream'
        GROUP BY region, track_id
    """
    exact_counts = {
        row[:2]: row[2:] for row in collect_sorted_rows(query(source, exact_sql))
    }
    approx_counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.heavy_tracks_approx(spark, source))
    }
    assert {
        key for key, (n, total) in exact_counts.items() if n >= 0.005 * total
    } <= approx_counts.keys()
    for key, (estimate, region_streams) in approx_counts.items():
        streams, total = exact_counts[key]
        assert region_streams == total
        assert streams >= 0.004 * total and abs(estimate - streams) <= 0.001 * total
