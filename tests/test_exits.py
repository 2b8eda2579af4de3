"""Tests for the chart exit model, evaluated on the holdout week."""

from __future__ import annotations

import numpy as np

from chartlake.jobs.charts import chart_exit_prediction
from chartlake.jobs.registry import get_reference_sql
from tests.support import assert_same_rows, query, query_records, collect_sorted_rows

OUTCOMES_SQL = f"""
WITH covered AS (FROM ({get_reference_sql("silver_chart_history")}) SEMI JOIN markets USING (region))
SELECT region, track_id, min(week_date) AS week_date,
       min(rank) FILTER (week_date < latest) AS rank,
       max(week_date) < latest AS is_gone
FROM covered, (SELECT max(week_date) AS latest FROM covered)
WHERE week_date IN (latest - 7, latest)
GROUP BY region, track_id, latest
HAVING min(week_date) < latest
"""


def test_predicts_probability_for_each_previous_week_entry(spark, delivery):
    predictions = collect_sorted_rows(chart_exit_prediction(spark, delivery))
    outcomes = collect_sorted_rows(query(delivery, OUTCOMES_SQL))
    assert [row[:-1] for row in predictions] == [row[:-1] for row in outcomes]
    assert all(0 <= probability <= 1 for *_, probability in predictions)


def test_brier_score_beats_constant_baseline(spark, sample_delivery):
    predictions = [
        row[-1]
        for row in collect_sorted_rows(chart_exit_prediction(spark, sample_delivery))
    ]
    labels = np.array(
        [row[-1] for row in collect_sorted_rows(query(sample_delivery, OUTCOMES_SQL))]
    )
    assert np.mean(np.square(predictions - labels)) <= 0.95 * labels.var()


def test_holdout_week_does_not_leak_into_predictions(spark, sample_delivery, deliver):
    history_sql = "FROM chart_history WHERE week_date IS DISTINCT FROM '2025-07-07'"
    holdout_entry = {
        "track_id": "other",
        "region": "Spain",
        "week_date": "2025-07-07",
        "rank": 900,
    }
    source = deliver(
        chart_history=[*query_records(sample_delivery, history_sql), holdout_entry],
        markets=query_records(sample_delivery, "FROM markets"),
    )
    assert_same_rows(
        chart_exit_prediction(spark, source),
        chart_exit_prediction(spark, sample_delivery),
    )


def test_probability_defaults_to_half_without_training_data(spark, deliver):
    entry = {"track_id": "T", "region": "Spain", "rank": 1}
    source = deliver(
        chart_history=[
            {**entry, "week_date": day} for day in ("2025-06-30", "2025-07-07")
        ],
        markets=[{"region": "Spain", "audience_weight": 1.0}],
    )
    assert collect_sorted_rows(
        chart_exit_prediction(spark, source), "exit_probability"
    ) == [(0.5,)]
