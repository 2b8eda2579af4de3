"""Predict which chart entries will drop off the chart the following week."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.dates import DAYS_PER_WEEK
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize
from chartlake.plans.charts import value_at_week_offset
from chartlake.plans.markets import filter_to_markets

# Ranks are normalized by chart depth and binned, so charts of different sizes are comparable.
_NUM_RANK_BANDS = 25

# Model features: normalized rank, its square, a new-entry flag and previous normalized rank.
_FEATURES = (
    f"band / {_NUM_RANK_BANDS}",
    f"pow(band / {_NUM_RANK_BANDS}, 2)",
    "double(previous_band IS NULL)",
    f"coalesce(previous_band / {_NUM_RANK_BANDS}, 0)",
)


def predict_exit_probabilities(chart: DataFrame, markets: DataFrame) -> DataFrame:
    """Predict the probability that each prior-week entry is absent from the latest chart.

    The latest chart is held out, so the result can be scored against it. Only its date is used.
    """
    dated_chart = filter_to_markets(chart, markets).filter("week_date IS NOT NULL")
    entries = materialize(
        dated_chart.groupBy("region", "track_id", "week_date").agg(
            F.min("rank").alias("rank")
        )
    )
    chart_stats = materialize(_summarize_prior_charts(entries))

    training_data = _with_rank_features(entries, chart_stats).filter("has_successor")
    probability = _fit_logistic_regression(
        training_data.withColumn("label", F.expr("double(next_rank IS NULL)"))
    )

    target_week = chart_stats.filter("is_target").agg(F.max("week_date")).scalar()
    last_two_weeks = entries.filter(
        F.datediff(target_week, "week_date").isin(0, DAYS_PER_WEEK)
    )
    return (
        _with_rank_features(last_two_weeks, chart_stats)
        .filter("is_target")
        .select(
            "region",
            "track_id",
            "week_date",
            "rank",
            probability.alias("exit_probability"),
        )
    )


def _summarize_prior_charts(entries: DataFrame) -> DataFrame:
    """Return ``depth`` and training/prediction flags for each chart before the latest date.

    A chart with no following week is unusable for training, as all its entries look like exits.
    """
    chart_stats = entries.groupBy("region", "week_date").agg(
        (2 * F.avg("rank")).alias("depth")
    )
    days_to_latest = F.datediff(
        chart_stats.agg(F.max("week_date")).scalar(), "week_date"
    )
    return (
        chart_stats.withColumn("days_to_latest", days_to_latest)
        .filter("days_to_latest > 0")
        .withColumn("is_target", F.col("days_to_latest") == DAYS_PER_WEEK)
        .withColumn(
            "has_successor", value_at_week_offset(1, "depth", "region").isNotNull()
        )
    )


def _with_rank_features(entries: DataFrame, chart_stats: DataFrame) -> DataFrame:
    """Add ``band``, ``previous_band`` and ``next_rank`` to each chart entry."""

    def rank_band(rank_col: str) -> Column:
        normalized_rank = f"least(greatest({rank_col} / greatest(depth, 1), 0), 1)"
        return F.expr(
            f"if({rank_col} IS NULL, NULL, floor({normalized_rank} * {_NUM_RANK_BANDS}))"
        )

    adjacent_ranks = {
        "previous_rank": value_at_week_offset(-1, "rank", "region", "track_id"),
        "next_rank": value_at_week_offset(1, "rank", "region", "track_id"),
    }
    enriched = lookup_join(
        entries.withColumns(adjacent_ranks), chart_stats, ["region", "week_date"]
    )
    return enriched.withColumns(
        {"band": rank_band("rank"), "previous_band": rank_band("previous_rank")}
    )


def _fit_logistic_regression(training_data: DataFrame) -> Column:
    """Fit a logistic regression and return P(``label`` = 1) as an expression over the rank bands.

    Identical examples are pre-aggregated into weighted rows, so the history is scanned once and
    the optimizer iterates over a table whose size depends only on the number of bands.
    """
    weighted_examples = materialize(
        training_data.groupBy("band", "previous_band", "label").count()
    )
    exit_count, total_count = weighted_examples.selectExpr(
        "sum(label * count)", "sum(count)"
    ).first()
    if not exit_count or exit_count == total_count:
        return F.lit(((exit_count or 0) + 1) / ((total_count or 0) + 2))
    features = array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    model = estimator.fit(weighted_examples.withColumn("features", features))
    terms = (
        f"{w}D * {x}"
        for w, x in zip(model.coefficients.toArray(), _FEATURES, strict=True)
    )
    return F.expr(
        f"round(1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)}))), 6)"
    )
