"""Audio feature analysis: track similarity, clustering and genre classification."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.joins import union_all
from chartlake.operators.neighbours import nearest_neighbours
from chartlake.operators.staging import materialize
from chartlake.schemas import UNIT_FEATURES
from chartlake.session import run_concurrently

# The genre model is sent to every task, so models with more genres than this are scored in batches.
_GENRES_PER_PASS = 10_000

# Pseudo-count, in tracks, for shrinking each genre's variance toward the pooled variance.
_PRIOR_TRACKS = 20
_MIN_VARIANCE = 1e-9

_TRACKS_PER_PARTITION = 100_000
_MAX_K_MEANS_STEPS = 1000


def find_similar_tracks(tracks: DataFrame, k: int) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each track that has all ``UNIT_FEATURES``."""
    neighbours = nearest_neighbours(tracks, "track_id", UNIT_FEATURES, k)
    return neighbours.withColumnRenamed("neighbour", "similar_track_id")


def cluster_tracks(
    tracks: DataFrame, k: int, seed: int, restarts: int = 3
) -> DataFrame:
    """Return each silver track's ``mood``, k-means ``cluster`` and ``distance`` to the cluster mean.

    Cluster and distance are null if any of the ``UNIT_FEATURES`` is null. The lowest-cost restart
    is used, and clusters are numbered in sorted centroid order so results are reproducible.
    """
    has_all_features = " AND ".join(f"{name} IS NOT NULL" for name in UNIT_FEATURES)
    centroids = _fit_centroids(tracks.filter(has_all_features), k, seed, restarts)
    if not centroids:
        return tracks.selectExpr(
            "track_id", "mood", "int(NULL) cluster", "double(NULL) distance"
        )

    assignments = tracks.withColumn(
        "distances", _distances_to_centroids(centroids)
    ).withColumn(
        "cluster", F.expr("int(array_position(distances, array_min(distances)) - 1)")
    )
    # Only one row per cluster is collected. Empty clusters fall back to their fitted centroid.
    feature_means = F.array(*map(F.avg, UNIT_FEATURES))
    cluster_means = dict(
        assignments.filter(has_all_features)
        .groupBy("cluster")
        .agg(feature_means)
        .collect()
    )
    distances_to_means = _distances_to_centroids(
        [cluster_means.get(index, centroid) for index, centroid in enumerate(centroids)]
    )
    return assignments.select(
        "track_id",
        "mood",
        "cluster",
        F.get(distances_to_means, "cluster").alias("distance"),
    )


def predict_genres(
    labelled: DataFrame, unlabelled: DataFrame, genres_per_pass: int = _GENRES_PER_PASS
) -> DataFrame:
    """Return each unlabelled track's ``predicted_genre``, using Gaussian naive Bayes on audio features.

    Training is a single aggregation. Null features are omitted from the likelihood rather than
    imputed, and a track with no features is assigned the most frequent genre.
    """
    model = materialize(_fit_genre_model(labelled))
    num_batches = math.ceil(model.count() / genres_per_pass)
    if num_batches <= 1:
        predictions = _find_most_likely_genre(unlabelled, model)
    else:
        batch_id = F.pmod(F.xxhash64("track_genre"), num_batches)
        batch_predictions = (
            materialize(
                _find_most_likely_genre(unlabelled, model.filter(batch_id == n))
            )
            for n in range(num_batches)
        )
        predictions = (
            union_all(batch_predictions)
            .groupBy("track_id")
            .agg(F.min("best").alias("best"))
        )
    return predictions.selectExpr("track_id", "best.track_genre AS predicted_genre")


def _find_most_likely_genre(tracks: DataFrame, model: DataFrame) -> DataFrame:
    """Return a ``best`` struct per track with the lowest score (-2 log likelihood) and its genre."""
    neg2_log_likelihood = " + ".join(
        f"coalesce(pow({feature} - g.{feature}.mean, 2) / g.{feature}.variance + g.{feature}.log_variance, 0)"
        for feature in schemas.AUDIO_FEATURES
    )
    score_struct = f"struct({neg2_log_likelihood} - 2 * g.log_tracks AS surprise, g.track_genre AS track_genre)"
    genre_params = model.agg(F.collect_list(F.struct("*"))).scalar()
    return tracks.withColumn("genres", genre_params).selectExpr(
        "track_id", f"array_min(transform(genres, g -> {score_struct})) AS best"
    )


def _fit_genre_model(tracks: DataFrame) -> DataFrame:
    """Compute each genre's log track count and per-feature mean and smoothed variance."""

    def build_moments_expr(feature: str) -> Column:
        return F.expr(
            f"struct(count({feature}) AS n, avg({feature}) AS mean, var_pop({feature}) AS var) AS {feature}"
        )

    def build_pooled_expr(feature: str) -> Column:
        mean, var = (
            f"try_divide(sum({feature}.n * {feature}.{stat}), sum({feature}.n))"
            for stat in ("mean", "var")
        )
        return F.expr(f"struct({mean} AS mean, {var} AS var) AS {feature}")

    def build_smoothed_expr(feature: str) -> str:
        sum_of_squares = f"coalesce({feature}.n * {feature}.var, 0) + {_PRIOR_TRACKS} * overall.{feature}.var"
        variance = (
            f"({sum_of_squares}) / ({feature}.n + {_PRIOR_TRACKS}) + {_MIN_VARIANCE}D"
        )
        mean = f"coalesce({feature}.mean, overall.{feature}.mean)"
        return f"struct({mean} AS mean, {variance} AS variance, ln({variance}) AS log_variance) {feature}"

    features = schemas.AUDIO_FEATURES
    genre_moments = materialize(
        tracks.filter("track_genre IS NOT NULL")
        .groupBy("track_genre")
        .agg(F.expr("ln(count(*)) AS log_tracks"), *map(build_moments_expr, features))
    )
    pooled_moments = (
        genre_moments.agg(*map(build_pooled_expr, features))
        .select(F.struct("*"))
        .scalar()
    )
    return genre_moments.withColumn("overall", pooled_moments).selectExpr(
        "track_genre", "log_tracks", *map(build_smoothed_expr, features)
    )


def _fit_centroids(
    tracks: DataFrame, k: int, seed: int, restarts: int
) -> list[list[float]]:
    """Return the sorted centroids of the k-means restart with the lowest sum of squared distances."""
    bounds = (F.array(*map(agg_fn, UNIT_FEATURES)) for agg_fn in (F.min, F.max))
    row_count, min_values, max_values = tracks.agg(F.count("*"), *bounds).first()
    if min_values == max_values:
        # KMeans fails with fewer than two distinct points.
        return [min_values] if row_count else []
    # Initialization samples per partition, so partitioning and row order must depend only on the data.
    training_df = (
        tracks.repartition(math.ceil(row_count / _TRACKS_PER_PARTITION), "track_id")
        .sortWithinPartitions("track_id")
        .select(array_to_vector(F.array(*UNIT_FEATURES)).alias("features"))
        .persist()
    )
    try:
        make_kmeans = partial(KMeans, k=k, tol=2e-3, maxIter=_MAX_K_MEANS_STEPS)
        fit_jobs = [
            partial(make_kmeans(seed=seed + restart).fit, training_df)
            for restart in range(restarts)
        ]
        models = run_concurrently(tracks.sparkSession, fit_jobs)
    finally:
        training_df.unpersist()
    if any(model.summary.numIter >= _MAX_K_MEANS_STEPS for model in models):
        raise RuntimeError(f"k-means did not converge in {_MAX_K_MEANS_STEPS} steps")
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _distances_to_centroids(centroids: list[list[float]]) -> Column:
    """Return an array of Euclidean distances to the centroids, all null if any feature is null."""

    def build_distance_expr(centroid: list[float]) -> str:
        squared_diffs = (
            f"pow({feature} - {coord}D, 2)"
            for feature, coord in zip(UNIT_FEATURES, centroid, strict=True)
        )
        return f"sqrt({' + '.join(squared_diffs)})"

    return F.expr(f"array({', '.join(map(build_distance_expr, centroids))})")
