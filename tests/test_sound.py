"""Test nearest neighbours and clustering against brute force, and genre prediction on a holdout."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from chartlake import schemas
from chartlake.jobs.discovery import (
    audio_mood_clusters,
    genre_classifier,
    similar_tracks_approx,
)
from chartlake.plans import sound
from chartlake.plans.sound import UNIT_FEATURES
from chartlake.sources.landing import Landing
from tests.support import (
    assert_same_rows,
    query_records,
    collect_sorted_rows,
    run_reference_sql,
)


def get_feature_vectors(source: str) -> dict[str, np.ndarray]:
    vectors = {
        track["track_id"]: [track[name] for name in UNIT_FEATURES]
        for track in query_records(source, "FROM tracks")
    }
    return {
        key: np.array(vector) for key, vector in vectors.items() if None not in vector
    }


def make_tracks_from_vectors(vectors: np.ndarray) -> list[dict]:
    return [
        {"track_id": f"T{i}", **dict(zip(UNIT_FEATURES, vector, strict=True))}
        for i, vector in enumerate(vectors)
    ]


def assert_nearest_neighbour_recall(spark, source: str) -> None:
    vectors = get_feature_vectors(source)
    feature_matrix = np.array(list(vectors.values()))
    k = min(5, len(vectors) - 1)
    neighbours_by_track = defaultdict(list)
    for track_id, *neighbour in collect_sorted_rows(
        similar_tracks_approx(spark, source)
    ):
        neighbours_by_track[track_id].append(neighbour)
    assert neighbours_by_track.keys() == (vectors.keys() if k > 0 else set())

    hits = 0
    for track_id, neighbours in neighbours_by_track.items():
        ranks, neighbour_ids, distances = zip(*neighbours, strict=True)
        assert ranks == tuple(range(1, k + 1))
        assert len(set(neighbour_ids) - {track_id}) == k
        exact = [
            np.linalg.norm(vectors[track_id] - vectors[other])
            for other in neighbour_ids
        ]
        assert np.allclose(distances, exact, atol=1e-12) and sorted(distances) == list(
            distances
        )
        kth_distance = np.partition(
            np.linalg.norm(feature_matrix - vectors[track_id], axis=1), k
        )[k]
        hits += sum(distance <= kth_distance + 1e-12 for distance in distances)
    assert hits >= 0.9 * k * len(neighbours_by_track)


def compute_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_similar_tracks_have_high_recall(spark, delivery):
    assert_nearest_neighbour_recall(spark, delivery)


def test_finds_neighbours_across_blocks_and_among_duplicate_vectors(
    spark, deliver, many_tasks
):
    uniform = np.random.default_rng(1).uniform(size=(8000, len(UNIT_FEATURES)))
    duplicates = np.full((4000, len(UNIT_FEATURES)), 0.5)
    assert_nearest_neighbour_recall(
        spark,
        deliver(tracks=make_tracks_from_vectors(np.vstack([uniform, duplicates]))),
    )


@pytest.mark.parametrize("size", [1, 3])
def test_small_catalog_returns_all_available_neighbours(spark, deliver, size):
    assert_nearest_neighbour_recall(
        spark,
        deliver(tracks=make_tracks_from_vectors(np.eye(size, len(UNIT_FEATURES)))),
    )


def test_clusters_have_low_cost_and_correct_centroid_distances(spark, delivery):
    result = audio_mood_clusters(spark, delivery).toArrow()
    mood_cols = ["track_id", "mood"]
    assert_same_rows(
        result.select(mood_cols),
        run_reference_sql(delivery, "silver_tracks").select(mood_cols),
    )
    vectors = get_feature_vectors(delivery)
    assignments = {
        key: rest
        for key, *rest in collect_sorted_rows(result, "track_id", "cluster", "distance")
    }
    assert all(
        assignments[key] == [None, None] for key in assignments.keys() - vectors.keys()
    )
    if vectors:
        feature_matrix = np.array(list(vectors.values()))
        labels, distances = np.array([assignments[key] for key in vectors]).T
        clusters, cluster_idx = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [feature_matrix[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        centroid_distances = np.linalg.norm(feature_matrix[:, None] - centroids, axis=2)
        assert set(clusters) <= {0, 1, 2, 3}
        assert np.allclose(
            distances,
            centroid_distances[np.arange(len(cluster_idx)), cluster_idx],
            atol=1e-12,
        )
        assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-12) >= 0.95
        if len(vectors) >= 500:
            best_cost = min(
                compute_kmeans_cost(feature_matrix, seed) for seed in range(10)
            )
            assert np.square(distances).sum() <= 1.05 * best_cost


def test_clusters_are_independent_of_file_layout(spark, sample_delivery, deliver):
    tracks = query_records(sample_delivery, "FROM tracks ORDER BY energy")
    deliver(tracks=tracks[::2])
    reordered_df = audio_mood_clusters(spark, deliver(tracks=tracks[1::2]))
    assert_same_rows(reordered_df, audio_mood_clusters(spark, sample_delivery))


def test_identical_vectors_form_one_cluster(spark, deliver):
    source = deliver(
        tracks=make_tracks_from_vectors(np.full((5, len(UNIT_FEATURES)), 0.25))
    )
    assert (
        collect_sorted_rows(audio_mood_clusters(spark, source), "cluster", "distance")
        == [(0, 0.0)] * 5
    )


def test_predicts_a_known_genre_for_every_new_track(spark, delivery):
    predictions = collect_sorted_rows(genre_classifier(spark, delivery))
    new_tracks = query_records(
        delivery, "SELECT track_id FROM raw_tracks EXCEPT SELECT track_id FROM tracks"
    )
    known_genres = {
        track["track_genre"] for track in query_records(delivery, "FROM tracks")
    } - {None}
    assert [track_id for track_id, _ in predictions] == sorted(
        track["track_id"] for track in new_tracks
    )
    assert {genre for _, genre in predictions} <= known_genres


def test_genre_classifier_beats_majority_class_baseline(spark, sample_delivery):
    predictions = collect_sorted_rows(genre_classifier(spark, sample_delivery))
    raw_tracks = query_records(sample_delivery, "FROM raw_tracks")
    true_labels = {(row["track_id"], row["track_genre"]) for row in raw_tracks}
    [majority] = query_records(
        sample_delivery, "SELECT mode(track_genre) AS genre FROM tracks"
    )
    model_hits = sum(pair in true_labels for pair in predictions)
    baseline_hits = sum(
        (track_id, majority["genre"]) in true_labels for track_id, _ in predictions
    )
    assert (model_hits - baseline_hits) / len(predictions) >= 0.1


def test_multi_pass_scoring_predicts_the_same_genres(spark, sample_delivery):
    tracks_df = Landing(spark, sample_delivery).read("tracks")
    multi_pass_df = sound.predict_genres(tracks_df, tracks_df, genres_per_pass=15)
    assert_same_rows(multi_pass_df, sound.predict_genres(tracks_df, tracks_df))


def test_predicts_null_genre_without_labelled_tracks(spark, deliver):
    features = dict.fromkeys(schemas.AUDIO_FEATURES, 0.5)
    source = deliver(
        tracks=[{"track_id": "old", **features}],
        raw_tracks=[{"row_no": 1, "track_id": "new", "track_genre": "pop", **features}],
    )
    assert collect_sorted_rows(genre_classifier(spark, source)) == [("new", None)]
