"""Test embedding deduplication against an all-pairs reference, and binary codes against theoretical bounds."""

from __future__ import annotations

from itertools import pairwise
from math import inf, nan

import numpy as np
import pytest

from chartlake.llm import queries
from chartlake.llm.binary_codes import Quantizer
from chartlake.llm.embedding_dedup import embedding_duplicates
from tests.llm.support import run_reference_sql
from tests.support import (
    MANY_TASKS_CONF,
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    settings,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_query_matches_reference_sql(spark, sample_delivery):
    expected = run_reference_sql(
        sample_delivery, "embedding_duplicate_components", "embeddings"
    )
    assert_same_rows(
        queries.embedding_duplicate_components(spark, sample_delivery), expected
    )


@pytest.mark.parametrize("block_size", [16, 1024])
def test_handles_dense_clusters_chains_duplicates_and_edge_case_vectors(
    frame, corpus, block_size
):
    rng = np.random.default_rng(1)
    centre, *vectors = l2_normalize(rng.normal(size=(80, 24)))
    vectors += [
        make_vectors_at_cosine(v, cosine, rng)
        for v in vectors[:30]
        for cosine in (0.97999, 0.98001)
    ]
    for _ in range(25):
        vectors.append(make_vectors_at_cosine(vectors[-1], 0.985, rng))
    vectors += [
        make_vectors_at_cosine(centre, rng.uniform(0.975, 1), rng) for _ in range(150)
    ]
    embeddings = [
        vector.tolist() for vector in [*vectors, *[vectors[-1]] * 60, vectors[-1] * 3]
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 2.0],
        [1e-40],
        [3e38],
    ]
    rows = [
        (vector, 1)
        for vector in embeddings + edge_cases * 2 + [[1.0, 0.0], [1.0, -0.0]]
    ]
    rows += [(embeddings[0], label) for label in (2, 2, 3, None, None)]
    df = frame(
        EMBEDDING_SCHEMA, [(vec_id, *row) for vec_id, row in enumerate(rows, -9)]
    )
    expected = run_reference_sql(
        corpus(embeddings=df), "embedding_duplicate_components", "embeddings"
    )
    assert_same_rows(embedding_duplicates(df, block_size=block_size), expected)


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(frame):
    rows = [
        (None, [1.0], 0),
        (1, [1.0], 0),
        (1, [1.0], 0),
        (2, [-1.0], 0),
        (2, [2.0], 0),
    ]
    df = frame(EMBEDDING_SCHEMA, rows).selectExpr(
        "*", "'x' AS id", "0 AS vector", "1 AS kept"
    )
    assert collect_sorted_rows(embedding_duplicates(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert collect_sorted_rows(embedding_duplicates(df.limit(0))) == []


@pytest.mark.parametrize("kind", ["float", "double"])
def test_cosine_similarity_uses_double_precision_for_any_element_type(frame, kind):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.normal(size=(60, 24)))
    neighbours = [
        make_vectors_at_cosine(v, 0.98 + rng.choice([-1e-10, 1e-10]), rng)
        for v in vectors
    ]
    pairs = np.stack([vectors, neighbours], axis=1)
    pairs = pairs.astype(np.float32 if kind == "float" else float).astype(float)
    is_duplicate = l2_normalize(pairs).prod(axis=1).sum(axis=1) >= 0.98
    rows = [
        (vec_id, vector, vec_id // 2)
        for vec_id, vector in enumerate(pairs.reshape(-1, 24).tolist())
    ]
    result = embedding_duplicates(frame(EMBEDDING_SCHEMA.replace("float", kind), rows))
    assert 0 < is_duplicate.sum() < len(is_duplicate)
    assert collect_sorted_rows(result, "vec_id", "n_links") == list(
        enumerate(is_duplicate.repeat(2))
    )


def test_join_outputs_exclude_vector_columns(spark, sample_delivery):
    result = queries.embedding_duplicate_components(spark, sample_delivery)
    with settings(spark, MANY_TASKS_CONF):
        plan_lines = get_final_plan(result).splitlines()
    join_parents = [
        line for line, next_line in pairwise(plan_lines) if "Join" in next_line
    ]
    assert join_parents and not any("vector" in line for line in join_parents)


@pytest.mark.parametrize("dimensions", [2, 64, 400])
@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.98])
def test_estimates_are_unbiased_and_bounds_prune_only_distant_pairs(dimensions, cosine):
    rng, estimates = np.random.default_rng(2), []
    left_idx = np.arange(200)
    right_idx = np.arange(200, 400)
    for seed in range(10):
        quantizer = Quantizer(400, 0.98, 1e-6, seed)
        vectors = l2_normalize(rng.normal(size=(200, dimensions)))
        pairs = np.concatenate([vectors, make_vectors_at_cosine(vectors, cosine, rng)])
        codes, factors, bands = quantizer.encode(pairs)
        decoded = quantizer.decode(codes, factors, dimensions)
        estimates += decoded.estimates(left_idx, right_idx).diagonal().tolist()
        assert (
            decoded.may_reach(left_idx, right_idx, 0.98, 1e-6).diagonal()
            == (cosine == 0.98)
        ).all()
        assert cosine < 0.98 or (bands[left_idx] == bands[right_idx]).any(axis=1).all()
    assert np.mean(estimates) == pytest.approx(cosine, abs=0.01)
