"""Test near-duplicate detection against an all-pairs reference, and HyperMinHash against theoretical bounds."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from chartlake.llm import hyperminhash, linking, queries
from chartlake.llm.near_dedup import near_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    expected_components,
    run_reference_sql,
    words_of,
)
from tests.support import assert_same_rows, fail_first_attempt, collect_sorted_rows


def brute_force_near_dedup(
    texts: list[str | None], threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = expected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def sketch(hashes: np.ndarray) -> np.ndarray:
    return hyperminhash.compute_registers(np.sort(hashes))


def test_query_matches_reference_sql(spark, sample_delivery):
    expected = run_reference_sql(
        sample_delivery, "near_duplicate_components", "documents"
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, sample_delivery), expected
    )


def test_handles_edge_case_texts_and_pairs_at_threshold(frame):
    rng = random.Random(1)
    long_text = generate_text(rng, 400_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "a b",
        "A\x0b\x0cb ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "\0",
    ]
    texts += [
        "x " * 9,
        "x " * 5,
        "x " * 4,
        long_text,
        replace_random_words(rng, long_text, 500),
        long_text[: len(long_text) // 2],
    ]
    for shared_shingles in (79, 80):
        words = [f"w{shared_shingles}-{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[: shared_shingles + 4])]
    assert collect_sorted_rows(
        near_duplicates(frame(DOCUMENT_SCHEMA, enumerate(texts)))
    ) == brute_force_near_dedup(texts)


def test_clusters_exceeding_block_size_match_brute_force_after_task_retries(frame):
    rng = random.Random(2)
    original = generate_text(rng, 140)
    passage = generate_text(rng, 100)
    texts = [
        replace_random_words(rng, original, rng.choice([1, 2, 2, 3]))
        for _ in range(150)
    ]
    texts += [texts[0]] * 100 + [
        f"{passage} {generate_text(rng, 14)}" for _ in range(60)
    ]
    texts.append(generate_text(rng, 100))
    for _ in range(40):
        texts.append(replace_random_words(rng, texts[-1], 1))
    rng.shuffle(texts)
    docs = fail_first_attempt(frame(DOCUMENT_SCHEMA, enumerate(texts)).coalesce(2))
    assert collect_sorted_rows(
        near_duplicates(docs, threshold=0.85, block_size=12)
    ) == brute_force_near_dedup(texts, 85)


def test_skips_all_pairs_comparison_for_documents_sharing_only_a_passage(
    frame, monkeypatch
):
    rng = random.Random(5)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, 45)}" for _ in range(300)]
    texts += [replace_random_words(rng, text, 1) for text in texts[:30]]
    monkeypatch.setattr(linking, "tiles", lambda *_: pytest.fail("the crowd was tiled"))
    result = near_duplicates(frame(DOCUMENT_SCHEMA, enumerate(texts)), block_size=12)
    assert collect_sorted_rows(result) == brute_force_near_dedup(texts)


def test_pairs_at_threshold_pass_lsh_and_jaccard_filters_for_any_set_size():
    rng = np.random.default_rng(3)
    bands = hyperminhash.Bands(0.85, 1e-6)
    lower_bound = hyperminhash.estimate_lower_bound(0.85, 1e-6)
    for size in [20, 60, 200, 600, 4000] * 200:
        hashes = rng.integers(2**64, size=size, dtype=np.uint64)
        full_sketch = sketch(hashes)
        subset_sketch = sketch(hashes[: size * 85 // 100])
        assert (bands.keys(full_sketch) == bands.keys(subset_sketch)).any()
        sizes = np.array([size * 0.85])
        assert (
            hyperminhash.estimate_jaccard(full_sketch, size, subset_sketch[None], sizes)
            >= lower_bound
        )


@pytest.mark.parametrize("size", [300, 5000])
def test_collision_correction_removes_bias_for_disjoint_sets(size):
    hashes = np.random.default_rng(4).integers(2**64, size=(200, size), dtype=np.uint64)
    sketches = np.array([*map(sketch, hashes)])
    sizes = np.full(100, size)
    estimates = [
        hyperminhash.estimate_jaccard(registers, size, sketches[100:], sizes)
        for registers in sketches[:100]
    ]
    uncorrected_bias = (
        hyperminhash.expected_collisions(size, sizes)[0] / hyperminhash.BUCKETS
    )
    assert abs(np.mean(estimates)) < uncorrected_bias / 5


def test_register_stores_leading_zeros_and_mantissa_of_minimum_hash():
    bucket_three_hashes = [3 << 56 | 0b0001_1000000001 << 42, 3 << 56 | 1 << 55]
    registers = sketch(np.array(bucket_three_hashes, np.uint64))
    assert np.flatnonzero(registers).tolist() == [3]
    assert divmod(registers[3], 1024) == (3 + 1, 0b1000000001)
