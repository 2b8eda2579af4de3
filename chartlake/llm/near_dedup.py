"""Near-duplicate text detection with HyperMinHash LSH and exact Jaccard verification."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import hyperminhash
from chartlake.llm.batches import (
    as_matrix,
    map_texts,
    dictionary_encode_words,
    sorted_unique,
)
from chartlake.llm.components import components_to_groups, with_component
from chartlake.llm.documents import drop_rejected, deduplicate_by_key, text_or_empty
from chartlake.llm.linking import (
    BLOCK_SIZE,
    Matches,
    components_within_groups,
    group_by_shared_buckets,
)
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize

_SKETCH_SCHEMA = "struct<n_shingles: bigint, registers: binary, buckets: array<bigint>>"

# Bytes of text that count as one additional member toward the block size.
_BYTES_PER_MEMBER = 4096

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each ``doc_id``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A document's shingle set contains its
    distinct word n-grams of length ``shingle_words``; a shorter text forms a single shingle. Two
    documents match if the Jaccard similarity of their sets is at least ``threshold``. The smallest
    id in each connected component is its ``component_id`` and the document that is kept.

    Every match is verified against the actual words. For a pair exactly at the threshold, LSH
    banding or the sketch estimate gives a false negative with a probability of about
    ``miss_rate``. More similar pairs are missed far less often.

    Null, empty and blank texts have no shingles and no matches. Long texts are not truncated. Rows
    with a null id are excluded, and duplicate ids resolve to the maximum text.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    texts = deduplicate_by_key(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("bigint").alias("id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    sketch_fn = partial(
        _compute_sketches, hyperminhash.Bands(threshold, miss_rate), shingle_words
    )
    sketched = texts.withColumn("sketch", map_texts(sketch_fn, _SKETCH_SCHEMA))
    sketches = materialize(
        sketched.selectExpr("id", "unhex(sha2(text, 256)) AS digest", "sketch.*")
    )

    # Collapse exact duplicates so that only the smallest id enters the similarity search.
    min_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first"))
    )
    documents = lookup_join(
        sketches.select("id", "digest", "n_shingles"), min_ids, "digest", "left"
    )
    documents = materialize(
        documents.selectExpr("id", "n_shingles", "nvl(first, id) AS first")
    )
    unique_sketches = sketches.join(documents.filter("id != first"), "id", "left_anti")

    candidates = group_by_shared_buckets(unique_sketches).join(
        sketches.selectExpr("id", "n_shingles", "registers", "1 AS weight"), "id"
    )
    approx_matcher = partial(
        _estimate_matcher, hyperminhash.estimate_lower_bound(threshold, miss_rate)
    )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    prefilter = partial(_filter_candidates, texts, threshold_ratio, shingle_words)
    approx_components = components_within_groups(
        candidates, approx_matcher, block_size, prefilter
    )

    # Group by approximate component so each text is shuffled to only one group for verification.
    members = texts.join(components_to_groups(approx_components), "id")
    members = members.withColumn(
        "weight", 1 + F.octet_length("text") / _BYTES_PER_MEMBER
    )
    exact_matcher = partial(_exact_matcher, threshold_ratio, shingle_words)
    components = components_within_groups(members, exact_matcher, block_size, prefilter)

    return with_component(documents, components, "first").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id = component AS kept",
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the documents kept by ``near_duplicates``, one per id, plus rows with a null id."""
    return drop_rejected(docs, near_duplicates(docs, **options))


def _filter_candidates(
    texts: DataFrame, threshold: Fraction, shingle_words: int, members: DataFrame
) -> DataFrame:
    """Return the members that share enough shingles with other components to possibly match.

    A member's overlap with all other components combined, together with the smallest set size in
    its group, gives an upper bound on its similarity to any one candidate. This prunes, in linear
    time, the hot buckets caused by shared boilerplate.
    """
    shingle_sets = map_texts(
        lambda batch: pa.array(
            s.view(np.int64) for s in _hash_shingle_sets(batch, shingle_words)
        ),
        "array<bigint>",
    )
    labelled = texts.join(members.select("id", "component").distinct(), "id")
    shingles = materialize(
        labelled.select("id", "component", shingle_sets.alias("set"))
    ).selectExpr(
        "id", "component", "bigint(size(set)) AS size", "explode(set) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_common")
    )
    shared = lookup_join(
        shingles, shingle_flags.filter("is_common"), "shingle", "left_semi"
    )
    numer, denom = threshold.as_integer_ratio()
    counts = (
        shared.groupBy("id", "size")
        .count()
        .filter(f"{denom} * count >= {numer} * size")
    )
    candidates = members.join(materialize(counts), "id")
    min_sizes = candidates.groupBy("group").agg(F.min("size").alias("smallest"))
    can_match = f"{denom} * count >= {numer} * (size + smallest - count)"
    return (
        lookup_join(candidates, min_sizes, "group")
        .filter(can_match)
        .select(members.columns)
    )


def _compute_sketches(
    bands: hyperminhash.Bands, shingle_words: int, texts: pa.Array
) -> pa.Array:
    shingle_sets = _hash_shingle_sets(texts, shingle_words)
    sketches = [hyperminhash.compute_registers(hashes) for hashes in shingle_sets]
    columns = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "registers": pa.array(
            [registers.tobytes() for registers in sketches], pa.binary()
        ),
        "buckets": pa.array(map(bands.keys, sketches), pa.list_(pa.int64())),
    }
    return pa.StructArray.from_arrays(columns.values(), columns.keys())


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    vocabulary, sequences = dictionary_encode_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    return [
        _hash_shingles(word_hashes[word_ids], shingle_words) for word_ids in sequences
    ]


def _hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    count = max(len(word_hashes) - shingle_words + 1, 1)
    hashes = word_hashes[:count]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        hashes = (hashes ^ hashes >> 29) * _ODD_MULTIPLIER + word_hashes[
            offset : offset + count
        ]
    return sorted_unique(hashes)


def _estimate_matcher(lowest: float, members: pa.RecordBatch) -> Matches:
    registers = as_matrix(members["registers"], np.uint16)
    sizes = members["n_shingles"].to_numpy()

    def matches(query: int, candidates: np.ndarray) -> np.ndarray:
        return lowest <= hyperminhash.estimate_jaccard(
            registers[query],
            sizes[query],
            registers[candidates],
            sizes[candidates],
            lowest,
        )

    return matches


def _exact_matcher(
    threshold: Fraction, shingle_words: int, members: pa.RecordBatch
) -> Matches:
    shingle_sets = _shingle_sets(members["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
    shared_counts = np.array(
        [np.count_nonzero(is_shared[shingles]) for shingles in shingle_sets]
    )
    query_mask = np.zeros(len(is_shared), bool)
    numer, denom = threshold.as_integer_ratio()

    def matches(query: int, candidates: np.ndarray) -> np.ndarray:
        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return denom * overlap >= numer * (
                sizes[query] + sizes[candidates] - overlap
            )

        # Start from an upper bound and compute the exact overlap only where the bound passes.
        overlap = np.minimum(shared_counts[query], shared_counts[candidates])
        query_mask[shingle_sets[query]] = True
        for index in np.flatnonzero(meets_threshold(overlap)):
            overlap[index] = np.count_nonzero(
                query_mask[shingle_sets[candidates[index]]]
            )
        query_mask[shingle_sets[query]] = False
        return meets_threshold(overlap)

    return matches


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's shingle set as dictionary-encoded ids, which cannot collide."""
    windows = []
    for word_ids in dictionary_encode_words(pc.ascii_lower(texts))[1]:
        padding = np.full(max(shingle_words - len(word_ids), 0), -1, word_ids.dtype)
        windows.append(
            sliding_window_view(np.concatenate([word_ids, padding]), shingle_words)
        )
    rows = np.ascontiguousarray(np.concatenate(windows))
    shingle_type = pa.binary(rows.itemsize * shingle_words)
    shingles = pa.Array.from_buffers(
        shingle_type, len(rows), [None, pa.py_buffer(rows)]
    )
    encoded = shingles.dictionary_encode()
    offsets = np.cumsum([len(window) for window in windows[:-1]], dtype=np.intp)
    sequences = np.split(encoded.indices.to_numpy().astype(np.intp), offsets)
    return [sorted_unique(sequence) for sequence in sequences]
