"""Find near-duplicate embeddings: prune pairs with binary codes, then verify by exact cosine."""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import as_matrix, map_batches, map_groups
from chartlake.llm.binary_codes import DecodedVectors, Quantizer
from chartlake.llm.components import (
    components_to_groups,
    connected_components,
    compute_star_edges,
    with_component,
)
from chartlake.llm.documents import deduplicate_by_key
from chartlake.llm.linking import (
    BLOCK_SIZE,
    TILE_KEY,
    Matches,
    components_within_groups,
    group_by_shared_buckets,
    tiles,
)
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import delete_materialized, materialize

_IS_COMPARABLE = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""

# 128-bit join key that maps results back to identical vectors without shuffling the vectors again.
_DIGEST_EXPR = (
    "array(xxhash64(label, vector), xxhash64(reverse(vector), label)) AS digest"
)

_CODES_SCHEMA = (
    "id bigint, dimensions int, codes binary, factors binary, buckets array<bigint>"
)
_VECTOR_BATCH_SIZE = 1024
_ROUNDING_MARGIN = 1e-9


def embedding_duplicates(
    vectors_df: DataFrame,
    *,
    threshold: float = 0.98,
    miss_rate: float = 1e-6,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``vec_id``.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. Each connected component is labeled by its
    minimum id, and only that row is kept.

    Vectors that share an LSH band are compared by estimated similarity. Pairs that the confidence
    bound cannot rule out form candidate groups, and full vectors are reread only for those. A pair
    at the threshold is missed with a probability of about ``miss_rate``. Links are counted within
    tasks and never emitted as rows.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite element. Vectors of different dimensions are never linked. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the maximum vector.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be between 0 and 1")
    df = deduplicate_by_key(
        vectors_df.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    # Keep float input as is to halve the shuffle size; it is upcast when computing similarity.
    vector_type = (
        "array<float>"
        if ("embedding", "array<float>") in df.dtypes
        else "array<double>"
    )
    df = df.selectExpr(
        "bigint(vec_id) AS id", "label", f"embedding::{vector_type} AS vector"
    )

    # Deduplicate identical vectors before the search, using the minimum id as the representative.
    valid_df = df.filter(_IS_COMPARABLE)
    distinct_df = materialize(
        valid_df.groupBy("label", "vector").agg(
            F.min("id").alias("id"), F.count("*").alias("copies")
        )
    )
    search = _SimilaritySearch(
        Quantizer(distinct_df.count(), threshold, miss_rate), threshold, miss_rate
    )
    link_counts_df = materialize(
        _count_partial_links(
            _find_candidate_groups(distinct_df, search, block_size), search, block_size
        )
    )
    components_df = connected_components(
        link_counts_df.filter("id != root").select("id", "root")
    )
    degrees_df = link_counts_df.groupBy("id").agg(F.sum("links").alias("links"))
    digests_df = distinct_df.selectExpr("id", "copies", _DIGEST_EXPR)
    lookup_df = with_component(
        digests_df.join(degrees_df, "id", "left"), components_df
    ).selectExpr("digest", "nvl(links, 0) + copies - 1 AS n_links", "component")
    results_df = lookup_join(
        valid_df.selectExpr("id", _DIGEST_EXPR), lookup_df, "digest"
    ).drop("digest")
    invalid_df = df.filter(f"({_IS_COMPARABLE}) IS NOT TRUE").selectExpr(
        "id", "0L", "id"
    )
    return results_df.union(invalid_df).selectExpr(
        "id AS vec_id", "n_links", "component AS component_id", "id = component AS kept"
    )


def _find_candidate_groups(
    distinct_df: DataFrame, search: _SimilaritySearch, block_size: int
) -> DataFrame:
    """Return vectors that have an estimated match, with their codes and candidate ``group``."""
    scoped_df = distinct_df.select(
        "id", "vector", F.xxhash64("label", F.size("vector")).alias("scope")
    )
    codes_df = materialize(
        map_batches(scoped_df, search.encode, _CODES_SCHEMA).withColumn(
            "weight", F.lit(1)
        )
    )
    candidates_df = group_by_shared_buckets(codes_df).join(
        codes_df.drop("buckets"), "id"
    )
    candidates_df = candidates_df.withColumn("group", F.xxhash64("group", "dimensions"))
    components_df = components_within_groups(
        candidates_df, search.estimate_matcher, block_size
    )
    members_df = (
        components_to_groups(components_df)
        .join(codes_df.drop("buckets"), "id")
        .join(distinct_df, "id")
    )
    # Bucket hashes can collide across labels, so include the label in the group key.
    group_key = F.to_json(F.struct("group", "label"))
    groups_df = materialize(members_df.withColumn("group", group_key).drop("label"))
    delete_materialized(codes_df)
    return groups_df


def _count_partial_links(
    members_df: DataFrame, search: _SimilaritySearch, block_size: int
) -> DataFrame:
    """Return partial ``links`` counts for each ``id``, along with a ``root`` it is connected to.

    Vectors within half the threshold angle of a large group's centroid form a clique. Their links
    are counted by aggregation, so a dense cluster of near-duplicates takes linear time.
    """
    sizes_df = members_df.groupBy("group").count()
    centroids_df = (
        lookup_join(
            members_df,
            sizes_df.filter(F.col("count") > block_size),
            "group",
            "left_semi",
        )
        .select("group", F.posexplode("vector").alias("axis", "x"))
        .groupBy("group", "axis")
        .agg(F.avg("x").alias("x"))
        .groupBy("group")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("centre"))
    )
    dot = "aggregate(zip_with({}, {}, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)".format
    norm_product = f"sqrt({dot('vector', 'vector')}) * sqrt({dot('centre', 'centre')})"
    cosine = F.expr(f"nanvl(try_divide({dot('vector', 'centre')}, {norm_product}), 0)")
    in_clique = F.coalesce(
        cosine > sqrt((1 + search.threshold) / 2) + _ROUNDING_MARGIN, F.lit(False)
    )
    members_df = lookup_join(members_df, centroids_df, "group", "left").withColumn(
        "settled", in_clique
    )
    members_df = materialize(members_df.drop("centre"))

    clique_df = members_df.filter("settled").select("group", "id", "copies")
    totals_df = clique_df.groupBy("group").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    clique_counts_df = lookup_join(clique_df, totals_df, "group").selectExpr(
        "id", "total - copies AS links", "root"
    )
    schema = "id bigint, links bigint, root bigint"
    return clique_counts_df.union(
        map_groups(
            tiles(members_df, block_size), TILE_KEY, search.tally, schema, ["id"]
        )
    )


class _SimilaritySearch(NamedTuple):
    """Executor-side steps of the similarity search."""

    quantizer: Quantizer
    threshold: float
    miss_rate: float

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each vector's binary codes and one LSH bucket per band, namespaced by ``scope``."""
        band_offsets = np.arange(self.quantizer.bands) << self.quantizer.band_bits
        for batch in _slice_by_dimension(batches):
            unit_vectors = _normalize_vectors(batch["vector"])
            codes, factors, bands = self.quantizer.encode(unit_vectors)
            buckets = bands + band_offsets + batch["scope"].to_numpy()[:, None]
            for i, vec_id in enumerate(batch["id"].to_pylist()):
                yield vec_id, unit_vectors.shape[1], bytes(codes[i]), bytes(
                    factors[i]
                ), buckets[i]

    def estimate_matcher(self, members: pa.RecordBatch) -> Matches:
        """Build a matcher that finds candidate pairs using only their binary codes."""
        decoded = self._decoded(members)
        return lambda index, other_indices: self._undecided(
            decoded, np.array([index]), other_indices
        )[0]

    def tally(self, tile: pa.RecordBatch) -> Iterator[tuple]:
        """Count the links between a tile's two blocks, or within the block of a diagonal tile."""
        blocks = tile["block"].to_numpy()
        rows = np.flatnonzero(blocks == tile["low_block"].to_numpy())
        columns = np.flatnonzero(blocks == tile["high_block"].to_numpy())
        is_candidate = self._undecided(self._decoded(tile), rows, columns)
        if np.array_equal(rows, columns):
            is_candidate = np.triu(is_candidate, 1)

        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        unit_vectors = _normalize_vectors(tile["vector"])
        is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold
        src, dst = np.nonzero(is_similar & is_candidate[row_mask][:, column_mask])
        src, dst = rows[src], columns[dst]

        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros_like(ids)
        roots = ids.copy()
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        leaf_idx, root_idx = compute_star_edges(src, dst)
        roots[leaf_idx] = ids[root_idx]
        return map(
            tuple, np.column_stack([ids, link_counts, roots])[link_counts > 0].tolist()
        )

    def _undecided(
        self, decoded: DecodedVectors, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return decoded.may_reach(rows, columns, self.threshold, self.miss_rate)

    def _decoded(self, members: pa.RecordBatch) -> DecodedVectors:
        codes = as_matrix(members["codes"], np.uint8)
        factors = as_matrix(members["factors"], float)
        return self.quantizer.decode(codes, factors, members["dimensions"][0].as_py())


def _slice_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            rows = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(rows), _VECTOR_BATCH_SIZE):
                yield rows.slice(start, _VECTOR_BATCH_SIZE)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    # Rescale first to avoid overflow or underflow when computing the L2 norm.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
