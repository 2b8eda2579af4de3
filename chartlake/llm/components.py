"""Connected components over edges between integer ids, labeled by their minimum id."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import delete_materialized, materialize


def connected_components(
    edges_df: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Map each non-root ``id`` in a two-column edge list to the minimum id in its component.

    In each iteration, tasks reduce their edges to star graphs, then a shuffle hooks overlapping
    stars together and halves their depth (Liu and Tarjan, 2019), so even long paths converge
    quickly. No task has to hold all edges of a node or component.
    """
    edges_df = materialize(edges_df.toDF("id", "component"))
    while True:
        n_partitions = max(1, ceil(edges_df.count() / links_per_task))
        stars_df = materialize(
            _reduce_to_local_stars(
                edges_df.drop("moved").coalesce(n_partitions), links_per_task
            )
        )
        delete_materialized(edges_df)
        if n_partitions == 1:
            return stars_df
        edges_df = materialize(_hook_edges(stars_df))
        delete_materialized(stars_df)
        if edges_df.filter("moved").isEmpty():
            return edges_df.drop("moved")


def with_component(
    df: DataFrame, components_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Add a ``component`` column by joining on ``key``, defaulting to the key if unmatched."""
    labeled_df = lookup_join(df, components_df.toDF(key, "component"), key, "left")
    return labeled_df.withColumn("component", F.coalesce("component", key))


def components_to_groups(components_df: DataFrame) -> DataFrame:
    """Map every ``id`` in a non-singleton component, root included, to its root as ``group``."""
    roots_df = components_df.select("component", "component").distinct()
    return components_df.union(roots_df).toDF("id", "group")


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root id to the minimum id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids != ids[parents]
    return ids[is_leaf], ids[parents[is_leaf]]


def _reduce_to_local_stars(edges_df: DataFrame, buffer_size: int) -> DataFrame:
    def build_star_batch(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (column.to_numpy() for column in pa.concat_batches(buffer).columns)
        return pa.record_batch(
            list(compute_star_edges(*endpoints)), ["id", "component"]
        )

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_size:
                yield build_star_batch(buffer)
                buffer = []
        if buffer:
            yield build_star_batch(buffer)

    return edges_df.mapInArrow(reduce_edges, edges_df.schema)


def _hook_edges(edges_df: DataFrame) -> DataFrame:
    """Redirect edges to smaller ids in the same component, flagging changed edges as ``moved``."""
    parents_df = edges_df.groupBy("id").agg(F.min("component").alias("lowest"))
    hooked_df = lookup_join(edges_df, parents_df, "id").selectExpr(
        "if(component = lowest, id, component) AS id",
        "lowest",
        "component != lowest AS moved",
    )
    return (
        lookup_join(hooked_df, parents_df.toDF("lowest", "below"), "lowest", "left")
        .groupBy("id", F.coalesce("below", "lowest").alias("component"))
        .agg(F.expr("any(moved OR below IS NOT NULL) AS moved"))
    )
