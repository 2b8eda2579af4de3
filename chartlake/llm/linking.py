"""Find connected components of matching members within arbitrarily large groups.

Each task compares one or two blocks of members and emits only spanning edges, so matching pairs are
never enumerated. The total ``weight`` of a block's members is approximately ``block_size``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import map_groups
from chartlake.llm.components import connected_components, with_component
from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize

BLOCK_SIZE = 1024
TILE_KEY = ("group", "low_block", "high_block")

# Takes a member's row index and candidate row indices; returns which candidates match the member.
Matches = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], Matches]


def group_by_shared_buckets(rows: DataFrame) -> DataFrame:
    """Return (``group``, ``id``) rows for each set of rows that share a value in ``buckets``.

    The same few rows usually collide in many buckets, which are deduplicated into one group.
    """
    entries = rows.select("id", F.explode("buckets").alias("bucket"))
    groups = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
        .filter("size > 1")
        .groupBy("members", "size")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = lookup_join(entries, groups.select("bucket"), "bucket", "left_semi")
    return members.withColumnRenamed("bucket", "group")


def components_within_groups(
    members: DataFrame,
    matcher: Matcher,
    block_size: int,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute the connected components of all matches between ``members`` of the same ``group``.

    Members have an ``id``, a ``weight`` and the columns ``matcher`` compares. A group larger than
    a block is randomly partitioned into blocks twice, which connects a large cluster of
    near-duplicates in linear time. Members still outside the group's largest component are compared
    with the whole group, so no match is missed. If that remainder exceeds a block, and so would
    take superlinear time, the optional ``prefilter`` first drops members that cannot match any
    member of another ``component``.
    """
    members = materialize(members)
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_size).alias("blocks")
    )
    large_groups = materialize(sizes.filter("blocks > 1"))
    block_assignments = (
        lookup_join(members, large_groups, "group", "left")
        .withColumn("deal", F.expr("explode(if(blocks > 1, array(0, 1), array(0)))"))
        .withColumn("block", F.expr("pmod(xxhash64(id, deal), coalesce(blocks, 1))"))
        .withColumn("component", F.col("id"))
    )
    components = connected_components(
        _link_within_groups(block_assignments, ["group", "deal", "block"], matcher)
    )
    if large_groups.isEmpty():
        return components

    large_group_members = materialize(
        with_component(
            lookup_join(members, large_groups, "group", "left_semi"), components
        )
    )
    disconnected_groups = _find_disconnected_groups(large_group_members)
    if (
        prefilter
        and not disconnected_groups.filter(F.col("outside") > block_size).isEmpty()
    ):
        large_group_members = materialize(
            prefilter(
                lookup_join(
                    large_group_members, disconnected_groups, "group", "left_semi"
                )
            )
        )
        disconnected_groups = _find_disconnected_groups(large_group_members)
    if disconnected_groups.isEmpty():
        return components
    unresolved = lookup_join(
        large_group_members, disconnected_groups, "group"
    ).withColumn("settled", F.expr("component = main"))
    remaining_edges = _link_within_groups(
        tiles(unresolved, block_size), TILE_KEY, matcher
    )
    return connected_components(components.union(remaining_edges))


def tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate members so that each pair of blocks in a ``group`` shares one ``TILE_KEY``.

    ``settled`` members need no comparison with each other, so they go into separate blocks that
    are never paired together. Every other ``block`` is also paired with itself.
    """
    block_counts = members.groupBy("group").agg(
        F.expr(f"ceil(sum(if(settled, 0, weight)) / {block_size}) AS open_blocks"),
        F.expr(f"ceil(sum(if(settled, weight, 0)) / {block_size}) AS settled_blocks"),
    )
    block_expr = (
        "if(settled, open_blocks + pmod(lot, settled_blocks), pmod(lot, open_blocks))"
    )
    paired_blocks_expr = "sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1)"
    # Adaptive query execution would size these partitions by their input, not the exploded output.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup_join(members, block_counts.filter("open_blocks > 0"), "group")
        .repartition(num_partitions, "id")
        .selectExpr("*", "xxhash64(id) AS lot", f"{block_expr} AS block")
        .withColumn("partner", F.explode(F.expr(paired_blocks_expr)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("open_blocks", "settled_blocks", "lot", "partner")
    )


def _find_disconnected_groups(members: DataFrame) -> DataFrame:
    """Return disconnected groups with their ``main`` component and the weight ``outside`` it."""
    return materialize(
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.expr("max_by(component, (weight, component)) AS main"),
            F.expr("sum(weight) - max(weight) AS outside"),
        )
        .filter("outside > 0")
    )


def _link_within_groups(
    members: DataFrame, keys: Sequence[str], matcher: Matcher
) -> DataFrame:
    def find_edges(tile: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        return _find_spanning_edges(tile["component"].to_numpy(), matcher(tile))

    return map_groups(
        members, keys, find_edges, "id bigint, component bigint", order=["id"]
    )


def _find_spanning_edges(
    components: np.ndarray, matches: Matches
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges one component at a time, never comparing already connected members."""
    unvisited = np.arange(len(components))
    while len(unvisited) > 1:
        root = components[unvisited[0]]
        reached = components[unvisited] == root
        frontier = unvisited[reached].tolist()
        unvisited = unvisited[~reached]
        while frontier and len(unvisited):
            matched_components = components[
                unvisited[matches(frontier.pop(), unvisited)]
            ]
            if len(matched_components):
                yield from (
                    (component, root) for component in set(matched_components.tolist())
                )
                reached = np.isin(components[unvisited], matched_components)
                frontier += unvisited[reached].tolist()
                unvisited = unvisited[~reached]
