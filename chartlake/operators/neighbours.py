"""Approximate k-nearest-neighbour self-join for low-dimensional data.

The UDFs are defined as closures, so this package does not need to be installed on executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.ranking import with_global_row_number

# Resolution of the Z-order grid. Coordinates wrap around after 2 ** 32 cells.
_CELLS_PER_UNIT = 2**28

# Compute a block's distances in batches of this many rows so they fit in the CPU cache.
_ROW_BATCH_SIZE = 64


def nearest_neighbours(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    count: int,
    *,
    curves: int = 7,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``position``, ``neighbour`` and ``distance`` for each unique ``key``'s nearest rows.

    Rows are sorted along several randomly rotated and shifted Z-order curves, which preserve
    locality, and each ordering is split into blocks of about ``block_size`` rows. A row's neighbours
    are the closest candidates across all its blocks. Cost is linear in the row count, and blocks
    stay small even with many duplicate points. More ``curves`` or larger blocks improve recall;
    reported distances are always exact Euclidean distances.

    Features should be scaled to a range of about 1. Rows with a missing feature are dropped.
    """
    if block_size <= count:
        raise ValueError("block_size must be larger than count")
    axes = [f"x{index}" for index in range(len(features))]
    points = df.select(key, *features).dropna().toDF("key", *axes)
    num_points = points.count()
    num_blocks = max(1, num_points // block_size)
    ordered = with_global_row_number(
        _project_onto_curves(points, axes, curves, seed), ["place", "key"]
    )
    # Blocks never span curves and differ in size by at most one row, so none is too small.
    block_sql = f"CAST(position - 1 AS DECIMAL(19)) * {num_blocks} DIV {num_points}"
    blocked = ordered.selectExpr("key", *axes, f"{block_sql} AS block")

    # Each key collects only one short candidate list per curve.
    candidates = F.array_distinct(F.flatten(F.collect_list("nearest")))
    return (
        _nearest_in_blocks(blocked, axes, count)
        .groupBy("key")
        .agg(F.slice(F.sort_array(candidates), 1, count).alias("nearest"))
        .select(F.col("key").alias(key), F.posexplode("nearest").alias("index", "best"))
        .selectExpr(
            f"`{key}`", "index + 1L AS position", "best.neighbour", "best.distance"
        )
    )


def _project_onto_curves(
    points: DataFrame, axes: Sequence[str], curves: int, seed: int
) -> DataFrame:
    """Emit each point once per curve, with a ``place`` sort key of curve index and Z-order code."""
    rng = np.random.default_rng(seed)
    rotations = (
        np.linalg.qr(rng.normal(size=(curves, len(axes), len(axes)))).Q
        * _CELLS_PER_UNIT
    )
    shifts = rng.uniform(0, 2**32, (curves, len(axes)))

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.column_stack([batch[axis].to_numpy() for axis in axes])
            for curve in range(curves):
                cells = np.mod(
                    vectors @ rotations[curve] + shifts[curve], 2**32
                ).astype(">u4")
                bits = np.unpackbits(cells[:, :, None].view(np.uint8), axis=2)
                interleaved = np.packbits(
                    bits.transpose(0, 2, 1).reshape(len(batch), -1), axis=1
                )
                codes = np.insert(interleaved, 0, curve, axis=1)
                sort_keys = codes.view(f"V{codes.shape[1]}").ravel().tolist()
                yield batch.append_column("place", pa.array(sort_keys, pa.binary()))

    return points.mapInArrow(
        add_z_order_keys, points.withColumn("place", F.lit(b"")).schema
    )


def _nearest_in_blocks(
    blocked: DataFrame, axes: Sequence[str], count: int
) -> DataFrame:
    """Find the exact ``nearest`` neighbours of each ``key`` within each block, excluding itself."""

    def search_block(block: pa.Table) -> pa.Table:
        points = np.column_stack([block[axis].to_numpy() for axis in axes]).astype(
            float
        )
        centred = points - np.median(points, axis=0)
        half_sq_norms = np.square(centred).sum(axis=1) / 2
        num_points = len(points)
        k = min(count, len(points) - 1)

        neighbour_idx = np.empty((num_points, k), dtype=np.int64)
        for start in range(0, num_points, _ROW_BATCH_SIZE):
            # These scores rank a row's candidates in the same order as Euclidean distance.
            scores = (
                half_sq_norms - centred[start : start + _ROW_BATCH_SIZE] @ centred.T
            )
            row_idx = np.arange(len(scores))
            exclude_idx = start + row_idx
            for rank in range(k):
                scores[row_idx, exclude_idx] = np.inf
                exclude_idx = neighbour_idx[start + row_idx, rank] = scores.argmin(
                    axis=1
                )

        keys = block["key"].combine_chunks()
        distances = np.linalg.norm(points[:, None] - points[neighbour_idx], axis=2)
        pairs = pa.StructArray.from_arrays(
            [distances.ravel(), keys.take(neighbour_idx.ravel())],
            ["distance", "neighbour"],
        )
        nearest = pa.ListArray.from_arrays(np.arange(num_points + 1) * k, pairs)
        return pa.table({"key": keys, "nearest": nearest})

    key_type = blocked.schema["key"].dataType.simpleString()
    return blocked.groupBy("block").applyInArrow(
        search_block,
        f"key {key_type}, nearest array<struct<distance double, neighbour {key_type}>>",
    )
