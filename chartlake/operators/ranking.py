"""Top-N, row numbers, running totals and quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.operators.staging import materialize

Order = Sequence[Column | str]

# For per-group limits up to this threshold, Spark applies the limit before the shuffle.
_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered from 1 in ``output_col``.

    Spark's window group limit keeps only each task's top rows before the shuffle, so group size
    does not matter. Falls back to a distributed sort when ``n`` is too large for that optimization.
    """
    if n < int(df.sparkSession.conf.get(_GROUP_LIMIT_CONFIG_KEY)):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        numbered = df.withColumn(output_col, F.row_number().over(window))
    else:
        numbered = with_group_row_number(df, group_cols, order_by, output_col)
    row_number = F.col(output_col)
    return numbered.filter(row_number <= n).withColumn(
        output_col, row_number.cast("bigint")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def sort_with_tiebreaker(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort rows read from files, breaking ties by partition id to avoid skew from equal keys."""
    return df.orderBy(*order_by, F.spark_partition_id())


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Number all rows from 1 by ``order_by``, which should leave no ties.

    Rows are range-partitioned, numbered within each partition, then offset by the row count of the
    preceding partitions. The partitions are materialized because their bounds come from a sample.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), output_col: row_index + 1})
    )
    row_number = F.col(output_col) + _partition_offset(partitioned, F.count("*"))
    return partitioned.withColumn(output_col, row_number).drop("_range")


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1 by ``order_by``, regardless of group size."""
    numbered = with_global_row_number(df, [*group_cols, *order_by], output_col)
    group_starts = numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_start"))
    return (
        lookup_join(numbered, group_starts, group_cols, match_nulls=True)
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_start")
    )


def with_row_number_single_partition(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Number rows from 1 in one task. Use only for a fixed set of labels or after a limit."""
    return df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def with_running_total(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer ``value_col``, ordered by ``order_by``."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum(value_col).over(window) + _partition_offset(
        partitioned, F.sum(value_col)
    )
    return partitioned.withColumn(output_col, running_total).drop("_range")


def exact_quantile(df: DataFrame, column: str, quantile: float) -> DataFrame:
    """Return one row with the linearly interpolated ``quantile`` of the non-null values.

    Spark's ``percentile`` collects every distinct value in one task. This instead runs a
    distributed sort of the value counts and reads only the two values around the target index.
    """
    value = F.col(column)
    value_counts = df.filter(value.isNotNull()).groupBy(value).count()
    cumulative_counts = with_running_total(value_counts, [value], "count", "stop")
    total_count = cumulative_counts.agg(F.sum("count")).first()[0] or 1
    lower_index, fraction = divmod(quantile * (total_count - 1), 1)
    bounds = cumulative_counts.filter(
        f"stop > {int(lower_index)} AND stop - count <= {int(lower_index) + 1}"
    )
    low = F.min(value).cast("double")
    high = F.max(value).cast("double")
    return bounds.agg((low + (high - low) * fraction).alias("quantile"))


def quantile_threshold_per_group(
    df: DataFrame, group_cols: Sequence[str], column: str, quantile: float
) -> DataFrame:
    """Return each group's smallest value at or above its exact ``quantile``, as ``threshold``."""
    value_counts = df.dropna(subset=[column]).groupBy(*group_cols, column).count()
    cumulative_counts = with_running_total(
        value_counts, [*group_cols, column], "count", "stop"
    )
    target_indexes = cumulative_counts.groupBy(*group_cols).agg(
        F.expr(f"min(stop - count) + ceil({quantile} * (sum(count) - 1)) AS index")
    )
    candidates = lookup_join(
        cumulative_counts, target_indexes, group_cols, match_nulls=True
    ).filter("stop > index")
    return candidates.groupBy(*group_cols).agg(F.min(column).alias("threshold"))


def _partition_offset(partitioned: DataFrame, agg_expr: Column) -> Column:
    """Return a column with ``agg_expr`` summed over the range partitions before each row's own."""
    if len(partitioned.inputFiles()) <= 1:
        return F.lit(0)
    # Collects only one value per shuffle partition to the driver, regardless of data size.
    totals = dict(partitioned.groupBy("_range").agg(agg_expr).collect())
    preceding_totals = (
        totals.get(index) or 0 for index in range(max(totals, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
    )
    return F.expr(f"array({offsets})[_range]")
