"""Curriculum-based data mixing, where each source's weight changes over the course of training.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.documents import WORD_PATTERN, deduplicate_by_key, text_or_empty
from chartlake.operators.joins import lookup_join, union_all
from chartlake.operators.ranking import with_global_row_number, with_running_total
from chartlake.operators.staging import materialize

# Cumulative area under a schedule at each knot, assuming unit spacing between knots.
_CUMULATIVE_AREAS_EXPR = """aggregate(
    sequence(1, size(weights) - 1),
    array(0D),
    (areas, knot) -> array_append(areas, areas[knot - 1] + (weights[knot - 1] + weights[knot]) / 2)
)"""
_IS_VALID_SCHEDULE = """size(weights) > 1
    AND forall(weights, weight -> weight >= 0 AND weight < double('Infinity'))"""


def document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and materialize each document's ``doc_id``, ``source`` and ``size`` in words.

    A null text has size 0. Rows with a null id cannot be assigned a position and are dropped.
    Rows that share an id are deduplicated, keeping the lexicographically greatest text.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    unique_docs = deduplicate_by_key(docs.select("doc_id", "text", "source"))
    return materialize(unique_docs.select("doc_id", "source", size.alias("size")))


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` to sources round-robin, in code point order with nulls last."""
    sources = with_global_row_number(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    schedule_array = F.array(
        *(F.lit(list(map(float, weights))) for weights in schedules)
    )
    schedule_index = ((F.col("position") - 1) % len(schedules)).cast("int")
    return sources.select("source", schedule_array[schedule_index].alias("weights"))


def plan_curriculum(
    sizes: DataFrame,
    schedules: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Compute the words ``taken`` and output ``positions`` for each row of ``document_sizes``.

    ``schedules`` gives each ``source`` its ``weights`` at two or more evenly spaced points from
    the start of training to its end, linearly interpolated. The mix contains ``share`` of all
    words, and a source's ``target`` is proportional to the integral of its schedule. Targets are
    capped at ``max_epochs`` times the ``source_size``; the excess goes to the other sources.

    Whole documents are sampled from each source, reshuffled every epoch, until its target is met
    to within half a document. While the shortfall exceeds ``tolerance`` times the target, documents
    that are too long are skipped for shorter ones, from a later epoch if necessary. A document is
    scheduled at the time the source's cumulative demand reaches its midpoint, and positions are
    numbered from 1 in schedule order. The result is deterministic.

    A null source is treated like any other, and a source without a schedule has a target of 0.
    Documents without words are never selected. Ties are broken by id.
    """
    sources = _sources_with_targets(sizes, schedules, share, max_epochs)
    selected = _select_copies(sizes, sources, max_epochs, tolerance, seed)
    with_schedules = lookup_join(selected, sources, "source", match_nulls=True)
    ranked = with_global_row_number(
        _with_schedule_time(with_schedules), ["moment", "doc_id", "epoch"]
    )
    positions = ranked.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("position")).alias("all")
    )
    return (
        lookup_join(
            sizes.join(positions, "doc_id", "left"), sources, "source", match_nulls=True
        )
        .withColumn("positions", F.coalesce("all", F.array()))
        .withColumn("taken", F.col("size") * F.size("positions"))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
    )


def apply_curriculum(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document, with all its columns, once per planned position, in position order."""
    packed = deduplicate_by_key(docs).select("doc_id", F.struct("*").alias("row"))
    selected = materialize(plan.filter("taken > 0").select("doc_id", "positions"))
    selected_docs = packed.join(selected, "doc_id")
    exploded = selected_docs.select("row", F.explode("positions").alias("position"))
    return exploded.orderBy("position").select("row.*")


def _sources_with_targets(
    sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    schedules = schedules.select("source", "weights")
    scheduled = lookup_join(totals, schedules, "source", "left", match_nulls=True)
    sources = materialize(
        scheduled.withColumn("weights", F.expr("nvl(weights, array(0D, 0D))"))
    )
    schedule_checks = sources.groupBy("source").agg(
        F.expr(f"count(*) > 1 OR any(({_IS_VALID_SCHEDULE}) IS NOT TRUE) AS faulty")
    )
    if invalid_row := schedule_checks.filter("faulty").first():
        raise ValueError(
            f"source {invalid_row.source!r} needs one schedule of two or more weights >= 0"
        )
    sources = sources.selectExpr(
        "*",
        f"{_CUMULATIVE_AREAS_EXPR} AS areas",
        "element_at(areas, -1) / (size(weights) - 1) AS weight",
        f"source_size * {max_epochs} AS supply",
    )
    scale = _words_per_weight(sources, share)
    target = F.when(F.col("weight") > 0, F.least("supply", scale * F.col("weight")))
    return sources.withColumn("target", F.coalesce(target, F.lit(0.0)))


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Compute words per unit weight, iteratively reallocating the excess of exhausted sources."""
    scale = 0.0
    while True:
        is_exhausted = (F.col("weight") > 0) & (
            F.col("supply") <= scale * F.col("weight")
        )
        total_words, allocated_words, remaining_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_exhausted, F.col("supply")).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        if not remaining_weight:
            return scale
        next_scale = (share * total_words - allocated_words) / remaining_weight
        if next_scale <= scale * (1 + 1e-12):
            return scale
        scale = next_scale


def _select_copies(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, tolerance: float, seed: int
) -> DataFrame:
    """Select document copies to fill each source's target, with per-source ``start`` word offsets.

    Each pass selects a source's copies up to the first that does not fit. Only sources left under
    target by a long document get another pass, limited to copies that fit the remaining gap.
    """
    targets = sources.filter("target > 0").selectExpr(
        "source", "target", "ceil(target / source_size) AS epochs", "0L AS filled"
    )
    candidates = lookup_join(
        sizes.filter("size > 0"), targets, "source", match_nulls=True
    ).selectExpr(
        "doc_id",
        "size",
        *targets.columns,
        f"explode(sequence(1, {max_epochs})) AS epoch",
    )
    size = F.col("size")
    gap = F.col("target") - F.col("filled")
    is_planned = F.expr("epoch <= epochs")
    is_under_target = gap > tolerance * F.col("target")
    is_eligible = is_planned
    selected_dfs = []
    leftover_dfs = []
    while True:
        with_offsets = _with_copy_offsets(candidates.filter(is_eligible), seed)
        selected_dfs.append(with_offsets.filter("fits"))
        totals = with_offsets.groupBy("source").agg(
            F.expr("sum(if(fits, size, 0)) AS added")
        )
        unselected = candidates.filter(~is_eligible).union(
            with_offsets.filter("NOT fits").select(candidates.columns)
        )
        remaining = (
            lookup_join(
                unselected, materialize(totals), "source", "left", match_nulls=True
            )
            .withColumn("filled", F.expr("filled + nvl(added, 0)"))
            .filter(size < 2 * gap)
            .drop("added")
        )
        leftover_dfs.append(remaining.filter(is_planned & ~is_under_target))
        candidates = materialize(remaining.filter(is_under_target))
        is_eligible = size <= gap
        if candidates.filter(is_eligible).isEmpty():
            break

    # Finish each source with the remaining copy, if any, that brings it closest to its target.
    final_copies = (
        union_all([*leftover_dfs, candidates])
        .groupBy("source", F.col("filled").alias("start"))
        .agg(F.expr("min((abs(target - filled - size), epoch, doc_id, size)) AS best"))
        .select("source", "start", "best.doc_id", "best.size", "best.epoch")
    )
    return final_copies.unionByName(
        union_all(selected_dfs).select(final_copies.columns)
    )


def _with_copy_offsets(copies: DataFrame, seed: int) -> DataFrame:
    """Add each copy's ``start`` offset after its source's ``filled`` words, and a ``fits`` flag."""
    sort_keys = [
        "source",
        "epoch",
        F.xxhash64("doc_id", "epoch", F.lit(seed)),
        "doc_id",
    ]
    running_totals = materialize(with_running_total(copies, sort_keys, "size", "end"))
    source_offsets = materialize(
        running_totals.groupBy("source").agg(F.expr("min(end - size) AS origin"))
    )
    return lookup_join(
        running_totals, source_offsets, "source", match_nulls=True
    ).selectExpr(
        "*",
        "filled + end - size - origin AS start",
        "end - origin <= target - filled AS fits",
    )


def _with_schedule_time(copies: DataFrame) -> DataFrame:
    """Compute the ``moment`` (0 to 1) when the area under the schedule reaches a copy's midpoint.

    Between two knots the area is quadratic in time. This form of the quadratic formula also holds
    where the weight is constant.
    """
    return copies.selectExpr(
        "doc_id",
        "epoch",
        "least((start + size / 2) / target, 1) * element_at(areas, -1) AS demand",
        "size(filter(areas, area -> area < demand)) - 1 AS knot",
        "demand - areas[knot] AS rest",
        "pow(weights[knot], 2) + 2 * (weights[knot + 1] - weights[knot]) * rest AS square",
        "2 * rest / (weights[knot] + sqrt(greatest(square, 0))) AS since_knot",
        "(knot + since_knot) / (size(weights) - 1) AS moment",
    ).select("doc_id", "epoch", "moment")
