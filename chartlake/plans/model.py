"""Semantic model: table relationships and named measures, evaluated with filters and grouping."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import rules
from chartlake.functions.dates import utc_date
from chartlake.functions.numbers import sum_or_zero
from chartlake.operators.joins import lookup_join, union_all
from chartlake.operators.propagation import (
    Direction,
    Field,
    Filter,
    FilterContext,
    Relationship,
)
from chartlake.plans.layers import Layers

ARTISTS = "gold_artist_performance"
GENRE_TRENDS = "gold_genre_trends"
RANKINGS = "gold_weekly_rankings"
RISING = "gold_rising_tracks"
LIVE = "live_snapshot"
CALENDAR = "calendar"

RELATIONSHIPS = (
    Relationship("rankings_to_rising", RANKINGS, "track_id", RISING, "track_id"),
    Relationship("rising_to_artists", RISING, "artist_name", ARTISTS, "artist_name"),
    Relationship(
        "rankings_to_genre_trends",
        RANKINGS,
        "track_genre",
        GENRE_TRENDS,
        "track_genre",
        many_to_many=True,
    ),
    Relationship("live_to_calendar", LIVE, "event_date", CALENDAR, "calendar_date"),
    Relationship(
        "live_to_rankings", LIVE, "track_id", RANKINGS, "track_id", many_to_many=True
    ),
)

# Variant that joins rising tracks to artists on artist_id, so artists sharing a name stay separate.
RELATIONSHIPS_BY_ARTIST_ID = tuple(
    (
        replace(rel, from_key="artist_id", to_key="artist_id")
        if rel.to_table == ARTISTS
        else rel
    )
    for rel in RELATIONSHIPS
)


class Measure(NamedTuple):
    """A sum, mean or conditional count of a SQL expression over a table."""

    table: str
    kind: Literal["sum", "mean", "count"]
    expression: str

    def parts(self, name: str) -> dict[str, str]:
        """Return SQL for the measure's additive partial aggregates, keyed by alias."""
        if self.kind == "count":
            return {f"{name}_count": f"count_if({self.expression})"}
        functions = ("sum", "count") if self.kind == "mean" else ("sum",)
        return {
            f"{name}_{function}": f"{function}({self.expression})"
            for function in functions
        }

    def result(self, name: str) -> str:
        """Return SQL for the final value. On empty input, a count is 0 and a sum or mean is null."""
        return {
            "count": f"coalesce({name}_count, 0)",
            "sum": f"{name}_sum",
            "mean": f"try_divide(double({name}_sum), {name}_count)",
        }[self.kind]


MEASURES = {
    "total_streams": Measure(ARTISTS, "sum", "total_streams"),
    # Sum as decimals so the mean does not depend on row order.
    "avg_momentum_score": Measure(
        ARTISTS, "mean", "CAST(momentum_score AS DECIMAL(4, 1))"
    ),
    "inactive_artists": Measure(ARTISTS, "count", rules.IS_INACTIVE),
    "rising_tracks_count": Measure(RISING, "count", "true"),
    "high_danceability_rising": Measure(RISING, "count", rules.IS_DANCEABLE),
    "top_10_tracks": Measure(RANKINGS, "count", "is_top10"),
    # Despite their names, these two cover all dates unless a calendar filter is applied.
    "live_streams_today": Measure(LIVE, "count", rules.IS_STREAM),
    "live_stream_spike": Measure(LIVE, "count", rules.IS_COMPLETED_STREAM),
}

# Implicit measures: plain column totals and row counts used by visuals.
COLUMN_TOTALS = {
    "artists": Measure(ARTISTS, "count", "true"),
    "genre_streams": Measure(GENRE_TRENDS, "sum", "total_streams"),
    "rising_entries": Measure(GENRE_TRENDS, "sum", "rising_tracks"),
    "total_events": Measure(LIVE, "count", "true"),
}


class SemanticModel:
    """The gold tables, live events and calendar, and the relationships between them."""

    def __init__(
        self,
        layers: Layers,
        relationships: Sequence[Relationship] = RELATIONSHIPS,
        direction: Direction | str = Direction.FORWARD,
    ) -> None:
        self.layers = layers
        self.relationships = relationships
        self.direction = Direction(direction)

    def table(self, name: str) -> DataFrame:
        """Return an unfiltered table. Live events get ``event_date``, the calendar join key."""
        df = self.layers[name]
        if name == RISING and self._artist_key() == "artist_id":
            track_artists = self.layers["silver_tracks"].select("track_id", "artist_id")
            return df.join(track_artists, "track_id", "left")
        return (
            df.withColumn("event_date", utc_date("event_timestamp"))
            if name == LIVE
            else df
        )

    def rows(self, table: str, filters: Sequence[Filter] = ()) -> DataFrame:
        """Return a table after applying direct filters and those propagated from related tables."""
        return self._context(filters, {}).rows(table)

    def evaluate(
        self,
        measures: Sequence[str],
        group_by: Mapping[str, Field] | None = None,
        filters: Sequence[Filter] = (),
    ) -> DataFrame:
        """Evaluate the named measures per group, or as a single row if there is no grouping.

        ``group_by`` maps output column names to source fields. If a grouping field does not
        propagate to a measure's table, the measure's value is repeated across that field.
        """
        group_cols = list(group_by or {})
        measure_defs = _lookup_measures(measures)
        context = self._context(filters, group_by or {})
        full_grain, coarser_grain = [], []
        for table in dict.fromkeys(measure.table for measure in measure_defs.values()):
            partial_aggs = _partial_aggregate_exprs(
                {name: m for name, m in measure_defs.items() if m.table == table}
            )
            totals = context.totals(
                table, {alias: F.expr(sql) for alias, sql in partial_aggs.items()}
            )
            (
                full_grain if context.labels(table) == group_cols else coarser_grain
            ).append(totals)
        if not full_grain:
            raise ValueError(
                f"no table of {list(measures)} is reached by all of {group_cols}"
            )

        result = (
            full_grain[0]
            if len(full_grain) == 1
            else _combine_totals(full_grain, group_cols)
        )
        for totals in coarser_grain:
            result = _join_coarser_totals(result, totals, group_cols)
        return result.selectExpr(*group_cols, *_final_measure_exprs(measure_defs))

    def prepare(
        self,
        measures: Sequence[str],
        group_by: Mapping[str, Field],
        filters: Sequence[Filter],
    ) -> None:
        """Materialize the gold tables that ``evaluate`` would otherwise compute more than once."""
        context = self._context(filters, group_by)
        measure_tables = {
            measure.table for measure in _lookup_measures(measures).values()
        }
        ref_counts = Counter(
            name for table in measure_tables for name in context.tables_behind(table)
        )
        self.layers.prepare(*(name for name in schemas.GOLD if ref_counts[name] > 1))

    def subtotals(
        self,
        measures: Sequence[str],
        levels: Mapping[str, Sequence[str]],
        filters: Sequence[Filter] = (),
    ) -> DataFrame:
        """Evaluate measures from a single table for each named grouping set in ``levels``.

        Each level is rolled up from partial sums and counts to avoid averaging averages.
        """
        measure_defs = _lookup_measures(measures)
        table, *other_tables = {measure.table for measure in measure_defs.values()}
        if other_tables:
            raise ValueError("subtotals need measures of a single table")
        group_cols = list(
            dict.fromkeys(column for level in levels.values() for column in level)
        )
        partial_aggs = _partial_aggregate_exprs(measure_defs)
        base_totals = (
            self.rows(table, filters)
            .groupBy(*group_cols)
            .agg(*(F.expr(f"{sql} AS {alias}") for alias, sql in partial_aggs.items()))
        )
        sum_exprs = [F.sum(alias).alias(alias) for alias in partial_aggs]
        level_totals = union_all(
            base_totals.groupBy(*level).agg(F.lit(name).alias("level"), *sum_exprs)
            for name, level in levels.items()
        )
        return level_totals.selectExpr(
            "level", *group_cols, *_final_measure_exprs(measure_defs)
        )

    def artists_by_region(self, filters: Sequence[Filter] = ()) -> DataFrame:
        """Return one row per artist and region where the artist has rising tracks on the current chart.

        Requires backward filter propagation from the rankings. If the model's direction does not
        allow it, the region is null and all of the artist's rising tracks are counted.
        """
        join_key = self._artist_key()
        group_by = {
            "region": Field(RANKINGS, "region"),
            join_key: Field(RISING, join_key),
        }
        rising_counts = self._context(filters, group_by).totals(
            RISING, {"rising_tracks": F.count("*")}
        )
        if "region" not in rising_counts.columns:
            rising_counts = rising_counts.withColumn(
                "region", F.lit(None).cast("string")
            )
        return lookup_join(rising_counts, self.table(ARTISTS), join_key).select(
            "region", "artist_id", "artist_name", "rising_tracks", "total_streams"
        )

    def relationship_health(self) -> DataFrame:
        """Report row counts, matched rows, and distinct and duplicate target keys per relationship."""
        count_dfs = []
        for relationship in self.relationships:
            join_fields = {
                "pointing": Field(relationship.from_table, relationship.from_key),
                "pointed_to": Field(relationship.to_table, relationship.to_key),
            }
            for side, (table, key) in join_fields.items():
                key_counts = self.table(table).groupBy(key).count()
                side_counts = key_counts.selectExpr(
                    f"string({key}) AS key", f"count AS {side}"
                )
                count_dfs.append(
                    side_counts.withColumn("relationship", F.lit(relationship.name))
                )
        # Add a placeholder row per relationship so it is reported even if both tables are empty.
        relationship_names = F.explode(
            F.lit([relationship.name for relationship in self.relationships])
        )
        single_row_df = self.layers.spark.range(1, numPartitions=1)
        count_dfs.append(single_row_df.select(relationship_names.alias("relationship")))

        counts_by_key = _combine_totals(count_dfs, ["relationship", "key"])
        return counts_by_key.groupBy("relationship").agg(
            sum_or_zero("pointing").alias("from_rows"),
            sum_or_zero(
                F.expr("if(key IS NOT NULL AND pointed_to > 0, pointing, 0)")
            ).alias("matched_rows"),
            sum_or_zero("pointed_to").alias("to_rows"),
            F.expr("count_if(key IS NOT NULL AND pointed_to > 0) AS to_keys"),
            F.expr("count_if(key IS NOT NULL AND pointed_to > 1) AS repeated_to_keys"),
        )

    def _artist_key(self) -> str:
        keys = (rel.to_key for rel in self.relationships if rel.to_table == ARTISTS)
        return next(keys, "artist_name")

    def _context(
        self, filters: Sequence[Filter], group_by: Mapping[str, Field]
    ) -> FilterContext:
        return FilterContext(
            self.table,
            self.relationships,
            [Filter(*filter_spec) for filter_spec in filters],
            {alias: Field(*field) for alias, field in group_by.items()},
            self.direction,
        )


def _lookup_measures(names: Sequence[str]) -> dict[str, Measure]:
    available = MEASURES | COLUMN_TOTALS
    if unknown := [name for name in names if name not in available]:
        raise ValueError(f"unknown measures {unknown}; choose from {list(available)}")
    return {name: available[name] for name in names}


def _partial_aggregate_exprs(measures: Mapping[str, Measure]) -> dict[str, str]:
    return {
        alias: sql
        for name, m in measures.items()
        for alias, sql in m.parts(name).items()
    }


def _final_measure_exprs(measures: Mapping[str, Measure]) -> list[str]:
    return [f"{measure.result(name)} AS {name}" for name, measure in measures.items()]


def _combine_totals(totals: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames with different additive columns and sum by key, keeping null keys."""
    unioned = union_all(totals)
    sum_exprs = (
        F.expr(f"sum({name}) AS {name}") for name in unioned.columns if name not in keys
    )
    return unioned.groupBy(*keys).agg(*sum_exprs)


def _join_coarser_totals(
    result: DataFrame, totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join totals grouped by a subset of ``group_cols`` onto every matching result row."""
    if join_keys := [column for column in group_cols if column in totals.columns]:
        return lookup_join(result, totals, join_keys, "left", match_nulls=True)
    grand_totals = totals.select(F.struct("*")).scalar()
    return (
        result.withColumn("_totals", grand_totals)
        .select("*", "_totals.*")
        .drop("_totals")
    )
