"""Ontology: typed entities bound to the gold tables, and the relations between them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators.joins import fan_out_join, lookup_join
from chartlake.operators.keys import format_key
from chartlake.plans import gold
from chartlake.plans.model import ARTISTS, GENRE_TRENDS, RANKINGS, RISING

# Maps each property value type to its Spark data type.
VALUE_TYPES = {
    "String": schemas.STRING,
    "BigInt": schemas.BIGINT,
    "Double": schemas.DOUBLE,
    "Boolean": schemas.BOOLEAN,
    "DateTime": schemas.DATE,
}

# Output column for each value type when unpivoting properties. Other types are cast to string.
_VALUE_COLUMNS = {
    "String": "string_value",
    "BigInt": "bigint_value",
    "Double": "double_value",
}


class Property(NamedTuple):
    """A typed property. Without a ``column`` it is a measure and has no per-entity value."""

    name: str
    value_type: str
    column: str | None = None


@dataclass(frozen=True)
class EntityType:
    """An entity type backed by the table of the same name, with one entity per row.

    ``key`` identifies an entity in edges and must be unique if ``has_identity`` is true.
    """

    name: str
    key: Sequence[str]
    properties: Sequence[Property]
    has_identity: bool = False

    @property
    def bound_properties(self) -> list[Property]:
        return [prop for prop in self.properties if prop.column]


class Relation(NamedTuple):
    """Links each source entity to every target entity that matches on the join key ``on``."""

    source: EntityType
    target: EntityType
    on: str

    @property
    def name(self) -> str:
        return f"{self.source.name}_has_{self.target.name}"


def _bind_columns(table: str, *measures: str) -> tuple[Property, ...]:
    """Create a property for each column in the table's schema, plus the given count measures."""
    value_type_by_dtype = {dtype: name for name, dtype in VALUE_TYPES.items()}
    column_props = (
        Property(name, value_type_by_dtype[dtype], name)
        for name, dtype in schemas.GOLD[table].items()
    )
    return (*column_props, *(Property(name, "BigInt") for name in measures))


ARTIST = EntityType(ARTISTS, ("artist_id",), _bind_columns(ARTISTS), has_identity=True)
RISING_TRACK = EntityType(
    RISING,
    ("track_id",),
    _bind_columns(RISING, "rising_tracks_count", "high_danceability_rising"),
    has_identity=True,
)
RANKING = EntityType(
    RANKINGS, ("region", "rank", "track_id"), _bind_columns(RANKINGS, "top_10_tracks")
)
GENRE_TREND = EntityType(
    GENRE_TRENDS, gold.GENRE_TREND_KEY, _bind_columns(GENRE_TRENDS)
)

ENTITY_TYPES = (ARTIST, RISING_TRACK, RANKING, GENRE_TREND)

RELATIONS = (
    Relation(ARTIST, RISING_TRACK, on="artist_name"),
    Relation(RANKING, RISING_TRACK, on="track_id"),
    Relation(RANKING, GENRE_TREND, on="track_genre"),
)


def build_entities(entity_type: EntityType, df: DataFrame) -> DataFrame:
    """Select one column per bound property, cast to its value type."""
    properties = entity_type.bound_properties
    return df.selectExpr(
        [f"{_cast(p.column, p.value_type)} AS {p.name}" for p in properties]
    )


def unpivot_properties(entity_type: EntityType, entities: DataFrame) -> DataFrame:
    """Unpivot to one row per entity and bound property, with each value in its type's column."""

    def to_stack_row(prop: Property) -> str:
        output_type = prop.value_type if prop.value_type in _VALUE_COLUMNS else "String"
        values = (
            _cast(prop.name if value_type == output_type else "NULL", value_type)
            for value_type in _VALUE_COLUMNS
        )
        return f"'{prop.name}', '{prop.value_type}', {', '.join(values)}"

    stack_rows = [to_stack_row(prop) for prop in entity_type.bound_properties]
    columns = ", ".join(["property", "value_type", *_VALUE_COLUMNS.values()])
    return entities.select(
        F.lit(entity_type.name).alias("entity_type"),
        format_key(entity_type.key).alias("entity_id"),
        F.expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})"),
    )


def build_edges(
    relation: Relation, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build the relation's distinct edges, deduplicating both sides first to limit join fan-out."""

    def select_distinct_keys(
        entity_type: EntityType, df: DataFrame, key_alias: str
    ) -> DataFrame:
        entities = build_entities(entity_type, df)
        return entities.select(
            relation.on, format_key(entity_type.key).alias(key_alias)
        ).distinct()

    edges = fan_out_join(
        select_distinct_keys(relation.source, sources, "source_key"),
        select_distinct_keys(relation.target, targets, "target_key"),
        relation.on,
    )
    return edges.select(
        F.lit(relation.name).alias("relation"), "source_key", "target_key"
    )


def summarize_artist_paths(
    artists: DataFrame, rising: DataFrame, rankings: DataFrame, genre_trends: DataFrame
) -> DataFrame:
    """Aggregate metrics per artist over artist -> rising track -> ranking -> genre trend paths.

    Paths are counted without being enumerated: within a genre, every ranking row joins to every
    trend row, so the path count is the product of the two row counts. Pre-aggregating by artist and
    genre also avoids counting a trend row once per path.
    """
    ranking_stats = rankings.groupBy("track_id", "track_genre").agg(
        F.count("*").alias("ranking_rows"), F.min("rank").alias("best_rank")
    )
    artist_genre_stats = (
        ranking_stats.join(rising.select("track_id", "artist_name"), "track_id")
        .groupBy("artist_name", "track_genre")
        .agg(
            F.count("*").alias("rising_tracks"),
            F.sum("ranking_rows").alias("ranking_rows"),
            F.min("best_rank").alias("best_rank"),
        )
    )
    trend_stats = genre_trends.groupBy("track_genre").agg(
        F.count("*").alias("genre_trend_rows"),
        F.sum("total_streams").alias("genre_streams"),
    )
    artist_stats = (
        lookup_join(artist_genre_stats, trend_stats, "track_genre")
        .groupBy("artist_name")
        .agg(
            F.sum(F.col("ranking_rows") * F.col("genre_trend_rows")).alias("paths"),
            F.sum("rising_tracks").alias("rising_tracks"),
            F.sum("ranking_rows").alias("ranking_rows"),
            F.sum("genre_trend_rows").alias("genre_trend_rows"),
            F.min("best_rank").alias("best_rank"),
            F.sum("genre_streams").alias("genre_streams"),
        )
    )
    with_artist_id = artist_stats.join(
        artists.select("artist_id", "artist_name"), "artist_name"
    )
    return with_artist_id.select("artist_id", *artist_stats.columns)


def _cast(expr: str, value_type: str) -> str:
    return f"CAST({expr} AS {VALUE_TYPES[value_type].simpleString()})"
