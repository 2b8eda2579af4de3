"""Publish the ontology's entities and edges, and traverse its paths."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.joins import union_all
from chartlake.operators.keys import require_unique
from chartlake.plans import ontology
from chartlake.plans.layers import DEFAULT_RUN_DATE, Layers, Options
from chartlake.plans.model import ARTISTS, GENRE_TRENDS, RANKINGS, RISING
from chartlake.session import run_concurrently
from chartlake.sources.lakehouse import Lakehouse, Location


def ontology_entity_load(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
    entity_types: Sequence[ontology.EntityType] = ontology.ENTITY_TYPES,
) -> DataFrame:
    """Publish a typed ``entity_<type>`` table per entity type, and ``ontology_properties``.

    Returns ``ontology_properties``, which lists the properties of the types that have an identity.
    Raises ``DuplicateKeyError`` if any of those types has duplicate IDs.
    """
    lake = Lakehouse.at(spark, lakehouse)
    layers = Layers(spark, source, lakehouse=lakehouse, run_date=run_date)

    def publish_entities(entity_type: ontology.EntityType) -> DataFrame:
        entity_df = lake.store(
            f"entity_{entity_type.name}",
            ontology.build_entities(entity_type, layers[entity_type.name]),
        )
        if entity_type.has_identity:
            require_unique(entity_df, entity_type.key, entity_type.name)
        return entity_df

    entity_dfs = run_concurrently(
        spark, [partial(publish_entities, entity_type) for entity_type in entity_types]
    )
    properties_df = union_all(
        ontology.unpivot_properties(entity_type, entity_df)
        for entity_type, entity_df in zip(entity_types, entity_dfs, strict=True)
        if entity_type.has_identity
    )
    return lake.store("ontology_properties", properties_df)


def ontology_edge_load(
    spark: SparkSession,
    source: str,
    *,
    lakehouse: Location = None,
    run_date: date = DEFAULT_RUN_DATE,
    relations: Sequence[ontology.Relation] = ontology.RELATIONS,
) -> DataFrame:
    """Overwrite ``ontology_edges`` with one row per related pair of entities, for graph tools."""
    layers = Layers(spark, source, lakehouse=lakehouse, run_date=run_date)
    layers.prepare(ARTISTS, RISING, RANKINGS, GENRE_TRENDS)
    edges_df = union_all(
        ontology.build_edges(
            relation, layers[relation.source.name], layers[relation.target.name]
        )
        for relation in relations
    )
    return Lakehouse.at(spark, lakehouse).store("ontology_edges", edges_df)


def ontology_path_traversal(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Summarize each artist's paths through rising tracks and rankings to genre trends."""
    layers = Layers(spark, source, **options)
    return ontology.summarize_artist_paths(
        layers[ARTISTS], layers[RISING], layers[RANKINGS], layers[GENRE_TRENDS]
    )
