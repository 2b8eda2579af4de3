"""Data quality checks that report where source data violates the tables' assumptions."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.operators.joins import union_all
from chartlake.plans import quality
from chartlake.plans.layers import DEFAULT_RUN_DATE, Layers, Options
from chartlake.session import run_concurrently
from chartlake.sources.lakehouse import Lakehouse, Location
from chartlake.sources.landing import Landing


def key_uniqueness_check(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate keys and whether their rows are identical or conflicting."""
    read_table = Landing(spark, source).read
    tasks = [
        partial(quality.repeated_key_report, check, read_table)
        for check in quality.UNIQUE_KEYS
    ]
    return union_all(run_concurrently(spark, tasks))


def orphan_key_check(spark: SparkSession, source: str) -> DataFrame:
    """Report referenced tracks and artists that are missing from the catalog."""
    return quality.build_orphan_report(Landing(spark, source).read)


def value_rule_check(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing and implausible values that the silver layer silently accepts."""
    landing = Landing(spark, source)
    return union_all(
        quality.build_validation_report(landing.read(name), name, rules)
        for name, rules in quality.get_validation_rules().items()
    )


def live_name_audit(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Find events whose names differ from the catalog, which splits a track's live summary."""
    layers = Layers(spark, source, **options)
    return quality.find_event_name_mismatches(
        layers["live_snapshot"], layers["bronze_tracks"]
    )


def region_allow_list_check(
    spark: SparkSession, source: str, *, lakehouse: Location = None
) -> DataFrame:
    """Validate chart and event rows against the region allow list and return the row counts.

    Each row is written unchanged to ``<source>_screened``, in partition ``verdict=allowed`` or
    ``verdict=quarantined``.
    """
    landing = Landing(spark, source)
    lake = Lakehouse.at(spark, lakehouse)

    def validate_regions(table: str) -> DataFrame:
        source_name = table.removesuffix("_screened")
        labeled_df = quality.with_region_verdict(
            landing.read(source_name), landing.read("markets")
        )
        return quality.count_rows_by_region(lake.store(table, labeled_df), source_name)

    return union_all(
        run_concurrently(
            spark, [partial(validate_regions, name) for name in schemas.SCREENED]
        )
    )


def chart_completeness_grid(
    spark: SparkSession,
    source: str,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    weeks: int = 52,
) -> DataFrame:
    """Check every market and week up to the run date for a missing chart or missing ranks."""
    landing = Landing(spark, source)
    return quality.build_completeness_grid(
        landing.read("chart_history"), landing.read("markets"), run_date, weeks
    )


def chart_trend_audit(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Find trend labels inconsistent with the ranks; all rising measures depend on these labels."""
    return quality.find_trend_mismatches(
        Layers(spark, source, **options)["silver_chart_history"]
    )


def catalog_conflict_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find tracks whose audio features differ between export rows, which deduplication hides."""
    return quality.find_feature_conflicts(Landing(spark, source).read("raw_tracks"))


def stream_totals_reconciliation(
    spark: SparkSession, source: str, **options: Unpack[Options]
) -> DataFrame:
    """Reconcile chart rows and streams with artist totals, reporting those left unattributed."""
    layers = Layers(spark, source, **options)
    return quality.reconcile_streams(
        layers["bronze_chart_history"],
        layers["bronze_tracks"],
        layers["bronze_artists"],
    )
