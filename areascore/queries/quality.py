"""Queries that run data quality checks on the inputs and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from areascore.operators import checks, coverage
from areascore.operators.catalog import find_catalog_issues
from areascore.operators.comparisons import find_inconsistent_counties
from areascore.operators.geography import find_area_key_issues
from areascore.operators.panel import build_panel
from areascore.operators.parents import parent_issues, parents_in_keys, resolve_parents
from areascore.operators.selection import (
    filter_finite_at_levels,
    with_numeric_area_codes,
)
from areascore.operators.theme_fit import compute_theme_fit
from areascore.plans.audit import indicator_counts
from areascore.plans.snapshot import build_snapshot
from areascore.queries.defaults import (
    RUN_DATE,
    load_cells,
    is_latest_year,
    load_panel,
    load_scores,
    create_scratch_store,
)
from areascore.queries.preparation import area_hierarchy
from areascore.sources.inputs import Inputs


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog for internal consistency and against the taxonomy."""
    inputs = Inputs(spark, data_dir)
    return find_catalog_issues(inputs.catalog, inputs.taxonomy)


def area_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the observed areas against the key tables."""
    inputs = Inputs(spark, data_dir)
    return find_area_key_issues(
        area_hierarchy(spark, data_dir), inputs.county_keys, inputs.municipality_keys
    )


def area_parent_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed areas whose county in the key tables is missing, ambiguous or conflicts with their name and code."""
    inputs = Inputs(spark, data_dir)
    parents = resolve_parents(
        parents_in_keys(inputs.county_keys, inputs.municipality_keys)
    )
    return parent_issues(area_hierarchy(spark, data_dir), parents)


def indicator_theme_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator with the rest of its theme to detect wrong directions and misclassified indicators."""
    return compute_theme_fit(load_scores(Inputs(spark, data_dir)))


def snapshot_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base snapshot and return the per-indicator row counts collected during the write."""
    return indicator_counts(
        build_snapshot(Inputs(spark, data_dir), create_scratch_store(spark), RUN_DATE)
    )


def empty_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogued indicators that have no usable data, with the reason."""
    inputs = Inputs(spark, data_dir)
    return coverage.empty_indicators(inputs.observations, inputs.catalog)


def complete_indicator_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indicators that have data, and those with at least one complete row."""
    inputs = Inputs(spark, data_dir)
    return coverage.compute_completeness(load_cells(inputs), inputs.catalog)


def county_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find county values outside the range of the county's own municipalities."""
    return find_inconsistent_counties(
        with_numeric_area_codes(
            filter_finite_at_levels(Inputs(spark, data_dir).observations)
        )
    )


def direction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the indicators with conflicting directions in the catalog, along with the affected panel rows."""
    inputs = Inputs(spark, data_dir)
    conflicting = inputs.catalog.join(
        checks.mixed_directions(inputs.catalog, "indikator_id"),
        "indikator_id",
        "left_semi",
    )
    return checks.direction_conflicts(
        build_panel(inputs.observations, conflicting, with_names=False), inputs.catalog
    )


def score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max score and value per indicator name, level, gender, year and direction."""
    return checks.score_ranges(load_scores(Inputs(spark, data_dir)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of the scored panel, with exact quartiles."""
    year_and_flag_cols = ["year", *coverage.COVERAGE_COLUMNS, "log", "omvand_skala"]
    return checks.column_profile(
        load_scores(Inputs(spark, data_dir)), year_and_flag_cols
    )


def missing_gender_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scored rows with a null gender."""
    return checks.rows_without_gender(
        load_scores(Inputs(spark, data_dir), col("gender").isNull(), with_names=True)
    )


def name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the panel's indicator names match the catalog."""
    inputs = Inputs(spark, data_dir)
    # Every indicator in the panel has rows in its own latest year, so this filter drops no indicators.
    return checks.reconcile_names(load_panel(inputs, is_latest_year()), inputs.catalog)
