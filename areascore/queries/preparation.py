"""Queries for the stages that build the base panel from observations: coverage, geography, the grid and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areascore.operators import (
    coverage,
    gap_fill,
    gap_fill_review,
    geography,
    grid,
    panel,
)
from areascore.operators.scoring import score
from areascore.operators.selection import drop_empty_indicators
from areascore.plans import report, snapshot
from areascore.queries.defaults import (
    RUN_DATE,
    load_cells,
    load_panel,
    load_scores,
    create_scratch_store,
)
from areascore.sources.inputs import Inputs
from areascore.vocabulary import SWEDISH, Rules

_PREVIEW_ROWS = 6


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's baseline year, latest year, gender split and counts."""
    return coverage.compute_indicator_coverage(
        coverage.count_distinct_cells(load_cells(Inputs(spark, data_dir)))
    )


def annotated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable observations before gap filling, enriched with indicator coverage."""
    return coverage.with_coverage(load_cells(Inputs(spark, data_dir)))


def area_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed areas with their county groups."""
    return geography.area_hierarchy(_load_cells_with_data(spark, data_dir))


def county_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each county's code and name from the statistics service to its official name."""
    return geography.county_lookup(Inputs(spark, data_dir).county_keys)


def area_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the padded codes and names of counties and municipalities, numbered in lexicographic order."""
    return geography.build_area_code_lookup(Inputs(spark, data_dir).municipality_keys)


def area_name_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the register of municipalities and counties in Swedish alphabetical order, and return it."""
    areas = area_hierarchy(spark, data_dir)
    return report.export_name_register(
        areas, create_scratch_store(spark), Rules(collation=SWEDISH)
    ).read()


def dense_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the observations to a dense grid, so that absent cells appear as rows."""
    cells = _load_cells_with_data(spark, data_dir)
    return grid.dense_grid(cells, geography.area_hierarchy(cells))


def gap_fill_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute both absent and null cells, at all levels, from the means of observed municipalities."""
    cells = _load_cells_with_data(spark, data_dir)
    return gap_fill.fill_all_gaps(cells, geography.area_hierarchy(cells))


def gap_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every cell as observed, filled, dropped or absent under the default gap filling."""
    cells = _load_cells_with_data(spark, data_dir)
    filled = gap_fill.fill_reported_gaps(cells, with_names=False)
    return gap_fill_review.audit_gap_fill(filled, geography.area_hierarchy(cells))


def gap_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per indicator how well the county group's mean predicts a held-out municipal value."""
    return gap_fill_review.backtest_gap_fill(load_cells(Inputs(spark, data_dir)))


def gap_fill_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the scores change when all gaps are filled."""
    inputs = Inputs(spark, data_dir)
    fully_filled = panel.prepare_for_scoring(
        gap_fill_documented(spark, data_dir), inputs.catalog
    )
    return gap_fill_review.compute_score_impact(
        load_scores(inputs), score(fully_filled)
    )


def base_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the base panel snapshot, and read it back."""
    return snapshot.build_snapshot(
        Inputs(spark, data_dir), create_scratch_store(spark), RUN_DATE
    ).read()


def snapshot_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base panel as compressed, semicolon-delimited CSV, and read it back."""
    return snapshot.export_csv(
        load_panel(Inputs(spark, data_dir), with_names=True),
        create_scratch_store(spark),
    )


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows of the base panel."""
    inputs = Inputs(spark, data_dir)
    # Every slice has at least one row, so the first N rows fall within the first N slices.
    slices = panel.sort_in_panel_order(
        coverage.build_slice_metadata(inputs.observations, inputs.catalog)
    ).limit(_PREVIEW_ROWS)
    return panel.preview_panel(
        panel.build_panel_from_slices(inputs.observations, slices, RUN_DATE),
        _PREVIEW_ROWS,
    )


def _load_cells_with_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_empty_indicators(load_cells(Inputs(spark, data_dir)))
