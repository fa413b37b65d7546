"""Queries for scores, indices and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areascore.distributed.scratch import materialize
from areascore.operators import indices, scoring
from areascore.operators.attribution import attribute_change
from areascore.operators.editions import theme_shifts
from areascore.operators.parents import parents_in_keys, resolve_parents, with_mapped
from areascore.operators.weighted_index import (
    validate_weight_sheet,
    compute_weighted_index,
    build_weighting_scheme,
)
from areascore.plans.findings import publish_findings
from areascore.plans.index_run import read_finished, run_index, score_with_parents
from areascore.plans.next_edition import run_next_edition
from areascore.plans.report import (
    export_by_level,
    export_edition_reports,
    export_report,
)
from areascore.plans.snapshot import build_snapshot
from areascore.queries.defaults import (
    RUN_DATE,
    is_latest_year,
    load_panel,
    load_scores,
    create_scratch_store,
)
from areascore.sources.inputs import Inputs
from areascore.sources.start_folder import unpack_files
from areascore.vocabulary import CELL_KEY


def indicator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every area from 0 to 100 on each indicator, per level, gender and year."""
    return load_scores(Inputs(spark, data_dir), with_names=True)


def explicit_parent_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and score the panel, looking up each area's county in the key tables instead of using its name and code."""
    inputs = Inputs(spark, data_dir)
    parents_df = materialize(
        parents_in_keys(inputs.county_keys, inputs.municipality_keys)
    )
    scores_df = score_with_parents(
        inputs.observations,
        inputs.catalog,
        parents_df,
        create_scratch_store(spark),
        RUN_DATE,
    ).read()
    flagged_df = with_mapped(scores_df, materialize(resolve_parents(parents_df)))
    return flagged_df.select(
        *CELL_KEY,
        "municipality_type",
        "region_group",
        "mapped",
        "value",
        "standard_value",
    )


def anchored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all years and genders on the scale of the latest year's total."""
    return scoring.compute_anchored_scores(load_panel(Inputs(spark, data_dir)))


def aspect_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the scores per aspect and count the contributing indicators."""
    inputs = Inputs(spark, data_dir)
    return indices.with_catalog_counts(
        indices.aspect_index(load_scores(inputs)), inputs.catalog
    )


def theme_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the scores up through aspects to themes."""
    return indices.theme_index(
        indices.aspect_index(load_scores(Inputs(spark, data_dir)))
    )


def pillar_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the theme indices up to pillars and identify the lowest-scoring theme."""
    return indices.pillar_index(theme_index(spark, data_dir)).drop("indicators")


def overall_index_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and persist every stage from observations to the overall index, and return that index."""
    return run_index(
        Inputs(spark, data_dir), create_scratch_store(spark), RUN_DATE
    ).read()


def latest_theme_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current theme indices from the latest year of each indicator."""
    return indices.latest_theme_index(
        load_scores(Inputs(spark, data_dir), is_latest_year())
    )


def index_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each overall index into the weight and point contribution of every indicator."""
    return indices.compute_contributions(load_scores(Inputs(spark, data_dir)))


def index_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the overall index's year-over-year change to the area's values, scoring bounds and indicator set."""
    return attribute_change(load_panel(Inputs(spark, data_dir)))


def workbook_weighted_index(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.0
) -> DataFrame:
    """Compute theme and overall indices using the valid rows of ``index_weights``, or equal weights if it is absent."""
    inputs = Inputs(spark, data_dir)
    weights_df, rejected_df = validate_weight_sheet(
        inputs.weights, inputs.catalog, inputs.taxonomy
    )
    publish_findings(create_scratch_store(spark), "unused_weights", rejected_df)
    return compute_weighted_index(
        load_scores(inputs),
        build_weighting_scheme(inputs.catalog, inputs.taxonomy, weights_df),
        min_coverage,
    )


def catalog_edition_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the index, rerun it with the edited catalog, and return the change in each theme index."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    run_index(inputs, store, RUN_DATE)
    previous_df = read_finished(store, "theme_index")
    return theme_shifts(
        run_next_edition(
            inputs, unpack_files(inputs.start_files), store, RUN_DATE
        ).read(),
        previous_df,
    )


def archive_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one validated, sorted report per edition from the zipped snapshots, and return the stored rows."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    reports = export_edition_reports(
        inputs.archives, store, inputs.county_keys, inputs.municipality_keys
    )
    return reports.read()


def score_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the base snapshot, export it as a validated, sorted report, and return the stored report."""
    inputs = Inputs(spark, data_dir)
    store = create_scratch_store(spark)
    build_snapshot(inputs, store, RUN_DATE)
    return export_report(store, inputs.county_keys, inputs.municipality_keys).read()


def report_by_level_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate ISO-8859-1 report exports for counties and municipalities, and read both back."""
    inputs = Inputs(spark, data_dir)
    scores_df = load_scores(inputs, with_names=True)
    return export_by_level(
        scores_df,
        create_scratch_store(spark),
        inputs.county_keys,
        inputs.municipality_keys,
    )
