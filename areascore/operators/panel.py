"""Build the base panel: one gap-filled row per indicator, gender, year and area, with metadata and the run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from areascore import schemas
from areascore.distributed.joins import null_safe_join, prefilter
from areascore.distributed.shuffles import shuffle_with_dictionary_encoding, spread
from areascore.distributed.summaries import broadcast_if_small, materialize_summary
from areascore.functions.scores import log_if_flagged
from areascore.operators.catalog import get_indicator_metadata
from areascore.operators.coverage import COVERAGE_COLUMNS, build_slice_metadata
from areascore.operators.gap_fill import fill_reported_gaps
from areascore.operators.selection import filter_in_scope
from areascore.vocabulary import ASPECT_KEY, CELL_KEY, DEFAULT_RULES, SLICE_KEY, Rules

# Denormalized columns that repeat on every row of an indicator.
METADATA_COLUMNS = (
    *COVERAGE_COLUMNS,
    "kpi_text",
    *ASPECT_KEY,
    "log",
    "omvand_skala",
    "datum_hamtad",
)
_CODES_PER_SLICE = 2.0**40


def build_panel(
    observations: DataFrame,
    catalog: DataFrame,
    run_date: date | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    only: Column | None = None,
    with_names: bool = True,
    parents: DataFrame | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Filter observations, fill gaps, join coverage and catalog metadata, apply log transforms and add the run date.

    ``only`` is a predicate on the columns of ``build_slice_metadata``. Values and scores are independent across
    slices, so the selected slices match the full panel exactly and the rest are not computed.
    ``with_names=False`` omits ``municipality``, which accounts for a third of the shuffled data.
    ``parents``, a materialized result of ``resolve_parents``, overrides the county groups derived from names and codes.
    ``in_order=True`` returns rows in panel order, which is cheaper than sorting them afterwards.
    """
    slices = build_slice_metadata(observations, catalog, rules)
    selected_slices = slices if only is None else slices.filter(only)
    if in_order:
        selected_slices = sort_in_panel_order(selected_slices)
    return build_panel_from_slices(
        observations,
        selected_slices,
        run_date,
        rules,
        with_names=with_names,
        parents=parents,
        in_order=in_order,
    )


def build_panel_from_slices(
    observations: DataFrame,
    slices: DataFrame,
    run_date: date | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    with_names: bool = True,
    parents: DataFrame | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Build the panel for some or all rows of ``build_slice_metadata``. ``run_date`` defaults to today.

    With ``in_order=True``, rows follow the order of ``slices`` and are sorted by area within each slice.
    """
    # Shuffle a numeric surrogate key instead of the slice key and its metadata.
    slices = slices.withColumn("slice_id", monotonically_increasing_id())
    if in_order:
        slices = slices.withColumn(
            "slice_id", row_number().over(Window.orderBy("slice_id"))
        )
    slices = materialize_summary(slices)
    in_scope = filter_in_scope(
        prefilter(observations, slices.select(*SLICE_KEY)), rules
    )
    slice_lookup = broadcast_if_small(slices)
    cells = null_safe_join(
        in_scope, slice_lookup.select(*SLICE_KEY, "slice_id"), SLICE_KEY
    )
    filled = fill_reported_gaps(
        cells, rules, slice_key=["slice_id"], with_names=with_names, parents=parents
    )
    non_null_cells = filled.dropna(subset="value")
    joined = (
        _sort_and_join_slices(non_null_cells, slices)
        if in_order
        else non_null_cells.join(slice_lookup, "slice_id")
    )
    enriched = joined.withColumns(
        {
            **{name: when(col("reported"), col(name)) for name in COVERAGE_COLUMNS},
            "value": log_if_flagged(col("value"), col("log")),
            "datum_hamtad": lit(run_date or date.today()),
        }
    )
    return enriched.select(
        *(
            name
            for name in schemas.get_column_names(schemas.PANEL)
            if name in enriched.columns
        )
    )


def prepare_for_scoring(filled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Prepare cells filled by another method for scoring: join catalog metadata and apply log transforms."""
    enriched = filled.join(broadcast_if_small(get_indicator_metadata(catalog)), "kpi")
    return enriched.withColumn("value", log_if_flagged(col("value"), col("log")))


def sort_in_panel_order(df: DataFrame) -> DataFrame:
    """Sort cells or slices by indicator, gender (nulls last), year and area number."""
    return df.orderBy(*_panel_sort_keys(df))


def sort_stored_panel(panel: DataFrame) -> DataFrame:
    """Like ``sort_in_panel_order``, for a stored panel of any size. Metadata is dictionary-encoded for the shuffle."""
    sort_keys = _panel_sort_keys(panel)
    row_count = panel.count()
    metadata_columns = [name for name in METADATA_COLUMNS if name in panel.columns]
    partitioned = shuffle_with_dictionary_encoding(
        panel,
        metadata_columns,
        lambda cells: spread(cells, row_count, *sort_keys, in_ranges=True),
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def preview_panel(panel: DataFrame, size: int = 6) -> DataFrame:
    """Return the first ``size`` rows in panel order, numbered by ``position``."""
    sort_keys = ["kpi", col("gender").isNull(), "gender", "year", "municipality_id"]
    entry = struct(*sort_keys, struct(*panel.columns).alias("row"))
    head = (
        sort_in_panel_order(panel)
        .limit(size)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    numbered = head.select(posexplode("entries.row").alias("at", "row"))
    return numbered.select((col("at") + 1).alias("position"), "row.*")


def _panel_sort_keys(df: DataFrame) -> list[Column]:
    return [asc_nulls_last(name) for name in CELL_KEY if name in df.columns]


def _sort_and_join_slices(cells: DataFrame, slices: DataFrame) -> DataFrame:
    """Sort materialized cells by ``slice_id`` and area, joining ``slices`` after the shuffle if it is small."""
    sort_keys = ("slice_id", "municipality_id")
    row_count = cells.count()
    if slices.isLocal():
        partitioned = spread(cells, row_count, *sort_keys, in_ranges=True).join(
            broadcast_if_small(slices), "slice_id"
        )
    else:
        partitioned = spread(
            cells.join(slices, "slice_id"), row_count, *sort_keys, in_ranges=True
        )
    # Sorting is fastest when the first key resolves most comparisons. This composite key preserves the sort order.
    sort_prefix = col("slice_id") * _CODES_PER_SLICE + least(
        col("municipality_id"), lit(_CODES_PER_SLICE)
    )
    return partitioned.sortWithinPartitions(sort_prefix, *sort_keys)
