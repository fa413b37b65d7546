"""Default settings and shared loaders for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from areascore.distributed.scratch import create_scratch_dir
from areascore.operators.indices import latest_theme_index
from areascore.operators.panel import build_panel
from areascore.operators.scoring import score
from areascore.operators.selection import filter_usable
from areascore.sources.inputs import Inputs
from areascore.sources.published import Store
from areascore.vocabulary import TOTAL

# A fixed run date keeps query results reproducible.
RUN_DATE = date(2026, 1, 2)
# The number of batches in which stored revisions are replayed.
REPLAY_BATCHES = 3


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store that lasts for the lifetime of the Spark application."""
    return Store(spark, create_scratch_dir(spark))


def load_cells(inputs: Inputs) -> DataFrame:
    """Load the in-scope observations of catalogued indicators."""
    return filter_usable(inputs.observations, inputs.catalog)


def load_panel(
    inputs: Inputs,
    slice_filter: Column | None = None,
    *,
    with_names: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Load the base panel, optionally restricted by ``slice_filter``. Area names and sorting are opt-in."""
    tables = inputs.observations, inputs.catalog
    return build_panel(
        *tables, RUN_DATE, only=slice_filter, with_names=with_names, in_order=in_order
    )


def load_scores(
    inputs: Inputs, slice_filter: Column | None = None, *, with_names: bool = False
) -> DataFrame:
    """Load the scored panel, optionally restricted by ``slice_filter``. Area names are opt-in."""
    return score(load_panel(inputs, slice_filter, with_names=with_names))


def is_latest_year() -> Column:
    """Return a predicate that matches the slices in each indicator's latest year."""
    return col("year") == col("maxar")


def load_latest_total_themes(inputs: Inputs) -> DataFrame:
    """Load the latest theme indices for the gender total."""
    return latest_theme_index(
        load_scores(inputs, is_latest_year() & (col("gender") == TOTAL))
    )
