"""Discovery of the predefined queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from areascore.queries import (
    comparisons,
    ingestion,
    modelling,
    preparation,
    quality,
    revisions,
    scores,
    statistics,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            preparation,
            scores,
            quality,
            comparisons,
            statistics,
            modelling,
            revisions,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
