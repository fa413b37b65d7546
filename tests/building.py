"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from areascore import schemas
from areascore.distributed.summaries import create_local_df
from areascore.sources.inputs import Inputs

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema string."""
    return create_local_df(
        spark,
        [dict(zip(schemas.get_column_names(schema), row, strict=True)) for row in rows],
        schema,
    )


def write_input_table(data_dir: Path, name: str, rows: Iterable[Sequence[Any]]) -> None:
    """Write row tuples to Parquet using the schema of the named input table."""
    arrow_schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, Inputs.SCHEMAS[name].split(","))
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), data_dir / f"{name}.parquet"
    )


def make_observation(
    area_id: int,
    value: float | None,
    *,
    kpi: str = "A",
    gender: str | None = "T",
    year: int = 2020,
) -> tuple:
    """Build an observation row, deriving the area name and level from ``area_id``."""
    name = (
        "Riket"
        if area_id == 0
        else f"Region {area_id}" if area_id < 100 else f"Town {area_id}"
    )
    return (
        kpi,
        f"{area_id:04d}",
        name,
        "L" if area_id < 100 else "K",
        gender,
        year,
        value,
    )


def make_catalog_line(
    line_no: int,
    kpi: str | None,
    *,
    reverse: int | None = 0,
    log: int | None = 0,
    place: str = "p/t/a",
) -> tuple:
    """Build a catalog row. ``place`` is its taxonomy path, formatted as ``pillar/theme/aspect``."""
    pillar, theme, aspect = place.split("/")
    return (
        line_no,
        kpi,
        f"Indicator {kpi}",
        aspect,
        theme,
        pillar,
        reverse,
        log,
        1,
        None,
    )


def observations(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create an observations DataFrame."""
    return table(spark, schemas.OBSERVATIONS, rows)


def catalog(spark: SparkSession, *lines: Sequence[Any]) -> DataFrame:
    """Create a catalog DataFrame, containing only indicator A by default."""
    return table(spark, schemas.CATALOG, lines or [make_catalog_line(1, "A")])


def collect_as_dict(
    df: DataFrame, key_cols: str | Sequence[str], value_cols: str | Sequence[str]
) -> dict:
    """Collect a DataFrame into a dictionary, asserting that the keys are unique."""

    def get_values(row: Any, columns: str | Sequence[str]) -> Any:
        return (
            row[columns]
            if isinstance(columns, str)
            else tuple(row[column] for column in columns)
        )

    rows = df.collect()
    result = {get_values(row, key_cols): get_values(row, value_cols) for row in rows}
    assert len(result) == len(rows)
    return result
