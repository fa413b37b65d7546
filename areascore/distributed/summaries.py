"""Size-checked broadcast and collect helpers for tables that are expected to be small.

A summary has one row per indicator, slice or theme, so it does not grow with the number of areas. This module is the
only place where broadcast hints are applied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from areascore.distributed.scratch import materialize

MAX_ROWS = 50_000
MAX_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 8


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Eagerly compute a summary so that all downstream consumers see identical values.

    A summary within ``MAX_ROWS`` and ``MAX_BYTES`` becomes a local relation. Larger ones go to scratch storage.
    """
    if summary.isLocal():
        return summary
    arrow_table = summary.limit(MAX_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_ROWS or arrow_table.nbytes > MAX_BYTES:
        return materialize(summary)
    return summary.sparkSession.createDataFrame(arrow_table, summary.schema)


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize a summary and add a broadcast hint if it is within the size limits. Otherwise, joins shuffle."""
    materialized_df = materialize_summary(summary)
    return broadcast(materialized_df) if materialized_df.isLocal() else materialized_df


def try_broadcast(df: DataFrame) -> DataFrame | None:
    """Measure a materialized table that grows with the data. Return it with a broadcast hint, or None if too large."""
    if df.isLocal():
        return broadcast(df)
    (size_bytes,) = df.agg(
        zeroifnull(F.sum(_estimate_bytes(struct("*"), df.schema)))
    ).first()
    return broadcast(df) if size_bytes <= MAX_BYTES else None


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size allows. Otherwise, joins shuffle."""
    return try_broadcast(df) or df


def content_hash(rows: DataFrame) -> str:
    """Compute an order-independent hash of all rows for change detection. Requires one scan."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*rows.columns, *(col(name).isNull() for name in rows.columns))
    return str(rows.agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()[0])


def try_collect(summary: DataFrame) -> list[Row] | None:
    """Collect a summary to the driver, or return None if it exceeds ``MAX_ROWS``."""
    rows = summary.limit(MAX_ROWS + 1).collect()
    return rows if len(rows) <= MAX_ROWS else None


def collect_bounded(summary: DataFrame, description: str) -> list[Row]:
    """Collect job or model parameters, such as the list of themes.

    Raises ValueError if there are more than ``MAX_ROWS`` rows. ``description`` names them in the error message.
    """
    rows = try_collect(summary)
    if rows is None:
        raise ValueError(f"Expected at most {MAX_ROWS} {description}")
    return rows


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a local DataFrame from a few records, such as fitted parameters, so the planner knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    base_size = lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            base_size,
        )
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                base_size,
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            ),
            base_size,
        )
    if isinstance(kind, StringType | BinaryType):
        return base_size + zeroifnull(octet_length(value))
    return base_size
