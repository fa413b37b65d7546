"""Bucketed Parquet directories, which can be grouped or joined on the bucket columns without a shuffle.

Spark tracks bucketing only in its catalog. A directory is registered as an external table just while it is written or
opened, so no persistent metastore is required and dropping the table deletes no files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areascore.distributed.files import SharedPath


class BucketSpec(NamedTuple):
    """The bucket columns and the number of buckets."""

    columns: Sequence[str]
    number: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket columns, with one partition per bucket."""
        return df.repartition(self.number, *self.columns)

    def write(self, df: DataFrame, path: SharedPath) -> None:
        """Write a new directory. Call ``deal`` first unless already bucketed, or every task writes to every bucket."""
        with _temporary_table(path.spark) as table_name:
            writer = df.write.bucketBy(self.number, *self.columns)
            writer.saveAsTable(
                table_name, "parquet", path=path.qualified(), compression="zstd"
            )

    def read(self, path: SharedPath, schema: StructType) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        columns = ", ".join(f"`{name}`" for name in self.columns)
        location = path.qualified().replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(path.spark) as table_name:
            path.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({columns}) INTO {self.number} BUCKETS LOCATION '{location}'"
            )
            return path.spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.areascore_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
