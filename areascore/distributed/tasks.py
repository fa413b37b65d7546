"""Helpers for task parallelism and serialization."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def default_num_partitions(spark: SparkSession) -> int:
    """Return the partition count for explicit repartitioning: the shuffle partitions, but at least one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
