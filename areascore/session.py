"""SparkSession factories for the CLI and local development. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.python.filterPushdown.enabled": "true",
    # Streaming reruns the same plans in every micro-batch, and they exceed the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_cluster_session(app_name: str = "areascore") -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned to use all cores even on files of a few megabytes."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("areascore")
    return builder.config(
        map={**_SPARK_CONF, **local_conf, **(settings or {})}
    ).getOrCreate()
