"""Shared pytest fixtures for the Spark session, data directories and store."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from areascore.session import local_session
from areascore.sources import chunks
from areascore.sources.inputs import Inputs
from areascore.sources.published import Store
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.ui.explainMode": "simple",
        # The tables are tiny, so the JVM's optimizing compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = local_session(cores=8, settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest shared dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset made up mostly of edge cases and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, awkward_dir: str) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting: Callable[[str, str], None]) -> None:
    """Disable AQE partition coalescing so small inputs stay spread across shuffle partitions like large tables."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def tiny_splits(
    setting: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Shrink the split and chunk sizes so a file of a few kilobytes is partitioned like a large one."""
    setting("spark.sql.files.maxPartitionBytes", "1500")
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 40)


@pytest.fixture
def stop_at() -> Callable[..., AbstractContextManager]:
    """Return a context manager that simulates a crash on the nth call to a job step and asserts that the job fails."""

    @contextmanager
    def inject_failure(owner: object, name: str, call: int = 1) -> Iterator[None]:
        original_fn = getattr(owner, name)
        call_counter = itertools.count(1)

        def fail_on_nth_call(*args: object, **kwargs: object) -> object:
            if next(call_counter) == call:
                raise RuntimeError("stopped by the test")
            return original_fn(*args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(owner, name, fail_on_nth_call)
            yield

    return inject_failure
