"""Materialize intermediate results in the cluster's shared checkpoint directory.

A result that several steps read is written once as Parquet. Unlike a cache, it survives executor loss,
supports column pruning, and gives Spark accurate size statistics for join planning.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from areascore.distributed.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[SharedPath] | None] = ContextVar(
    "scratch folders", default=None
)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage. It is deleted when the application or ``scratch_scope`` exits."""
    scratch_dir = (
        SharedPath(spark, get_checkpoint_root(spark)) / f"areascore-{uuid.uuid4().hex}"
    )
    filesystem, path = scratch_dir.resolve()
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    if (scoped_dirs := _scoped_scratch_dirs.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.uri


def materialize(
    rows: DataFrame, compression: str | None = None, rows_per_file: int = 0
) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a scan of the files. Set ``rows_per_file`` for wide rows."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        scratch_dir, compression=compression
    )
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the ``with`` block when it exits.

    Use this for jobs and micro-batches that write their results elsewhere. DataFrames built inside the block must not
    be used after it exits.
    """
    scoped_dirs: list[SharedPath] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            filesystem, path = scratch_dir.resolve()
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_temp_root()


@cache
def _get_temp_root() -> str:
    """Create one temporary directory per process, deleted on exit. Does not modify the caller's session."""
    temp_dir = tempfile.mkdtemp(prefix="areascore-")
    atexit.register(partial(shutil.rmtree, temp_dir, ignore_errors=True))
    return f"file:{temp_dir}"
