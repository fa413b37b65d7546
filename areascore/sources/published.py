"""Versioned outputs with atomic commits.

Spark writes each version to a new directory. Once the write has succeeded, a numbered manifest that lists the
current directories is committed by an atomic rename::

    <location>/data/<id>/...
    <location>/versions/00000007.json

A failed run leaves the previous version current. Published files are never modified or deleted, so concurrent
readers are safe too. Each location supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from areascore.distributed.files import SharedPath
from areascore.distributed.joins import matches_any_key, null_safe_join
from areascore.distributed.summaries import (
    broadcast_if_fits,
    collect_bounded,
    materialize_summary,
    create_local_df,
)
from areascore.sources.buckets import BucketSpec

logger = logging.getLogger(__name__)

# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Bounds the read plan, which has one scan for each write that still contains a current partition.
MAX_LIVE_WRITES = 8


@dataclass(frozen=True)
class Version:
    """The manifest of one version: its directories under ``data``, input fingerprint (``stamp``) and write metrics."""

    number: int
    folders: list[str]
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    stamp: str | None = None
    buckets: Sequence | None = None
    metrics: dict = field(default_factory=dict)


class VersionedLocation:
    """The version history of one storage location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._data = SharedPath(spark, location) / "data"
        self._notes = SharedPath(spark, location) / "versions"

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._notes.names())

    def current(self, fingerprint: str | None = None) -> Version:
        """Return the current version, or the latest one with the given input fingerprint."""
        for name in reversed(self._notes.names()):
            version = Version(**json.loads((self._notes / name).read_text()))
            if fingerprint in (None, version.stamp):
                return version
        raise FileNotFoundError(f"Nothing has been published at {self.location}")

    def stamp(self) -> str | None:
        """Return the current version's input fingerprint, or None if it has none or nothing is published."""
        return self.current().stamp if self.exists() else None

    def unused_folders(self) -> list[str]:
        """List the directories of older versions and failed runs, for the storage retention policy to expire."""
        live_write_ids = {_parse_write_id(folder) for folder in self.current().folders}
        return [
            (self._data / name).uri
            for name in self._data.names()
            if name not in live_write_ids
        ]

    def _next_number(self) -> int:
        return self.current().number + 1 if self.exists() else 1

    def _commit(self, version: Version) -> None:
        temp_path = self._notes / f"_{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(asdict(version)))
        temp_path.move_to(self._notes / f"{version.number:08d}.json")
        logger.info("Published version %d of %s", version.number, self.location)


class PublishedFolder(VersionedLocation):
    """A versioned directory of files in any format, overwritten atomically."""

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a directory to write to, and commit it if the block exits without an error."""
        version = Version(self._next_number(), [uuid.uuid4().hex])
        yield (self._data / version.folders[0]).uri
        self._commit(version)

    def folder(self) -> str:
        """Return the current version's directory, which contains no files from other versions."""
        return (self._data / self.current().folders[0]).uri


class PublishedTable(VersionedLocation):
    """A versioned table of compressed Parquet files, overwritten in full or by partition."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._opened: dict[str, tuple[list[str], DataFrame]] = {}

    def read(self, fingerprint: str | None = None) -> DataFrame:
        """Read the current version, or the latest one with the given input fingerprint, using its stored schema."""
        version = self.current(fingerprint)
        return self._scan(version, version.folders)

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read the current partitions referenced by ``keys_df``. Writes that contain none of them are not opened."""
        version = self.current()
        partition_values = collect_partition_values(keys_df, version.partition_by)
        return self._scan(
            version,
            [
                folder
                for folder in version.folders
                if _parse_partition_values(folder) in partition_values
            ],
        )

    def partitions(self) -> DataFrame:
        """Return the current partition values. They come from the manifest, so no data files are read."""
        version = self.current()
        schema = StructType.fromJson(version.schema)
        partition_cols = version.partition_by
        records = [
            dict(zip(partition_cols, _parse_partition_values(folder)))
            for folder in version.folders
        ]
        raw_df = create_local_df(
            self.spark,
            records,
            StructType([StructField(name, StringType()) for name in partition_cols]),
        )
        return materialize_summary(
            raw_df.withColumns(
                {
                    name: col(name).try_cast(schema[name].dataType)
                    for name in partition_cols
                }
            )
        )

    def create_if_missing(
        self, schema: StructType, partition_by: Sequence[str] = ()
    ) -> PublishedTable:
        """Commit an empty first version if the table does not exist yet."""
        if not self.exists():
            self._commit(Version(1, [], schema.jsonValue(), partition_by))
        return self

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        fingerprint: str | None = None,
        *,
        is_sorted: bool = False,
        is_gathered: bool = False,
        buckets: BucketSpec | None = None,
        metrics: Mapping[str, Column] | None = None,
    ) -> PublishedTable:
        """Overwrite the whole table with ``df``. String partition columns must not be null.

        Row order is preserved if there is no ``partition_by``, or if the rows are sorted by those columns first.
        Set ``is_gathered`` to skip the shuffle when each task already holds only a few table partitions.
        An unpartitioned table can have ``buckets``, which readers reuse without a shuffle. ``metrics`` are aggregates
        over all rows; they are computed during the write and stored in the manifest.
        """
        if buckets and partition_by:
            raise ValueError("A table has either partitions or buckets")
        version_number = self._next_number()
        observation = Observation()
        output_df = (
            df if is_sorted or is_gathered else _rebalance_for_write(df, partition_by)
        )
        if metrics:
            # Observe after the last shuffle so that retried tasks are counted only once.
            output_df = output_df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        folders = self._write(output_df, partition_by, buckets)
        metric_values = observation.get if metrics else {}
        self._commit(
            Version(
                version_number,
                folders,
                df.schema.jsonValue(),
                partition_by,
                fingerprint,
                buckets,
                metric_values,
            )
        )
        return self

    def clear(self, schema: StructType) -> PublishedTable:
        """Commit an empty version without running a Spark job."""
        self._commit(Version(self._next_number(), [], schema.jsonValue()))
        return self

    def buckets(self) -> BucketSpec | None:
        """Return the current version's bucket spec, or None if it is not bucketed."""
        stored_spec = self.current().buckets
        return BucketSpec(*stored_spec) if stored_spec else None

    def replace_matching(
        self, keys_df: DataFrame, df: DataFrame, fingerprint: str | None = None
    ) -> PublishedTable:
        """Atomically delete the rows that match ``keys_df`` on all of its columns and insert ``df``.

        ``keys_df`` must be materialized, include the partition columns and cover every row of ``df``.
        The partitions it references are read and rewritten. The operation is idempotent. Whenever the table would
        span more than ``MAX_LIVE_WRITES`` writes, the live partitions of the smallest are compacted into this one.
        """
        previous = self.current()
        if not previous.partition_by or not set(previous.partition_by) <= set(
            keys_df.columns
        ):
            raise ValueError(
                f"{self.location} must be partitioned by some of the columns {keys_df.columns}"
            )
        affected_partitions = collect_partition_values(keys_df, previous.partition_by)
        if not affected_partitions:
            return self
        stale_folders = [
            folder
            for folder in previous.folders
            if _parse_partition_values(folder) in affected_partitions
        ]
        unchanged_folders = [
            folder
            for folder in previous.folders
            if _parse_partition_values(folder) not in affected_partitions
        ]
        df = _rebalance_for_write(df, previous.partition_by)
        if stale_folders and len(keys_df.columns) > len(previous.partition_by):
            unmatched_df = null_safe_join(
                self._scan(previous, stale_folders),
                broadcast_if_fits(keys_df),
                keys_df.columns,
                "left_anti",
            )
            df = unmatched_df.unionByName(df)
        if writes_to_compact := _select_writes_to_compact(unchanged_folders):
            df = self._scan(
                previous,
                [
                    folder
                    for folder in unchanged_folders
                    if _parse_write_id(folder) in writes_to_compact
                ],
            ).unionByName(df)
            unchanged_folders = [
                folder
                for folder in unchanged_folders
                if _parse_write_id(folder) not in writes_to_compact
            ]
        new_folders = self._write(df, previous.partition_by)
        self._commit(
            Version(
                previous.number + 1,
                unchanged_folders + new_folders,
                previous.schema,
                previous.partition_by,
                fingerprint,
            )
        )
        return self

    def _write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        buckets: BucketSpec | None = None,
    ) -> list[str]:
        folders = [uuid.uuid4().hex]
        if buckets:
            buckets.write(df, self._data / folders[0])
        else:
            df.write.partitionBy(*partition_by).parquet(
                (self._data / folders[0]).uri, compression="zstd"
            )
        for _ in partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in (self._data / folder).names()
            ]
        return folders

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if version.buckets:
            return BucketSpec(*version.buckets).read(self._data / folders[0], schema)
        live_write_ids = set(map(_parse_write_id, version.folders))
        self._opened = {
            write_id: entry
            for write_id, entry in self._opened.items()
            if write_id in live_write_ids
        }

        def scan_write(write_id: str, write_folders: list[str]) -> DataFrame:
            # Spark starts a task per input path, so pass the top-level directories and rely on partition pruning.
            top_level_paths = sorted(
                {
                    (self._data / "/".join(folder.split("/")[:2])).uri
                    for folder in write_folders
                }
            )
            df = self._open(write_id, top_level_paths, schema)
            is_nested = len(version.partition_by) > 1
            return (
                df.filter(
                    matches_any_key(
                        version.partition_by,
                        map(_parse_partition_values, write_folders),
                    )
                )
                if is_nested
                else df
            )

        scans = [
            scan_write(write_id, list(write_folders))
            for write_id, write_folders in groupby(sorted(folders), _parse_write_id)
        ]
        if not scans:
            return create_local_df(self.spark, [], schema)
        string_partition_cols = [
            name
            for name in version.partition_by
            if isinstance(schema[name].dataType, StringType)
        ]
        return reduce(DataFrame.unionByName, scans).select(
            *(
                (
                    coalesce(name, lit("")).alias(name)
                    if name in string_partition_cols
                    else name
                )
                for name in schema.names
            )
        )

    def _open(self, write_id: str, paths: list[str], schema: StructType) -> DataFrame:
        """Load the given paths of a write. Published files are immutable, so the file listing is cached."""
        if write_id not in self._opened or self._opened[write_id][0] != paths:
            reader = self.spark.read.schema(schema).option(
                "basePath", (self._data / write_id).uri
            )
            self._opened[write_id] = paths, reader.parquet(*paths)
        return self._opened[write_id][1]


@dataclass(frozen=True)
class Store:
    """The root directory for named job outputs."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        """Return the path of a named output."""
        return f"{self.location.rstrip('/')}/{name}"

    def table(self, name: str) -> PublishedTable:
        """Return a handle to a table, which need not exist yet."""
        return PublishedTable(self.spark, self.path(name))

    def delivery(self, name: str) -> PublishedFolder:
        """Return a handle to an export directory for other tools, which need not exist yet."""
        return PublishedFolder(self.spark, self.path(name))


def collect_partition_values(
    keys_df: DataFrame, partition_by: Sequence[str]
) -> set[tuple[str, ...]]:
    """Collect the distinct partition values of ``keys_df`` as strings. Nulls become empty strings."""
    values_df = keys_df.select(*(col(name).cast("string") for name in partition_by))
    # A local relation can be collected without a Spark job, as long as no shuffle is needed.
    rows = collect_bounded(
        values_df if keys_df.isLocal() else values_df.distinct(), "partitions"
    )
    return {tuple(value or "" for value in row) for row in rows}


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Coalesce small partitions into few files, and split skewed ones across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _select_writes_to_compact(folders: Sequence[str]) -> set[str]:
    """Return the half of the writes with the fewest live partitions once ``MAX_LIVE_WRITES`` is reached."""
    writes_by_size = [
        write_id for write_id, _ in Counter(map(_parse_write_id, folders)).most_common()
    ]
    return (
        set(writes_by_size[MAX_LIVE_WRITES // 2 :])
        if len(writes_by_size) >= MAX_LIVE_WRITES
        else set()
    )


def _parse_write_id(folder: str) -> str:
    return folder.split("/")[0]


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    values = (segment.partition("=")[2] for segment in folder.split("/")[1:])
    return tuple(
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )
