"""Read text files and ZIP members of any size into DataFrames with one row per line-aligned chunk.

A task holds only a few chunks in memory, regardless of file size. The chunks are materialized, so downstream stages see
the same chunks and run in parallel, even when the source is a non-splittable compressed stream.
"""

from __future__ import annotations

import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, pairwise
from typing import IO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small
from areascore.distributed.tasks import register_pickle_by_value, default_num_partitions

register_pickle_by_value(__name__)

CHUNK_BYTES = 1024 * 1024
# No valid snapshot has a line this long. A member that does is corrupt and could exhaust a task's memory.
MAX_LINE_BYTES = 64 * CHUNK_BYTES
MEMBER_CHUNKS_SCHEMA = "archive_id bigint, member_no bigint, header string, first_line_no bigint, text binary"
# Exceptions raised by the ZIP reader and its codecs on truncated, modified or encrypted input.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Limits memory use: Parquet is read in batches of thousands of rows, but a batch never spans files.
_CHUNKS_PER_FILE = 16
_MEMBER_TASKS_PER_CORE = 4
_MEMBER_ARROW_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member_no": pa.int64(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.binary(),
    }
)
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StorageError(Exception):
    """Raised on a storage I/O failure. This does not imply a corrupt file, so the task fails and is retried."""


def read_file_chunks(
    spark: SparkSession, location: str, pattern: str = "*"
) -> DataFrame:
    """Materialize a text file or directory as rows of ``file`` and ``text``, ordered by ``split`` and ``chunk_no``.

    Only files whose names match ``pattern`` are read. Spark's text reader divides an uncompressed file into splits, so
    it is read in parallel.
    """
    lines_df = spark.read.text(location, lineSep="\n", pathGlobFilter=pattern).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("line"),
    )
    chunks_df = lines_df.mapInArrow(
        _pack_lines_into_chunks,
        "file string, split bigint, chunk_no bigint, text binary",
    )
    return materialize(chunks_df, "zstd", _CHUNKS_PER_FILE)


def stream_archive_chunks(archives_df: DataFrame) -> DataFrame:
    """Read all CSV members of the ZIP files given by ``archive_id`` and ``path`` as ``MEMBER_CHUNKS_SCHEMA`` rows.

    Members are listed from the archive's central directory alone, then distributed across tasks and streamed directly
    from storage. An archive with any corruption yields a single row that is null except for its ID.
    """
    num_partitions = default_num_partitions(archives_df.sparkSession)
    files_df = archives_df.select("archive_id", "path").repartition(num_partitions)
    members_df = materialize(
        files_df.mapInArrow(
            _list_members, "archive_id bigint, path string, member_no bigint"
        )
    )
    repartitioned_df = members_df.repartition(
        max(min(members_df.count(), _MEMBER_TASKS_PER_CORE * num_partitions), 1)
    )
    chunks_df = materialize(
        repartitioned_df.mapInArrow(_stream_members, MEMBER_CHUNKS_SCHEMA),
        "zstd",
        _CHUNKS_PER_FILE,
    )
    # A checksum is only verified at the end of a member, after its earlier chunks have already been written.
    corrupt_df = broadcast_if_small(
        chunks_df.filter(col("member_no").isNull()).select("archive_id").distinct()
    )
    return chunks_df.join(corrupt_df, "archive_id", "left_anti").unionByName(
        corrupt_df, allowMissingColumns=True
    )


def list_csv_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """List the CSV snapshot members in archive order."""
    return [member for member in archive.infolist() if member.filename.endswith(".csv")]


def read_member_chunks(
    stream: IO[bytes], archive_id: int, member_no: int
) -> Iterator[pa.RecordBatch]:
    """Read one member as ``MEMBER_CHUNKS_SCHEMA`` rows. The header is line 1 and is repeated in every row."""
    header, line_no = None, 1
    while chunk := stream.read(CHUNK_BYTES) + stream.readline(MAX_LINE_BYTES):
        if len(chunk) >= CHUNK_BYTES + MAX_LINE_BYTES:
            raise ValueError("A line has no end")
        if header is None:
            header = (
                chunk.partition(b"\n")[0]
                .decode("utf-8-sig", errors="replace")
                .rstrip("\r")
            )
        yield pa.record_batch(
            [[archive_id], [member_no], [header], [line_no], [chunk]],
            _MEMBER_ARROW_SCHEMA,
        )
        line_no += chunk.count(b"\n")


def make_corrupt_archive_marker(archive_id: int) -> pa.RecordBatch:
    """Return the ``MEMBER_CHUNKS_SCHEMA`` sentinel row that marks an archive as corrupt."""
    return pa.RecordBatch.from_pylist(
        [{"archive_id": archive_id}], _MEMBER_ARROW_SCHEMA
    )


def _pack_lines_into_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunk_counter = count()
    for batch in batches:
        files, splits, lines = batch.columns
        chunk_indices = np.cumsum(pc.binary_length(lines).to_numpy() + 1) // CHUNK_BYTES
        is_new_split = pc.or_(
            pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        boundaries = (
            np.flatnonzero(
                is_new_split.to_numpy(zero_copy_only=False)
                | (np.diff(chunk_indices) > 0)
            )
            + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            text = b"\n".join([*lines[start:stop].to_numpy(zero_copy_only=False), b""])
            lineage = {"file": files.slice(start, 1), "split": splits.slice(start, 1)}
            yield pa.record_batch(
                {**lineage, "chunk_no": [next(chunk_counter)], "text": [text]}
            )


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive_row in (row for batch in batches for row in batch.to_pylist()):
        try:
            with _open_archive(archive_row["path"]) as archive:
                num_members = len(list_csv_members(archive))
        except CORRUPT_ARCHIVE_ERRORS:
            # Emit one placeholder member: streaming it hits the same error and marks the archive as corrupt.
            num_members = 1
        if num_members:
            yield pa.RecordBatch.from_pylist(
                [{**archive_row, "member_no": idx + 1} for idx in range(num_members)]
            )


def _stream_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members_by_archive = (
            pa.table(batch)
            .group_by(["archive_id", "path"])
            .aggregate([("member_no", "list")])
        )
        for archive_row in members_by_archive.to_pylist():
            try:
                with _open_archive(archive_row["path"]) as archive:
                    members = list_csv_members(archive)
                    for member_no in archive_row["member_no_list"]:
                        with archive.open(members[member_no - 1]) as stream:
                            yield from read_member_chunks(
                                stream, archive_row["archive_id"], member_no
                            )
            except CORRUPT_ARCHIVE_ERRORS:
                yield make_corrupt_archive_marker(archive_row["archive_id"])


@contextmanager
def _open_archive(path: str) -> Iterator[zipfile.ZipFile]:
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", path
    ).groups("")
    with _wrap_storage_errors(path):
        filesystem, fs_path = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"
        )
        file = filesystem.open_input_file(fs_path)
    with file, zipfile.ZipFile(_StorageFileWrapper(file, path)) as archive:
        yield archive


@contextmanager
def _wrap_storage_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (OSError, pa.ArrowException) as error:
        raise StorageError(f"Could not read {path}") from error


class _StorageFileWrapper:
    """A seekable file that raises ``StorageError`` on failed reads, so they are not mistaken for corruption."""

    def __init__(self, file: pa.NativeFile, path: str) -> None:
        self._file, self._path = file, path
        self.seek = file.seek
        self.seekable = file.seekable
        self.tell = file.tell

    def read(self, size: int = -1) -> bytes:
        remaining = self._file.size() - self.tell()
        with _wrap_storage_errors(self._path):
            return (
                self._file.read(remaining if size < 0 else min(size, remaining))
                if remaining > 0
                else b""
            )
