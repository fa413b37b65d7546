"""Read zipped CSV snapshots of earlier editions.

Spark cannot read ZIP files, so Python extracts them into line-aligned chunks. Spark distributes the chunks across
the cluster regardless of archive size, and handles parsing, type casting and deduplication.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    decode,
    encode,
    get,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    posexplode_outer,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from areascore import schemas
from areascore.distributed.joins import get_latest_per_key
from areascore.distributed.ordering import add_row_number
from areascore.distributed.tasks import register_pickle_by_value, default_num_partitions
from areascore.functions.text import (
    NON_FINITE_TEXTS,
    NULL_TEXT,
    parse_as,
    split_fields,
    unquote,
)
from areascore.operators.selection import nullify_non_finite_values
from areascore.sources.chunks import (
    CORRUPT_ARCHIVE_ERRORS,
    MEMBER_CHUNKS_SCHEMA,
    list_csv_members,
    make_corrupt_archive_marker,
    read_member_chunks,
    stream_archive_chunks,
)
from areascore.vocabulary import CELL_KEY

register_pickle_by_value(__name__)

_LINEAGE_COLUMNS = ("archive_id", "member_no", "line_no")
_PANEL_COLUMNS = schemas.get_column_names(schemas.PANEL)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``archive_id`` and ``path`` of each ZIP file in a directory. IDs increase with modification time."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(directory)
    )
    numbered_df = add_row_number(
        files_df.select("path", "modificationTime"), [], ["modificationTime", "path"]
    )
    return numbered_df.select(col("position").alias("archive_id"), "path")


def parse_archive_lines(archives_df: DataFrame) -> DataFrame:
    """Return one typed row per data line of every CSV member, plus one row per corrupt archive.

    Each input row holds either the archive's ``content`` or the ``path`` to a file of any size. ``reason`` is null for
    a valid line. Otherwise it holds the rejection reason, and ``line`` holds the raw text.
    """
    if "content" in archives_df.columns:
        chunks_df = archives_df.select("archive_id", "content").mapInArrow(
            _unpack_archives, MEMBER_CHUNKS_SCHEMA
        )
        lines_df = _split_lines(
            chunks_df.repartition(default_num_partitions(archives_df.sparkSession))
        )
    else:
        lines_df = _split_lines(stream_archive_chunks(archives_df))
    raw_values = transform(
        split_fields(col("line")),
        lambda value: when(value != NULL_TEXT, unquote(value)),
    )

    typed_columns, has_parse_error = {}, lit(False)
    for idx, field in enumerate(StructType.fromDDL(schemas.PANEL)):
        raw_value = get("texts", col("layout")[idx])
        if isinstance(field.dataType, DoubleType):
            raw_value = when(~raw_value.isin(*NON_FINITE_TEXTS), raw_value)
        typed_columns[field.name] = parse_as(raw_value, field.dataType)
        if not isinstance(field.dataType, StringType):
            has_parse_error |= raw_value.isNotNull() & col(field.name).isNull()
    reason = (
        when(col("member_no").isNull(), "damaged_archive")
        .when(array_contains("layout", -1), "bad_header")
        .when(~is_valid_utf8("line"), "bad_encoding")
        .when(size("texts") != len(_PANEL_COLUMNS), "wrong_field_count")
        .when(has_parse_error, "unreadable_field")
    )
    validated_df = (
        lines_df.withColumn("texts", raw_values)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
    )
    rejected_line = when(col("reason").isNotNull(), make_valid_utf8("line")).alias(
        "line"
    )
    return nullify_non_finite_values(validated_df).select(
        *_LINEAGE_COLUMNS, "reason", rejected_line, *_PANEL_COLUMNS
    )


def get_latest_rows(lines_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by edition and cell, keeping the highest archive ID, then member and line number."""
    valid_df = lines_df.filter(col("reason").isNull()).select(
        *_LINEAGE_COLUMNS, *_PANEL_COLUMNS
    )
    return get_latest_per_key(
        valid_df, ["datum_hamtad", *CELL_KEY], _LINEAGE_COLUMNS
    ).select(*_PANEL_COLUMNS)


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the corrupt archives and invalid lines with their lineage and rejection reason."""
    return lines_df.filter(col("reason").isNotNull()).select(
        *_LINEAGE_COLUMNS, "reason", "line"
    )


def _split_lines(chunks_df: DataFrame) -> DataFrame:
    lines_df = chunks_df.withColumn(
        "layout", _parse_header_layout(col("header"))
    ).select(
        "archive_id",
        "member_no",
        "layout",
        "first_line_no",
        posexplode_outer(split(decode("text", "ISO-8859-1"), r"\r?\n")).alias(
            "offset", "bytes"
        ),
    )
    # Split at the byte level before decoding as UTF-8, so that an invalid byte affects only its own line.
    line = encode("bytes", "ISO-8859-1").cast("string")
    line_no = col("first_line_no") + col("offset")
    data_lines_df = lines_df.filter(
        ~col("bytes").eqNullSafe("") & ~line_no.eqNullSafe(1)
    )
    return data_lines_df.select(
        "archive_id",
        "member_no",
        line_no.alias("line_no"),
        "layout",
        line.alias("line"),
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the zero-based index of each snapshot column in the header, or -1 for a missing column."""
    names = transform(split_fields(header), lambda name: lower(unquote(name)))
    return transform(
        lit(_PANEL_COLUMNS),
        lambda column: array_position(names, column).cast("int") - 1,
    )


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_id, content in zip(batch["archive_id"], batch["content"]):
            yield from _unpack_archive(archive_id.as_py(), content.as_py())


def _unpack_archive(archive_id: int, content: bytes) -> Iterator[pa.RecordBatch]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = list_csv_members(archive)
        # A checksum is only verified at the end of a member, so read the whole archive once before emitting any rows.
        for member in members:
            with archive.open(member) as stream:
                for _ in read_member_chunks(stream, archive_id, 0):
                    pass
    except CORRUPT_ARCHIVE_ERRORS:
        yield make_corrupt_archive_marker(archive_id)
        return
    for member_no, member in enumerate(members, start=1):
        with archive.open(member) as stream:
            yield from read_member_chunks(stream, archive_id, member_no)
