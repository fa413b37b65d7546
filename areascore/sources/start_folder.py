"""Load the start folder's hand-edited, semicolon-delimited files, each as a table named after the file.

All files are parsed together regardless of their headers, and large ones, such as key tables, are split across tasks.
Cells are read as strings to preserve the leading zeros of padded codes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import quote as percent_encode
from urllib.parse import unquote as percent_decode

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    substring_index,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from areascore import schemas
from areascore.distributed.files import SharedPath
from areascore.distributed.scratch import materialize, create_scratch_dir
from areascore.distributed.summaries import broadcast_if_small, collect_bounded
from areascore.functions.text import (
    NULL_TEXT,
    parse_as,
    parse_decimal,
    split_fields,
    split_records,
    trim_blanks,
    unquote,
)
from areascore.sources.chunks import read_file_chunks
from areascore.sources.csv_records import HAND_EDITED_DIALECT, split_numbered_records

FILE_PATTERN = "start*.csv"


def unpack_files(files_df: DataFrame) -> str:
    """Write rows of ``file_name`` and ``content`` as files in a scratch directory, and return its URI.

    Executors write the contents. File names are percent-encoded, since storage systems may reject some characters.
    """
    root = SharedPath(files_df.sparkSession, create_scratch_dir(files_df.sparkSession))
    staging_dir = root / "parts"
    output_dir = root / "files"
    files_df.select("file_name", "content").write.partitionBy("file_name").text(
        staging_dir.uri
    )
    output_dir.make_folder()
    for partition in staging_dir.names():
        (part_file,) = (staging_dir / partition).names()
        file_name = percent_decode(partition.partition("=")[2])
        (staging_dir / partition / part_file).move_to(
            output_dir / percent_encode(file_name, safe="")
        )
    return output_dir.uri


class StartTables:
    """Tables parsed from start files, given as rows of ``file_name``, zero-based ``record_no`` and ``record``."""

    def __init__(self, records_df: DataFrame) -> None:
        table_name = regexp_replace("file_name", r"\.csv\z", "").alias("table_name")
        fields = transform(split_fields(col("record")), _unquote_field)
        row_no = col("record_no").cast("bigint").alias("row_no")
        parsed_df = materialize(
            records_df.select(table_name, row_no, fields.alias("fields"))
        )
        headers_df = parsed_df.filter(col("row_no") == 0).select(
            "table_name", col("fields").alias("header")
        )
        self._headers = broadcast_if_small(headers_df)
        self._records = parsed_df.filter(col("row_no") > 0).join(
            self._headers, "table_name"
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, pattern: str = FILE_PATTERN
    ) -> StartTables:
        """Load the UTF-8 files in ``folder`` whose names match ``pattern``; percent-encoded names are decoded."""
        # Spark returns file paths as URIs, which adds a second layer of percent-encoding.
        stored_name = _percent_decode(substring_index("file", "/", -1))
        records_df = split_numbered_records(
            read_file_chunks(spark, folder, pattern), HAND_EDITED_DIALECT
        )
        return cls(records_df.withColumn("file_name", _percent_decode(stored_name)))

    @classmethod
    def from_table(cls, files_df: DataFrame) -> StartTables:
        """Load files from a DataFrame with one row of ``file_name`` and ``content`` per file."""
        records = posexplode(split_records(col("content"))).alias("record_no", "record")
        return cls(files_df.select("file_name", records))

    def cells(self) -> DataFrame:
        """Return one row per cell of every table, with its numeric value where it can be parsed."""
        exploded_df = self._records.select(
            "table_name", "row_no", "fields", posexplode("header").alias("at", "name")
        )
        cell = _cell_value(col("at"))
        return exploded_df.select(
            "table_name",
            "row_no",
            (col("at") + 1).alias("column_no"),
            col("name").alias("column_name"),
            cell.alias("cell"),
            parse_decimal(cell).alias("number"),
        )

    def ragged_records(self) -> DataFrame:
        """Return the records whose field count differs from their header's."""
        actual_count = size("fields")
        expected_count = size("header")
        return self._records.filter(actual_count != expected_count).select(
            "table_name",
            "row_no",
            when(actual_count < expected_count, "too_few_fields")
            .otherwise("too_many_fields")
            .alias("issue"),
            actual_count.alias("found"),
            expected_count.alias("expected"),
        )

    def select(self, table_name: str, columns: Sequence[str]) -> DataFrame:
        """Select ``row_no`` and ``columns``, ignoring header case and padding. Missing columns are null."""
        normalized_header = transform("header", lambda name: lower(trim_blanks(name)))
        selected_cols = (
            _cell_value(
                array_position(normalized_header, name.lower()).cast("int") - 1
            ).alias(name)
            for name in columns
        )
        return self._records.filter(col("table_name") == table_name).select(
            "row_no", *selected_cols
        )

    def headers(self) -> dict[str, list[str]]:
        """Return each table's trimmed column names, keyed by table name."""
        trimmed_df = self._headers.withColumn(
            "header", transform("header", trim_blanks)
        )
        return dict(collect_bounded(trimmed_df, "start files"))

    def tables(self) -> dict[str, DataFrame]:
        """Return one DataFrame per file, with the columns of its header, keyed by table name."""
        return {
            table_name: self._records.filter(col("table_name") == table_name).select(
                *(
                    _cell_value(lit(index)).alias(name)
                    for index, name in enumerate(header)
                )
            )
            for table_name, header in self.headers().items()
        }

    def register_views(self) -> None:
        """Register each table as a temporary view under its name."""
        for table_name, df in self.tables().items():
            df.createOrReplaceTempView("`" + table_name.replace("`", "``") + "`")


def read_hand_edited_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one hand-edited file with an explicit schema. ``line_no`` numbers its records; unparseable cells are null."""
    start_tables = StartTables(
        split_numbered_records(
            read_file_chunks(spark, path), HAND_EDITED_DIALECT
        ).withColumn("file_name", lit("file"))
    )
    target_schema = StructType.fromDDL(schema)
    column_names = schemas.get_column_names(schema, headers)
    schemas.require_columns(
        ["line_no", *start_tables.headers().get("file", [])], column_names, path
    )
    records_df = start_tables.select("file", column_names).toDF(
        "row_no", *target_schema.names
    )
    raw_df = records_df.withColumn("line_no", col("row_no").cast("string"))
    return raw_df.select(
        *(
            parse_as(col(field.name), field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def _percent_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and any whitespace around them. Unquoted fields are left unchanged."""
    trimmed = trim_blanks(field)
    return when(unquote(trimmed) != trimmed, unquote(trimmed)).otherwise(field)


def _cell_value(index: Column) -> Column:
    text = trim_blanks(get("fields", index))
    return when(~text.isin("", NULL_TEXT), text)
