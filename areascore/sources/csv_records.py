"""Read semicolon-delimited CSV in parallel, even a single file, preserving quoted newlines and dropping no records.

Spark's reader either splits a file at every newline or reads it in a single task. The difficulty is that a chunk alone
does not show whether it starts inside a quoted field. Each chunk is therefore parsed speculatively for both start
states (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019), and a prefix scan over the summaries, a few numbers per
megabyte, resolves the actual state. The only text shuffled is the fragments of records that span chunk boundaries.

In an exported file, a quote opens a field only at the field's start, and only if its closing quote ends that field. A
line truncated inside a quoted field therefore does not corrupt the lines after it. A hand-edited file may have
whitespace before a quoted field and anything after it, and its empty lines are skipped.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    desc,
    encode,
    first,
    from_csv,
    is_valid_utf8,
    lag,
    last,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from areascore import schemas
from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_fits, collect_bounded
from areascore.functions.text import FIELD_PATTERN, NON_FINITE_TEXTS, parse_as
from areascore.sources.semicolon_csv import FIELD_DIALECT

OK = "ok"

_CHUNK_KEY = ("file", "split", "chunk_no")
# A single-byte charset preserves invalid UTF-8 bytes until the record that contains them is validated.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_UP_TO_QUOTE_PATTERN = r'(?:[^"]++|"")*+"'
_FIELD_END_PATTERN = r"(?=;|\r?\n)"
# Padding added around a chunk to complete a quoted field that starts in the previous chunk or ends in the next.
_OPENING, _CLOSING = '"', '"\n'
_MAX_HEADER_BYTES = 1 << 16


@dataclass(frozen=True)
class Dialect:
    """CSV dialect regexes: ``record`` captures the next record, and ``after_quote`` must follow a closing quote."""

    record: str
    after_quote: str

    def pieces(self, starts_inside: Column, ends_inside: Column) -> Column:
        """Split a chunk's ``body`` at record boundaries."""
        prefix = when(starts_inside, _OPENING).otherwise("")
        suffix = when(ends_inside, _CLOSING).otherwise("")
        return regexp_extract_all(concat(prefix, "body", suffix), lit(self.record))


EXPORTED_DIALECT = Dialect(
    rf'((?:[^"\n]++|(?<![^;\n])"{_UP_TO_QUOTE_PATTERN}{_FIELD_END_PATTERN}|")*+\n)',
    _FIELD_END_PATTERN,
)
HAND_EDITED_DIALECT = Dialect(
    rf"\G(?:\r?\n)*+({FIELD_PATTERN}(?:;{FIELD_PATTERN})*+\n)", ""
)


def split_numbered_records(chunks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Split materialized chunks into rows of ``file``, ``record_no`` and ``record`` text. The header is record 0."""
    boundaries_df = materialize(
        _resolve_chunk_boundaries(_summarize_chunks(chunks_df, dialect)).drop("header")
    )
    return _extract_records(
        chunks_df.join(broadcast_if_fits(boundaries_df), list(_CHUNK_KEY)), dialect
    )


def read_records(chunks_df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Parse and validate each data record, returning it with its ``file``, one-based ``record_no`` and ``verdict``.

    ``chunks_df`` holds materialized chunks, as returned by ``read_file_chunks``. The verdict is ``field_count`` if the
    record is an empty line or its field count differs from the header's; otherwise ``unreadable`` if it is not valid
    UTF-8 or has an unparseable number or date; otherwise ``ok``. Valid records populate the columns of ``schema``, and
    invalid ones keep their raw text in ``record``. Empty strings, ``NA`` and non-finite numbers become null.

    Each header must contain all schema columns, in any order and case; ``source_name`` identifies the input in errors.
    """
    boundaries_df = materialize(
        _resolve_chunk_boundaries(_summarize_chunks(chunks_df, EXPORTED_DIALECT))
    )
    headers = [
        header
        for (header,) in collect_bounded(
            boundaries_df.select("header").distinct(), "different headers"
        )
    ]
    parsed_dfs = []
    for header in headers or [b""]:
        column_names = next(
            csv.reader(
                header.decode("utf-8-sig", "replace").lower().splitlines(),
                delimiter=";",
            ),
            [],
        )
        schemas.require_columns(
            column_names, schemas.get_column_names(schema), source_name
        )
        same_header_df = broadcast_if_fits(
            boundaries_df.filter(col("header") == header).drop("header")
        )
        records_df = _extract_records(
            chunks_df.join(same_header_df, list(_CHUNK_KEY)), EXPORTED_DIALECT
        )
        parsed_dfs.append(
            _judge(records_df.filter(col("record_no") > 0), column_names, schema)
        )
    return reduce(DataFrame.unionByName, parsed_dfs)


def _summarize_chunks(chunks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Summarize each chunk for both start states: ``outside`` and ``inside`` quotes.

    ``alone`` counts the records that end in the chunk if no quoted field can continue into the next chunk, and
    ``continued`` counts them if one can. ``closes`` indicates whether a quoted field carried over from the previous
    chunk is properly closed; it is null if the field spans the whole chunk.
    """

    def count_record_ends(starts_inside: bool) -> Column:
        count_without_closing, count_with_closing = (
            size(dialect.pieces(lit(starts_inside), lit(ends_inside)))
            for ends_inside in (False, True)
        )
        return struct(
            count_without_closing.alias("alone"),
            (count_with_closing - 1).alias("continued"),
        )

    body = col("body")
    closes_quote = when(
        body.rlike(rf"\A{_UP_TO_QUOTE_PATTERN}"),
        body.rlike(rf"\A{_UP_TO_QUOTE_PATTERN}{dialect.after_quote}"),
    )
    first_line = substring(substring_index(body, "\n", 1), 1, _MAX_HEADER_BYTES)
    return chunks_df.withColumn(
        "body", decode("text", _BYTE_PRESERVING_CHARSET)
    ).select(
        *_CHUNK_KEY,
        encode(first_line, _BYTE_PRESERVING_CHARSET).alias("first_line"),
        closes_quote.alias("closes"),
        count_record_ends(False).alias("outside"),
        when(~closes_quote.eqNullSafe(False), count_record_ends(True)).alias("inside"),
    )


def _resolve_chunk_boundaries(summaries_df: DataFrame) -> DataFrame:
    """Determine whether each chunk starts and ends inside quotes, and how many records end ``before`` and within it."""
    asc_window = Window.partitionBy("file").orderBy("split", "chunk_no")
    desc_window = Window.partitionBy("file").orderBy(desc("split"), desc("chunk_no"))
    preceding_window, following_window = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )

    def ends_inside_quotes(start_state: str) -> Column:
        has_open_quote = col(start_state)["continued"] < col(start_state)["alone"]
        return coalesce(
            has_open_quote & last("closes", ignorenulls=True).over(following_window),
            lit(False),
        ).cast("int")

    # A chunk preserves the quote state, flips it, or resets it to a fixed value regardless of the start state. Its end
    # state is therefore the state after the most recent reset, inverted once for each flip since then.
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    last_reset_state = last(
        when(from_outside == from_inside, from_outside + col("flips")), ignorenulls=True
    )
    record_counts = when(col("starts_inside"), col("inside")).otherwise(col("outside"))
    return (
        summaries_df.withColumns(
            {
                "from_outside": ends_inside_quotes("outside"),
                "from_inside": ends_inside_quotes("inside"),
            }
        )
        .withColumn("flips", count_if(from_outside > from_inside).over(asc_window))
        .withColumn(
            "ends_inside",
            (zeroifnull(last_reset_state.over(asc_window)) + col("flips")) % 2 == 1,
        )
        .withColumn("starts_inside", lag("ends_inside", default=False).over(asc_window))
        .withColumn(
            "ends",
            when(col("ends_inside"), record_counts["continued"]).otherwise(
                record_counts["alone"]
            ),
        )
        .withColumn("before", zeroifnull(F.sum("ends").over(preceding_window)))
        .withColumn("header", first("first_line").over(asc_window))
        .select(*_CHUNK_KEY, "header", "starts_inside", "ends_inside", "before", "ends")
    )


def _extract_records(resolved_chunks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return each ``record`` without its line terminator, reassembling records that span chunks."""
    fragment_idx = col("at")
    fragment = col("piece")
    is_continuation = (fragment_idx == 0) & col("starts_inside")
    is_unfinished = fragment_idx == col("ends")

    def explode_fragments(chunks_df: DataFrame) -> DataFrame:
        fragments = posexplode(
            dialect.pieces(col("starts_inside"), col("ends_inside"))
        ).alias("at", "piece")
        decoded_df = chunks_df.withColumn(
            "body", decode("text", _BYTE_PRESERVING_CHARSET)
        )
        fragments_df = decoded_df.select(
            *_CHUNK_KEY, "starts_inside", "before", "ends", fragments
        )
        return fragments_df.withColumn("record_no", col("before") + fragment_idx)

    prefix_len = is_continuation.cast("int") * len(_OPENING)
    suffix_len = is_unfinished.cast("int") * len(_CLOSING)
    unpadded = substring(
        fragment, prefix_len + 1, length(fragment) - prefix_len - suffix_len
    ).alias("bare")
    sorted_fragments = sort_array(collect_list(struct("split", "chunk_no", unpadded)))
    reassembled_df = (
        explode_fragments(
            resolved_chunks_df.filter(col("starts_inside") | col("ends_inside"))
        )
        .filter(is_continuation | is_unfinished)
        .groupBy("file", "record_no")
        .agg(array_join(sorted_fragments["bare"], "").alias("piece"))
    )
    complete_df = (
        explode_fragments(resolved_chunks_df)
        .filter(~is_continuation & ~is_unfinished)
        .select(*reassembled_df.columns)
    )
    raw_bytes = encode(fragment, _BYTE_PRESERVING_CHARSET)
    record = substring(
        raw_bytes,
        1,
        length(raw_bytes) - when(fragment.endswith("\r\n"), 2).otherwise(1),
    ).cast("string")
    return complete_df.union(reassembled_df).select(
        "file", "record_no", record.alias("record")
    )


def _judge(records_df: DataFrame, header: list[str], schema: str) -> DataFrame:
    raw_schema = ", ".join(
        [*(f"field_{idx} string" for idx in range(len(header))), "corrupt string"]
    )
    options = {
        **FIELD_DIALECT,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "corrupt",
    }
    typed_columns = {}
    has_parse_error = ~is_valid_utf8("record")
    for field in StructType.fromDDL(schema):
        raw_value = col("fields")[f"field_{header.index(field.name.lower())}"]
        if isinstance(field.dataType, DoubleType):
            raw_value = when(~raw_value.isin(*NON_FINITE_TEXTS), raw_value)
        typed_columns[field.name] = parse_as(raw_value, field.dataType)
        if not isinstance(field.dataType, StringType):
            has_parse_error |= raw_value.isNotNull() & col(field.name).isNull()
    has_wrong_field_count = col("fields.corrupt").isNotNull() | (col("record") == "")
    is_valid = col("verdict") == OK
    return (
        records_df.withColumn("fields", from_csv("record", raw_schema, options))
        .withColumns(typed_columns)
        .withColumn(
            "verdict",
            when(has_wrong_field_count, "field_count")
            .when(has_parse_error, "unreadable")
            .otherwise(OK),
        )
        .withColumn("record", when(~is_valid, make_valid_utf8("record")))
        .withColumns({name: when(is_valid, col(name)) for name in typed_columns})
        .select("file", "record_no", "verdict", "record", *typed_columns)
    )
