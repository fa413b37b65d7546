"""Column expressions for semicolon-delimited CSV that is stored in a column rather than a file.

Fields are separated by semicolons, text may be double-quoted with inner quotes doubled, numbers use a
decimal comma and ``NA`` represents null. The parsers return null for malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

NULL_TEXT = "NA"
# String representations of non-finite numbers in snapshots.
NON_FINITE_TEXTS = ("Inf", "-Inf", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?:[ \t]*+{_QUOTED_PATTERN})?+[^;\n]*+"


def split_records(content: Column) -> Column:
    """Split file content into non-empty records, preserving line breaks inside quoted fields."""
    text = concat(regexp_replace(content, r"\A\x{FEFF}", ""), lit("\n"))
    lines = regexp_extract_all(text, lit(rf"({FIELD_PATTERN}(?:;{FIELD_PATTERN})*+)\n"))
    return array_remove(
        transform(lines, lambda line: regexp_replace(line, r"\r\z", "")), ""
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(record, lit(";")), lit(f"({FIELD_PATTERN});"))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Unquoted fields are returned unchanged."""
    length = F.length(field)
    unescaped = replace(substring(field, 2, length - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.endswith('"') & (length > 1), unescaped
    ).otherwise(field)


def trim_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional sign, decimal comma and exponent, such as ``1,5e+05``."""
    is_number = text.rlike(r"\A[+-]?[0-9]+(,[0-9]+)?([eE][+-]?[0-9]+)?\z")
    return when(is_number, replace(text, lit(","), lit(".")).try_cast("double"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse text as a double, an integer or a yyyy-mm-dd date. For other types, return it unchanged."""
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return when(
            text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast(data_type)
        )
    return text


def format_decimal(number: Column) -> Column:
    """Format a number with a decimal comma and enough digits to round-trip exactly."""
    return replace(number.cast("string"), lit("."), lit(","))


def replace_non_latin1(text: Column) -> Column:
    """Replace each code point outside ISO-8859-1 with a single question mark."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, text).otherwise(regexp_replace(text, r"[^\x00-\xFF]", "?"))
