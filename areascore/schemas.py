"""Schemas of the input tables and of the output tables read by other tools."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

OBSERVATIONS = (
    "kpi string, municipality_id string, municipality string, municipality_type string, gender string, "
    "year int, value double"
)
REVISIONS = f"revision_id bigint, {OBSERVATIONS}, withdrawn boolean, published_at timestamp_ntz, received_at timestamp_ntz"
RESPONSES = "response_id bigint, request_id bigint, kpi string, requested_at timestamp_ntz, http_status int, body string"
RECORDING = "answer_id bigint, kpi string, page bigint, http_status int, body string"
ARCHIVES = "archive_id bigint, file_name string, content binary"
COUNTY_KEYS = (
    "lan_kod bigint, lan_kod_s string, lan_bokstav string, lan_namn string, stat_lan_namn string, "
    "source_lan_namn string"
)
MUNICIPALITY_KEYS = (
    "kommun_kod_s string, kommun_namn string, lan_kod_s string, lan_namn string"
)
AREA_PARENTS = "municipality_id bigint, parent_id bigint"
CATALOG = (
    "line_no bigint, indikator_id string, indikator_namn string, aspekt string, tema string, del string, "
    "omvand_skala int, log int, sortering int, tillagd_datum date"
)
TAXONOMY = "aspekt string, tema string, del string, sortering int"
WEIGHTS = "level string, name string, weight double"
WEIGHT_SHEET = f"line_no bigint, {WEIGHTS}"
START_FILES = "file_name string, content string"

PANEL = (
    "kpi string, gender string, year int, municipality string, municipality_type string, value double, "
    "lagar int, maxar int, kon_ford int, municipality_id bigint, region_group bigint, kpi_text string, "
    "del string, tema string, aspekt string, log int, omvand_skala int, datum_hamtad date"
)
REPORT = (
    "indikator_name string, number string, region string, kon string, ar int, varde double, del string, "
    "tema string, aspekt string, kon_ford int, maxar int, lagar int, log int, omvand_skala int, omrade_typ string"
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing a required column."""


def get_column_names(
    schema: str, headers: Mapping[str, str] | None = None
) -> list[str]:
    """Return the column names of one of the schemas above, mapped to source column names by ``headers`` if given."""
    names = [field.split()[0] for field in schema.split(",")]
    return [(headers or {}).get(name, name) for name in names]


def require_columns(
    actual: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise if a required column is missing, since Spark would silently read it as nulls. Case-insensitive."""
    present = {name.lower() for name in actual}
    if missing := [name for name in required if name.lower() not in present]:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )
