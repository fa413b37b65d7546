"""Tests for reading the statistics service as a table, using a fake service that logs each fetch to a directory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pytest

from areascore import Rules
from areascore.distributed.tasks import register_pickle_by_value
from areascore.sources.service_table import PUSHDOWN_SETTING, read_service_table
from tests.building import catalog, make_catalog_line, collect_as_dict

register_pickle_by_value(__name__)

RULES = Rules(first_year=2016, last_year=2021)
CELL_KEY = ("kpi", "municipality_id", "year")


@dataclass(frozen=True)
class CountingService:
    log: Path

    def pages(self, kpi):
        if kpi == "unlisted":
            raise LookupError(kpi)
        return ["0101", "0102"]

    def fetch(self, kpi, page, first_year, last_year):
        (self.log / uuid.uuid4().hex).touch()
        if kpi == "flaky" and page == "0102":
            raise TimeoutError
        # Return one extra year beyond the requested range.
        area_fields = {
            "municipality_id": page,
            "municipality": "Alfa",
            "municipality_type": "K",
            "gender": "T",
        }
        return pd.DataFrame(
            [
                area_fields | {"year": year, "value": year / 2}
                for year in range(first_year, last_year + 2)
            ]
        )

    def calls(self) -> int:
        return len(list(self.log.iterdir()))


def make_expected_cells(kpis: str, years) -> dict:
    return {
        (kpi, area, year): year / 2
        for kpi in kpis
        for area in ("0101", "0102")
        for year in years
    }


@pytest.fixture
def service(tmp_path):
    return CountingService(tmp_path)


@pytest.fixture
def open_table(spark, service):
    def read_table(kpis="ABC", **options):
        catalog_df = catalog(
            spark, *(make_catalog_line(i, kpi) for i, kpi in enumerate(kpis))
        )
        return read_service_table(service, catalog_df, RULES, **options)

    return read_table


@pytest.mark.parametrize(
    ("condition", "expected", "calls"),
    [
        ("value > 0", make_expected_cells("ABC", range(2016, 2022)), 12),
        ("kpi = 'B' AND year > 2019", make_expected_cells("B", [2020, 2021]), 2),
        (
            "kpi <> 'B' AND year IN (2017, 2019)",
            make_expected_cells("AC", [2017, 2019]),
            4,
        ),
        ("kpi = 'uncatalogued'", {}, 0),
    ],
)
def test_filter_pushdown_on_indicator_and_year_reduces_calls(
    open_table, service, condition, expected, calls
):
    assert (
        collect_as_dict(
            open_table(years_per_call=3, where=condition), CELL_KEY, "value"
        )
        == expected
    )
    assert service.calls() == calls


def test_table_can_be_reused_with_different_filters(open_table):
    df = open_table(where="kpi < 'C'")
    first_df = df.where("kpi = 'A' AND year = 2016")
    second_df = df.where("kpi = 'B' AND year = 2021")

    assert collect_as_dict(first_df, CELL_KEY, "value") == make_expected_cells(
        "A", [2016]
    )
    assert collect_as_dict(df, CELL_KEY, "value") == make_expected_cells(
        "AB", range(2016, 2022)
    )
    assert collect_as_dict(
        first_df.union(second_df), CELL_KEY, "value"
    ) == make_expected_cells("A", [2016]) | make_expected_cells("B", [2021])


def test_disabling_pushdown_returns_same_rows_with_more_calls(
    open_table, service, setting
):
    setting(PUSHDOWN_SETTING, "false")

    assert collect_as_dict(
        open_table(where="kpi = 'B' AND year = 2020"), CELL_KEY, "value"
    ) == make_expected_cells("B", [2020])
    assert service.calls() == 6


def test_failure_raises_by_default_and_yields_error_row_in_permissive_mode(open_table):
    errors_df = open_table(["A", "flaky", "unlisted"], mode="PERMISSIVE").where(
        "error IS NOT NULL"
    )

    assert collect_as_dict(errors_df, "kpi", "error") == {
        "flaky": "TimeoutError()",
        "unlisted": "LookupError('unlisted')",
    }
    with pytest.raises(Exception, match="Could not fetch flaky"):
        open_table(["flaky"], where="year = 2020").collect()
