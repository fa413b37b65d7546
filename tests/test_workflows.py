"""End-to-end CLI workflow tests, using a fake service, synthetic archives and simulated failures."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from areascore import cli, schemas
from areascore.distributed.tasks import register_pickle_by_value
from areascore.queries import scores
from tests.building import (
    make_catalog_line,
    collect_as_dict,
    make_observation,
    write_input_table,
)
from tests.test_archives import record

register_pickle_by_value(__name__)

DRAFT_CATALOG_CSV = "indikator_id;aspekt;tema;del;omvand_skala;log\nA;a;t;p;1;0\nC;c;new;p;0;0\nB;b;u;p;yes;0\n"


class TwoTowns:
    """Fake service that returns each municipality's ID as its value."""

    def pages(self, kpi):
        return [101, 102]

    def fetch(self, kpi, page, first_year, last_year):
        rows = [make_observation(int(page), float(page), year=last_year)]
        return pd.DataFrame(
            rows, columns=schemas.get_column_names(schemas.OBSERVATIONS)
        )


class UnreachableService:
    def pages(self, kpi):
        raise ConnectionError


@pytest.fixture
def data(tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    write_input_table(
        folder,
        "indicator_catalog",
        [make_catalog_line(1, "A"), make_catalog_line(2, "B", place="p/u/b")],
    )
    write_input_table(
        folder,
        "observations",
        [make_observation(area, area, kpi=kpi) for area in (101, 102) for kpi in "ABC"],
    )
    write_input_table(folder, "start_files", [("start_catalog.csv", DRAFT_CATALOG_CSV)])
    write_input_table(folder, "county_keys", [])
    (folder / "start_catalog.csv").write_text(DRAFT_CATALOG_CSV)
    return folder


@pytest.fixture
def run(spark, data, store):
    path_args = ["--data", str(data), "--store", store.location]
    return lambda command, *options: cli.main([command, *path_args, *options], spark)


def test_recorded_fetch_allows_three_attempts_and_later_pages_take_precedence(
    run, data, store
):
    def make_response_body(*values: tuple[str, int]) -> str:
        area_fields = {"municipality": "Alfa", "municipality_type": "K", "year": 2020}
        return json.dumps(
            {
                "entries": [
                    area_fields | {"municipality_id": c, "readings": [{"value": v}]}
                    for c, v in values
                ]
            }
        )

    attempts = [
        ("A", 10, 200, make_response_body(("0102", 4), ("0102", 5))),
        ("A", 10, 200, make_response_body(("0102", 6))),
        ("A", 10, 500, None),
    ]
    attempts += [
        ("A", 9, None, None),
        ("A", 9, 200, make_response_body(("0101", 1)) + "}"),
    ]
    attempts += [("A", 9, 200, make_response_body(("0101", 2), ("0102", 3)))]
    attempts += [
        *[("B", 1, 503, "Busy")] * 3,
        ("B", 1, 200, make_response_body(("0101", 7))),
        ("B", 2, 200, make_response_body(("0102", 8))),
    ]
    write_input_table(
        data, "service_recording", [(i, *attempt) for i, attempt in enumerate(attempts)]
    )

    assert run("fetch") == 0
    assert collect_as_dict(
        store.table("base_snapshot").read(), "municipality_id", "value"
    ) == {0: 3.5, 101: 2, 102: 5}
    assert collect_as_dict(
        store.table("indicators_not_fetched").read(), "kpi", "error"
    ) == {"B": "http_error"}


def test_catalog_edit_changes_only_affected_themes(spark, data):
    shifts_df = scores.catalog_edition_run(spark, str(data)).where(
        "municipality_id = 102"
    )

    assert collect_as_dict(
        shifts_df, "tema", ("index_value", "indicators", "previous_value", "shift")
    ) == {
        "t": (0, 1, 100, -100),
        "u": (100, 1, 100, 0),
        "new": (100, 1, None, None),
    }


@pytest.mark.parametrize("command", ["fetch", "next-edition"])
def test_fetch_and_next_edition_use_explicit_parent_mapping(run, data, store, command):
    (data / "parents.csv").write_text("municipality_id;parent_id\n0102;07\n")
    command_args = (
        ["--source", f"{__name__}:TwoTowns"]
        if command == "fetch"
        else ["--start-folder", str(data)]
    )

    assert (
        run(
            command,
            *command_args,
            "--parents",
            "table",
            "--table",
            f"area_parents={data}/parents.csv",
        )
        == 0
    )
    region_groups = collect_as_dict(
        store.table("base_snapshot").read().where("kpi = 'A'"),
        "municipality_id",
        "region_group",
    )
    assert region_groups == {0: 0, 101: 1, 102: 7}
