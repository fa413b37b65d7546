"""Tests for Swedish collation in the area register, report and name lists. The names are synthetic."""

from __future__ import annotations

import random

import pytest

from areascore import cli
from areascore.operators.geography import build_area_code_lookup
from areascore.vocabulary import SWEDISH
from tests.building import (
    catalog,
    make_catalog_line,
    make_observation,
    table,
    write_input_table,
)
from tests.test_jobs import read_rows_in_file_order

SWEDISH_SORTED_NAMES = (
    " Yby|-by|2by|Alby|Cadby|Čadby|Cby|dalby|Dalby|Eby|éby|Ecby|Ubby|Vbby|Waby|Yaby|Übby|Ycby|Zinby|"
    "Åby|A\N{COMBINING RING ABOVE}by|Åby|Äby|Æby|Äcby|Öby|Øby|Övre Viby|Övreby|Övreby"
)
AREAS_SCHEMA = "municipality_id bigint, municipality string, municipality_type string, region_group bigint"
SORT_ORDER_BY_LOCALE = {None: "ZÄÅÖ", SWEDISH: "ZÅÄÖ"}


def test_report_sorts_by_code_point_unless_collation_is_specified(
    spark, store, tmp_path, many_partitions
):
    write_input_table(
        tmp_path, "observations", [make_observation(0, 1, kpi=kpi) for kpi in "ÖÄZÅ"]
    )
    write_input_table(
        tmp_path,
        "indicator_catalog",
        [make_catalog_line(i, kpi) for i, kpi in enumerate("ÅÖZÄ")],
    )
    for table_name in ("county_keys", "municipality_keys"):
        write_input_table(tmp_path, table_name, [])
    path_args = ["--data", str(tmp_path), "--store", store.location]
    assert cli.main(["snapshot", *path_args], spark) == 0

    for collation, expected in SORT_ORDER_BY_LOCALE.items():
        assert (
            cli.main(
                [
                    "report",
                    *path_args,
                    *(["--collation", collation] if collation else []),
                ],
                spark,
            )
            == 0
        )
        assert (
            "".join(
                row["number"]
                for row in read_rows_in_file_order(store.table("score_report"))
            )
            == expected
        )
