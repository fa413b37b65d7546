"""Tests for observation ingestion. The malformed responses and service failures are simulated."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pandas as pd

from areascore import schemas
from areascore.distributed.tasks import register_pickle_by_value
from areascore.plans import ingest
from tests.building import (
    catalog,
    make_catalog_line,
    collect_as_dict,
    make_observation,
    observations,
    table,
)

register_pickle_by_value(__name__)

NOON = datetime(2026, 1, 1, 12)


def make_response_body(value: object, year: object = 2020) -> str:
    entry = {
        "municipality_id": "0101",
        "municipality": "Alfa",
        "municipality_type": "K",
        "year": year,
    }
    return json.dumps(
        {"entries": [entry | {"readings": [{"gender": "T", "value": value}]}]}
    )


def responses(spark, *attempts):
    rows = [
        (i, request_id, kpi, NOON, *outcome)
        for i, (request_id, kpi, *outcome) in enumerate(attempts)
    ]
    return table(spark, schemas.RESPONSES, rows)


def test_refetch_overwrites_whole_years_and_preserves_other_indicator_files(
    spark, store
):
    existing_df = observations(
        spark,
        [
            make_observation(area_id, 1, kpi=kpi)
            for area_id in (101, 102)
            for kpi in "AB"
        ],
    )
    catalog_df = catalog(spark, make_catalog_line(1, "A"), make_catalog_line(2, "B"))
    before_df = ingest.refetch(
        existing_df,
        responses(spark, (1, "A", 200, make_response_body(5, year=2021))),
        catalog_df,
        store,
    ).read()
    responses_df = responses(
        spark, (1, "A", 200, make_response_body(7)), (2, "B", None, None)
    )

    for _ in range(2):
        after_df = ingest.refetch(existing_df, responses_df, catalog_df, store).read()
        assert collect_as_dict(
            after_df, ("kpi", "year", "municipality_id"), ("value", "refetched")
        ) == {
            ("A", 2020, "0101"): (7, True),
            ("A", 2021, "0101"): (5, True),
            ("B", 2020, "0101"): (1, False),
            ("B", 2020, "0102"): (1, False),
        }
    assert {path for path in before_df.inputFiles() if "/kpi=B/" in path} < set(
        after_df.inputFiles()
    )


def test_landing_row_counts_reconcile_after_rerun(awkward, store):
    ingest.land_observations(awkward.observations.limit(10), awkward.catalog, store)
    counts = (
        ingest.land_observations(awkward.observations, awkward.catalog, store)
        .read()
        .toPandas()
    )
    landed_df = store.table("landed_observations").read()
    quarantined_df = store.table("quarantined_rows").read()

    is_accepted = counts["verdict"].isin(["ok", "no_value"])
    assert (
        counts["cells"].sum() + counts["repeats"].sum() == awkward.observations.count()
    )
    assert (
        landed_df.count()
        == landed_df.distinct().count()
        == counts["cells"][is_accepted].sum()
    )
    assert quarantined_df.count() == counts["cells"][~is_accepted].sum()
    assert all("/kpi=" in path for path in landed_df.inputFiles())


@dataclass(frozen=True)
class FlakyService:
    """Fake service that selects its behavior by indicator code and logs requested indicators to a directory."""

    log: Path
    recovered: bool = False

    def pages(self, kpi):
        self.log.mkdir(exist_ok=True)
        (self.log / kpi).touch()
        if kpi == "unlisted":
            raise LookupError(kpi)
        return ["101", "102"]

    def fetch(self, kpi, page, first_year, last_year):
        if kpi == "flaky" and page == "102" and not self.recovered:
            raise TimeoutError
        if kpi == "empty":
            return None
        value = None if kpi == "nulls" else 1.0
        rows = [
            make_observation(area_id, value, year=year)
            for area_id in (0, int(page))
            for year in (last_year, last_year + 1)
        ]
        response_pdf = pd.DataFrame(
            rows, columns=schemas.get_column_names(schemas.OBSERVATIONS)
        )
        return (
            response_pdf.drop(columns="gender") if kpi == "misshapen" else response_pdf
        )
