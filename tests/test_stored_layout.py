"""Tests for store metadata: bucketing to avoid shuffles and row counts to avoid scans."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from areascore import schemas
from areascore.operators import indices
from areascore.plans.findings import publish_findings
from areascore.sources.buckets import BucketSpec
from areascore.sources.published import Store
from tests.building import table
from tests.comparing import assert_same_rows

RUN_DATE = date(2026, 1, 2)
COUNT_COLUMNS = ("row_count", "rows_normal", "rows_reversed", "rows_without_gender")


def make_panel(spark, *cells: tuple):
    """Build a synthetic panel from (indicator, gender, direction) tuples."""
    rows = [
        (
            kpi,
            gender,
            2020,
            "Alfa",
            "K",
            1.0,
            2020,
            2020,
            0,
            area,
            1,
            kpi,
            "p",
            "t",
            "a",
            0,
            direction,
            RUN_DATE,
        )
        for area, (kpi, gender, direction) in enumerate(cells, start=101)
    ]
    return table(spark, schemas.PANEL, rows)


@pytest.fixture
def jobs_of(spark, request):
    """Return a function that counts the Spark jobs triggered by a callable."""

    def count_jobs(func) -> int:
        sc = spark.sparkContext
        job_group = f"{request.node.name} {id(func)}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        initial_count = len(sc.statusTracker().getJobIdsForGroup(job_group))
        func()
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group)) - initial_count

    return count_jobs


def test_bucketed_table_needs_no_persistent_catalog_entry_and_can_be_empty(
    spark, tmp_path
):
    store = Store(spark, f"{tmp_path}/it's a store")
    bucket_spec = BucketSpec(["id"], 3)
    for num_rows in (10, 0):
        published = store.table("t").replace(
            bucket_spec.deal(spark.range(num_rows)), buckets=bucket_spec
        )
        assert_same_rows(
            Store(spark.newSession(), store.location).table("t").read(),
            spark.range(num_rows),
        )

    assert published.buckets() == bucket_spec
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("areascore_")
    ]


def test_findings_are_written_and_counted_in_a_single_job(
    spark, store, jobs_of, caplog
):
    assert (
        jobs_of(
            lambda: publish_findings(
                store, "odd_rows", spark.range(9).filter(col("id") % 2 == 1)
            )
        )
        == 1
    )
    assert "odd rows: 4" in caplog.text
