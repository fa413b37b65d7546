"""Tests for filtering partitions by lists of partition values."""

from __future__ import annotations

from areascore.distributed.joins import matches_any_key
from tests.building import table


def test_matches_values_literally_and_treats_null_as_empty_string(spark):
    kpis = ["it's", "a\\b", "${x}", "Å–", " a", None]
    df = table(
        spark,
        "kpi string, year int",
        [(kpi, year) for kpi in [*kpis, "a"] for year in (2020, 2021)],
    )
    filtered_df = df.filter(
        matches_any_key(["kpi", "year"], [(kpi or "", "2020") for kpi in kpis])
    )

    assert set(map(tuple, filtered_df.collect())) == {(kpi, 2020) for kpi in kpis}
    assert df.filter(matches_any_key(["kpi", "year"], [])).isEmpty()


def test_new_read_sees_partitions_overwritten_by_another_writer(spark, store):
    schema = "year int, kpi string, value int"
    reader = store.table("values").replace(
        table(spark, schema, [(2020, "a", 1), (2020, "b", 2)]), ["year", "kpi"]
    )
    before_df = reader.read()
    updates_df = table(spark, schema, [(2020, "b", 3)])
    store.table("values").replace_matching(updates_df.select("year", "kpi"), updates_df)

    assert sorted(row["value"] for row in reader.read().collect()) == [1, 3]
    assert sorted(row["value"] for row in before_df.collect()) == [1, 2]
