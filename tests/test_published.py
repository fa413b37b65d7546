"""Tests for published tables and folders, input schemas and semicolon-delimited CSV."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, lit, raise_error, when

from areascore import schemas
from areascore.sources.inputs import Inputs, read_with_schema
from areascore.sources.published import MAX_LIVE_WRITES
from tests.building import table
from tests.comparing import assert_same_rows

ROWS_SCHEMA = "kpi string, year int, value double"
EDGE_CASE_CODES = ["007", "7", "a/b=c%20", " spaced ", "ä+*[", ""]


def test_partitioned_table_preserves_edge_case_codes_and_column_order(spark, store):
    df = table(
        spark,
        ROWS_SCHEMA,
        [(kpi, year, 1.0) for kpi in EDGE_CASE_CODES for year in (2020, None)],
    )

    assert_same_rows(
        store.table("t").replace(df, partition_by=["year", "kpi"]).read(), df
    )


def test_lists_and_reads_partitions_by_value(spark, store):
    df = table(
        spark,
        ROWS_SCHEMA,
        [(kpi, year, 1.0) for kpi in EDGE_CASE_CODES for year in (2020, None)],
    )
    published = store.table("t").replace(df, ["kpi", "year"])
    selected_df = df.filter((length("kpi") < 2) == col("year").isNull())

    assert_same_rows(published.partitions(), df.drop("value"))
    assert_same_rows(published.read_partitions(selected_df), selected_df)
    assert published.read_partitions(selected_df.limit(0)).isEmpty()


@pytest.mark.parametrize("partition_by", [[], ["kpi"]])
def test_empty_table_preserves_schema(spark, store, partition_by):
    df = table(spark, ROWS_SCHEMA, [])

    assert_same_rows(store.table("t").replace(df, partition_by).read(), df)


def test_replace_is_atomic_and_open_readers_keep_their_snapshot(spark, store):
    published = store.table("t").replace(spark.range(3))
    snapshot_df = published.read()

    with pytest.raises(Exception, match="made to fail"):
        published.replace(
            spark.range(100).select(
                when(col("id") < 99, 1).otherwise(raise_error("made to fail"))
            )
        )
    assert published.read().count() == 3

    assert published.replace(spark.range(5)).read().count() == 5
    assert snapshot_df.count() == 3
    assert any(
        folder in snapshot_df.inputFiles()[0] for folder in published.unused_folders()
    )
    assert not any(
        folder in published.read().inputFiles()[0]
        for folder in published.unused_folders()
    )


@pytest.mark.parametrize("partition_by", [["kpi"], ["year", "kpi"]])
def test_replace_matching_rewrites_only_matching_partitions(spark, store, partition_by):
    initial_rows = [
        (kpi, year, 1.0) for kpi in [*EDGE_CASE_CODES, "other"] for year in (2020, 2021)
    ]
    published = store.table("t").replace(
        table(spark, ROWS_SCHEMA, initial_rows), partition_by
    )
    other_files = {
        path for path in published.read().inputFiles() if "kpi=other" in path
    }
    keys_df = table(
        spark,
        "kpi string, year int",
        [(kpi, 2021) for kpi in [*EDGE_CASE_CODES, "new"]],
    )
    new_rows = [(kpi, 2021, 2.0) for kpi in [*EDGE_CASE_CODES[1:], "new"]]
    expected_df = table(
        spark,
        ROWS_SCHEMA,
        [row for row in initial_rows if row[1] == 2020 or row[0] == "other"] + new_rows,
    )

    for _ in range(2):
        assert_same_rows(
            published.replace_matching(
                keys_df, table(spark, ROWS_SCHEMA, new_rows)
            ).read(),
            expected_df,
        )
    assert other_files and other_files <= set(published.read().inputFiles())


def test_compaction_limits_live_writes_without_rewriting_the_largest(spark, store):
    keys = [(kpi, year) for kpi in EDGE_CASE_CODES for year in (2020, None)]
    values = dict.fromkeys(
        [*keys, *(("other", year) for year in range(2020, 2025))], 0.0
    )
    published = store.table("t").replace(
        table(spark, ROWS_SCHEMA, [(*key, 0.0) for key in values]), ["kpi", "year"]
    )
    other_files = {
        path for path in published.read().inputFiles() if "kpi=other" in path
    }

    for i, key in enumerate(keys, start=1):
        values[key], update_df = float(i), table(spark, ROWS_SCHEMA, [(*key, float(i))])
        folders = (
            published.replace_matching(update_df.drop("value"), update_df)
            .current()
            .folders
        )
        assert len({folder.split("/")[0] for folder in folders}) <= MAX_LIVE_WRITES

    assert_same_rows(
        published.read(),
        table(spark, ROWS_SCHEMA, [(*key, value) for key, value in values.items()]),
    )
    assert other_files <= set(published.read().inputFiles())


def test_replace_matching_requires_partition_columns(spark, store):
    df = table(spark, ROWS_SCHEMA, [("A", 2020, 1.0)])

    with pytest.raises(ValueError, match="partitioned"):
        store.table("t").replace(df, ["kpi"]).replace_matching(df.select("year"), df)


def test_second_concurrent_writer_to_commit_fails(store):
    with pytest.raises(FileExistsError), store.delivery(
        "d"
    ).replacing(), store.delivery("d").replacing() as committed_folder:
        pass

    assert store.delivery("d").folder() == committed_folder


def test_read_raises_on_missing_table_or_column(spark, store, awkward, tmp_path):
    awkward.observations.drop("gender").write.parquet(
        str(tmp_path / "observations.parquet")
    )
    inputs = Inputs(spark, str(tmp_path))

    with pytest.raises(schemas.MissingColumnsError, match="gender"):
        inputs.observations.count()
    with pytest.raises(FileNotFoundError):
        inputs.catalog.count()
    with pytest.raises(FileNotFoundError):
        store.table("t").read()


def test_published_table_can_be_read_as_input(spark, store, awkward):
    store.table("t").replace(awkward.catalog.withColumn("extra", lit(1)))

    assert_same_rows(
        read_with_schema(spark, store.path("t"), schemas.CATALOG), awkward.catalog
    )
