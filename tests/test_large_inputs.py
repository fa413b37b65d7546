"""Tests for shuffle and write behavior when inputs far exceed the target rows per task."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from areascore.distributed import shuffles
from areascore.distributed.scratch import materialize
from areascore.models import peers
from areascore.operators import distribution
from areascore.queries.defaults import load_panel
from areascore.queries.listing import discover_queries
from areascore.sources.buckets import BucketSpec
from tests.building import (
    catalog,
    collect_as_dict,
    make_observation,
    observations,
    table,
)
from tests.comparing import assert_same_rows, run_reference_query


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 200)


@pytest.fixture
def written(spark, setting, monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every DataFrame write, with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "2000")
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_write(df: DataFrame):
        capsys.readouterr()
        df.explain("formatted")
        plans.append(re.sub(r"#\d+L?", "", capsys.readouterr().out))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_write))
    return plans


@pytest.fixture
def run(spark, awkward_dir) -> Callable[[str], None]:
    """Return a function that runs a query and asserts that its rows match the reference SQL."""
    return lambda name: assert_same_rows(
        discover_queries()[name](spark, awkward_dir),
        run_reference_query(name, awkward_dir),
    )


def find_exchanges(plans: list[str], *substrings: str) -> list[str]:
    """Return the input columns and partitioning of each Exchange node that contains all the substrings."""
    exchanges = re.findall(r"\) Exchange\n(Input.*\nArguments.*)", "".join(plans))
    return [
        exchange
        for exchange in exchanges
        if all(substring in exchange for substring in substrings)
    ]


def get_parquet_files(df: DataFrame) -> list[pq.ParquetFile]:
    return [pq.ParquetFile(urlparse(uri).path) for uri in sorted(df.inputFiles())]


def get_compression_codecs(df: DataFrame) -> set[str]:
    return {
        file.metadata.row_group(0).column(0).compression
        for file in get_parquet_files(df)
        if file.num_row_groups
    }


def assert_sorted_files(df: DataFrame, sort_columns: tuple[str, ...]) -> None:
    keys = pa.concat_tables(
        file.read(list(sort_columns)) for file in get_parquet_files(df)
    )
    assert keys.equals(keys.sort_by([(name, "ascending") for name in sort_columns]))


def test_partition_count_scales_with_row_count_unless_key_is_hot(spark):
    partition_counts = [
        shuffles.try_repartition(spark.range(size), "id").rdd.getNumPartitions()
        for size in (1600, 6400)
    ]

    assert partition_counts == [8, 32]
    assert shuffles.try_repartition(spark.range(0), "id") is None
    assert (
        shuffles.try_repartition(
            spark.range(6400).selectExpr("least(id, 6000) AS id"), "id"
        )
        is None
    )


def test_explicit_parent_run_avoids_sort_aggregate_and_score_shuffle(run, written):
    run("explicit_parent_run")

    assert find_exchanges(
        written, "hashpartitioning(region_group", "BY_NUM"
    ) and not find_exchanges(written, "standard_value")
    assert not [
        plan
        for plan in written
        if "SortAggregate" in plan and "observations.parquet" in plan
    ]


def test_each_gap_fill_policy_shuffles_once_into_bounded_partitions(run, written):
    run("gap_fill_score_impact")

    assert len(find_exchanges(written, "hashpartitioning(region_group", "BY_NUM")) == 2
    assert not find_exchanges(written, "observed_values")


@pytest.mark.parametrize("buckets", [None, BucketSpec(["id"], 2)])
def test_published_tables_use_zstd_compression(spark, store, buckets):
    assert get_compression_codecs(
        store.table("t").replace(spark.range(10), buckets=buckets).read()
    ) == {"ZSTD"}


def test_gap_fill_uses_bounded_partitions_and_zstd_compression(awkward, written):
    panel_df = load_panel(awkward)

    (exchange,) = find_exchanges(written)
    assert "BY_NUM" in exchange and get_compression_codecs(panel_df) == {"ZSTD"}


def test_peer_profiles_are_shuffled_per_edge_not_per_candidate_pair(spark, written):
    profiles_df = spark.range(4).selectExpr(
        "id AS municipality_id", "array(double(id * id)) AS profile"
    )
    edges = [(0, 2, 4.0), (1, 2, 3.0), (2, 1, 3.0), (3, 2, 5.0)]
    peers_df = table(
        spark, "municipality_id long, peer_id long, distance double", edges
    )
    refined_df = materialize(peers._refine_with_two_hop_peers(peers_df, profiles_df, 1))

    assert collect_as_dict(refined_df, "municipality_id", ["peer_id", "distance"]) == {
        0: (1, 1),
        1: (0, 1),
        2: (1, 3),
        3: (2, 5),
    }
    assert find_exchanges(written, "peer_profile") and not find_exchanges(
        written, "peer_profile", "municipality_id"
    )


def test_later_trimming_iterations_read_only_unconverged_groups(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        distribution,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    converged_rows = [
        make_observation(100 + i, float(i % 2), kpi="B") for i in range(300)
    ]
    unconverged_rows = [
        make_observation(100 + i, value)
        for i, value in enumerate([0.0, 1.0] * 10 + [1e2, 1e4, 1e6])
    ]
    bounds_df = distribution.compute_trimmed_bounds(
        observations(spark, converged_rows + unconverged_rows)
    )

    assert collect_as_dict(bounds_df, "kpi", ["hi", "kept", "removed", "rounds"]) == {
        "A": (1, 20, 3, 3),
        "B": (1, 300, 0, 0),
    }
    assert [df.count() for df in materialized_dfs] == [323, 23]
