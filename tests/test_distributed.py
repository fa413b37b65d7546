"""Tests that the distributed utilities return the same results as the standard operations they replace."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, desc, rank, row_number, spark_partition_id

from areascore.distributed import joins, ordering, scratch, summaries
from areascore.distributed.quantiles import exact_quantiles
from tests.building import collect_as_dict, table
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: one group holds most rows, and about half of those share one value."""
    rng = random.Random(5)
    groups = rng.choices(["hot", None, "b"], weights=[14, 5, 1], k=900) + ["alone"]
    values = [3.0 if rng.random() < 0.5 else rng.randint(0, 60) / 8 for _ in groups]
    return table(
        spark,
        "name string, value double, id bigint",
        zip(groups, values, range(len(groups))),
    )


def rank_with_window(df, rank_func, *order_by):
    window = Window.partitionBy("name")
    position = rank_func.over(window.orderBy(*order_by)).cast("bigint")
    return df.withColumns({"position": position, "group_size": count("*").over(window)})


def test_row_number_matches_window_function(skewed, many_partitions):
    numbered_df = ordering.add_row_number(skewed, ["name"], ["value", "id"])

    assert_same_rows(numbered_df, rank_with_window(skewed, row_number(), "value", "id"))


def test_rank_matches_window_function_when_ties_span_blocks(skewed, many_partitions):
    ranked_df = ordering.add_rank(skewed, ["name"], -col("value"), spread_by="id")

    assert_same_rows(ranked_df, rank_with_window(skewed, rank(), desc("value")))


def test_range_blocks_are_balanced_despite_skew(skewed, many_partitions):
    blocks_df = ordering.assign_range_blocks(skewed, ["name", "value", "id"])
    partition_sizes = collect_as_dict(
        blocks_df.groupBy(spark_partition_id().alias("task")).count(), "task", "count"
    )

    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < 1.5 * skewed.count() / 8


def test_quantiles_are_exact_across_group_sizes_and_distributions(
    spark, many_partitions
):
    rng = np.random.default_rng(7)
    groups = {
        f"skewed {size}": rng.lognormal(size=size)
        for size in (1, 2, 1999, 2000, 2003, 60_000)
    }
    groups |= {
        "tied": rng.poisson(0.7, 9000) * 1.0,
        "halves": np.repeat([1.0, 2.0], 3000),
        None: np.arange(5000.0),
    }
    probabilities = {f"p{percent}": percent / 100 for percent in (0, 25, 50, 77, 100)}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]

    quantiles_df = exact_quantiles(
        table(spark, "name string, value double", rows),
        ["name"],
        "value",
        probabilities,
    )
    assert collect_as_dict(quantiles_df, "name", list(probabilities)) == {
        name: pytest.approx(
            tuple(np.quantile(values, list(probabilities.values()))), rel=1e-12
        )
        for name, values in groups.items()
    }


def test_salted_key_count_matches_window_function(skewed):
    counted_df = joins.with_key_count(skewed, "name", spread_by="id", name="size")

    assert_same_rows(
        counted_df,
        skewed.withColumn("size", count("*").over(Window.partitionBy("name"))),
    )


def test_semi_join_is_null_safe_on_composite_keys(spark):
    df = table(
        spark,
        "a string, b int, id int",
        [("x", 1, 1), ("x", 2, 2), (None, 2, 3), (None, 1, 4), ("y", 1, 5)],
    )
    keys_df = table(spark, "a string, b int", [("x", 1), (None, 2), (None, 2)])

    assert sorted(row["id"] for row in joins.semi_join(df, keys_df).collect()) == [1, 3]
    assert joins.semi_join(df, keys_df.limit(0)).isEmpty()


@pytest.mark.parametrize("limit", ["MAX_ROWS", "MAX_BYTES"])
def test_broadcasts_only_within_size_limits(spark, setting, monkeypatch, capsys, limit):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(summaries, limit, 100)

    for size, is_broadcast in ((5, True), (101, False)):
        joined_df = spark.range(1000).join(
            summaries.broadcast_if_small(spark.range(size)), "id"
        )
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) is is_broadcast
        assert joined_df.count() == size


def test_collect_bounded_raises_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(summaries, "MAX_ROWS", 3)

    with pytest.raises(ValueError, match="at most 3 themes"):
        summaries.collect_bounded(spark.range(4), "themes")


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_dirs(spark):
    def create_dir() -> Path:
        return Path(urlparse(scratch.create_scratch_dir(spark)).path)

    outer_dir = create_dir()
    with pytest.raises(KeyError), scratch.scratch_scope():
        inner_dir = create_dir()
        raise KeyError

    assert outer_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists()
    assert not inner_dir.exists()


def make_session_stub(master: str) -> SimpleNamespace:
    """Return a session stub with no checkpoint directory, since it cannot be unset on a real session."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(make_session_stub("yarn"))


def test_local_session_reuses_one_temporary_checkpoint_dir(tmp_path, monkeypatch):
    exit_handlers = []
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr("atexit.register", exit_handlers.append)
    session = make_session_stub("local[2]")
    checkpoint_dir = Path(urlparse(scratch.get_checkpoint_root(session)).path)

    assert list(tmp_path.iterdir()) == [checkpoint_dir]
    assert scratch.get_checkpoint_root(session) == scratch.get_checkpoint_root(session)
    assert session.sparkContext.getCheckpointDir() is None

    (cleanup,) = exit_handlers
    cleanup()
    assert not checkpoint_dir.exists()
