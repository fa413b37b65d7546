"""Tests for the physical plans of the main pipeline."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col
from areascore.distributed.scratch import materialize
from areascore.operators import gap_fill, indices
from areascore.operators.panel import build_panel
from areascore.queries import comparisons, preparation, scores


@pytest.fixture
def plan_of(setting, capsys):
    """Return a function that captures a DataFrame's physical plan, with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange", plan))


def test_gap_fill_shuffles_once_and_pushes_down_filters(awkward, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        gap_fill, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    build_panel(awkward.observations, awkward.catalog, only=col("kpi") == "logged")

    (plan,) = plans
    assert count_shuffles(plan) == 1
    assert "partial_collect_set" in plan
    for pushed_filter in (
        "EqualTo(kpi,logged)",
        "In(year, [2022,2023])",
        "In(municipality_type, [K,L])",
    ):
        assert pushed_filter in plan


def test_scoring_avoids_shuffle_and_index_levels_share_one_shuffle(
    spark, awkward_dir, plan_of
):
    scores_df = scores.indicator_scores(spark, awkward_dir)

    assert count_shuffles(plan_of(scores_df)) == 0
    assert count_shuffles(plan_of(indices.compute_contributions(scores_df))) == 1
    rollup_plan = plan_of(indices.roll_up(scores_df))
    assert count_shuffles(rollup_plan) == 1
    assert not re.search("Window|Python|Arrow", rollup_plan)


def test_dense_grid_avoids_cross_join(spark, awkward_dir, plan_of):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(preparation.dense_grid(spark, awkward_dir))
    )


def test_theme_leaders_applies_partial_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(comparisons.theme_leaders(spark, awkward_dir)),
    )
