"""Tests that compare approximate and iterative statistics with exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from areascore.operators import correlation, distribution, sketches
from areascore.operators.selection import with_numeric_area_codes
from areascore.queries import statistics
from areascore.vocabulary import SCORE_GROUP_KEY
from tests.building import (
    make_catalog_line,
    collect_as_dict,
    make_observation,
    observations,
    table,
    write_input_table,
)
from tests.comparing import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a few groups with skew, ties and duplicates, each with too many areas for any sketch to be exact."""
    folder = tmp_path_factory.mktemp("crowded")
    rng = np.random.default_rng(3)
    size = 40_000
    values_by_kpi = {
        "skewed": rng.lognormal(size=size),
        "tied": rng.poisson(1.0, size) * 1.0,
    }
    rows = [
        make_observation(100 + i, value, kpi=kpi, gender=None)
        for kpi, values in values_by_kpi.items()
        for i, value in enumerate(values)
    ]
    write_input_table(folder, "observations", rows + rows[:1] * size)
    write_input_table(
        folder,
        "indicator_catalog",
        [make_catalog_line(1, "skewed", reverse=1), make_catalog_line(2, "tied")],
    )
    return str(folder)


@pytest.fixture(scope="module", params=["awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def measured(data_dir) -> pd.DataFrame:
    return (
        run_reference_query("measured_values", data_dir)
        .to_pandas()
        .fillna({"gender": "none"})
    )


def test_approximate_quantile_rank_error_is_within_half_a_percent(
    spark, data_dir, measured
):
    result = (
        statistics.approx_value_quantiles(spark, data_dir)
        .toPandas()
        .set_index(["kpi", "municipality_type"])
    )
    groups = measured.groupby(["kpi", "municipality_type"])["value"]

    assert len(result) == len(groups)
    for key, values in groups:
        row, size = result.loc[key], len(values)
        assert (row["n"], row["minimum"], row["maximum"]) == (
            size,
            values.min(),
            values.max(),
        )
        for percentile in (5, 25, 50, 75, 95):
            min_rank = (values < row[f"p{percentile:02d}"]).sum() + 1
            max_rank = (values <= row[f"p{percentile:02d}"]).sum()
            tolerance = 0.005 * size + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= percentile / 100 * size <= max_rank + tolerance
            )


def test_area_counts_are_within_five_percent(spark, data_dir, measured):
    result = collect_as_dict(
        statistics.approx_area_counts(spark, data_dir),
        ("kpi", "year"),
        ("value_count", "areas"),
    )

    group_keys = set(zip(measured["kpi"], measured["year"]))
    assert result.keys() == {
        (k, y) for kpi, year in group_keys for k in (kpi, None) for y in (year, None)
    }
    for (kpi, year), (value_count, area_count) in result.items():
        group = measured[
            ((measured["kpi"] == kpi) | (kpi is None))
            & ((measured["year"] == year) | (year is None))
        ]
        assert value_count == len(group)
        assert area_count == pytest.approx(group["municipality_id"].nunique(), rel=0.05)


def test_area_counts_omit_grand_total_for_empty_input(spark):
    assert sketches.estimate_area_counts(observations(spark, [])).isEmpty()


def test_area_counts_do_not_depend_on_partitioning(spark, crowded_dir, setting):
    df = spark.read.parquet(f"{crowded_dir}/observations.parquet")
    expected = sketches.estimate_area_counts(df).toArrow()
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")

    assert_same_rows(sketches.estimate_area_counts(df.orderBy(desc("value"))), expected)


def test_percentile_scores_are_within_one_point_and_monotonic(spark, data_dir):
    result = statistics.approx_percentile_scores(spark, data_dir).toPandas()
    directions = (
        run_reference_query("catalog_lines", data_dir)
        .to_pandas()
        .set_index("kpi")["omvand_skala"]
    )
    cells = (
        run_reference_query("usable_cells", data_dir).to_pandas().dropna(subset="value")
    )

    assert len(result) == cells["kpi"].map(directions).isin([0, 1]).sum()
    assert result["percentile_score"].between(0, 100).all()
    for (kpi, *_), group in result.groupby(list(SCORE_GROUP_KEY), dropna=False):
        exact_scores = (
            100
            * (group["value"].rank(ascending=directions[kpi] == 0) - 0.5)
            / len(group)
        )
        assert (group["percentile_score"] - exact_scores).abs().max() < 1
        scores_by_value = group["percentile_score"].groupby(exact_scores)
        assert (scores_by_value.nunique() == 1).all()
        assert scores_by_value.first().is_monotonic_increasing


def test_trimmed_bounds_match_pandas_reference(spark, data_dir, measured):
    def trim_outliers(values: pd.Series) -> tuple:
        inliers, iterations = values, 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        return (
            inliers.min(),
            inliers.max(),
            len(inliers),
            len(values) - len(inliers),
            iterations,
        )

    result = statistics.trimmed_score_bounds(spark, data_dir).fillna({"gender": "none"})
    expected = {
        key: trim_outliers(values)
        for key, values in measured.groupby(list(SCORE_GROUP_KEY))["value"]
    }
    assert (
        collect_as_dict(result, SCORE_GROUP_KEY, result.columns[len(SCORE_GROUP_KEY) :])
        == expected
    )


def test_gini_matches_pairwise_mean_difference_formula(spark, many_partitions):
    values = np.random.default_rng(1).poisson(3.0, 200) * 1.0
    df = observations(
        spark, [make_observation(100 + i, value) for i, value in enumerate(values)]
    )
    result = distribution.compute_regional_disparity(
        with_numeric_area_codes(df)
    ).first()

    assert result["gini"] == pytest.approx(
        np.abs(values[:, None] - values).mean() / (2 * values.mean())
    )
    assert result["between_share"] == pytest.approx(
        values.reshape(2, 100).mean(axis=1).var() / values.var()
    )


def test_correlation_is_pooled_across_batches_without_precision_loss(
    spark, setting, many_partitions
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    signal, noise = np.random.default_rng(2).integers(0, 100, (2, 300)) * 1.0
    values_by_kpi = {
        "a": signal,
        "b": (signal + noise)[:200] + 1e8,
        "c": [0.1] * 200 + [0.2] * 100,
    }
    rows = [
        make_observation(100 + i, value, kpi=kpi)
        for kpi, values in values_by_kpi.items()
        for i, value in enumerate(values)
    ]
    result = correlation.compute_indicator_correlation(observations(spark, rows))

    assert collect_as_dict(result, ("kpi_a", "kpi_b"), ("n", "correlation")) == {
        ("a", "b"): pytest.approx(
            (200, np.corrcoef(signal[:200], (signal + noise)[:200])[0, 1]), abs=1e-9
        ),
        ("a", "c"): pytest.approx(
            (300, np.corrcoef(signal, values_by_kpi["c"])[0, 1]), abs=1e-9
        ),
        ("b", "c"): (200, None),
    }
