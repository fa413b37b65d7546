"""Tests for coverage, gap filling and scoring against hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pytest import approx

from areascore import Rules
from areascore.operators import coverage, gap_fill, geography
from areascore.operators.panel import build_panel, prepare_for_scoring
from areascore.operators.scoring import compute_anchored_scores, score
from areascore.operators.selection import filter_in_scope
from tests.building import (
    catalog,
    make_catalog_line,
    collect_as_dict,
    make_observation,
    observations,
    table,
)
from tests.comparing import assert_same_rows

KEY_COLUMNS = ("kpi", "municipality_id")
RESULT_COLUMNS = ("value", "standard_value")

# Three counties. Higher is better for A and lower is better for B; unlisted areas have no input row.
INPUT_VALUES = {
    "A": {1: 40, 3: None, 14: 60, 114: 10, 115: None, 305: 20, 319: 50, 1401: 30},
    "B": {0: None, 114: 2, 117: 4, 305: 12},
}


@pytest.fixture(scope="module")
def three_counties(spark):
    rows = [
        make_observation(area_id, value, kpi=kpi)
        for kpi, values in INPUT_VALUES.items()
        for area_id, value in values.items()
    ]
    return observations(spark, rows + rows[:4]), catalog(
        spark, make_catalog_line(1, "A"), make_catalog_line(2, "B", reverse=1)
    )


def flatten_expected_results(**results_by_kpi):
    return {
        (kpi, area_id): approx(result)
        for kpi, areas in results_by_kpi.items()
        for area_id, result in areas.items()
    }


def test_default_policy_fills_only_reported_municipalities_and_nation(three_counties):
    scores_df = score(build_panel(*three_counties))

    assert collect_as_dict(
        scores_df, KEY_COLUMNS, RESULT_COLUMNS
    ) == flatten_expected_results(
        A={0: (35, 0), 1: (40, 20), 14: (60, 100)}
        | {
            114: (10, 0),
            115: (25, 37.5),
            305: (20, 25),
            319: (50, 100),
            1401: (30, 50),
        },
        B={0: (6, 0), 114: (2, 100), 117: (4, 80), 305: (12, 0)},
    )
    national_rows = collect_as_dict(
        scores_df.filter("municipality_id = 0"),
        "kpi",
        ("municipality", "maxar", "kon_ford"),
    )
    assert national_rows == {"A": ("Riket", None, None), "B": ("Riket", 2020, 0)}


def test_full_policy_also_fills_missing_cells_and_counties(three_counties):
    cells_df = filter_in_scope(three_counties[0])
    filled_df = gap_fill.fill_all_gaps(cells_df, geography.area_hierarchy(cells_df))

    assert collect_as_dict(
        score(prepare_for_scoring(filled_df, three_counties[1])),
        KEY_COLUMNS,
        RESULT_COLUMNS,
    ) == flatten_expected_results(
        A={0: (27.5, 0), 1: (40, 38.461538), 3: (35, 23.076923), 14: (60, 100)}
        | {
            114: (10, 0),
            115: (10, 0),
            117: (10, 0),
            305: (20, 25),
            319: (50, 100),
            1401: (30, 50),
        },
        B={0: (6, 66.666667), 1: (3, 100), 3: (12, 0)}
        | {114: (2, 100), 115: (3, 90), 117: (4, 80), 305: (12, 0), 319: (12, 0)},
    )


def test_log_transform_runs_after_gap_fill_and_nulls_non_positive_values(spark):
    rows = [
        make_observation(area_id, value)
        for area_id, value in {101: 1, 102: 100, 103: None, 201: 0, 202: -1}.items()
    ]
    scores_df = score(
        build_panel(
            observations(spark, rows),
            catalog(spark, make_catalog_line(1, "A", log=1)),
            date(2026, 5, 6),
        )
    )

    result = collect_as_dict(scores_df, "municipality_id", RESULT_COLUMNS)
    assert result[103][0] == approx(math.log(50.5))
    assert [result[area_id][1] for area_id in (101, 102, 201, 202)] == [
        0,
        100,
        None,
        None,
    ]
    assert scores_df.first()["datum_hamtad"] == date(2026, 5, 6)


def test_coverage_counts_years_with_data_and_requires_exactly_two_genders_for_split(
    spark,
):
    rows = [
        make_observation(101, 1, kpi="biennial", year=year)
        for year in (2016, 2010, 2022, 2014, 2020, 2012, 2018)
    ]
    rows += [
        make_observation(101, None, kpi="biennial", year=2023),
        make_observation(101, None, kpi="empty"),
    ]
    rows += [
        make_observation(101, 1, kpi="short", year=year, gender=g)
        for year in (2019, 2021)
        for g in ("T", "K")
    ]
    rows += [make_observation(101, None, kpi="split", gender="M")]
    rows += [
        make_observation(101, 1, kpi="split", gender=gender)
        for gender in ("T", "K", None)
    ]
    rows += [
        make_observation(101, 1, kpi="three", gender=gender)
        for gender in ("K", "M", "K+M")
    ]
    counts_df = coverage.count_distinct_cells(
        filter_in_scope(observations(spark, rows * 2))
    )

    assert collect_as_dict(
        coverage.compute_indicator_coverage(counts_df),
        "kpi",
        (*coverage.COVERAGE_COLUMNS, "row_count"),
    ) == {
        "biennial": (2012, 2022, 0, 8),
        "short": (2019, 2021, 0, 4),
        "split": (2020, 2020, 1, 4),
        "three": (2020, 2020, 0, 3),
    }


def test_groups_with_zero_range_or_invalid_direction_score_zero(spark):
    groups = {
        "equal": (0, [7, 7], [0, 0]),
        "alone": (1, [7], [0]),
        "one value": (0, [7, None], [0, 0]),
        "no value": (0, [None, None], [None, None]),
        "no direction": (None, [1, 2, None], [0, 0, 0]),
        "odd direction": (2, [None], [0]),
    }
    rows = [
        (name, i, direction, value)
        for name, (direction, values, _) in groups.items()
        for i, value in enumerate(values)
    ]
    scores_df = score(
        table(spark, "name string, at int, omvand_skala int, value double", rows),
        ["name"],
    )

    expected = {
        (name, i): result
        for name, (_, _, results) in groups.items()
        for i, result in enumerate(results)
    }
    assert collect_as_dict(scores_df, ("name", "at"), "standard_value") == expected


def test_gap_fill_keeps_constant_group_constant(spark):
    rows = [make_observation(area_id, 0.1) for area_id in (1, 101, 102)] + [
        make_observation(103, None)
    ]
    scores_df = score(build_panel(observations(spark, rows), catalog(spark)))

    assert set(
        collect_as_dict(scores_df, "municipality_id", RESULT_COLUMNS).values()
    ) == {(0.1, 0)}


def test_anchored_scores_are_not_clamped(spark):
    rows = [make_observation(101, 10), make_observation(102, 20)]
    rows += [make_observation(101, 5, year=2019), make_observation(102, 30, gender="K")]
    anchored_df = compute_anchored_scores(
        build_panel(observations(spark, rows), catalog(spark))
    )

    score_by_value = collect_as_dict(
        anchored_df.filter("municipality_type = 'K'"), "value", "anchored_score"
    )
    assert score_by_value == {5: -50, 10: 0, 20: 100, 30: 200}


def test_rules_support_custom_geography_and_period(spark):
    rules = Rules(
        2030,
        2040,
        lookback_years=2,
        county_markers=("shire",),
        county_divisor=1000,
        nation_name="Realm",
    )
    rows = [
        ("A", "7", "Northshire", "L", "T", year, 10.0)
        for year in (2029, 2030, 2031, 2032)
    ]
    rows += [
        ("A", "7001", "Ayton", "K", "T", 2032, 20.0),
        ("A", "7900", "Beeton", "K", "T", 2032, None),
    ]
    panel_df = build_panel(observations(spark, rows), catalog(spark), rules=rules)

    assert panel_df.agg(F.min("year"), F.max("lagar")).first() == (2030, 2031)
    latest_values = collect_as_dict(
        panel_df.filter("year = 2032"), "municipality", "value"
    )
    assert latest_values == {"Realm": 15, "Northshire": 10, "Ayton": 20, "Beeton": 15}


@pytest.mark.parametrize(
    "choices", [{"first_year": 2026}, {"lookback_years": 0}, {"county_divisor": 0}]
)
def test_rejects_invalid_rules(choices):
    with pytest.raises(ValueError):
        Rules(**choices)


def test_scores_stay_in_range_and_invert_when_direction_is_reversed(awkward):
    scores_df = score(
        build_panel(awkward.observations, awkward.catalog)
    ).withColumnRenamed("standard_value", "normal")
    pairs_df = score(
        scores_df.withColumn("omvand_skala", 1 - col("omvand_skala"))
    ).select("normal", "standard_value")

    for original_score, reversed_score in pairs_df.dropna().collect():
        assert 0 <= original_score <= 100
        assert (
            original_score == reversed_score == 0
            or original_score + reversed_score == approx(100)
        )


def test_panel_is_invariant_to_row_order_partitioning_and_duplicates(
    awkward, many_partitions
):
    shuffled_df = (
        awkward.observations.union(awkward.observations)
        .repartition(7)
        .sortWithinPartitions(desc("value"))
    )
    run_date = date(2026, 1, 2)

    assert_same_rows(
        build_panel(shuffled_df, awkward.catalog, run_date),
        build_panel(awkward.observations, awkward.catalog, run_date),
    )


def test_panel_keeps_area_codes_within_bigint_range(spark):
    rows = [make_observation(area_id, 1) for area_id in (2**63 - 1, 2**63)]
    panel_df = build_panel(observations(spark, rows), catalog(spark))

    assert set(collect_as_dict(panel_df, "municipality_id", "value")) == {0, 2**63 - 1}
