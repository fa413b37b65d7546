"""Tests for gap detection, forward fill and trends, using hand-computed cases."""

from __future__ import annotations

from pytest import approx

from areascore.operators import series
from areascore.operators.selection import filter_in_scope, filter_finite_at_levels
from tests.building import collect_as_dict, make_observation, observations


def make_yearly_observations(spark, values_by_area):
    rows = [
        make_observation(area, value, year=year)
        for area, values in values_by_area.items()
        for year, value in values
    ]
    return observations(spark, rows * 2)


def test_bit_packing_preserves_cells_across_word_boundaries(spark):
    years = [-65, -64, -1, 0, 63, 64, 1983, 1984, 2047, 2048]
    cells_df = series.deduplicate_cells(
        make_yearly_observations(
            spark, {101: [(year, 1.0 if year % 2 else None) for year in years]}
        )
    )

    assert collect_as_dict(cells_df, "year", "has_value") == {
        year: bool(year % 2) for year in years
    }


def test_gaps_count_publication_years_not_calendar_years(spark):
    complete_series = [(year, 1.0) for year in range(2000, 2024, 4)]
    gaps_df = series.find_series_gaps(
        filter_finite_at_levels(
            make_yearly_observations(
                spark,
                {101: complete_series, 102: [(2004, 1.0), (2008, None), (2016, 1.0)]},
            )
        )
    )

    assert collect_as_dict(
        gaps_df, "kind", ("municipality_id", "first_year", "last_year", "missed")
    ) == {
        "leading": ("0102", 2000, 2000, 1),
        "inner": ("0102", 2008, 2012, 2),
        "trailing": ("0102", 2020, 2020, 1),
    }


def test_forward_fill_stops_at_next_value_max_age_or_period_end(spark):
    cells_df = filter_in_scope(
        make_yearly_observations(
            spark, {101: [(2015, 1.0), (2016, None), (2017, 2.0), (2024, 3.0)]}
        )
    )

    filled_values = collect_as_dict(
        series.forward_fill(cells_df, max_age=2), "year", "value"
    )
    assert filled_values == {
        2015: 1,
        2016: 1,
        2017: 2,
        2018: 2,
        2019: 2,
        2024: 3,
        2025: 3,
    }


def test_trend_uses_latest_six_points_and_requires_at_least_three(spark):
    rising = [(1995, 1e6)] + [
        (year, 2.0 * (year - 2000)) for year in (2000, 2001, 2005, 2010, 2011, 2020)
    ]
    flat = [(year, 0.1) for year in (2018, 2019, 2022)]
    trends_df = series.forecast_linear_trend(
        filter_in_scope(
            make_yearly_observations(spark, {101: rising, 102: flat, 103: flat[:2]})
        )
    )

    assert collect_as_dict(
        trends_df, "municipality_id", ("points", "slope", "forecast")
    ) == {
        101: approx((6, 2, 42)),
        102: (3, 0, 0.1),
    }
