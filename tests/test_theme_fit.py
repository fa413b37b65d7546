"""Tests for the item-rest correlation of each indicator within its theme, using synthetic scores."""

from __future__ import annotations

import numpy as np
import pytest

from areascore.operators.theme_fit import compute_theme_fit
from tests.building import collect_as_dict, table

SCORES_SCHEMA = (
    "kpi string, gender string, year int, municipality_id bigint, municipality_type string, del string, tema string, "
    "aspekt string, standard_value double"
)


def collect_theme_fit(spark, **indicators: tuple[str, list]) -> dict:
    rows = [
        (kpi, None, 2020, area, level, "p", *taxonomy_path.split("/"), score)
        for kpi, (taxonomy_path, scores) in indicators.items()
        for area, score in enumerate(scores)
        for level in "KL"
    ]
    return collect_as_dict(
        compute_theme_fit(table(spark, SCORES_SCHEMA, rows)),
        "kpi",
        ("areas", "correlation"),
    )


def test_rest_score_averages_aspect_means_and_reversed_scale_negates_correlation(spark):
    a, b, c, d = np.random.default_rng(1).uniform(0, 100, (4, 9))
    other_indicators = {
        "B": ("t/x", list(b)),
        "C": ("t/x", list(c)),
        "D": ("t/y", list(d)),
    }
    fit, reversed_fit = (
        collect_theme_fit(spark, A=("t/x", list(scores)), **other_indicators)
        for scores in (a, 100 - a)
    )

    assert fit["A"] == pytest.approx((9, np.corrcoef(a, (b + c) / 2 + d)[0, 1]))
    assert fit["D"] == pytest.approx((9, np.corrcoef(d, a + b + c)[0, 1]))
    assert reversed_fit["A"][1] == pytest.approx(-fit["A"][1])


def test_correlation_is_null_for_single_indicator_too_few_areas_or_no_variance(spark):
    fit = collect_theme_fit(
        spark,
        alone=("t1/x", [1.0, 2.0, 3.0]),
        long=("t2/x", [1.0, 2.0, 3.0]),
        short=("t2/x", [5.0, 1.0, None]),
        flat=("t3/x", [7.0, 7.0, 7.0 + 1e-7]),
        beside_flat=("t3/y", [0.1, 70.3, 99.9]),
    )

    area_counts = {"alone": 0, "long": 2, "short": 2, "flat": 3, "beside_flat": 3}
    assert fit == {kpi: (count, None) for kpi, count in area_counts.items()}
