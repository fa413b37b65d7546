"""Tests for equal-weight and weighted indices, using a hierarchy small enough to verify by hand."""

from __future__ import annotations

import pytest
from pytest import approx

from areascore import schemas
from areascore.operators import indices
from areascore.operators.weighted_index import (
    compute_weighted_index,
    build_weighting_scheme,
)
from areascore.queries.scores import workbook_weighted_index
from tests.building import catalog, make_catalog_line, collect_as_dict, table

# Maps each indicator to its pillar/theme/aspect path and score. The last indicator has a null score.
INDICATOR_HIERARCHY = {
    "i1": ("p1/t1/a1", 100),
    "i2": ("p1/t1/a1", 50),
    "i3": ("p1/t1/a2", 0),
    "i4": ("p1/t2/a3", 80),
    "i5": ("p2/t3/a4", 20),
    "i6": ("p2/t3/a5", None),
}
SCORES_SCHEMA = (
    "municipality_id bigint, municipality_type string, gender string, year int, kpi string, "
    "del string, tema string, aspekt string, standard_value double"
)


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (101, "K", None, 2020, kpi, *path.split("/"), value)
        for kpi, (path, value) in INDICATOR_HIERARCHY.items()
    ]
    return table(spark, SCORES_SCHEMA, rows)


@pytest.fixture(scope="module")
def weigh(spark, scores):
    catalog_df = catalog(
        spark,
        *(
            make_catalog_line(i, kpi, place=path)
            for i, (kpi, (path, _)) in enumerate(INDICATOR_HIERARCHY.items())
        ),
    )

    def compute_index(weights=(), taxonomy=(), min_coverage=0.0):
        taxonomy_df = table(spark, schemas.TAXONOMY, taxonomy)
        weights_df = table(spark, schemas.WEIGHTS, weights)
        scheme = build_weighting_scheme(catalog_df, taxonomy_df, weights_df)
        return collect_as_dict(
            compute_weighted_index(scores, scheme, min_coverage),
            "tema",
            ("index_value", "coverage"),
        )

    return compute_index


def test_each_level_averages_its_non_null_children(scores):
    themes_df = indices.theme_index(indices.aspect_index(scores))

    assert collect_as_dict(themes_df, "tema", "index_value") == {
        "t1": 37.5,
        "t2": 80,
        "t3": 20,
    }
    pillars = collect_as_dict(
        indices.pillar_index(themes_df), "del", ("index_value", "weakest_theme")
    )
    assert pillars == {"p1": (58.75, "t1"), "p2": (20, "t3")}
    assert indices.roll_up(scores).select(
        "index_value", "pillars", "themes", "indicators"
    ).first() == (39.375, 2, 3, 5)


def test_contributions_sum_to_overall_index(scores):
    contributions = collect_as_dict(
        indices.compute_contributions(scores), "kpi", ("weight", "points")
    )

    assert [contributions[kpi][0] for kpi in sorted(contributions)] == [
        1 / 16,
        1 / 16,
        1 / 8,
        1 / 4,
        1 / 2,
    ]
    assert sum(points for _, points in contributions.values()) == 39.375


def test_weighted_index_defaults_to_equal_weights(weigh):
    assert weigh() == {
        "t1": (37.5, 1),
        "t2": (80, 1),
        "t3": (20, 0.5),
        None: (39.375, 0.75),
    }


def test_weights_apply_at_every_level_and_zero_weight_excludes_node(weigh):
    weights = [("indicator", "i1", 3), ("aspect", "a1", 4), ("aspect", "a5", 0)]
    weights += [("theme", "t2", 3), ("pillar", "p2", 4)]

    assert weigh(weights) == {
        "t1": approx((70, 1)),
        "t2": (80, 1),
        "t3": (20, 1),
        None: approx((31.5, 1)),
    }


def test_taxonomy_reassigns_aspect_and_low_coverage_indices_are_null(weigh):
    result = weigh(taxonomy=[("a2", "t2", "p1", 1)], min_coverage=0.75)

    assert result == {
        "t1": (75, 1),
        "t2": (40, 1),
        "t3": (None, 0.5),
        None: (38.75, 0.75),
    }


@pytest.mark.parametrize(
    "weights",
    [
        [("theme", "t1", -1)],
        [("theme", "t1", None)],
        [("chapter", "t1", 1)],
        [("theme", "t1", 1), ("theme", "t1", 2)],
    ],
)
def test_rejects_invalid_weights(weigh, weights):
    with pytest.raises(ValueError, match="t1"):
        weigh(weights)
