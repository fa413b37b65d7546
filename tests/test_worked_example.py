"""Query tests on a small synthetic country with hand-computed expected results.

County 1 contains municipalities 101, 102 and 103; 201 has no county row. The last column shows how gaps are filled.

    indicator  gender  year    1   101  102  103  201   filled
    A          T       2019    -    10   20   30    -   nation 20
    A          T       2020   20    40   40    0  null  nation 25; 201 has no donor
    B (reversed)  T    2020    9     1    2  null   -   nation 4, 103 gets 4
    B          K       2020    -     3    5    -    -   nation 4
    B          M       2020    -     3    4    -    -   nation 3.5
    C (log)    null    2020    -     1    0    e    -   the logarithm of 0 is null
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from areascore.queries.listing import discover_queries
from areascore.queries.scores import workbook_weighted_index
from tests.building import (
    make_catalog_line,
    collect_as_dict,
    make_observation,
    write_input_table,
)

VALUES = {
    ("A", "T", 2019): {101: 10, 102: 20, 103: 30},
    ("A", "T", 2020): {1: 20, 101: 40, 102: 40, 103: 0, 201: None},
    ("B", "T", 2020): {1: 9, 101: 1, 102: 2, 103: None},
    ("B", "K", 2020): {101: 3, 102: 5},
    ("B", "M", 2020): {101: 3, 102: 4},
    ("C", None, 2020): {101: 1, 102: 0, 103: math.e},
    ("early", "T", 1989): {101: 1},
    ("nulls", "T", 1990): {101: None, 102: math.inf},
    # Q1 is 3 and Q3 is 7, so -9 is exactly on the lower outlier fence and 20 is above the upper fence.
    ("unlisted", "T", 2020): dict(enumerate([-9, 2, 3, 4, 5, 6, 7, 8, 20], start=301)),
}
CATALOG = [
    make_catalog_line(1, "A"),
    make_catalog_line(2, "B", reverse=1, place="p/u/b"),
    make_catalog_line(3, "C", log=1, place="p/u/b"),
    make_catalog_line(4, "early", reverse=2),
    make_catalog_line(5, "nulls", place="p/u/a"),
    make_catalog_line(6, "absent ", place="p/t/x"),
]
CUT_OFF = datetime(2026, 4, 1)
DAY = timedelta(days=1)
REVISIONS = [
    (
        1,
        *make_observation(101, 50, year=2019),
        False,
        CUT_OFF - 3 * DAY,
        CUT_OFF - 2 * DAY,
    ),
    (2, *make_observation(101, 30, year=2019), False, CUT_OFF - 3 * DAY, CUT_OFF),
    (3, *make_observation(102, 5, year=2019), True, CUT_OFF + DAY, CUT_OFF + DAY),
]
NATION_C = math.log((1 + math.e) / 3)

# Maps each query name to (filter condition, selected columns, expected rows).
EXPECTED = {
    "catalog_validation": (
        "true",
        "issue, line_no",
        [
            ("bad_direction", 4),
            ("taxonomy_mismatch", 5),
            ("padded_id", 6),
            ("unknown_aspect", 6),
            ("unused_aspect", None),
        ],
    ),
    "area_key_validation": (
        "true",
        "municipality_id, issue",
        [(102, "name_differs"), (103, "county_differs"), (201, "unlisted")],
    ),
    "empty_indicators": (
        "true",
        "kpi, reason, raw_rows, empty_total",
        [
            ("absent ", "no_rows", 0, 3),
            ("early", "out_of_scope", 2, 3),
            ("nulls", "only_nulls", 4, 3),
        ],
    ),
    "complete_indicator_count": (
        "true",
        "catalogued, with_data, with_complete_row, complete_rows",
        [(6, 3, 2, 14)],
    ),
    "county_consistency": (
        "true",
        "kpi, municipality_id, value, members, member_min, member_max, member_mean",
        [("B", 1, 9, 2, 1, 2, 1.5)],
    ),
    "score_ranges": (
        "year = 2020 AND omvand_skala = 0",
        "kpi_text, municipality_type, gender, min_score, max_score, min_value, max_value, row_count",
        [
            ("Indicator A", "K", "T", 0, 100, 0, 40, 3),
            ("Indicator A", "L", "T", 0, 100, 20, 25, 2),
            ("Indicator C", "K", None, None, None, None, None, 3),
            ("Indicator C", "L", None, 0, 0, NATION_C, NATION_C, 1),
        ],
    ),
    "missing_gender_rows": (
        "true",
        "municipality_id, value, standard_value",
        [(0, NATION_C, 0), (101, 0, 0), (102, None, None), (103, 1, 100)],
    ),
    "value_outliers": (
        "true",
        "municipality_id, q1, q3, excess, sets_bound",
        [("0309", 3, 7, 3.25, True)],
    ),
    "area_hierarchy": (
        "true",
        "municipality_id, region_group",
        [(1, 1), (101, 1), (102, 1), (103, 1), (201, 2)],
    ),
    "annotated_observations": (
        "municipality_id = 103",
        "kpi, lagar, maxar, kon_ford",
        [
            ("A", 2019, 2020, 0),
            ("A", 2019, 2020, 0),
            ("B", 2020, 2020, 1),
            ("C", 2020, 2020, 0),
        ],
    ),
    "dense_grid": (
        "municipality_id = 201 AND kpi != 'B'",
        "kpi, year, gender, municipality_type, region_group, reported",
        [
            ("A", 2019, "T", None, 2, False),
            ("A", 2020, "T", "K", 2, True),
            ("C", 2019, None, None, 2, False),
            ("C", 2020, None, None, 2, False),
        ],
    ),
    "panel_preview": (
        "true",
        "position, municipality_id, value",
        [(1, 0, 20), (2, 101, 10), (3, 102, 20), (4, 103, 30), (5, 0, 25), (6, 1, 20)],
    ),
    "gap_fill_audit": (
        "municipality_type = 'K' AND gender = 'T' AND year = 2020",
        "kpi, observed, filled, dropped, absent, filled_share",
        [("A", 3, 0, 1, 0, 0), ("B", 2, 1, 0, 1, 1 / 3)],
    ),
    # B's absolute errors are 4.5 and 3 for the total, 2 and 2 for women, and 1 and 1 for men.
    "gap_fill_backtest": (
        "kpi = 'B'",
        "tested, untestable, mae, rmse",
        [(6, 0, 13.5 / 6, math.sqrt(39.25 / 6))],
    ),
    # Imputing from municipalities only gives 103 the value 1.5, so the scores 100, 66.7, 0 become 100, 0, 50.
    # It also adds rows for 103 for women and men; the other four scores for those genders are unchanged.
    "gap_fill_score_impact": (
        "kpi = 'B' AND municipality_type = 'K'",
        "in_both, only_default, only_documented, mean_difference, max_difference",
        [(7, 0, 2, (200 / 3 + 50) / 7, 200 / 3)],
    ),
    "latest_theme_index": (
        "municipality_id = 102 AND gender = 'T'",
        "tema, index_value, indicators, oldest_year",
        [("t", 100, 1, 2020), ("u", 200 / 3, 1, 2020)],
    ),
    "area_ranking": (
        "year = 2020 AND gender = 'T'",
        "municipality_id, index_value, place, competitors, places_gained",
        [
            (1, 0, 1, 1, None),
            (101, 100, 1, 3, 2),
            (102, 250 / 3, 2, 3, 0),
            (103, 0, 3, 3, -2),
        ],
    ),
    "theme_leaders": (
        "tema = 't'",
        "side, position, municipality_id",
        [
            ("bottom", 1, 103),
            ("bottom", 2, 101),
            ("bottom", 3, 102),
            ("top", 1, 101),
            ("top", 2, 102),
            ("top", 3, 103),
        ],
    ),
    "area_scorecard": (
        "municipality_id = 101",
        "position, tema, index_value, peer_median, share_below",
        [
            (1, "t", 100, 100, 1 / 3),
            (2, "u", 100, 200 / 3, 2 / 3),
            (3, "s", None, None, None),
        ],
    ),
    "theme_sensitivity": (
        "true",
        "year, tema, municipalities, mean_shift, max_shift",
        [(2019, "t", 0, None, None), (2020, "t", 3, 0, 0), (2020, "u", 3, 1 / 3, 1)],
    ),
    "baseline_change": (
        "true",
        "municipality_id, value_change, score_change, trend",
        [
            (0, 5, 100, "better"),
            (101, 30, 100, "better"),
            (102, 20, 50, "better"),
            (103, -30, -100, "worse"),
        ],
    ),
    "gender_gap": (
        "true",
        "municipality_id, gap, favours",
        [(0, 0.5, "men"), (101, 0, "neither"), (102, 1, "men")],
    ),
    "county_benchmark": (
        "kpi = 'A' AND year = 2020",
        "municipality_id, county_value, national_value, county_size, county_place",
        [(101, 20, 25, 3, 1), (102, 20, 25, 3, 1), (103, 20, 25, 3, 3)],
    ),
    # 102's new value would score 150 under the old bounds. It scores 100 under the new ones; adding B lowers the index.
    "index_change_attribution": (
        "municipality_id = 102",
        "index_change, shared, from_values, from_bounds, from_composition",
        [(100 / 3, 1, 100, -50, -50 / 3)],
    ),
}


@pytest.fixture(scope="module")
def country(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("country")
    rows = [
        make_observation(area, value, kpi=kpi, gender=gender, year=year)
        for (kpi, gender, year), values in VALUES.items()
        for area, value in values.items()
    ]
    write_input_table(folder, "observations", rows * 2)
    write_input_table(folder, "observation_revisions", REVISIONS * 2)
    write_input_table(folder, "indicator_catalog", CATALOG)
    write_input_table(
        folder,
        "aspect_taxonomy",
        [("a", "t", "p", 1), ("b", "u", "p", 1), ("spare", "s", "p", None)],
    )
    write_input_table(folder, "county_keys", [(1, "01", "N", "Norr", None, "Region 1")])
    municipalities = [
        ("0101", "Town 101", "01"),
        ("0102", "Town 102 ", "01"),
        ("0103", "Town 103", "02"),
    ]
    write_input_table(
        folder,
        "municipality_keys",
        [(*municipality, "Norr") for municipality in municipalities],
    )
    weights = [
        ("theme", "t", 9),
        ("theme", "t", 3),
        ("theme", "t", math.nan),
        ("Theme", "u", 5),
        ("theme", "u ", 5),
    ]
    weights += [
        ("aspect", "x", 0),
        ("indicator", "early", 0),
        ("indicator", "nulls", 0),
        ("indicator", "C", -1),
    ]
    write_input_table(
        folder,
        "index_weights",
        [(line_no, *weight) for line_no, weight in enumerate(weights)],
    )
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, country) -> Iterator[dict[str, Future]]:
    """Run the queries concurrently, since a single query on tables this small underutilizes the machine."""

    def run_query(name: str) -> list[tuple]:
        condition, columns, _ = EXPECTED[name]
        df = (
            discover_queries()[name](spark, country)
            .filter(condition)
            .select(*columns.split(", "))
        )
        return [tuple(row) for row in df.collect()]

    pool = ThreadPoolExecutor(max_workers=5)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert sorted(results[name].result()) == [
        pytest.approx(row) for row in sorted(EXPECTED[name][2])
    ]


def test_weighted_index_uses_last_valid_weight_and_is_null_below_min_coverage(
    spark, country
):
    index_df = workbook_weighted_index(spark, country, min_coverage=0.6)
    municipality_df = index_df.filter(
        "municipality_id = 102 AND gender = 'T' AND year = 2020"
    )

    assert collect_as_dict(municipality_df, "tema", ("index_value", "coverage")) == {
        "t": (100, 1),
        "u": (None, 0.5),
        None: pytest.approx((0.75 * 100 + 0.25 * 200 / 3, 0.875)),
    }
