"""Generate a small, random synthetic dataset covering the edge cases that the inputs allow.

Values are multiples of 0.25, so sums are exact in floating point and all engines agree on ties.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import make_catalog_line, write_input_table

AREA_ROWS = [
    ("0000", "Riket", "L"),
    ("0001", "Region Norr", "L"),
    ("0002", "Söder landsting", "L"),
    ("0003", "Västregionen", "L"),
    ("0004", "REGION Öst", "L"),
    ("9999999999", "Region Fjärran", "L"),
    ("0007", "Lillby", "K"),
    ("0101", "Alfa", "K"),
    ("0102", "Alfa", "K"),
    ("0103", ' Be;ta "övre" ', "K"),
    ("0199", "Två\nrader", "K"),
    ("0201", "Łąka – 🌲", "K"),
    ("0202", "Regionby", "K"),
    ("0203", "Back\\slash", "K"),
    ("0301", "Gamma", "K"),
    ("0302", "#Delta", "K"),
    ("0501", "Ensam", "K"),
    ("999999999901", "Ytterst", "K"),
    ("G0101", "Places like Alfa", "K"),
    ("0101\n", "Almost a number", "K"),
    ("٠١٠٤", "Other digits", "K"),
]

# Maps each indicator to its (genders, years).
INDICATORS = {
    "A": (["T", "K", "M"], [1989, 2022, 2023, 2025, 2026]),
    "B/ä=1": (["T", None], [2010, 2012, 2014, 2016, 2018, 2020, 2022, 2023]),
    "007": (["K", "M", "K+M", ""], [2022, 2023]),
    "logged": (["T", "K", "M"], [2022, 2023]),
    "constant": (["T"], [2021, 2022, 2023]),
    "undirected": (["T", "K", "M"], [2022, 2023]),
    "unflagged": (["T"], [2023]),
    "unplaced": (["T", "X"], [1990, 2023]),
    "nulls": (["T"], [2001]),
    "a": (["T"], [2022, 2023]),
    "": (["T"], [2022, 2023]),
}

CATALOG = [
    make_catalog_line(1, "A", reverse=1, place="p1/t1/a1"),
    make_catalog_line(2, "B/ä=1", reverse=1, place="p1/t1/a2"),
    make_catalog_line(3, "007", place="p1/t2/a3"),
    make_catalog_line(4, "logged", log=1, place="p2/t3/a4"),
    make_catalog_line(5, "constant", place="p2/t1/a1"),
    make_catalog_line(6, "undirected", reverse=2, log=2, place="p1/t1/a1"),
    make_catalog_line(7, "unflagged", reverse=None, log=None, place="p2/t4/a5"),
    (8, "unplaced", None, "a1", None, "p1", 0, 0, None, None),
    make_catalog_line(9, "nulls"),
    make_catalog_line(10, "absent"),
    make_catalog_line(11, None),
    make_catalog_line(12, "A "),
    (
        13,
        "A",
        'Long – "quoted"; name\r\nover two lines ',
        "a1",
        "t1",
        "p1",
        0,
        0,
        1,
        None,
    ),
    (14, "", "Indicator 007", "a3", "t2", "p1", 0, 0, 2, None),
    make_catalog_line(0, "A", reverse=1),
]

TAXONOMY = [
    ("a1", "t1", "p1", 1),
    ("a1", "t1", "p1", 1),
    ("a2", "t1", "p1", 3),
    ("a3", "t2", "p1", 2),
    ("a4", "t3", "p2", None),
    ("a1", None, "p1", None),
    ("unused", "t10", "p2", 2),
    (None, "t2", "p1", 9),
]

COUNTY_KEYS = [
    (1, "01", "N", "Norr län", "01 Norr län", "Region Norr"),
    (2, "02", None, "Söder län", None, "Söder landsting"),
    (3, "03", "V", None, None, "Västregionen"),
    (4, "04", "O", "Öst län", None, "Region Öst"),
]

MUNICIPALITY_KEYS = [
    ("0101", "Alfa", "01", "Norr län"),
    ("0101", "Alfa", "01", "Norr län"),
    ("00101", "Alfa", "1", "Norr län"),
    ("0102", "Alfa ", "02", "Norr län"),
    ("0201", "Łąka – 🌲", None, None),
    ("0202", "Regionby", "02", "Söder landsting"),
    ("0301", "Gamma", "03", "Västregionen"),
    ("0301", "Gamla Gamma", "x3", "Västregionen"),
    (" 0302", "#Delta", "03", None),
    (None, None, None, None),
]

_START_TIME = datetime(2026, 3, 28, 23)
_MALFORMED_BODIES = [
    None,
    "",
    "<html>Busy</html>",
    '{"entries":[{"year":20',
    '{"entries":[]} trailing',
    "[]",
    "{}",
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write every input table that the SQL statements read."""
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    write_input_table(data_dir, "observations", observations)
    write_input_table(
        data_dir, "observation_revisions", _generate_revisions(rng, observations)
    )
    responses = _generate_responses(rng)
    write_input_table(data_dir, "fetch_responses", responses)
    write_input_table(
        data_dir,
        "service_recording",
        [(idx, kpi, page, *response) for idx, page, kpi, _, *response in responses],
    )
    write_input_table(data_dir, "indicator_catalog", CATALOG)
    write_input_table(data_dir, "aspect_taxonomy", TAXONOMY)
    write_input_table(data_dir, "county_keys", COUNTY_KEYS)
    write_input_table(data_dir, "municipality_keys", MUNICIPALITY_KEYS)


def _random_value(rng: random.Random, kpi: str) -> float | None:
    if kpi == "nulls" or rng.random() < 0.25:
        return rng.choice([None, None, float("nan"), float("inf"), float("-inf")])
    if kpi == "constant":
        return 0.1
    lower_bound = -2 if kpi in ("logged", "007") else 0
    return rng.randint(lower_bound, 16) / 4 * (40 if rng.random() < 0.03 else 1)


def _generate_observations(rng: random.Random) -> list[tuple]:
    rows = []
    for kpi, (genders, years) in INDICATORS.items():
        for gender in genders:
            for year in years:
                density = rng.choice([0.1, 0.7, 0.9, 1.0])
                for code, name, level in AREA_ROWS:
                    if rng.random() < density:
                        level = (
                            level
                            if rng.random() < 0.96
                            else rng.choice([None, "k", "G", "L", "L"])
                        )
                        name = name if rng.random() < 0.98 else f"{name} region"
                        rows.append(
                            (
                                kpi,
                                code,
                                name,
                                level,
                                gender,
                                year,
                                _random_value(rng, kpi),
                            )
                        )
    rows += rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_revisions(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    keys = [row[:6] for row in rng.sample(observations, 40)]
    keys += [
        (kpi, *area, "T", 2024)
        for kpi in ("A", "nulls", "absent")
        for area in rng.sample(AREA_ROWS, 3)
    ]
    revisions = []
    for key in rng.choices(keys, weights=[25] + [1] * (len(keys) - 1), k=220):
        published_at = _START_TIME + timedelta(
            days=rng.choice([0, 0, 3, 9]), minutes=30 * rng.randint(0, 12)
        )
        level = key[3] if rng.random() < 0.9 else rng.choice(["K", "L", None])
        value = rng.choice([None, float("nan"), 1.0, 1.0, 2.5, -300.0, 900.0])
        revisions.append(
            (*key[:3], level, *key[4:], value, rng.random() < 0.2, published_at)
        )
    # Delete every observation in one indicator's latest year.
    deleted_keys = sorted(
        {row[:6] for row in observations if row[0] == "logged" and row[5] == 2023},
        key=repr,
    )
    revisions += [
        (*key, None, True, _START_TIME + timedelta(days=20)) for key in deleted_keys
    ]

    rng.shuffle(revisions)
    delays = [
        timedelta(seconds=-5),
        timedelta(hours=1),
        timedelta(days=1),
        timedelta(days=1, microseconds=1),
    ]
    rows = [
        (idx, *revision, revision[-1] + rng.choice(delays))
        for idx, revision in enumerate(revisions)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_responses(rng: random.Random) -> list[tuple]:
    def make_entry(kpi: str) -> dict | None:
        code, name, level = rng.choice(AREA_ROWS)
        value = None if kpi == "nulls" else rng.randint(0, 9)
        readings = [
            {"gender": "T", "value": value},
            {"value": value},
            None,
            {"gender": "T", "note": "…"},
        ]
        fields = {
            "municipality_id": code,
            "municipality": name,
            "municipality_type": level,
        }
        fields |= {
            "year": rng.choice([2023, 2025, 2026]),
            "readings": rng.choices(readings, k=3),
        }
        partial_entry = {
            key: field for key, field in fields.items() if rng.random() < 0.93
        }
        return partial_entry if rng.random() < 0.95 else None

    attempts = []
    for kpi in [*INDICATORS, "absent"]:
        for _ in range(2):
            request_id = len(attempts)
            entries = [make_entry(kpi) for _ in range(0 if kpi == "absent" else 15)]
            success = 200, json.dumps(
                {"entries": entries, "next": None}, indent=rng.choice([None, 1])
            )
            failure = rng.choice(
                [(200, rng.choice(_MALFORMED_BODIES))] * 4
                + [(None, success[1]), (503, success[1])]
            )
            outcomes = (
                [success, failure]
                if kpi in ("logged", "constant")
                else [failure, success]
            )
            attempts += [
                (request_id, kpi, _START_TIME, *outcome) for outcome in outcomes
            ]
    return [(idx, *attempt) for idx, attempt in enumerate(attempts)]
