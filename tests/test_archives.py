"""Tests for restoring zipped snapshots. The corrupt archives and lines are synthetic."""

from __future__ import annotations

import csv
import io
import math
import os
import zipfile
from datetime import date

import pytest

from areascore import schemas
from areascore.plans.archives import rescore_archives, restore_archives
from areascore.sources import archives, chunks
from areascore.sources.inputs import Inputs
from areascore.vocabulary import CELL_KEY
from tests.building import collect_as_dict, table

COLUMNS = schemas.get_column_names(schemas.PANEL)
KEY_COLUMNS = ("datum_hamtad", *CELL_KEY)
HEADER = ";".join(f'"{name.title()}"' for name in COLUMNS)


def record(
    area_id: int,
    value: str,
    *,
    day: str = "2020-10-20",
    name: str = '"Alfa"',
    reverse: int = 0,
) -> str:
    return f'"A";NA;"2018";{name};"K";{value};2017;2018;1;{area_id};1;"Name";"p";"t";"a";0;{reverse};"{day}"'


def make_zip_archive(
    members: dict[str, list[str]], line_terminator: str = "\n"
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, lines in members.items():
            archive.writestr(
                name, line_terminator.join(lines).encode(errors="surrogateescape")
            )
    return buffer.getvalue()


def make_archive_table(spark, *contents: bytes):
    return table(
        spark,
        schemas.ARCHIVES,
        [
            (archive_id, "any.zip", content)
            for archive_id, content in enumerate(contents)
        ],
    )


@pytest.fixture(scope="module")
def plainly_restored(spark, small_dir) -> list[dict]:
    """Return reference rows by parsing the shared archives line by line with the standard library."""
    parsers = {"string": str, "int": int, "bigint": int, "date": date.fromisoformat}
    parsers["double"] = lambda text: (
        value if math.isfinite(value := float(text.replace(",", "."))) else None
    )
    column_types = [field.split()[1] for field in schemas.PANEL.split(",")]
    rows_by_key = {}
    for _, _, content in (
        Inputs(spark, small_dir).archives.orderBy("archive_id").collect()
    ):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(content))
        for member in (name for name in archive.namelist() if name.endswith(".csv")):
            for line in archive.read(member).decode().splitlines()[1:]:
                if len(fields := next(csv.reader([line], delimiter=";"))) == len(
                    COLUMNS
                ):
                    row = {
                        col: None if raw == "NA" else parsers[dtype](raw)
                        for col, dtype, raw in zip(COLUMNS, column_types, fields)
                    }
                    rows_by_key[tuple(row[name] for name in KEY_COLUMNS)] = row
    return list(rows_by_key.values())


def test_parses_fields_by_header_name_and_preserves_strings(spark, store):
    lines = [
        record(1, "1,5e-03", name='" a;""b"" "'),
        record(2, '"-2,5"', name='"NA"'),
        record(3, "-Inf", name="NA"),
        record(4, "NaN", name='""'),
    ]
    reordered_lines = [
        ";".join(reversed(line.split(";"))) for line in (HEADER, record(5, "7"))
    ]
    content = make_zip_archive(
        {
            "a.csv": ["\N{BOM}" + HEADER, *lines, ""],
            "b.csv": reordered_lines,
            "note.txt": ["x"],
        },
        "\r\n",
    )
    restored_df = restore_archives(make_archive_table(spark, content), store).read()

    assert collect_as_dict(
        restored_df, "municipality_id", ("municipality", "value")
    ) == {
        1: (' a;"b" ', 0.0015),
        2: ("NA", -2.5),
        3: (None, None),
        4: ("", None),
        5: ("Alfa", 7),
    }
    assert store.table("rejected_archive_lines").read().isEmpty()


def test_quarantines_corrupt_input_and_restores_valid_rows(spark, store, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 100)
    malformed_lines = [
        '"A";NA;"2018";"Al',
        record(2, "1") + ";x",
        record(3, "1.5"),
        record(4, "1", day="2020-02-30"),
    ]
    mixed_zip = make_zip_archive(
        {
            "a.csv": [
                HEADER,
                *malformed_lines,
                record(5, "1", name='"\udcff"'),
                record(6, "1"),
            ]
        }
    )
    valid_zip = make_zip_archive(
        {"a.csv": [HEADER, record(7, "1")], "b.csv": [HEADER, record(8, "1234")]}
    )
    bad_header_zip = make_zip_archive({"a.csv": ["x;y", record(9, "1")]})
    contents = [
        mixed_zip,
        valid_zip[:-30],
        valid_zip.replace(b"1234", b"4321"),
        b"",
        bad_header_zip,
    ]
    restored_df = restore_archives(make_archive_table(spark, *contents), store).read()

    assert [row["municipality_id"] for row in restored_df.collect()] == [6]
    assert collect_as_dict(
        store.table("rejected_archive_lines").read(),
        ("archive_id", "line_no"),
        "reason",
    ) == {
        (0, 2): "wrong_field_count",
        (0, 3): "wrong_field_count",
        (0, 4): "unreadable_field",
        (0, 5): "unreadable_field",
        (0, 6): "bad_encoding",
        (1, None): "damaged_archive",
        (2, None): "damaged_archive",
        (3, None): "damaged_archive",
        (4, 2): "bad_header",
    }


def test_scores_each_snapshot_date_separately_across_archives(spark, store):
    contents = [
        make_zip_archive(
            {
                "a.csv": [
                    HEADER,
                    record(area_id, old_value, day="2019-10-22", reverse=1),
                    record(area_id, new_value),
                ]
            }
        )
        for area_id, old_value, new_value in [
            (1, "1", "100"),
            (2, "2", "150"),
            (3, "5", "200"),
        ]
    ]
    scores_df = rescore_archives(make_archive_table(spark, *contents), store).read()

    assert collect_as_dict(scores_df, "value", "standard_value") == {
        1: 100,
        2: 75,
        5: 0,
        100: 0,
        150: 50,
        200: 100,
    }


def test_deduplicates_by_latest_file_modification_time(spark, store, tmp_path):
    for filename, value, mtime in [("a.zip", "2", 2000), ("b.zip", "1", 1000)]:
        (tmp_path / filename).write_bytes(
            make_zip_archive({"a.csv": [HEADER, record(1, value)]})
        )
        os.utime(tmp_path / filename, (mtime, mtime))
    restored_df = restore_archives(
        archives.list_archives(spark, str(tmp_path)), store
    ).read()

    assert collect_as_dict(restored_df, "municipality_id", "value") == {1: 2}
