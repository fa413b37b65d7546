"""Tests for the snapshot, report and index jobs: their outputs, reruns and recovery after interruption."""

from __future__ import annotations

import csv
import io
import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from areascore import cli
from areascore.sources.published import PublishedTable
from tests.building import table
from tests.comparing import assert_same_rows, run_reference_query

RUN_DATE = date(2026, 1, 2)


def is_sorted(rows: list[dict], sort_columns: tuple[str, ...]) -> bool:
    keys = [[(row[name] is None, row[name]) for name in sort_columns] for row in rows]
    return len(keys) > 1 and keys == sorted(keys)


def read_rows_in_file_order(published_table: PublishedTable) -> list[dict]:
    paths = sorted(urlparse(uri).path for uri in published_table.read().inputFiles())
    assert len(paths) > 1
    return [row for path in paths for row in pq.read_table(path).to_pylist()]


@pytest.fixture
def run(spark, awkward_dir, store):
    """Return a function that runs a CLI command on the edge-case dataset."""
    path_args = ["--data", awkward_dir, "--store", store.location]
    return lambda command, *options: cli.main([command, *path_args, *options], spark)


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "indicator_scores" in capsys.readouterr().out

    assert (
        cli.main(
            [
                "query",
                "county_lookup",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_reference_query("county_lookup", awkward_dir),
    )


def test_cli_reports_missing_table_or_columns(run, awkward_dir, capsys):
    assert run("report") == 1
    assert "base_snapshot" in capsys.readouterr().err

    assert (
        run("snapshot", "--table", f"observations={awkward_dir}/county_keys.parquet")
        == 1
    )
    assert "lacks the columns kpi" in capsys.readouterr().err
