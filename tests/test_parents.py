"""Tests for county grouping from a user-supplied parent table. The areas are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from areascore import cli, schemas
from areascore.distributed import summaries
from areascore.distributed.scratch import materialize
from areascore.operators import gap_fill
from tests.building import (
    catalog,
    make_catalog_line,
    collect_as_dict,
    make_observation,
    observations,
    table,
    write_input_table,
)

AREA_OBSERVATIONS = [
    ("A", "0001", "Norr landsting", "L", "T", 2020, 10.0),
    make_observation(101, 20),
    ("A", "0102", "Regionby", "K", "T", 2020, None),
    make_observation(103, None),
    make_observation(201, 50),
    make_observation(202, None),
    make_observation(301, None),
]
# Lowers county 2's only imputation donor from the highest municipal value to the lowest.
REVISION = (
    1,
    *make_observation(201, 5),
    False,
    datetime(2026, 3, 1),
    datetime(2026, 3, 1),
)


def test_large_group_is_distributed_across_partitions_in_every_step(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(summaries, "MAX_BYTES", 0)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    max_partition_fractions = []

    def record_skew_and_materialize(df):
        partition_sizes = [
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        ]
        max_partition_fractions.extend(
            [max(partition_sizes) / sum(partition_sizes)] * (sum(partition_sizes) > 1)
        )
        return materialize(df)

    areas_df = spark.range(100, 30_100).toDF("municipality_id")
    cells_df = areas_df.selectExpr(
        *(
            "*",
            "'A' AS kpi",
            "string(null) AS gender",
            "2020 AS year",
            "'Town' AS municipality",
        ),
        *(
            "'K' AS municipality_type",
            "double(nullif(municipality_id % 3, 0)) AS value",
        ),
    )
    monkeypatch.setattr(gap_fill, "materialize", record_skew_and_materialize)
    filled_df = gap_fill.fill_reported_gaps(
        cells_df, parents=materialize(areas_df.selectExpr("*", "7L AS parent_id"))
    )

    counts = collect_as_dict(
        filled_df.filter("region_group = 7").groupBy("value").count(), "value", "count"
    )
    assert counts == dict.fromkeys([1, 1.5, 2], 10_000)
    assert len(max_partition_fractions) == 2 and max(max_partition_fractions) < 0.3


def test_index_job_recomputes_when_parents_change(spark, store, tmp_path):
    def compute_imputed_area_index(*options: str) -> float:
        assert (
            cli.main(
                ["index", "--data", str(tmp_path), "--store", store.location, *options],
                spark,
            )
            == 0
        )
        return collect_as_dict(
            store.table("overall_index").read(), "municipality_id", "index_value"
        )[103]

    write_input_table(tmp_path, "observations", AREA_OBSERVATIONS)
    write_input_table(tmp_path, "indicator_catalog", [make_catalog_line(1, "A")])
    (tmp_path / "parents.csv").write_text("municipality_id;parent_id\n0103;02\n")

    assert compute_imputed_area_index(
        "--parents", "table", "--table", f"area_parents={tmp_path}/parents.csv"
    ) == pytest.approx(100)
    assert compute_imputed_area_index() == pytest.approx(0)
    assert store.table("parent_issues").read().isEmpty()


@pytest.mark.parametrize(
    ("command", "result", "column"),
    [
        ("refresh-scores", "current_scores", "standard_value"),
        ("follow-themes", "current_themes", "index_value"),
    ],
)
def test_reassigned_area_reflects_revisions_in_new_county(
    spark, store, tmp_path, command, result, column
):
    def compute_reassigned_area_score(*options: str) -> float:
        feed_args = ["--feed", f"{tmp_path}/feed"] if command == "follow-themes" else []
        assert (
            cli.main(
                [
                    command,
                    "--data",
                    str(tmp_path),
                    "--store",
                    store.location,
                    *feed_args,
                    *options,
                ],
                spark,
            )
            == 0
        )
        return collect_as_dict(store.table(result).read(), "municipality_id", column)[
            103
        ]

    write_input_table(tmp_path, "observations", AREA_OBSERVATIONS)
    write_input_table(tmp_path, "indicator_catalog", [make_catalog_line(1, "A")])
    write_input_table(tmp_path, "observation_revisions", [REVISION])
    table(spark, schemas.REVISIONS, [REVISION]).coalesce(1).write.parquet(
        f"{tmp_path}/feed"
    )
    (tmp_path / "parents.csv").write_text("municipality_id;parent_id\n0103;02\n")

    assert compute_reassigned_area_score(
        "--parents", "table", "--table", f"area_parents={tmp_path}/parents.csv"
    ) == pytest.approx(0)
    assert compute_reassigned_area_score() == pytest.approx(100)
