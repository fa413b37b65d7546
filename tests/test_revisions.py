"""Tests that batch and streaming revision results are unaffected by ordering, duplicates and restarts."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from areascore import schemas
from areascore.sources.published import PublishedTable
from areascore.streaming import monitors
from areascore.streaming.feed import Feed
from tests.building import catalog, make_observation, observations, table

START_TIME = datetime(2026, 3, 29)


def make_revision(
    revision_id: int,
    offset_minutes: float,
    value: float | None = 1.0,
    *,
    withdrawn: bool = False,
) -> tuple:
    timestamp = START_TIME + timedelta(minutes=offset_minutes)
    return revision_id, *make_observation(101, value), withdrawn, timestamp, timestamp


def revisions(spark, *rows):
    return table(spark, schemas.REVISIONS, rows)


def append_to_feed(df, feed: Feed) -> None:
    df.coalesce(1).write.mode("append").parquet(feed.folder)


@contextmanager
def rewriting(published: PublishedTable) -> Iterator[set[str]]:
    """Yield a set that is populated on exit with the partitions written inside the block."""
    initial_folders = set(published.current().folders)
    rewritten_partitions = set()
    yield rewritten_partitions
    rewritten_partitions.update(
        folder.partition("/")[2]
        for folder in set(published.current().folders) - initial_folders
    )


@pytest.fixture
def grid(spark):
    """Return observations for two municipalities, two indicators and two years, with the municipality ID as value."""
    keys = itertools.product((101, 102), "AB", (2020, 2021))
    return observations(
        spark,
        [make_observation(area, area, kpi=kpi, year=year) for area, kpi, year in keys],
    )


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(str(tmp_path / "feed"), files_per_batch=1)


@pytest.fixture
def overlapping_halves(awkward):
    return [
        awkward.revisions.filter(col("revision_id") % 3 != remainder)
        for remainder in (0, 1)
    ]


def test_stream_fails_on_missing_feed_or_schema_mismatch(awkward, feed, store):
    with pytest.raises(FileNotFoundError):
        monitors.stream_latest_values(feed, store)

    append_to_feed(awkward.revisions.drop("published_at"), feed)
    with pytest.raises(StreamingQueryException, match="has no published_at"):
        monitors.stream_latest_values(feed, store)
    assert store.table("latest_values").read().isEmpty()


def test_late_revision_merges_two_releases_and_spark_conf_is_preserved(
    spark, feed, store
):
    original_conf = spark.conf.getAll
    append_to_feed(
        revisions(
            spark, make_revision(1, 0), make_revision(2, 60), make_revision(3, 90.001)
        ),
        feed,
    )
    assert monitors.track_releases(feed, store).count() == 3

    append_to_feed(revisions(spark, make_revision(4, 30), make_revision(1, 0)), feed)
    assert sorted(
        row["revisions"] for row in monitors.track_releases(feed, store).collect()
    ) == [1, 3]
    assert spark.conf.getAll == original_conf
