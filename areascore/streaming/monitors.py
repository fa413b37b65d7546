"""Streaming jobs that monitor the revision feed: latest values, daily volume, releases and alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    when,
    window,
)

from areascore.distributed.joins import null_safe_join
from areascore.distributed.scratch import materialize, scratch_scope
from areascore.distributed.summaries import broadcast_if_small
from areascore.operators.revisions import PRECEDENCE, with_effective_values
from areascore.operators.scoring import compute_value_bounds
from areascore.operators.selection import filter_finite_at_levels
from areascore.sources.published import Store
from areascore.streaming.feed import Feed
from areascore.streaming.repeats import deduplicate_revisions
from areascore.vocabulary import CELL_KEY, INDICATOR_YEAR_KEY, SCORE_GROUP_KEY


def stream_latest_values(feed: Feed, store: Store) -> DataFrame:
    """Maintain ``latest_values``: each revised cell's latest revision and distinct revision count.

    Each micro-batch rewrites only the affected indicator-year partitions.
    """
    latest_revision = max_by(
        struct("revision_id", "published_at", "withdrawn", "value"), struct(*PRECEDENCE)
    )
    key_cols = ["kpi", "municipality_id", "gender", "year"]
    latest_df = (
        with_effective_values(deduplicate_revisions(feed.read(store.spark)))
        .groupBy(*key_cols)
        .agg(latest_revision.alias("winner"), count("*").alias("revisions"))
        .select(*key_cols, "winner.*", "revisions")
    )
    table = store.table("latest_values").create_if_missing(
        latest_df.schema, INDICATOR_YEAR_KEY
    )

    def upsert(batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        table.replace_matching(updates_df.select(*CELL_KEY), updates_df)

    feed.run_batches(latest_df, "update", upsert, store, "latest_values")
    return table.read()


def stream_daily_revisions(
    feed: Feed, store: Store, late_threshold: timedelta = timedelta(days=1)
) -> DataFrame:
    """Maintain ``daily_revisions``: volume, withdrawals and delay in seconds per indicator and publication date."""
    delay = col("received_at") - col("published_at")
    daily_df = (
        deduplicate_revisions(
            feed.read(store.spark).select(
                *PRECEDENCE, "kpi", "received_at", "withdrawn"
            )
        )
        .groupBy("kpi", to_date("published_at").alias("day"))
        .agg(
            count("*").alias("revisions"),
            count_if("withdrawn").alias("withdrawals"),
            count_if(delay > lit(late_threshold)).alias("late"),
            F.max(delay).cast("decimal(24, 6)").cast("double").alias("max_delay"),
        )
    )
    table = store.table("daily_revisions").create_if_missing(daily_df.schema)
    feed.run_batches(daily_df, "complete", table.replace, store, "daily_revisions")
    return table.read()


def track_releases(
    feed: Feed, store: Store, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Maintain ``releases``: each indicator's revision sessions, split by inactivity longer than ``session_gap``.

    A session window would send all of an indicator's revisions to one task. Instead, the stream aggregates them in
    tumbling windows as long as the gap. Such a window cannot span two releases, so they can be merged into sessions.
    """
    window_duration = f"{session_gap // timedelta(microseconds=1)} microseconds"
    windows_df = (
        deduplicate_revisions(feed.read(store.spark).select(*PRECEDENCE, "kpi", "year"))
        .groupBy("kpi", window("published_at", window_duration))
        .agg(
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("ended_at"),
            count("*").alias("revisions"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .drop("window")
    )
    table = store.table("releases").create_if_missing(windows_df.schema)
    feed.run_batches(
        windows_df,
        "complete",
        lambda batch_df: table.replace(_merge_session_windows(batch_df, session_gap)),
        store,
        "releases",
    )
    return table.read()


@scratch_scope()
def follow_bound_breaches(
    feed: Feed, observations: DataFrame, store: Store
) -> DataFrame:
    """Append revisions outside their group's observed range to the ``bound_breaches`` Parquet directory."""
    bounds_df = broadcast_if_small(
        compute_value_bounds(filter_finite_at_levels(observations))
    )
    breach_side = when(col("value") < col("lo"), "below").when(
        col("value") > col("hi"), "above"
    )
    revision_cols = [
        "revision_id",
        "kpi",
        "municipality_id",
        "municipality_type",
        "gender",
        "year",
        "value",
    ]
    alerts_df = deduplicate_revisions(
        null_safe_join(
            with_effective_values(feed.read(store.spark)), bounds_df, SCORE_GROUP_KEY
        )
        .select(*revision_cols, "lo", "hi", breach_side.alias("side"))
        .dropna(subset="side")
    )
    output_path = store.path("bound_breaches")
    feed.run(
        alerts_df.writeStream.format("parquet").option("path", output_path),
        store,
        "bound_breaches",
    )
    return store.spark.read.schema(alerts_df.schema).parquet(output_path)


def _merge_session_windows(windows_df: DataFrame, session_gap: timedelta) -> DataFrame:
    window_spec = Window.partitionBy("kpi").orderBy("started_at")
    is_new_session = col("started_at") - lag("ended_at").over(window_spec) > lit(
        session_gap
    )
    return (
        windows_df.withColumn("after_silence", is_new_session)
        .withColumn("release", count_if("after_silence").over(window_spec))
        .groupBy("kpi", "release")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("revisions").alias("revisions"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .drop("release")
    )
