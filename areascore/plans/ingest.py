"""Jobs that ingest observations from a source table, from raw API responses, or by refetching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from areascore.distributed.scratch import materialize, scratch_scope
from areascore.distributed.shuffles import try_repartition
from areascore.distributed.summaries import materialize_summary
from areascore.operators.selection import (
    ACCEPTED_VERDICTS,
    count_verdicts,
    nullify_non_finite_values,
    with_verdicts,
    drop_empty_indicators,
)
from areascore.plans.findings import publish_findings
from areascore.sources.published import PublishedTable, Store
from areascore.sources.responses import (
    answered_cells,
    failed_answers,
    fetch_status,
    final_answers,
)
from areascore.vocabulary import DEFAULT_RULES, SLICE_KEY, Rules

FETCH_STATUS = "fetch_status"


@scratch_scope()
def land_observations(
    observations: DataFrame,
    catalog: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
) -> PublishedTable:
    """Publish deduplicated valid rows as ``landed_observations``, partitioned by indicator.

    All other rows go to ``quarantined_rows``. Returns ``landing_counts``, which accounts for every input row.
    """
    validated = materialize(with_verdicts(observations, catalog, rules))
    is_accepted = col("verdict").isin(*ACCEPTED_VERDICTS)
    accepted = validated.filter(is_accepted).select(*observations.columns)
    store.table("landed_observations").replace(accepted, partition_by=["kpi"])
    publish_findings(store, "quarantined_rows", validated.filter(~is_accepted))
    return store.table("landing_counts").replace(count_verdicts(validated))


@scratch_scope()
def ingest_responses(
    responses: DataFrame, catalog: DataFrame, store: Store, rules: Rules = DEFAULT_RULES
) -> PublishedTable:
    """Publish and return ``fetched_observations``, partitioned by indicator.

    Also publishes ``failed_responses`` and ``fetch_status``.
    """
    final_responses = materialize(final_answers(responses))
    publish_findings(store, "failed_responses", failed_answers(final_responses))
    cells = drop_empty_indicators(
        materialize(answered_cells(final_responses, catalog, rules))
    )
    fetched_table = store.table("fetched_observations").replace(
        cells, partition_by=["kpi"]
    )
    store.table(FETCH_STATUS).replace(
        fetch_status(responses, final_responses, cells, catalog)
    )
    return fetched_table


@scratch_scope()
def refetch(
    observations: DataFrame,
    responses: DataFrame,
    catalog: DataFrame,
    store: Store,
    rules: Rules = DEFAULT_RULES,
) -> PublishedTable:
    """Overwrite each indicator-year in ``refetched_observations`` for which the responses contain rows.

    The first run initializes the table with the deduplicated observations. If a fetch failed or was empty, the
    existing rows are kept, and the files of those indicators are not rewritten.
    """
    table = store.table("refetched_observations")
    if not table.exists():
        publish_deduplicated(
            nullify_non_finite_values(observations).withColumn("refetched", lit(False)),
            table,
            ["kpi"],
        )
    fetched = ingest_responses(responses, catalog, store, rules).read()
    updates = nullify_non_finite_values(
        fetched.select(*observations.columns)
    ).withColumn("refetched", lit(True))
    return table.replace_matching(
        materialize_summary(fetched.select("kpi", "year").distinct()), updates
    )


def publish_deduplicated(
    observations: DataFrame,
    table: PublishedTable,
    partition_by: Sequence[str],
    stamp: str | None = None,
) -> PublishedTable:
    """Publish distinct observations. For a large table, one shuffle serves both deduplication and partitioning."""
    repartitioned = try_repartition(
        observations,
        *dict.fromkeys([*partition_by, "municipality_id", *SLICE_KEY]),
        in_ranges=True,
    )
    return table.replace(
        (repartitioned or observations).distinct(),
        partition_by,
        stamp,
        is_gathered=repartitioned is not None,
    )
