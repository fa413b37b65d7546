"""Jobs that restore earlier editions from zipped snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from areascore.distributed.scratch import materialize, scratch_scope
from areascore.operators.scoring import score
from areascore.plans.findings import publish_findings
from areascore.sources.archives import (
    parse_archive_lines,
    get_rejected_lines,
    get_latest_rows,
)
from areascore.sources.published import PublishedTable, Store
from areascore.vocabulary import CELL_KEY, SCORE_GROUP_KEY

EDITION_COLUMN = "datum_hamtad"


@scratch_scope()
def restore_archives(archives: DataFrame, store: Store) -> PublishedTable:
    """Publish ``restored_snapshots``, partitioned by edition, and the rejected lines as ``rejected_archive_lines``."""
    parsed_lines = materialize(parse_archive_lines(archives))
    publish_findings(store, "rejected_archive_lines", get_rejected_lines(parsed_lines))
    return store.table("restored_snapshots").replace(
        get_latest_rows(parsed_lines), partition_by=[EDITION_COLUMN]
    )


@scratch_scope()
def rescore_archives(archives: DataFrame, store: Store) -> PublishedTable:
    """Restore the archives and publish ``archived_scores``, scoring each edition separately with its own directions."""
    restored = restore_archives(archives, store).read()
    cells = restored.select(
        EDITION_COLUMN, *CELL_KEY, "municipality_type", "omvand_skala", "value"
    )
    return store.table("archived_scores").replace(
        score(cells, [EDITION_COLUMN, *SCORE_GROUP_KEY]), partition_by=[EDITION_COLUMN]
    )
