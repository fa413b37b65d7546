"""Data quality findings that need manual review but do not fail a job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from areascore.sources.published import Store

logger = logging.getLogger(__name__)


def publish_findings(
    store: Store,
    table_name: str,
    findings: DataFrame,
    *,
    may_have_findings: bool = True,
) -> None:
    """Publish a findings table and log a warning if it has rows. An empty result still overwrites stale findings.

    Rows are counted during the write. If ``may_have_findings`` is false, the table is cleared without running the query.
    """
    table = store.table(table_name)
    if not may_have_findings:
        table.clear(findings.schema)
    elif (
        row_count := table.replace(findings, metrics={"rows": count("*")})
        .current()
        .metrics["rows"]
    ):
        logger.warning(
            "%s: %d, listed in %s",
            table_name.replace("_", " "),
            row_count,
            table.location,
        )
