"""Streaming deduplication of revisions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areascore.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_revisions(revisions_df: DataFrame) -> DataFrame:
    """Deduplicate by ``revision_id``, no matter how far apart the duplicates arrive.

    Streaming deduplication has no map-side partial aggregation, so a heavily duplicated revision would overload
    one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    return revisions_df.mapInArrow(
        _deduplicate_batches, revisions_df.schema
    ).dropDuplicates(["revision_id"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["revision_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
