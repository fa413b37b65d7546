"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

VOCABULARY = [
    "".join(parts)
    for parts in itertools.product("ba de ki lo mu na pe ri so tu".split(), repeat=4)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row text_key line line_no lines leaf tokens dropped summary node group class_id links stays key place words slots
    best start length ids task score accepted host path rule suffix blocked flat blocks vector rank family document
    term tf bundle shard weight fingerprint copies keys tile core count deviation whitened
""".split()


def make_unique_text(seed: int, num_words: int = 60) -> str:
    """Generate random text that shares no passage with text from another seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows and add the conflicting columns."""
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples, with nulls last."""
    return sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
