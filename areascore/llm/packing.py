"""Pack tokenized documents into training sequences with little padding and few splits.

Each document is split into as many full-length chunks as possible, plus one chunk for the remainder. The histogram of
chunk lengths defines a cutting-stock problem. The solution's patterns provide a known number of slots for each length,
and chunks of that length fill them by rank, so the assignment is arithmetic and each task only needs its own chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small, create_local_df
from areascore.llm.cutting_stock import Pattern, solve_cutting_stock
from areascore.llm.tables import materialize_lookup, small_batches
from areascore.llm.text import (
    counts_to_offsets,
    counts_to_parent_indices,
    iter_batch_slices,
)
from areascore.llm.tokenizing import ID_TYPE, CachingEncoder, to_binary_array

_PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, ids binary, task long, rank_in_task long"
)
# Each row covers one chunk length and rank range: ``abreast`` adjacent slots every ``stride`` tokens from ``origin``.
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, origin long, abreast long, stride long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.05,
) -> DataFrame:
    """Split documents into chunks and assign each a position in a sequence of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``, ``ids`` as little-endian
    unsigned 32-bit integers, ``sequence_id`` and ``offset``. Each document ends with ``end_id``, so a null or empty
    text yields just that token. Chunks of equal length are ranked in input order. Every row is packed, including
    duplicate rows and null ids; other columns are ignored, and empty input returns no chunks.

    Some histograms cannot be packed tightly, such as when most chunks are just over half a sequence. If a pattern's
    padding fraction would exceed ``max_padding``, its chunks are instead concatenated and split at sequence boundaries.

    ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver; it is broadcast to the executors.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select("doc_id", col("text").cast("string"))
    chunk_fn = partial(
        _tokenize_and_chunk, definition=definition, capacity=capacity, end_id=end_id
    )
    with small_batches(spark):
        chunks = materialize(
            texts.mapInArrow(
                chunk_fn, f"{texts.drop('text').schema.toDDL()}, {_PIECE_SCHEMA}"
            ),
            "zstd",
        )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    counts = materialize_lookup(
        chunks.groupBy("length", "task")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    histogram = dict(counts.groupBy("length").sum("count").collect())
    slots = create_local_df(
        spark,
        _plan_slots(solve_cutting_stock(histogram, capacity), capacity, max_padding),
        _SLOT_SCHEMA,
    )

    slot_index = col("before") + col("rank_in_task") - col("first_rank")
    global_offset = (
        col("origin")
        + _int_div(slot_index, col("abreast")) * col("stride")
        + slot_index % col("abreast") * col("length")
    )
    assigned_chunks = (
        chunks.join(counts, ["length", "task"])
        .join(broadcast_if_small(slots), "length")
        .filter((slot_index >= 0) & (slot_index < col("end_rank") - col("first_rank")))
        .withColumn("place", global_offset)
    )
    return _split_at_sequence_boundaries(assigned_chunks, capacity)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into ``sequence_id``, ``tokens`` and ``ids``, padded unless ``tokens`` is a power of two."""
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_ids.alias("ids")
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0)
        .otherwise(capacity - col("tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    concatenated_ids = aggregate("ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.withColumn("ids", concat(concatenated_ids, padding))


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, length_counts = None, Counter()
    for batch in batches:
        encoder = encoder or CachingEncoder(definition.value)
        for batch_slice in iter_batch_slices(
            batch["text"], max_bytes=1 << 22, max_rows=len(batch)
        ):
            ids, token_counts = encoder.encode(batch["text"][batch_slice])
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            doc_lengths = token_counts + 1
            chunk_counts = token_counts // capacity + 1
            doc_indices = counts_to_parent_indices(chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - counts_to_offsets(chunk_counts)[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            ranks = []
            for length in lengths.tolist():
                ranks.append(length_counts[length])
                length_counts[length] += 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(ids, counts_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                    "task": np.full(len(doc_indices), TaskContext.get().partitionId()),
                    "rank_in_task": ranks,
                }
            )
    del encoder
    pa.default_memory_pool().release_unused()


def _plan_slots(
    patterns: Sequence[Pattern], capacity: int, max_padding: float
) -> list[dict[str, int]]:
    """Allocate slots for each pattern's sequences in order, then for the chunks of patterns with too much padding."""
    slots = []
    allocated_counts = Counter()
    deferred_counts = Counter()

    def allocate_slots(length: int, count: int, **layout: int) -> None:
        slots.append(
            {
                "length": length,
                "first_rank": allocated_counts[length],
                "end_rank": allocated_counts[length] + count,
                **layout,
            }
        )
        allocated_counts[length] += count

    end_offset = 0
    for pattern in patterns:
        if (
            sum(length * count for length, count in pattern.pieces.items())
            < (1 - max_padding) * capacity
        ):
            deferred_counts.update(
                {
                    length: count * pattern.sequences
                    for length, count in pattern.pieces.items()
                }
            )
            continue
        start_offset = end_offset
        for length, count in sorted(pattern.pieces.items(), reverse=True):
            allocate_slots(
                length,
                count * pattern.sequences,
                origin=start_offset,
                abreast=count,
                stride=capacity,
            )
            start_offset += length * count
        end_offset += pattern.sequences * capacity
    for length, count in sorted(deferred_counts.items(), reverse=True):
        allocate_slots(length, count, origin=end_offset, abreast=1, stride=length)
        end_offset += length * count
    return slots


def _split_at_sequence_boundaries(
    assigned_chunks: DataFrame, capacity: int
) -> DataFrame:
    """Convert the global token offset ``place`` to a sequence id and offset, splitting chunks that cross a boundary."""
    head_length = least("length", capacity - col("place") % capacity)
    parts = array(
        struct(lit(0).cast("bigint").alias("skipped"), head_length.alias("taken")),
        struct(
            head_length.alias("skipped"), (col("length") - head_length).alias("taken")
        ),
    )
    part_start = col("skipped")
    part_length = col("taken")
    ids = substring(
        "ids",
        (part_start * ID_TYPE.itemsize + 1).cast("int"),
        (part_length * ID_TYPE.itemsize).cast("int"),
    )
    return (
        assigned_chunks.select("*", inline(parts))
        .filter(part_length > 0)
        .select(
            "doc_id",
            (col("start") + part_start).alias("start"),
            part_length.alias("length"),
            ids.alias("ids"),
            "doc_tokens",
            _int_div(col("place") + part_start, lit(capacity)).alias("sequence_id"),
            ((col("place") + part_start) % capacity).alias("offset"),
        )
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
