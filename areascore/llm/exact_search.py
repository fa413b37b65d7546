"""Exact top-k inner product search over a bit-sliced index of quantised vectors.

The index is a table of blocks. For each block and query, bitmap arithmetic computes all row scores as bit slices, and
a scan from the most significant slice selects the top rows without decoding the other scores. Every index block is
joined with every query block, and the per-block results are merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
)

from areascore.distributed.tasks import default_num_partitions
from areascore.llm import bit_slices
from areascore.llm.vectors import to_matrix, quantize, is_finite

_INDEX_SCHEMA = "vec_ids array<long>, floors array<long>, bits long, slices binary"
_INT64_LIMIT = 1 << 63
_OVERFLOW_MESSAGE = (
    "A score among the best overflows 64 bits; quantise with a smaller scale"
)
_WORDS_PER_BATCH = 1 << 16


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component of ``embedding`` as ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A component that overflows 64
    bits raises an error. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    embedding = col("embedding")
    return (
        embeddings.filter(col("vec_id").isNotNull() & is_finite(embedding))
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(quantize(embedding, scale)).alias("vector"))
    )


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Index quantised vectors in blocks, each holding its sorted ids, per-dimension minimums and bit slices."""
    return vectors.select("vec_id", "vector").mapInArrow(
        partial(_build_index_blocks, block_rows=block_rows), _INDEX_SCHEMA
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 10, queries_per_block: int = 1024
) -> DataFrame:
    """Return up to ``k`` top matches per quantised query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The row with the query's own id is excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded.
    An empty index or query set returns an empty result. Raises an error if a score that belongs in the result
    overflows 64 bits.
    """
    num_partitions = default_num_partitions(index.sparkSession)
    num_query_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    # Pair the blocks with an equi-join on a grid with a few tiles per partition. Each side is replicated along the
    # other's axis, so the replication factor is bounded by the partition count rather than the query or row count.
    num_lanes = min(num_query_blocks, math.isqrt(4 * num_partitions))
    num_shards = math.ceil(4 * num_partitions / num_lanes)
    query_blocks = (
        queries.groupBy(
            pmod(F.hash("vec_id"), lit(num_query_blocks)).alias("query_block")
        )
        .agg(collect_list(struct("vec_id", "vector")).alias("queries"))
        .withColumn("lane", col("query_block") % num_lanes)
        .withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))
    )
    index_blocks = index.withColumn(
        "shard", pmod(F.hash(col("vec_ids")[0]), lit(num_shards))
    ).withColumn("lane", explode(sequence(lit(0), lit(num_lanes - 1))))
    join_keys = ["lane", "shard"]
    pairs = index_blocks.repartition(num_partitions, *join_keys).join(
        query_blocks.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    candidates = pairs.mapInArrow(
        partial(_search_blocks, k=k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc_nulls_last("score"), "vec_id")
    )
    top_k = candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
    return top_k.withColumn(
        "score", coalesce("score", raise_error(lit(_OVERFLOW_MESSAGE)))
    )


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = batch.slice(start, block_rows).sort_by("vec_id")
            attributes = to_matrix(
                block["vector"],
                block["vector"].value_lengths().to_numpy().max(initial=1),
            ).T
            min_values = attributes.min(axis=1)
            deltas = (attributes - min_values[:, None]).astype(np.uint64)
            num_bits = max(int(deltas.max()).bit_length(), 1)
            slices = np.stack(
                [bit_slices.pack_bits(deltas >> bit & 1) for bit in range(num_bits)]
            )
            row = {
                "vec_ids": block["vec_id"].to_numpy(),
                "floors": min_values,
                "bits": num_bits,
                "slices": slices.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for pair in (row for batch in batches for row in batch.to_struct_array()):
        vec_ids = pair["vec_ids"].values.to_numpy()
        min_values = pair["floors"].values.to_numpy()
        num_bits = pair["bits"].as_py()
        slices = np.frombuffer(pair["slices"].as_py(), "<u8").reshape(
            num_bits, len(min_values), -1
        )
        queries = pair["queries"].values
        batch_size = max(_WORDS_PER_BATCH // slices[0].size, 1)
        for start in range(0, len(queries), batch_size):
            query_ids, vectors = queries.slice(start, batch_size).flatten()
            query_ids = query_ids.to_numpy()
            weights = to_matrix(vectors, len(min_values))
            sums = bit_slices.weighted_sums(slices, weights)
            query_idx, row_idx = bit_slices.top_k_rows(
                sums, bit_slices.pack_bits(query_ids[:, None] != vec_ids), k
            )
            scores = _decode_scores(
                sums, query_idx, row_idx, weights, min_values, num_bits
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": vec_ids[row_idx],
                    "score": scores,
                }
            )


def _decode_scores(
    sums: np.ndarray,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    weights: np.ndarray,
    min_values: np.ndarray,
    num_bits: int,
) -> pa.Array:
    """Decode the selected sums and undo the offsets that made them non-negative. Scores below int64 range are null."""
    score_bound = np.abs(weights, dtype=float).sum(axis=1).max() * (
        np.abs(min_values, dtype=float).max() + 2.0**num_bits
    )
    int_dtype = (
        np.int64 if max(score_bound, 2.0**num_bits) < _INT64_LIMIT / 4 else object
    )
    weights = weights.astype(int_dtype)
    min_values = min_values.astype(int_dtype)
    offsets = weights @ min_values + weights.clip(max=0).sum(axis=1) * (
        (1 << num_bits) - 1
    )
    scores = (
        bit_slices.decode_values(sums, query_idx, row_idx, int_dtype)
        + offsets[query_idx]
    )
    if (scores >= _INT64_LIMIT).any():
        raise OverflowError(_OVERFLOW_MESSAGE)
    below_range = scores < -_INT64_LIMIT
    return pa.array(np.where(below_range, 0, scores).astype(np.int64), mask=below_range)
