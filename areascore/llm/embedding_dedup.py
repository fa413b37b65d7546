"""Near-duplicate detection for embeddings using learned binary codes.

1. Collapse identical vectors with the same label into one node.
2. Encode each node as a binary code and assign it to one bucket per Hamming table. Only the codes are shuffled.
3. Join nodes that have a candidate in their bucket back to their vectors, and verify links by exact cosine similarity.
4. Merge the links into connected components.

Large buckets are split into blocks, which are compared pairwise in tiles. Most large buckets hold a single cluster of
near duplicates. Nodes within half the threshold angle of a pivot are all linked to each other, so pairs within this
core need no comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from areascore.distributed.tasks import default_num_partitions
from areascore.llm import hamming_tiles
from areascore.llm.binary_codes import MAX_KEY_BITS, Codebook, learn_codebook
from areascore.llm.components import merge_groups
from areascore.llm.tables import bounded_sample, materialize_lookup, deduplicate_by_id
from areascore.llm.vectors import to_matrix, to_vectors, l2_normalize, is_finite

_ROWS_PER_SHARD = 8192
# Safety margin so that floating-point error cannot put a borderline vector in a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineRules:
    """Similarity threshold and search parameters for embedding deduplication.

    ``recall`` is the probability of finding a pair whose cosine similarity is exactly ``threshold``; it is higher for
    more similar pairs. The codebook is trained on at most ``max_sample`` vectors, but every vector is indexed. The key
    length targets buckets of about ``bucket_size`` rows, and a tile holds at most two blocks of about ``block_size``.
    """

    threshold: float = 0.98
    recall: float = 0.999
    max_sample: int = 8192
    bucket_size: int = 16
    block_size: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


def find_embedding_components(
    embeddings: DataFrame, rules: CosineRules = CosineRules()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``. The smallest id in each component is kept.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity of their
    ``embedding`` is at least the threshold. A row has no links if its label is null, or if its vector is null, empty,
    all zeros or contains a null or non-finite value. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the greatest vector, and rows with a null id are dropped. Other columns are ignored, and empty input returns
    an empty result.
    """
    fingerprinted = _with_fingerprints(embeddings)
    nodes = materialize(
        fingerprinted.dropna(subset="fingerprint")
        .groupBy("fingerprint", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    links = materialize(_find_links(nodes, rules))
    groups = materialize(merge_groups(links.select("node", "group")))
    components = skew_join(
        groups,
        materialize(groups.groupBy("group").agg(F.min("node").alias("least"))),
        "group",
    )
    linked_nodes = components.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    duplicates = (
        nodes.join(linked_nodes, "node", "left")
        .select(
            "fingerprint",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("least", "node").alias("component_id"),
        )
        .filter(col("n_links") > 0)
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_join(
        fingerprinted.select("vec_id", "fingerprint"),
        materialize(duplicates),
        "fingerprint",
        how="left",
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _with_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a 128-bit hash of the label and vector, which is null for rows that cannot link."""
    deduped = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("bigint"), "embedding", "label"), "vec_id"
    )
    can_link = (
        col("label").isNotNull()
        & is_finite(col("embedding"))
        & exists("embedding", lambda x: x != 0)
    )
    hashes = (
        xxhash64(lit(seed), "label", "embedding").cast("string") for seed in range(2)
    )
    return deduped.withColumn("fingerprint", when(can_link, concat_ws(" ", *hashes)))


def _find_links(nodes: DataFrame, rules: CosineRules) -> DataFrame:
    """Return ``node``, ``group`` and ``links``. Groups are connected; a node's ``links`` sum to its neighbour count."""
    num_nodes, width = nodes.agg(
        count("*"), greatest(F.max(size("embedding")), lit(2))
    ).first()
    if not num_nodes:
        return nodes.select(
            "node", col("node").alias("group"), col("copies").alias("links")
        )
    codebook = _fit_codebook(nodes, num_nodes, width, rules)

    def encode(vectors: pa.Array) -> pa.Array:
        return to_vectors(codebook.keys(to_matrix(vectors, width)))

    encoded = materialize(
        nodes.select(
            "node", "label", arrow_udf(encode, "array<int>")("embedding").alias("keys")
        )
    )
    entries = encoded.select("*", posexplode("keys").alias("table", "key")).select(
        "node", "keys", "table", xxhash64("label", "table", "key").alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    pivots = materialize(
        bucket_sizes.filter(col("size") > rules.block_size).drop("size")
    )
    hot_entries = materialize(
        skew_join(entries.select("node", "bucket"), pivots, "bucket")
    )
    cores = materialize(_assign_cores(hot_entries, nodes, width, rules))
    core_sizes = materialize(cores.groupBy("core").agg(F.sum("copies").alias("total")))
    core_links = skew_join(cores, core_sizes, "core").select(
        "node", "core", col("total") - col("copies")
    )

    tile_rows, num_extra_rows = _assign_tiles(
        entries, hot_entries, cores.drop("copies"), rules
    )
    retrieve_fn = partial(hamming_tiles.retrieve, radius=codebook.radius)
    candidates = materialize_lookup(
        _apply_per_shard(
            tile_rows,
            num_nodes * codebook.tables + num_extra_rows,
            retrieve_fn,
            tile_rows.schema,
        )
    )
    with_vectors = nodes.select("node", "copies", "embedding").join(candidates, "node")
    rerank_fn = partial(
        hamming_tiles.rerank,
        radius=codebook.radius,
        width=width,
        threshold=rules.threshold,
    )
    reranked = _apply_per_shard(
        with_vectors, candidates.count(), rerank_fn, "node long, group long, links long"
    )
    return reranked.union(core_links)


def _fit_codebook(
    nodes: DataFrame, num_nodes: int, width: int, rules: CosineRules
) -> Codebook:
    sample = bounded_sample(
        nodes.select("node", "embedding"), rules.max_sample
    ).toArrow()["embedding"]
    key_bits = min(math.ceil(math.log2(num_nodes / rules.bucket_size)), MAX_KEY_BITS)
    return learn_codebook(
        to_matrix(sample.combine_chunks(), width),
        key_bits,
        rules.threshold,
        rules.recall,
    )


def _assign_cores(
    hot_entries: DataFrame, nodes: DataFrame, width: int, rules: CosineRules
) -> DataFrame:
    """Return nodes within half the threshold angle of a bucket's pivot, with the smallest such pivot as ``core``."""

    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.vecdot(*(l2_normalize(to_matrix(side, width)) for side in (left, right)))
        )

    vectors = nodes.select(
        col("node").alias("pivot"), col("embedding").alias("pivot_embedding")
    )
    pivots = materialize(
        vectors.join(
            materialize_lookup(hot_entries.select("pivot").distinct()), "pivot"
        )
    )
    members = nodes.select("node", "copies", "embedding").join(
        materialize_lookup(hot_entries.drop("bucket").distinct()), "node"
    )
    cos_half_angle = math.sqrt((1 + rules.threshold) / 2) + _CORE_MARGIN
    return (
        skew_join(members, pivots, "pivot")
        .filter(
            arrow_udf(cosine_similarity, "double")("embedding", "pivot_embedding")
            >= cos_half_angle
        )
        .groupBy("node", "copies")
        .agg(F.min("pivot").alias("core"))
    )


def _assign_tiles(
    entries: DataFrame, hot_entries: DataFrame, cores: DataFrame, rules: CosineRules
) -> tuple[DataFrame, int]:
    """Replicate each hash table entry to its tiles, and estimate the number of rows this adds.

    A small bucket is a single block. In a large bucket, the outer blocks are numbered first and paired with every
    block. The blocks of its largest core follow, and are paired only with the outer blocks.
    """
    core_counts = (
        hot_entries.join(cores, "node", "left").groupBy("bucket", "core").count()
    )
    core_size = when(col("core").isNotNull(), col("count")).otherwise(0)
    layouts = materialize(
        core_counts.groupBy("bucket").agg(
            max_by("core", core_size).alias("main_core"),
            ceil((F.sum("count") - F.max(core_size)) / rules.block_size).alias(
                "outer_blocks"
            ),
            ceil(F.max(core_size) / rules.block_size).alias("core_blocks"),
        )
    )
    num_outer = coalesce("outer_blocks", lit(1))
    num_core = zeroifnull("core_blocks")
    in_core = col("core").eqNullSafe(col("main_core"))
    node_hash = xxhash64("node")
    block = col("block")
    other_block = col("other")
    side = when(block < other_block, hamming_tiles.LOW).when(
        block > other_block, hamming_tiles.HIGH
    )
    tile_rows = (
        skew_join(
            skew_join(entries, cores, "node", how="left"), layouts, "bucket", how="left"
        )
        .withColumn("core", coalesce("core", "node"))
        .withColumn(
            "block",
            when(in_core, num_outer + pmod(node_hash, num_core)).otherwise(
                pmod(node_hash, num_outer)
            ),
        )
        .withColumn(
            "blocks_met", when(in_core, num_outer).otherwise(num_outer + num_core)
        )
        .filter(col("blocks_met") > 0)
        .withColumn("other", explode(sequence(lit(0), col("blocks_met") - 1)))
        .withColumn(
            "tile",
            xxhash64("bucket", least(block, other_block), greatest(block, other_block)),
        )
        .select(
            "tile",
            "table",
            side.otherwise(hamming_tiles.WHOLE).alias("side"),
            "node",
            "core",
            "keys",
        )
    )
    return (
        tile_rows,
        layouts.agg(zeroifnull(F.sum(num_outer * (num_outer + 2 * num_core)))).first()[
            0
        ]
        * rules.block_size,
    )


def _apply_per_shard(
    tile_rows: DataFrame,
    num_rows: int,
    search_fn: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``search_fn`` to shards of whole tiles. Most tiles are tiny, so per-tile Python overhead would dominate."""
    num_partitions = default_num_partitions(tile_rows.sparkSession)
    num_shards = max(math.ceil(num_rows / _ROWS_PER_SHARD), 4 * num_partitions)
    sharded = tile_rows.withColumn("shard", pmod("tile", lit(num_shards))).repartition(
        num_partitions, "shard"
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: search_fn(shard.drop_columns("shard")), schema
    )
