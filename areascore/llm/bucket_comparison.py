"""Exact comparison of the shingle sets within each bucket. Tasks emit only link counts and a spanning forest.

Each bucket is split into blocks of bounded size, usually just one, and a tile compares one pair of blocks. A bucket
with several blocks is a large cluster of near-duplicates and gets a centre: the shingles found in a majority of its
representative members. The centre never affects the results, but it enables two optimisations.

- Jaccard distance is a metric, so all members within half the maximum distance of the centre are linked to each
  other. These members form a core that needs no pairwise comparison, regardless of its size.
- The symmetric difference of two sets equals that of their differences from the centre. Each member is therefore
  shingled once and only its difference is shuffled to its tiles: ten hashes per changed word, for any text length.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_fits
from areascore.distributed.tasks import default_num_partitions
from areascore.llm.join_rules import JoinRules
from areascore.llm.shingle_tiles import compare_tile
from areascore.llm.shingles import HASH_BYTES, symmetric_differences, majority_sets
from areascore.llm.tables import materialize_lookup

_HASHES_PER_BLOCK = 1_000_000
_MAX_STRIPS_PER_BLOCK = 32
_CENTRE_SAMPLE_SIZE = 15
_TILE_KEY = ("leader", "low_block", "high_block")


def compare_buckets(
    members: DataFrame, texts: DataFrame, rules: JoinRules
) -> DataFrame:
    """Find each link between members of the same bucket once, returning rows of ``node``, ``group`` and ``links``.

    ``members`` lists each ``node`` with its bucket id (``leader``) and its counts of ``shingles``, ``copies`` and
    merged ``buckets``. ``texts`` holds each node's ``text``. Both must be materialized. Nodes in the same group are
    connected, and summing a node's ``links`` gives the number of other nodes' documents that it is linked to.
    """
    centred = materialize(_with_differences(members, texts, rules))
    cores = materialize(
        centred.filter("is_central")
        .groupBy("node", "copies")
        .agg(F.min("leader").alias("core"))
    )
    core_totals = materialize(
        cores.groupBy("core").agg(
            F.min("node").alias("group"), F.sum("copies").alias("total")
        )
    )
    core_links = skew_join(cores, core_totals, "core").select(
        "node", "group", col("total") - col("copies")
    )

    tiles = (
        _tiles(centred, cores, rules)
        .repartition(default_num_partitions(texts.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
    )
    tile_links = tiles.applyInArrow(
        lambda tile: compare_tile(tile, rules), "node long, group long, links long"
    )
    return tile_links.union(core_links)


def _compute_centres(
    members: DataFrame, texts: DataFrame, rules: JoinRules
) -> DataFrame:
    """Compute the ``centre`` of each multi-block bucket by majority vote over a sample of its members.

    The sample takes the member with the most merged ``buckets`` from each hash stratum.
    """

    def majority_shingles(sample_texts: pa.Array) -> pa.Array:
        return majority_sets(sample_texts, rules.shingle_words)

    strata = members.groupBy(
        "leader", pmod(xxhash64("node"), lit(_CENTRE_SAMPLE_SIZE))
    ).agg(
        max_by("node", struct("buckets", "node")).alias("node"),
        F.sum(
            greatest(lit(1 / rules.block_size), col("shingles") / _HASHES_PER_BLOCK)
        ).alias("blocks"),
    )
    buckets = strata.groupBy("leader").agg(
        collect_list("node").alias("voters"), F.sum("blocks").alias("blocks")
    )
    sampled_nodes = materialize_lookup(
        buckets.filter(col("blocks") > 1).select(
            "leader", explode("voters").alias("node")
        )
    )
    samples = (
        texts.join(sampled_nodes, "node")
        .groupBy("leader")
        .agg(collect_list("text").alias("texts"))
    )
    return samples.select(
        "leader", arrow_udf(majority_shingles, "binary")("texts").alias("centre")
    )


def _with_differences(
    members: DataFrame, texts: DataFrame, rules: JoinRules
) -> DataFrame:
    """Add each member's symmetric ``difference`` from its bucket's centre, or its full shingle set if there is none."""

    def diff_from_centre(text: pa.Array, centre: pa.Array) -> pa.Array:
        return symmetric_differences(text, centre, rules.shingle_words)

    centres = materialize(_compute_centres(members, texts, rules))
    diff_size = col("apart")
    total_size = col("shingles") + zeroifnull(length("centre")) / HASH_BYTES
    return (
        skew_join(
            texts.join(broadcast_if_fits(members), "node"),
            centres,
            "leader",
            how="left",
        )
        .withColumn(
            "difference", arrow_udf(diff_from_centre, "binary")("text", "centre")
        )
        .withColumn("apart", length("difference") / HASH_BYTES)
        .withColumn(
            "is_central",
            (total_size - diff_size) / (total_size + diff_size)
            > (1 + rules.threshold) / 2,
        )
        .drop("text", "centre", "buckets")
    )


def _plan_bucket_layouts(members: DataFrame, rules: JoinRules) -> DataFrame:
    """Return each bucket's largest core (``main_core``) and the block counts for that core and for all other members."""
    # Once a bucket has one tile per task, more blocks would only add replication, so increase the block size instead.
    target_size = col("members") / math.sqrt(
        2 * default_num_partitions(members.sparkSession)
    )
    capacity = least(
        greatest(target_size, lit(rules.block_size)),
        lit(_MAX_STRIPS_PER_BLOCK * rules.block_size),
    )

    def count_blocks(num_members: Column, num_hashes: Column) -> Column:
        return ceil(greatest(num_members / capacity, num_hashes / _HASHES_PER_BLOCK))

    core_sizes = members.groupBy("leader", "core").agg(
        count("*").alias("members"), F.sum("apart").alias("hashes")
    )
    bucket_sizes = core_sizes.groupBy("leader").agg(
        F.max(when(col("core").isNotNull(), struct("members", "hashes", "core"))).alias(
            "main"
        ),
        *(F.sum(name).alias(name) for name in ("members", "hashes")),
    )
    core_members = zeroifnull("main.members")
    core_hashes = zeroifnull("main.hashes")
    return bucket_sizes.select(
        "leader",
        col("main.core").alias("main_core"),
        count_blocks(col("members") - core_members, col("hashes") - core_hashes).alias(
            "outer_blocks"
        ),
        count_blocks(core_members, core_hashes).alias("core_blocks"),
    )


def _tiles(centred: DataFrame, cores: DataFrame, rules: JoinRules) -> DataFrame:
    """Replicate each member's difference to the tiles that include its block.

    A bucket's outer blocks are numbered first and paired with every block. Its core blocks are numbered next and
    paired only with outer blocks.
    """
    members = centred.drop("copies").join(cores, "node", "left")
    in_core = col("core") == col("main_core")
    num_outer = col("outer_blocks")
    num_core = col("core_blocks")
    node_hash = xxhash64("node")
    memberships = materialize_lookup(
        members.groupBy("node", "core").agg(collect_list("leader").alias("leaders"))
    )
    return (
        skew_join(
            centred.join(memberships, "node"),
            materialize(_plan_bucket_layouts(members, rules)),
            "leader",
        )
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
        .withColumn(
            "earlier", F.filter("leaders", lambda leader: leader < col("leader"))
        )
        .withColumn("other", explode(sequence(lit(0), col("blocks_met") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(
            *_TILE_KEY,
            "block",
            "node",
            "copies",
            "core",
            "earlier",
            "shingles",
            "difference",
        )
    )
