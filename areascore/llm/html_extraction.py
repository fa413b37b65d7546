"""Main text extraction from web pages using shallow features (based on Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is flattened into text blocks. A decision tree classifies each block using the word counts and link densities
of the block and its two neighbours, and the word count of its siblings. These features cannot distinguish a one-line ad
from a one-line paragraph, so the tree also uses features derived from the tags, classes and ids of enclosing elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    expr,
    get,
    length,
    posexplode,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.scratch import materialize
from areascore.llm.html_blocks import BLOCKS_TYPE, text_blocks
from areascore.llm.tables import bounded_sample
from areascore.llm.text import map_texts
from areascore.llm.trees import SplitNode, fit_tree, to_sql

SHALLOW_FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "bulk",
)
FEATURES = (*SHALLOW_FEATURES, "listed", "heading", "content", "chrome", "chrome_words")


def train_block_tree(
    labelled: DataFrame,
    max_blocks: int = 100_000,
    depth: int = 14,
    min_leaf: int = 4,
    use_markup: bool = True,
) -> SplitNode | float:
    """Train the block classifier on ``html`` and ``main_text``. A block is content if it is a line of the main text.

    The tree is fitted on at most ``max_blocks`` blocks. Rows with nulls and duplicate rows are dropped. With no
    training blocks, the tree rejects every block. If ``use_markup`` is false, only ``SHALLOW_FEATURES`` are used.
    """
    pages = _with_blocks(labelled.select("html", "main_text").dropna().distinct())
    blocks = pages.select(
        "html", "main_text", posexplode("blocks").alias("place", "block")
    ).select(
        xxhash64("html", "place").alias("block_key"),
        array_contains(split("main_text", "\n"), col("block.text")).alias("is_content"),
        *(f"block.{name}" for name in (FEATURES if use_markup else SHALLOW_FEATURES)),
    )
    sample = (
        bounded_sample(materialize(blocks), max_blocks)
        .drop("block_key")
        .toPandas()
        .to_numpy(float)
    )
    return fit_tree(sample[:, 1:], sample[:, 0], depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: SplitNode | float) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every row.

    The text consists of all content blocks of ``html`` in document order, one per line; ``<br>`` counts as whitespace.
    It is empty if the HTML is null, empty or has no content. Malformed markup is parsed using browser rules for
    unclosed tags. Blocks with a content probability of exactly 0.5 are dropped. Duplicate rows and null ids or URLs are
    passed through, other columns are ignored, and empty input returns an empty result.
    """
    probability_sql = to_sql(tree, [f"block.{name}" for name in FEATURES])
    text = array_join(
        expr(f"filter(blocks, block -> {probability_sql} > 0.5)")["text"], "\n"
    )
    extracted = _with_blocks(pages.select("page_id", "url", "html")).select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _with_blocks(pages: DataFrame) -> DataFrame:
    def add_neighbour_features(block: Column, index: Column) -> Column:
        for prefix, offset in (("previous", -1), ("next", 1)):
            for name in ("words", "link_density"):
                block = block.withField(
                    f"{prefix}_{name}", zeroifnull(get("flat", index + offset)[name])
                )
        return block

    parsed = pages.withColumn("flat", map_texts(col("html"), text_blocks, BLOCKS_TYPE))
    return parsed.withColumn("blocks", transform("flat", add_neighbour_features))
