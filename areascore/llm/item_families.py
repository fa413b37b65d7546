"""Group benchmark items that share a passage, such as an instruction prepended to thousands of questions.

A window that appears in many items is a hot join key: it pairs each of them with every document containing it. Items
with the same shared windows are therefore grouped into a family, and a document joins those windows once per family. It
joins an individual item only if it also contains one of that item's rarer windows. The choice of shared windows affects
performance only, never the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count_distinct,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.joins import null_safe_join
from areascore.distributed.ordering import add_row_number
from areascore.distributed.scratch import materialize
from areascore.llm.question_templates import FREE_SLOT, NO_SLOT
from areascore.llm.tables import DOCUMENT_KEY

WINDOW_KEY = ("key", "verbatim", "width")
ITEM_COLUMNS = ("item", "item_id", "item_words")

_DOCUMENT_FAMILY_KEY = (*DOCUMENT_KEY, "family")


@dataclass(frozen=True)
class ItemFamilies:
    """Materialized tables of ``own`` (per-item) windows, ``shared`` windows and family ``members``, shortest first."""

    own: DataFrame
    shared: DataFrame
    members: DataFrame

    def hits(self, doc_windows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Join materialized document windows and return the item-level and family-level hits.

        Item-level hits cover both the own and the shared windows of each individually matched item.
        """
        own_hits, shared_hits = (
            materialize(skew_join(doc_windows, windows, *WINDOW_KEY))
            for windows in (self.own, self.shared)
        )
        return (
            own_hits.unionByName(
                null_safe_join(
                    own_hits.select(*_DOCUMENT_FAMILY_KEY, *ITEM_COLUMNS).distinct(),
                    shared_hits,
                    _DOCUMENT_FAMILY_KEY,
                )
            ),
            shared_hits,
        )

    def remaining(self, family_matches: DataFrame, item_hits: DataFrame) -> DataFrame:
        """Count each matched family's ``items`` with no item-level hit in the document, and return the first one."""
        hit_members = skew_join(
            item_hits.select(*_DOCUMENT_FAMILY_KEY, "item").distinct(),
            self.members.select("item", "position"),
            "item",
        )
        hit_positions = coalesce("taken", array().cast("array<bigint>"))
        first_remaining = array_min(
            array_except(
                sequence(lit(1).cast("bigint"), size(hit_positions) + 1), hit_positions
            )
        )
        with_positions = null_safe_join(
            family_matches,
            hit_members.groupBy(*_DOCUMENT_FAMILY_KEY).agg(
                collect_list("position").alias("taken")
            ),
            _DOCUMENT_FAMILY_KEY,
            "left",
        )
        with_first_item = skew_join(
            with_positions.withColumn("position", first_remaining),
            self.members,
            "family",
            "position",
        )
        return with_first_item.withColumn(
            "items", col("group_size") - size(hit_positions)
        )


def find_families(windows: DataFrame, max_items_per_window: int) -> ItemFamilies | None:
    """Group items by their shared windows, or return None if no window is shared.

    A window is shared if it appears in more than ``max_items_per_window`` items. ``windows`` should be materialized.
    """
    window_flags = windows.groupBy(*WINDOW_KEY).agg(
        (count_distinct("item") > max_items_per_window).alias("is_shared")
    )
    shared_keys = materialize(window_flags.filter("is_shared"))
    if shared_keys.isEmpty():
        return None
    flagged_windows = materialize(
        skew_join(windows, shared_keys, *WINDOW_KEY, how="left").fillna(
            {"is_shared": False}
        )
    )
    aligned = materialize(_align_windows(flagged_windows))
    window_columns = [*WINDOW_KEY, "item_place", "item_slots", "needed"]
    family = xxhash64(sort_array(collect_list(struct(*window_columns)))).alias("family")
    members = materialize(
        aligned.filter("is_shared").groupBy(*ITEM_COLUMNS).agg(family)
    )
    with_family = aligned.join(members.select("item", "family"), "item", "left")
    return ItemFamilies(
        own=materialize(
            with_family.filter(~col("is_shared")).select(
                *ITEM_COLUMNS, "family", *window_columns
            )
        ),
        shared=materialize(
            with_family.filter("is_shared").select("family", *window_columns).distinct()
        ),
        members=materialize(
            add_row_number(members, ["family"], ["item_words", "item_id", "item"])
        ),
    )


def _align_windows(flagged_windows: DataFrame) -> DataFrame:
    """Make each item's positions relative to its first shared window, and renumber the names in its shared windows.

    Neither step changes what the item matches. Together they make a passage independent of its offset and its names.
    """
    sorted_windows = sort_array(collect_list(struct("item_place", "item_slots")))
    slots = flatten(sorted_windows["item_slots"])
    passages = (
        flagged_windows.filter("is_shared")
        .groupBy("item")
        .agg(
            F.min("item_place").alias("origin"),
            array_except(slots, lit([NO_SLOT, FREE_SLOT])).alias("names"),
        )
    )

    def renumber_slot(slot: Column) -> Column:
        name_index = array_position("names", slot)
        return when(name_index > 0, FREE_SLOT + name_index).otherwise(slot)

    return flagged_windows.join(passages, "item", "left").withColumns(
        {
            "item_place": col("item_place") - zeroifnull("origin"),
            "item_slots": transform("item_slots", renumber_slot),
        }
    )
