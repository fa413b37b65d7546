"""Theme and overall indices with user-supplied weights and a minimum coverage threshold for publication.

This replaces pasting the report into a spreadsheet. The weights are an input; the library ships
no official ones, and missing weights default to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    least,
    lit,
    struct,
    when,
)

from areascore.distributed.joins import get_latest_per_key
from areascore.distributed.summaries import broadcast_if_small, materialize_summary
from areascore.functions.numbers import clamp, comparable, finite_or_null
from areascore.operators.catalog import get_indicator_metadata
from areascore.operators.indices import select_indexable_scores
from areascore.vocabulary import AREA_YEAR_KEY, ASPECT_KEY, PILLAR_KEY, THEME_KEY

# Maps each level of the subject tree, bottom-up, to its node name column and its parent's key columns.
_LEVELS = {
    "indicator": ("kpi", ASPECT_KEY),
    "aspect": ("aspekt", THEME_KEY),
    "theme": ("tema", PILLAR_KEY),
    "pillar": ("del", ()),
}


def validate_weight_sheet(
    sheet: DataFrame, catalog: DataFrame, taxonomy: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a manually maintained sheet into valid weights and rejected rows with a ``reason``.

    Levels and names must match the subject tree exactly. If a node has several valid rows, the last one is kept.
    """
    node_structs = (
        struct(lit(level).alias("level"), col(node_col).alias("name"))
        for level, (node_col, _) in _LEVELS.items()
    )
    nodes = (
        _build_subject_tree(catalog, taxonomy)
        .select(inline(array(*node_structs)), lit(True).alias("known"))
        .distinct()
    )
    error = (
        when(~col("level").isin(*_LEVELS).eqNullSafe(True), "unknown_level")
        .when(col("known").isNull(), "unknown_name")
        .when(~(finite_or_null(col("weight")) >= 0).eqNullSafe(True), "bad_weight")
    )
    last_valid_line = F.max(when(error.isNull(), col("line_no"))).over(
        Window.partitionBy("level", "name")
    )
    reason = error.when(col("line_no") < last_valid_line, "superseded").alias("reason")
    validated = materialize_summary(
        sheet.join(nodes, ["level", "name"], "left").select(*sheet.columns, reason)
    )
    return validated.filter(col("reason").isNull()).select(
        "level", "name", "weight"
    ), validated.dropna(subset="reason")


def build_weighting_scheme(
    catalog: DataFrame, taxonomy: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each indicator's path in the subject tree, with the weight at each level normalized within its parent.

    An aspect's theme and pillar come from the taxonomy, falling back to the catalog. ``weights``
    holds a ``weight`` per ``level`` (``indicator``, ``aspect``, ``theme`` or ``pillar``) and ``name``. A weight of
    0 excludes the node.
    """
    _require_valid_weights(weights)
    tree = _build_subject_tree(catalog, taxonomy)
    for level, (node_col, _) in _LEVELS.items():
        level_weights = weights.filter(col("level") == level).select(
            col("name").alias(node_col), col("weight").alias(level)
        )
        tree = (
            tree.join(level_weights, node_col, "left")
            .fillna({level: 1.0})
            .filter(col(level) > 0)
        )
    weighted_tree = tree = materialize_summary(tree)
    for level, (node_col, parent_key) in _LEVELS.items():
        totals = (
            weighted_tree.select(*parent_key, node_col, level)
            .distinct()
            .groupBy(*parent_key)
            .agg(F.sum(level).alias("total"))
        )
        tree = (
            tree.join(totals, list(parent_key))
            if parent_key
            else tree.withColumn("total", totals.scalar())
        )
        tree = tree.withColumn(f"{level}_share", col(level) / col("total")).drop(
            level, "total"
        )
    return tree


def compute_weighted_index(
    scores: DataFrame, scheme: DataFrame, min_coverage: float = 0.0
) -> DataFrame:
    """Compute each area's weighted theme and overall indices, distinguished by the ``level`` column.

    A missing child's weight is redistributed to its siblings. ``coverage`` is the fraction of an index's total weight
    that has data. Indices with coverage below ``min_coverage`` are set to null.
    """
    df = select_indexable_scores(
        scores.select(*AREA_YEAR_KEY, "kpi", "standard_value").join(
            broadcast_if_small(scheme), "kpi"
        )
    )
    df = df.withColumns({"index_value": col("standard_value"), "coverage": lit(1.0)})
    themes = _aggregate_children(_aggregate_children(df, "indicator"), "aspect")

    index_struct = struct(*THEME_KEY, "index_value", "coverage")
    pillars = _aggregate_children(
        themes, "theme", collect_list(index_struct).alias("themes")
    )
    overall = _aggregate_children(
        pillars, "pillar", flatten(collect_list("themes")).alias("themes")
    )
    with_null_theme = overall.withColumns(
        {name: lit(None).cast("string") for name in THEME_KEY}
    )
    return with_null_theme.select(
        *AREA_YEAR_KEY, inline(array_append("themes", index_struct))
    ).select(
        *AREA_YEAR_KEY,
        when(col("tema").isNull(), "overall").otherwise("theme").alias("level"),
        *THEME_KEY,
        when(comparable(col("coverage")) >= min_coverage, col("index_value")).alias(
            "index_value"
        ),
        "coverage",
    )


def _build_subject_tree(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    aspects = get_latest_per_key(
        taxonomy.dropna(subset=ASPECT_KEY), ["aspekt"], ["sortering", *THEME_KEY]
    )
    theme_lookup = aspects.select("aspekt", struct(*THEME_KEY).alias("official"))
    return (
        get_indicator_metadata(catalog)
        .join(theme_lookup, "aspekt", "left")
        .select(
            "kpi",
            *(
                coalesce(col("official")[name], col(name)).alias(name)
                for name in THEME_KEY
            ),
            "aspekt",
        )
        .dropna()
    )


def _aggregate_children(
    children: DataFrame, level: str, *extra_aggs: Column
) -> DataFrame:
    share = col(f"{level}_share")
    value = col("index_value")
    ancestor_share_cols = [
        name
        for name in children.columns
        if name.endswith("_share") and name != f"{level}_share"
    ]
    return children.groupBy(*AREA_YEAR_KEY, *_LEVELS[level][1]).agg(
        clamp(F.sum(share * value) / F.sum(share), F.min(value), F.max(value)).alias(
            "index_value"
        ),
        least(F.sum(share * col("coverage")), lit(1.0)).alias("coverage"),
        *(F.max(name).alias(name) for name in ancestor_share_cols),
        *extra_aggs,
    )


def _require_valid_weights(weights: DataFrame) -> None:
    is_valid = (
        col("level").isin(*_LEVELS)
        & col("name").isNotNull()
        & (finite_or_null(col("weight")) >= 0)
    )
    nodes = weights.groupBy("level", "name").agg(
        (count_if(is_valid) == 1).alias("valid"), count("*").alias("lines")
    )
    if invalid_node := nodes.filter(~col("valid") | (col("lines") > 1)).first():
        raise ValueError(
            f"{invalid_node['level']} {invalid_node['name']!r} needs a known level and one weight of 0 or more"
        )
