"""Impute missing values from geographic means.

There are two policies. ``fill_reported_gaps``, used by the published index, imputes only cells that the source
reported with a null value, plus the national cell. ``fill_all_gaps`` also imputes absent cells and counties. Neither
builds the dense grid: rows are shuffled once, into county blocks. Caller-defined groups are unbounded in size, so
their means are aggregated and joined back instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from areascore.distributed import scratch
from areascore.distributed.hot_keys import skew_join
from areascore.distributed.joins import null_safe_join
from areascore.distributed.shuffles import repartition_if_large
from areascore.distributed.summaries import (
    broadcast_if_fits,
    materialize_summary,
    try_broadcast,
)
from areascore.functions.areas import has_level, is_nation, region_group
from areascore.functions.arrays import array_mean, lookup_by_key
from areascore.functions.numbers import bounded_mean
from areascore.vocabulary import (
    AREA_KEY,
    CELL_KEY,
    COUNTY,
    DEFAULT_RULES,
    MUNICIPALITY,
    NATION_ID,
    SLICE_KEY,
    Rules,
)

# Intermediate results here have as many rows as the panel, so use zstd for its higher compression ratio.
materialize = partial(scratch.materialize, compression="zstd")


def with_region_group(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``region_group``, the county group derived from each row's area code and name."""
    return cells.withColumn(
        "region_group", region_group(col("municipality_id"), col("municipality"), rules)
    )


def collect_county_blocks(
    cells: DataFrame, slice_key: Sequence[str] = SLICE_KEY
) -> DataFrame:
    """Collect the distinct cells of each county group and slice into a ``members`` array.

    A group contains its county and the codes that map to it by integer division, so a block has at most
    ``county_divisor + 1`` members regardless of data size or skew. Unless the cells are already partitioned by group,
    they are deduplicated before the shuffle.
    """
    block_key = ["region_group", *slice_key]
    member = struct(*(name for name in cells.columns if name not in block_key))
    return cells.groupBy(*block_key).agg(collect_set(member).alias("members"))


def fill_reported_gaps(
    cells: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    slice_key: Sequence[str] = SLICE_KEY,
    with_names: bool = True,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate cells, impute nulls under the default policy, and ensure every slice has a national cell.

    A municipality is imputed with the mean of its county group's observed values, including the county's own. The
    nation is imputed with the mean of all observed values in the slice. Counties are never imputed, and imputed values
    never contribute to a mean. Cells without a donor stay null. ``observed`` flags values that came from the source,
    and ``reported`` flags rows that did.

    ``parents`` must be resolved and materialized. An area listed in it is assigned to its parent's group, regardless
    of its name and code.
    """
    name_columns = ["municipality"] if with_names else []
    region_cells = with_region_group(cells, rules).select(
        *slice_key, "region_group", *AREA_KEY, "value", *name_columns
    )
    region_cells = repartition_if_large(region_cells, "region_group")
    filled = (
        _fill_in_blocks(region_cells, slice_key)
        if parents is None
        else _fill_from_parent_means(region_cells, parents, slice_key)
    )
    reported = filled.withColumn("reported", lit(True))
    return reported.filter(~is_nation()).unionByName(
        materialize_summary(_build_national_cells(reported, rules, slice_key))
    )


def fill_all_gaps(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Impute every missing area and slice combination that has observed municipalities as donors.

    Municipalities and counties get the mean of their county's municipalities, and the nation gets the mean of all
    municipalities. ``origin`` records the source of each value and ``donors`` the number of values averaged.
    """
    areas = materialize(areas.select(*AREA_KEY, "region_group"))
    observed = _join_areas(
        cells.filter(col("value").isNotNull()).select(*CELL_KEY, "value"), areas
    )
    donor_values = F.filter(
        "members", lambda member: member["municipality_type"] == MUNICIPALITY
    )["value"]
    blocks = collect_county_blocks(
        repartition_if_large(observed, "region_group")
    ).select(
        *SLICE_KEY,
        "region_group",
        col("members.municipality_id").alias("observed_ids"),
        col("members.value").alias("observed_values"),
        donor_values.alias("donations"),
    )
    areas_by_group = areas.groupBy("region_group").agg(
        collect_list(struct(*AREA_KEY)).alias("roster")
    )
    expanded = (
        blocks.withColumns(
            {"county_mean": array_mean(col("donations")), "donors": size("donations")}
        )
        .join(broadcast_if_fits(materialize(areas_by_group)), "region_group")
        .select("*", inline("roster"))
        .withColumn(
            "own",
            lookup_by_key(
                col("municipality_id"), col("observed_ids"), col("observed_values")
            ),
        )
    )
    is_gap = col("own").isNull()
    local = materialize(
        expanded.filter(~is_gap | (~is_nation() & (col("donors") > 0))).select(
            *CELL_KEY,
            "municipality_type",
            "region_group",
            coalesce("own", "county_mean").alias("value"),
            when(is_gap, "county_mean").otherwise("observed").alias("origin"),
            when(is_gap, col("donors")).cast("bigint").alias("donors"),
        )
    )
    nation = areas.filter(is_nation()).first()
    return (
        local
        if nation is None
        else local.unionByName(
            materialize_summary(_compute_national_means(local, nation))
        )
    )


def _is_fillable() -> Column:
    return has_level(MUNICIPALITY) & ~is_nation()


def _fill_in_blocks(region_cells: DataFrame, slice_key: Sequence[str]) -> DataFrame:
    county_mean = array_mean(array_compact("members.value")).alias("county_mean")
    members = (
        collect_county_blocks(region_cells, slice_key)
        .select("*", county_mean)
        .select("*", inline("members"))
    )
    filled = members.withColumns(
        {
            "value": coalesce("value", when(_is_fillable(), col("county_mean"))),
            "observed": col("value").isNotNull(),
        }
    )
    return materialize(filled.drop("members", "county_mean"))


def _fill_from_parent_means(
    region_cells: DataFrame, parents: DataFrame, slice_key: Sequence[str]
) -> DataFrame:
    """Impute groups of any size. Means use partial aggregation and are joined only to the rows with gaps."""
    parent_lookup = broadcast_if_fits(parents.select("municipality_id", "parent_id"))
    with_parents = region_cells.distinct().join(
        parent_lookup, "municipality_id", "left"
    )
    cells = materialize(
        with_parents.withColumn(
            "region_group", coalesce("parent_id", "region_group")
        ).select(*region_cells.columns, col("value").isNotNull().alias("observed"))
    )
    # A struct join key is null-safe, so rows with a null gender still match.
    join_key = struct("region_group", *slice_key).alias("block")
    is_gap = (~col("observed") & _is_fillable()).eqNullSafe(True)
    means = cells.groupBy("region_group", *slice_key).agg(
        bounded_mean(col("value")).alias("value"), bool_or(is_gap).alias("has_gap")
    )
    gaps = cells.filter(is_gap).drop("value").select("*", join_key)
    filled = skew_join(
        gaps,
        materialize(means.filter("has_gap").select(join_key, "value")),
        "block",
        how="left",
    )
    return cells.filter(~is_gap).unionByName(materialize(filled.drop("block")))


def _join_areas(cells: DataFrame, areas: DataFrame) -> DataFrame:
    if (broadcast_areas := try_broadcast(areas)) is not None:
        return cells.join(broadcast_areas, "municipality_id")
    # After deduplication an area has at most one row per slice, so the shuffle join has no hot keys.
    return cells.distinct().join(areas, "municipality_id")


def _build_national_cells(
    reported: DataFrame, rules: Rules, slice_key: Sequence[str]
) -> DataFrame:
    means = reported.groupBy(*slice_key).agg(
        bounded_mean(when(col("observed"), col("value"))).alias("slice_mean")
    )
    defaults = {
        "municipality_id": NATION_ID,
        "region_group": NATION_ID,
        "municipality": rules.nation_name,
        "municipality_type": COUNTY,
        "observed": False,
        "reported": False,
    }
    nation = null_safe_join(means, reported.filter(is_nation()), slice_key, "left")
    is_absent = col("reported").isNull()
    columns = defaults.keys() & nation.columns
    with_defaults = nation.withColumns(
        {name: when(is_absent, defaults[name]).otherwise(col(name)) for name in columns}
    )
    return with_defaults.withColumn("value", coalesce("value", "slice_mean")).drop(
        "slice_mean"
    )


def _compute_national_means(local: DataFrame, nation: Row) -> DataFrame:
    donor_value = when(
        has_level(MUNICIPALITY) & (col("origin") == "observed"), col("value")
    )
    means = local.groupBy(*SLICE_KEY).agg(
        bounded_mean(donor_value).alias("value"),
        count(donor_value).alias("donors"),
        bool_or(is_nation()).alias("known"),
    )
    missing = means.filter(~col("known") & (col("donors") > 0)).drop("known")
    constants = {**nation.asDict(), "origin": "national_mean"}
    return missing.withColumns(
        {name: lit(constant) for name, constant in constants.items()}
    )
