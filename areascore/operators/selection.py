"""Filter and validate observations. The filters do not deduplicate; the next shuffle does that at no extra cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when

from areascore.distributed.joins import null_safe_join
from areascore.distributed.shuffles import repartition_if_large
from areascore.distributed.summaries import broadcast_if_small
from areascore.functions.areas import is_area_number
from areascore.functions.numbers import finite_or_null
from areascore.operators.catalog import get_catalog_ids
from areascore.vocabulary import COUNTY, DEFAULT_RULES, MUNICIPALITY, Rules

ACCEPTED_VERDICTS = ("ok", "no_value")


def is_in_period_and_level(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for rows whose year and area level are in scope for the edition."""
    return col("year").between(rules.first_year, rules.last_year) & col(
        "municipality_type"
    ).isin(*rules.levels)


def nullify_non_finite_values(observations: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return observations.withColumn("value", finite_or_null(col("value")))


def with_numeric_area_codes(observations: DataFrame) -> DataFrame:
    """Keep rows with an all-digit area code and cast the code to bigint."""
    code = col("municipality_id")
    return observations.filter(is_area_number(code)).withColumn(
        "municipality_id", code.try_cast("bigint")
    )


def filter_in_scope(observations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows in the edition's years and levels that have numeric area codes, and nullify non-finite values."""
    return nullify_non_finite_values(
        with_numeric_area_codes(observations.filter(is_in_period_and_level(rules)))
    )


def filter_usable(
    observations: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep in-scope rows whose indicator is in the catalog."""
    return filter_in_scope(observations, rules).join(
        broadcast_if_small(get_catalog_ids(catalog)), "kpi", "left_semi"
    )


def drop_empty_indicators(cells: DataFrame) -> DataFrame:
    """Drop indicators whose values are all null."""
    non_empty_kpis = cells.filter(col("value").isNotNull()).select("kpi").distinct()
    return cells.join(broadcast_if_small(non_empty_kpis), "kpi", "left_semi")


def filter_finite_at_levels(
    observations: DataFrame, levels: Sequence[str] = (COUNTY, MUNICIPALITY)
) -> DataFrame:
    """Keep rows with finite values at the given levels, regardless of indicator and year."""
    return observations.filter(
        col("municipality_type").isin(*levels)
        & finite_or_null(col("value")).isNotNull()
    )


def assign_group_ids(
    df: DataFrame, group_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return a group lookup table and the input rows with their ``group_id``.

    Sorting and shuffling by a numeric surrogate key is cheaper than by the string columns it replaces.
    """
    group_ids = (
        df.select(*group_key)
        .distinct()
        .withColumn("group_id", monotonically_increasing_id())
    )
    groups = broadcast_if_small(group_ids)
    return groups, null_safe_join(df, groups, group_key)


def deduplicate_by_group(
    df: DataFrame, group_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return a group lookup table and the distinct (``group_id``, area, value) rows."""
    groups, keyed = assign_group_ids(df, group_key)
    return (
        groups,
        repartition_if_large(
            keyed.select("group_id", "municipality_id", "value"), "municipality_id"
        ).distinct(),
    )


def with_verdicts(
    observations: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate observations, adding the occurrence count (``copies``) and first matching validation ``verdict``."""
    catalog_ids = broadcast_if_small(
        get_catalog_ids(catalog).withColumn("catalogued", lit(True))
    )
    level = col("municipality_type")
    verdict = (
        when(col("catalogued").isNull(), "uncatalogued")
        .when(~col("year").between(rules.first_year, rules.last_year), "outside_period")
        .when(level.isNull() | ~level.isin(*rules.levels), "other_level")
        .when(~is_area_number(col("municipality_id")), "bad_code")
        .when(finite_or_null(col("value")).isNull(), "no_value")
        .otherwise("ok")
    )
    repartitioned = repartition_if_large(observations, "kpi", "municipality_id")
    deduplicated = repartitioned.groupBy(*observations.columns).agg(
        count("*").alias("copies")
    )
    return deduplicated.join(catalog_ids, "kpi", "left").select(
        *deduplicated.columns, verdict.alias("verdict")
    )


def count_verdicts(validated: DataFrame) -> DataFrame:
    """Count distinct cells and duplicates per indicator and verdict. The counts sum to the source row count."""
    duplicate_count = F.sum(col("copies") - 1)
    return validated.groupBy("kpi", "verdict").agg(
        count("*").alias("cells"), duplicate_count.alias("repeats")
    )
