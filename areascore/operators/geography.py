"""Build the area hierarchy from observations, and name and label lookups from the key tables.

These tables grow with the data, so no broadcast hints are used. Spark chooses the join strategy from their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    length,
    lit,
    max_by,
    struct,
)

from areascore.distributed.joins import with_key_count
from areascore.distributed.ordering import add_row_number
from areascore.distributed.scratch import materialize
from areascore.functions.areas import (
    parse_area_number,
    has_level,
    is_nation,
    is_county_name,
    region_group,
)
from areascore.functions.collation import alphabetically
from areascore.functions.issues import explode_issues
from areascore.vocabulary import AREA_KEY, COUNTY, DEFAULT_RULES, MUNICIPALITY, Rules

NAMED_AREA_COLUMNS = ("municipality_id", "municipality")


def area_hierarchy(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per area with its name, level and county group. Conflicts resolve to the minimum string."""
    # Without materializing, Spark merges the two aggregations and sorts all cells to find the minimum strings.
    area_variants = materialize(
        cells.select(*NAMED_AREA_COLUMNS, "municipality_type").distinct()
    )
    areas = area_variants.groupBy("municipality_id").agg(
        F.min("municipality").alias("municipality"),
        F.min("municipality_type").alias("municipality_type"),
    )
    return areas.withColumn(
        "region_group", region_group(col("municipality_id"), col("municipality"), rules)
    )


def county_lookup(county_keys: DataFrame) -> DataFrame:
    """Map a county's code and its name at the statistics service to its official name, ``region_lan``."""
    return county_keys.select(
        col("lan_kod").alias("municipality_id"),
        col("lan_namn").alias("region_lan"),
        col("source_lan_namn").alias("municipality"),
    )


def get_listed_codes(municipality_keys: DataFrame) -> DataFrame:
    """Return the distinct padded code (``m_id_text``) and name pairs for counties and municipalities."""
    columns_by_level = {
        COUNTY: ("lan_kod_s", "lan_namn"),
        MUNICIPALITY: ("kommun_kod_s", "kommun_namn"),
    }
    entries = [
        struct(
            col(code).alias("m_id_text"),
            col(name).alias("municipality"),
            lit(level).alias("municipality_type"),
        )
        for level, (code, name) in columns_by_level.items()
    ]
    return municipality_keys.select(inline(array(*entries))).distinct()


def build_area_code_lookup(
    municipality_keys: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Number the listed codes in lexicographic order, which puts each county just before its municipalities."""
    codes = get_listed_codes(municipality_keys)
    sort_keys = [alphabetically(name, rules) for name in codes.columns]
    return add_row_number(codes, [], sort_keys).select("position", *codes.columns)


def name_register(areas: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Number all areas except the nation by name, using the edition's collation and breaking ties by code."""
    subnational_areas = materialize(areas.filter(~is_nation()))
    numbered = add_row_number(
        subnational_areas,
        [],
        [alphabetically("municipality", rules), "municipality_id"],
    )
    return numbered.select("position", "municipality", *AREA_KEY, "region_group")


def build_area_labels(
    county_keys: DataFrame, municipality_keys: DataFrame
) -> DataFrame:
    """Build the report ``label`` (padded code and official name) for each code and name in the key tables.

    The two key tables are joined to each other first, so the much larger panel is joined only once.
    """
    padded_code = col("m_id_text")
    codes = (
        get_listed_codes(municipality_keys)
        .withColumn("municipality_id", parse_area_number(padded_code))
        .dropna(subset=NAMED_AREA_COLUMNS)
        .groupBy(*NAMED_AREA_COLUMNS)
        .agg(max_by(padded_code, length(padded_code)).alias("code"))
    )
    counties = county_lookup(county_keys).dropna()
    county_codes = counties.join(
        codes.withColumnRenamed("municipality", "region_lan"),
        ["municipality_id", "region_lan"],
        "left",
    )
    other_codes = codes.join(
        counties, list(NAMED_AREA_COLUMNS), "left_anti"
    ).withColumn("region_lan", col("municipality"))
    label = concat_ws(
        " ", coalesce("code", col("municipality_id").cast("string")), "region_lan"
    )
    return county_codes.unionByName(other_codes).select(
        *NAMED_AREA_COLUMNS, label.alias("label")
    )


def find_area_key_issues(
    areas: DataFrame,
    county_keys: DataFrame,
    municipality_keys: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find areas that are missing from or conflict with the key tables, and names that could break grouping or labels."""
    areas = materialize(areas.filter(~is_nation()))
    municipalities = municipality_keys.select(
        parse_area_number(col("kommun_kod_s")).alias("municipality_id"),
        lit(MUNICIPALITY).alias("municipality_type"),
        col("kommun_namn").alias("listed_name"),
        parse_area_number(col("lan_kod_s")).alias("listed_county"),
    )
    counties = county_keys.select(
        col("lan_kod").alias("municipality_id"),
        lit(COUNTY).alias("municipality_type"),
        col("source_lan_namn").alias("listed_name"),
    )
    listed_areas = (
        municipalities.unionByName(counties, allowMissingColumns=True)
        .distinct()
        .withColumn("listed", lit(True))
    )
    comparison = (
        with_key_count(
            areas, "municipality", spread_by="municipality_id", name="namesakes"
        )
        .join(listed_areas, list(AREA_KEY), "left")
        .groupBy(*AREA_KEY, "municipality", "namesakes")
        .agg(
            (count("listed") > 0).alias("listed"),
            bool_or(col("listed_name").eqNullSafe(col("municipality"))).alias(
                "name_agrees"
            ),
            bool_and(col("listed_county").eqNullSafe(col("region_group"))).alias(
                "county_agrees"
            ),
        )
    )
    issue = explode_issues(
        unlisted=~col("listed"),
        name_differs=col("listed") & ~col("name_agrees"),
        county_differs=col("listed") & has_level(MUNICIPALITY) & ~col("county_agrees"),
        shared_name=col("namesakes") > 1,
        misleading_name=is_county_name(col("municipality"), rules) != has_level(COUNTY),
    )
    return comparison.select(*NAMED_AREA_COLUMNS, "municipality_type", issue)
