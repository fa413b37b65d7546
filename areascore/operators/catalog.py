"""Deduplication, validation and upserts for the manually maintained indicator catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, IntegerType

from areascore.distributed.joins import null_safe_join, get_latest_per_key
from areascore.functions.issues import explode_issues
from areascore.functions.scores import is_valid_flag
from areascore.functions.text import parse_as
from areascore.vocabulary import ASPECT_KEY

# Columns that an upsert may update. The date on which an indicator was added is preserved.
_EDITABLE_COLUMNS = (
    "indikator_namn",
    "aspekt",
    "tema",
    "del",
    "omvand_skala",
    "log",
    "sortering",
)
DRAFT_COLUMNS = ("indikator_id", *_EDITABLE_COLUMNS, "tillagd_datum")


def get_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Return the distinct non-null indicator IDs as ``kpi``."""
    return catalog.select(col("indikator_id").alias("kpi")).dropna().distinct()


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the last line for each indicator, so that corrections take precedence and joins do not fan out."""
    return get_latest_per_key(
        catalog.dropna(subset="indikator_id"), ["indikator_id"], ["line_no"]
    )


def get_indicator_metadata(catalog: DataFrame) -> DataFrame:
    """Return each indicator's name, taxonomy path and flags, using the panel's column names."""
    return deduplicate_catalog(catalog).select(
        col("indikator_id").alias("kpi"),
        col("indikator_namn").alias("kpi_text"),
        *ASPECT_KEY,
        "log",
        "omvand_skala",
    )


def find_catalog_issues(catalog: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return all validation issues for each catalog line, plus the taxonomy aspects that no indicator uses."""
    aspects = taxonomy.select("aspekt").dropna().distinct()
    taxonomy_key = [*ASPECT_KEY, "sortering"]
    taxonomy_paths = taxonomy.select(
        *taxonomy_key, lit(True).alias("placed")
    ).distinct()
    annotated = (
        null_safe_join(catalog, taxonomy_paths, taxonomy_key, "left")
        .join(aspects.withColumn("known", lit(True)), "aspekt", "left")
        .join(
            catalog.groupBy("indikator_id").agg(count("*").alias("lines")),
            "indikator_id",
            "left",
        )
        .join(
            catalog.groupBy("indikator_namn").agg(
                count_distinct("indikator_id").alias("ids")
            ),
            "indikator_namn",
            "left",
        )
    )
    indicator_id = col("indikator_id")
    issue = explode_issues(
        missing_id=indicator_id.isNull(),
        padded_id=indicator_id.startswith(" ") | indicator_id.endswith(" "),
        repeated_id=col("lines") > 1,
        missing_name=col("indikator_namn").isNull(),
        shared_name=indicator_id.isNotNull() & (col("ids") > 1),
        bad_direction=~is_valid_flag(col("omvand_skala")),
        bad_log=~is_valid_flag(col("log")),
        unknown_aspect=col("known").isNull(),
        taxonomy_mismatch=col("known") & col("placed").isNull(),
    )
    unused_aspects = aspects.join(
        catalog.filter(indicator_id.isNotNull()), "aspekt", "left_anti"
    )
    return annotated.select(issue, "line_no", "indikator_id", "aspekt").unionByName(
        unused_aspects.withColumn("issue", lit("unused_aspect")),
        allowMissingColumns=True,
    )


def validate_draft(draft: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a draft (``row_no`` plus string columns) into typed catalog lines and rejected records with a reason."""
    parsed_cols = {
        name: parse_as(col(name), IntegerType())
        for name in ("omvand_skala", "log", "sortering")
    }
    parsed_cols["tillagd_datum"] = parse_as(col("tillagd_datum"), DateType())
    flag_is_valid = {
        name: coalesce(col(name).isin("0", "1"), lit(False))
        for name in ("omvand_skala", "log")
    }
    reason = (
        when(col("indikator_id").isNull(), "missing_id")
        .when(~flag_is_valid["omvand_skala"], "bad_direction")
        .when(~flag_is_valid["log"], "bad_log")
        .when(
            col("sortering").isNotNull() & parsed_cols["sortering"].isNull(),
            "bad_sort_order",
        )
        .when(
            col("tillagd_datum").isNotNull() & parsed_cols["tillagd_datum"].isNull(),
            "bad_date",
        )
    )
    valid_lines = (
        draft.filter(reason.isNull())
        .withColumns(parsed_cols)
        .withColumnRenamed("row_no", "line_no")
    )
    return valid_lines, draft.withColumn("reason", reason).filter(reason.isNotNull())


def upsert_catalog(catalog: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Upsert new lines into the catalog, marking each indicator ``inserted``, ``updated`` or ``unchanged``.

    The result is itself a catalog. Existing indicators keep their ``line_no``, and new ones are appended at the end.
    """

    def prepare_join_side(lines: DataFrame, side: str) -> DataFrame:
        metadata_cols = col("tillagd_datum").alias(f"{side}_date"), col(
            "line_no"
        ).alias(f"{side}_line")
        return deduplicate_catalog(lines).select(
            "indikator_id", struct(*_EDITABLE_COLUMNS).alias(side), *metadata_cols
        )

    existing = col("stored")
    merged = coalesce("drafted", "stored")
    joined = prepare_join_side(catalog, "stored").join(
        prepare_join_side(new_lines, "drafted"), "indikator_id", "full"
    )
    max_line_no = catalog.agg(zeroifnull(F.max("line_no"))).scalar()
    return joined.select(
        coalesce("stored_line", max_line_no + col("drafted_line")).alias("line_no"),
        "indikator_id",
        *(merged[name].alias(name) for name in _EDITABLE_COLUMNS),
        when(existing.isNull(), col("drafted_date"))
        .otherwise(col("stored_date"))
        .alias("tillagd_datum"),
        when(existing.isNull(), "inserted")
        .when(merged != existing, "updated")
        .otherwise("unchanged")
        .alias("change"),
    )
