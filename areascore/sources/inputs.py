"""The input tables of a run, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructField, StructType

from areascore import schemas
from areascore.distributed.files import SharedPath
from areascore.distributed.summaries import create_local_df
from areascore.sources.published import PublishedTable
from areascore.sources.start_folder import read_hand_edited_csv


def read_with_schema(
    spark: SparkSession,
    location: str,
    schema: str,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read Parquet, a published table or a hand-edited ``.csv`` file, raising if a declared column is missing.

    ``headers`` maps declared column names to their names in the source, where they differ.
    """
    if not SharedPath(spark, location).exists():
        raise FileNotFoundError(f"There is no table at {location}")
    if location.endswith(".csv"):
        return read_hand_edited_csv(spark, location, schema, headers)
    target_schema = StructType.fromDDL(schema)
    source_columns = schemas.get_column_names(schema, headers)
    source_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(source_columns, target_schema)
        ]
    )
    if (published_table := PublishedTable(spark, location)).exists():
        df = published_table.read()
        schemas.require_columns(df.columns, source_columns, location)
        return df.to(source_schema).toDF(*target_schema.names)
    schemas.require_columns(
        spark.read.parquet(location).columns, source_columns, location
    )
    return spark.read.schema(source_schema).parquet(location).toDF(*target_schema.names)


class Inputs:
    """The tables in a data directory, each stored as ``<name>.parquet`` and loaded lazily.

    A keyword argument overrides a table's location, as in ``indicator_catalog="start/catalog.csv"``. ``headers`` maps
    declared column names to source column names per table: ``{"county_keys": {"lan_kod": "County code"}}``.
    """

    SCHEMAS: ClassVar[dict[str, str]] = {
        "observations": schemas.OBSERVATIONS,
        "observation_revisions": schemas.REVISIONS,
        "fetch_responses": schemas.RESPONSES,
        "service_recording": schemas.RECORDING,
        "snapshot_archives": schemas.ARCHIVES,
        "county_keys": schemas.COUNTY_KEYS,
        "municipality_keys": schemas.MUNICIPALITY_KEYS,
        "area_parents": schemas.AREA_PARENTS,
        "indicator_catalog": schemas.CATALOG,
        "aspect_taxonomy": schemas.TAXONOMY,
        "start_files": schemas.START_FILES,
        "index_weights": schemas.WEIGHT_SHEET,
    }

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        headers: Mapping[str, Mapping[str, str]] | None = None,
        **locations: str,
    ) -> None:
        self.spark = spark
        self._headers = headers or {}
        if unknown_tables := {*locations, *self._headers} - self.SCHEMAS.keys():
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
        self._locations = {
            name: locations.get(name, f"{data_dir}/{name}.parquet")
            for name in self.SCHEMAS
        }

    def with_table(self, name: str, published_table: PublishedTable) -> Inputs:
        """Return a copy of these inputs with one table replaced by the published output of an upstream job."""
        return Inputs(
            self.spark,
            "",
            {**self._headers, name: {}},
            **{**self._locations, name: published_table.location},
        )

    def fingerprint(self, name: str) -> int | None:
        """Hash a table's file paths, sizes and modification times to detect changes without reading the data."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._locations[name])
        )
        return files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    @cached_property
    def observations(self) -> DataFrame:
        """Raw values from the statistics service. Rows with the same cell key must be exact duplicates."""
        return self._read("observations")

    @cached_property
    def revisions(self) -> DataFrame:
        """The service's change feed. Rows with the same ``revision_id`` must be exact duplicates."""
        return self._read("observation_revisions")

    @cached_property
    def responses(self) -> DataFrame:
        """Raw service responses, including retries."""
        return self._read("fetch_responses")

    @cached_property
    def recording(self) -> DataFrame:
        """Recorded service responses by indicator and page, including retries."""
        return self._read("service_recording")

    @cached_property
    def archives(self) -> DataFrame:
        """Zipped snapshots of earlier editions."""
        return self._read("snapshot_archives")

    @cached_property
    def county_keys(self) -> DataFrame:
        """Each county's code, official name and the name used by the service."""
        return self._read("county_keys")

    @cached_property
    def municipality_keys(self) -> DataFrame:
        """Padded codes and names of the municipalities and their counties."""
        return self._read("municipality_keys")

    @cached_property
    def area_parents(self) -> DataFrame:
        """The mapping from each area to its parent county or other group."""
        return self._read("area_parents")

    @cached_property
    def catalog(self) -> DataFrame:
        """The manually maintained indicator catalog."""
        return self._read("indicator_catalog")

    @cached_property
    def taxonomy(self) -> DataFrame:
        """The manually maintained hierarchy of aspects, themes and pillars."""
        return self._read("aspect_taxonomy")

    @cached_property
    def start_files(self) -> DataFrame:
        """Hand-edited drafts for the next edition, one file per row."""
        return self._read("start_files")

    @cached_property
    def weights(self) -> DataFrame:
        """The editor's weights for indicators, aspects, themes and pillars; empty if the table does not exist."""
        if SharedPath(self.spark, self._locations["index_weights"]).exists():
            return self._read("index_weights")
        return create_local_df(self.spark, [], schemas.WEIGHT_SHEET)

    def _read(self, name: str) -> DataFrame:
        return read_with_schema(
            self.spark,
            self._locations[name],
            self.SCHEMAS[name],
            self._headers.get(name),
        )
