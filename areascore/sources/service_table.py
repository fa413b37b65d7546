"""A Spark data source for querying a statistics service's current values without ingesting all of them."""

from __future__ import annotations

import operator
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition

from areascore import schemas
from areascore.distributed.summaries import collect_bounded
from areascore.distributed.tasks import register_pickle_by_value
from areascore.operators.catalog import get_catalog_ids
from areascore.sources.service import StatisticsSource, failed_page, fetch_page
from areascore.vocabulary import DEFAULT_RULES, Rules

register_pickle_by_value(__name__)

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_SCHEMA = f"{schemas.OBSERVATIONS}, page_no bigint, row_no bigint, error string"
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed_values: value in allowed_values,
    datasource.StringStartsWith: str.startswith,
}


def read_service_table(
    source: StatisticsSource,
    catalog_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    where: Column | str = "true",
    years_per_call: int | None = None,
    max_attempts: int = 3,
    mode: Literal["FAILFAST", "PERMISSIVE"] = "FAILFAST",
) -> DataFrame:
    """Read the service's observations for the catalog's indicators and the period, with ``page_no`` and ``row_no``.

    Each task requests one page of one indicator, limited to ``years_per_call`` years if set. ``where`` may be any
    predicate. If ``PUSHDOWN_SETTING`` is enabled, its filters on ``kpi`` and ``year`` are pushed down to the service
    to save requests; filters on the returned DataFrame are not. Every action calls the service again.

    A page that still fails after ``max_attempts`` fails the query. In ``PERMISSIVE`` mode it instead produces one row
    with ``error`` set and a null year.
    """
    spark = catalog_df.sparkSession
    kpis = sorted(
        kpi for (kpi,) in collect_bounded(get_catalog_ids(catalog_df), "indicators")
    )
    years = range(rules.first_year, rules.last_year + 1)
    # Spark rejects a reader that implements pushFilters unless pushdown is enabled.
    reader_cls = (
        _PushdownReader
        if spark.conf.get(PUSHDOWN_SETTING).lower() == "true"
        else _ServiceReader
    )
    # Capture the client in the class closure. Passing it as an option would expose its secrets in plans and logs.
    format_name = f"statistics_service_{uuid.uuid4().hex}"

    class ServiceDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return _SCHEMA

        def reader(self, schema: object) -> DataSourceReader:
            return reader_cls(
                source,
                kpis,
                years,
                years_per_call or len(years),
                max_attempts,
                mode == "PERMISSIVE",
            )

    spark.dataSource.register(ServiceDataSource)
    # Spark 4.1 caches the filters last pushed to a loaded table, so reading it with different ones would lose rows.
    # The nondeterministic predicate prevents later filters from being pushed down.
    return (
        spark.read.format(format_name)
        .load()
        .filter(where)
        .filter(spark_partition_id() >= 0)
    )


class _ServiceRequest(NamedTuple):
    kpi: str
    page: str
    page_no: int
    first_year: int
    last_year: int


@dataclass
class _ServiceReader(DataSourceReader):
    source: StatisticsSource
    kpis: Sequence[str]
    years: Sequence[int]
    years_per_call: int
    tries: int
    is_permissive: bool

    def partitions(self) -> list[InputPartition]:
        """Plan one request per indicator, page and year range, or an error row if listing an indicator's pages fails."""
        year_groups = groupby(
            self.years, lambda year: (year - self.years[0]) // self.years_per_call
        )
        year_ranges = [list(years) for _, years in year_groups]
        payloads: list[_ServiceRequest | pa.Table] = []
        for kpi in self.kpis if year_ranges else ():
            try:
                pages = enumerate(map(str, self.source.pages(kpi)))
                payloads += [
                    _ServiceRequest(kpi, page, page_no, years[0], years[-1])
                    for page_no, page in pages
                    for years in year_ranges
                ]
            except Exception as error:
                payloads.append(failed_page(kpi, 0, error))
        return [InputPartition(payload) for payload in payloads]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        """Execute the request for one partition. Spark passes None if no partitions were planned."""
        if partition is None:
            return
        table = request = partition.value
        if isinstance(request, _ServiceRequest):
            in_year_range = (pc.field("year") >= request.first_year) & (
                pc.field("year") <= request.last_year
            )
            table = fetch_page(self.source, *request, self.tries).filter(
                in_year_range | pc.field("error").is_valid()
            )
        if len(errors := table["error"].drop_null()) and not self.is_permissive:
            raise ConnectionError(f"Could not fetch {table['kpi'][0]}: {errors[0]}")
        yield from table.to_batches()


class _PushdownReader(_ServiceReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Prune indicators and years. A request covers a whole year range, so Spark must still apply every filter."""
        self.kpis = [
            kpi
            for kpi in self.kpis
            if all(_may_match_filter(predicate, "kpi", kpi) for predicate in filters)
        ]
        self.years = [
            year
            for year in self.years
            if all(_may_match_filter(predicate, "year", year) for predicate in filters)
        ]
        return filters


def _may_match_filter(predicate: Filter, column: str, value: str | int) -> bool:
    is_negated = isinstance(predicate, datasource.Not)
    base_predicate = predicate.child if is_negated else predicate
    if type(base_predicate) not in _FILTER_OPERATORS or base_predicate.attribute != (
        column,
    ):
        return True
    return (
        _FILTER_OPERATORS[type(base_predicate)](value, base_predicate.value)
        != is_negated
    )
