"""Run the jobs and queries of the regional composite index."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from areascore.distributed.files import SharedPath
from areascore.distributed.summaries import MAX_ROWS
from areascore.operators.geography import area_hierarchy
from areascore.operators.parents import parents_in_keys
from areascore.operators.scoring import score
from areascore.operators.selection import filter_usable, drop_empty_indicators
from areascore.plans import (
    archives,
    incremental,
    index_run,
    ingest,
    ledger,
    live_fetch,
    next_edition,
    report,
    snapshot,
)
from areascore.plans.audit import indicator_counts
from areascore.plans.snapshot_import import (
    DamagedArchiveError,
    accepted_rows,
    import_snapshot,
    read_snapshot_file,
)
from areascore.queries.listing import discover_queries
from areascore.schemas import MissingColumnsError, get_column_names
from areascore.session import get_cluster_session, local_session
from areascore.sources.archives import list_archives
from areascore.sources.inputs import Inputs
from areascore.sources.published import Store
from areascore.sources.recording import Recording
from areascore.streaming import monitors, refresh
from areascore.streaming.feed import Feed
from areascore.vocabulary import DEFAULT_RULES, SWEDISH, Rules

# Input and environment errors, reported as a one-line message instead of a traceback.
_USER_FACING_ERRORS = (
    MissingColumnsError,
    DamagedArchiveError,
    live_fetch.NothingFetchedError,
    FileNotFoundError,
    FileExistsError,
)


@dataclass(frozen=True)
class Jobs:
    """CLI subcommands. Each public method's name and docstring become the command's name and help text."""

    inputs: Inputs
    store: Store
    rules: Rules
    options: argparse.Namespace

    def snapshot(self) -> None:
        """Build the base snapshot from raw observations."""
        run_date = self.options.run_date
        snapshot.build_snapshot(
            self.inputs, self.store, run_date, self.rules, area_parents=self._parents()
        )

    def import_snapshot(self) -> None:
        """Import the base snapshot from one CSV or ZIP file of any size, and quarantine its bad records."""
        import_snapshot(self.options.file, self.store)

    def audit(self) -> None:
        """Show the stored snapshot's row counts per indicator, as recorded at write time."""
        indicator_counts(self.store.table(snapshot.SNAPSHOT)).orderBy("kpi").show(
            MAX_ROWS, truncate=False
        )

    def name_register(self) -> None:
        """List the observed areas sorted by name, using Swedish collation unless another is specified."""
        usable_df = drop_empty_indicators(
            filter_usable(self.inputs.observations, self.inputs.catalog, self.rules)
        )
        rules = replace(self.rules, collation=self.rules.collation or SWEDISH)
        report.export_name_register(area_hierarchy(usable_df, rules), self.store, rules)

    def fetch(self) -> None:
        """Fetch every indicator in the catalog and build the base snapshot, resuming an interrupted run."""
        options = self.options
        source = (
            options.source() if options.source else Recording(self.inputs.recording)
        )
        live_fetch.fetch_snapshot(
            self.inputs,
            source,
            self.store,
            options.run_date,
            self.rules,
            options.connections,
            self._parents(),
        )

    def snapshot_csv(self) -> None:
        """Export the stored snapshot as gzipped, semicolon-delimited CSV."""
        snapshot.export_csv(snapshot.read_snapshot(self.store), self.store)

    def report(self) -> None:
        """Score and validate the stored snapshot, and write the report."""
        report.export_report(
            self.store,
            self.inputs.county_keys,
            self.inputs.municipality_keys,
            self.rules,
        )

    def report_csv(self) -> None:
        """Export the stored report as semicolon-delimited CSV for spreadsheets."""
        report.export_report_csv(self.store, self.rules)

    def report_by_level(self) -> None:
        """Score the stored snapshot, and write one ISO-8859-1 CSV folder per area level."""
        scores = score(snapshot.read_snapshot(self.store))
        report.export_by_level(
            scores,
            self.store,
            self.inputs.county_keys,
            self.inputs.municipality_keys,
            self.rules,
        )

    def report_editions(self) -> None:
        """Write a report for each edition in zipped or CSV snapshots."""
        inputs = self.inputs
        csv_dir = self.options.csv_folder
        key_tables = inputs.county_keys, inputs.municipality_keys
        snapshots = (
            accepted_rows(read_snapshot_file(inputs.spark, csv_dir), self.store)
            if csv_dir
            else self._archives()
        )
        report.export_edition_reports(
            snapshots, self.store, *key_tables, self.options.edition, self.rules
        )

    def index(self) -> None:
        """Run every stage from raw observations to the overall index, resuming an interrupted run."""
        index_run.run_index(
            self.inputs, self.store, self.options.run_date, self.rules, self._parents()
        )

    def land(self) -> None:
        """Store the usable observations and quarantine the rest."""
        ingest.land_observations(
            self.inputs.observations, self.inputs.catalog, self.store, self.rules
        )

    def ingest(self) -> None:
        """Parse raw responses from the statistics service and store them as observations."""
        ingest.ingest_responses(
            self.inputs.responses, self.inputs.catalog, self.store, self.rules
        )

    def refetch(self) -> None:
        """Overwrite stored indicator-years with those in the raw responses."""
        ingest.refetch(
            self.inputs.observations,
            self.inputs.responses,
            self.inputs.catalog,
            self.store,
            self.rules,
        )

    def restore_archives(self) -> None:
        """Restore zipped snapshots of earlier editions."""
        archives.restore_archives(self._archives(), self.store)

    def rescore_archives(self) -> None:
        """Restore and score zipped snapshots of earlier editions."""
        archives.rescore_archives(self._archives(), self.store)

    def merge_catalog(self) -> None:
        """Merge the start folder's draft into the catalog."""
        start = next_edition.load_start_folder(self.options.start_folder, self.store)
        next_edition.merge_catalog_draft(self.inputs.catalog, start, self.store)

    def next_edition(self) -> None:
        """Merge the start folder's draft into the catalog, and run the full index pipeline with the result."""
        start_dir = self.options.start_folder
        run_date = self.options.run_date
        next_edition.run_next_edition(
            self.inputs, start_dir, self.store, run_date, self.rules, self._parents()
        )

    def upsert(self) -> None:
        """Upsert the revisions into the stored observations."""
        ledger.upsert_revisions(
            self.inputs.observations,
            self.inputs.revisions,
            self.store,
            source=self._source(),
        )

    def refresh_scores(self) -> None:
        """Incrementally update the stored scores from the revisions."""
        tables = self.inputs.observations, self.inputs.revisions, self.inputs.catalog
        incremental.refresh_scores(
            *tables, self.store, self.rules, self._source(), self._parents()
        )

    def follow_values(self) -> None:
        """Track the latest value of each revised cell."""
        monitors.stream_latest_values(self._feed(), self.store)

    def follow_daily(self) -> None:
        """Track the feed's volume and lateness per indicator and day."""
        monitors.stream_daily_revisions(self._feed(), self.store)

    def follow_releases(self) -> None:
        """Track each indicator's releases."""
        monitors.track_releases(self._feed(), self.store)

    def follow_breaches(self) -> None:
        """Raise an alert for each revision outside its group's range."""
        monitors.follow_bound_breaches(
            self._feed(), self.inputs.observations, self.store
        )

    def follow_coverage(self) -> None:
        """Update each indicator's coverage as revisions arrive."""
        tables = self.inputs.observations, self.inputs.catalog
        refresh.follow_coverage(
            self._feed(), *tables, self.store, self.rules, self._source()
        )

    def follow_themes(self) -> None:
        """Update the theme indices as revisions arrive."""
        tables = self.inputs.observations, self.inputs.catalog
        refresh.follow_themes(
            self._feed(),
            *tables,
            self.store,
            self.rules,
            self._source(),
            self._parents(),
        )

    def _source(self) -> int | None:
        return self.inputs.fingerprint("observations")

    def _parents(self) -> DataFrame | None:
        if self.options.parents == "keys":
            return parents_in_keys(
                self.inputs.county_keys, self.inputs.municipality_keys
            )
        return self.inputs.area_parents if self.options.parents else None

    def _archives(self) -> DataFrame:
        zip_dir = self.options.zip_folder
        return (
            list_archives(self.store.spark, zip_dir)
            if zip_dir
            else self.inputs.archives
        )

    def _feed(self) -> Feed:
        return Feed(
            self.options.feed, self.options.files_per_batch, self.options.interval
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0
    if options.command != "query" and options.first_year > options.last_year:
        parser.error("--first-year is after --last-year")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("areascore").setLevel(logging.INFO)
    spark = spark or (
        local_session(options.local) if options.local else get_cluster_session()
    )
    try:
        if options.command == "query":
            _run_query(spark, options)
        else:
            rules = Rules(
                first_year=options.first_year,
                last_year=options.last_year,
                collation=options.collation,
            )
            headers: dict[str, dict[str, str]] = {}
            for table, column, header in options.header:
                headers.setdefault(table, {})[column] = header
            inputs = Inputs(spark, options.data, headers, **dict(options.table))
            options.job(Jobs(inputs, Store(spark, options.store), rules, options))
    except _USER_FACING_ERRORS as error:
        print(f"areascore: {error}", file=sys.stderr)
        return 1
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.output and SharedPath(spark, options.output).exists():
        raise FileExistsError(f"{options.output} already exists")
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="areascore", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--data",
            default=".",
            help="the folder of input tables; default: the current one",
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, without spark-submit",
        )
        return subparser

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = add_command("query", "Run a ready-made query.")
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of those that `list` shows",
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            _add_job_options(add_command(name.replace("_", "-"), job.__doc__), job)
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[[Jobs], None]
) -> None:
    parser.set_defaults(job=job, collation=None)
    add_arg = parser.add_argument
    add_arg("--store", required=True, help="the folder in which results are published")
    add_arg(
        "--table",
        action="append",
        default=[],
        type=_table,
        metavar="NAME=LOCATION",
        help="read a table elsewhere",
    )
    add_arg(
        "--header",
        action="append",
        default=[],
        type=_header,
        metavar="NAME.COLUMN=HEADER",
        help="map a header",
    )
    add_arg(
        "--first-year",
        type=int,
        default=DEFAULT_RULES.first_year,
        help="default: %(default)s",
    )
    add_arg(
        "--last-year",
        type=int,
        default=DEFAULT_RULES.last_year,
        help="default: %(default)s",
    )
    if job in (Jobs.snapshot, Jobs.fetch, Jobs.index, Jobs.next_edition):
        add_arg(
            "--run-date", type=date.fromisoformat, help="yyyy-mm-dd; default: today"
        )
    if job in (
        Jobs.snapshot,
        Jobs.fetch,
        Jobs.index,
        Jobs.next_edition,
        Jobs.refresh_scores,
        Jobs.follow_themes,
    ):
        add_arg(
            "--parents",
            choices=["keys", "table"],
            help="take counties from the key tables, or from area_parents",
        )
    if job in (
        Jobs.report,
        Jobs.report_csv,
        Jobs.report_by_level,
        Jobs.report_editions,
        Jobs.name_register,
    ):
        add_arg(
            "--collation",
            help=f"sort names by this, such as {SWEDISH} for Swedish, and not by code point",
        )
    if job is Jobs.import_snapshot:
        add_arg(
            "--file",
            required=True,
            help="a semicolon CSV file, a folder of them, or a ZIP file that holds one",
        )
    if job is Jobs.fetch:
        add_arg(
            "--source",
            type=_factory,
            metavar="MODULE:NAME",
            help="makes the client; default: service_recording",
        )
        add_arg(
            "--connections",
            type=int,
            help="the most calls under way at once; default: one per core",
        )
    if job is Jobs.report_editions:
        add_arg("--csv-folder", help="a CSV snapshot to read in place of ZIP files")
        add_arg(
            "--edition",
            type=date.fromisoformat,
            help="yyyy-mm-dd; default: all editions",
        )
    if job in (Jobs.restore_archives, Jobs.rescore_archives, Jobs.report_editions):
        add_arg(
            "--zip-folder",
            help="a folder of ZIP files to read in place of the table snapshot_archives",
        )
    if job in (Jobs.merge_catalog, Jobs.next_edition):
        add_arg(
            "--start-folder",
            required=True,
            help="the folder that holds start_catalog.csv",
        )
    if job.__name__.startswith("follow_"):
        add_arg(
            "--feed",
            required=True,
            help="the folder in which Parquet files of revisions arrive",
        )
        add_arg(
            "--files-per-batch",
            type=int,
            default=Feed.files_per_batch,
            help="default: %(default)s",
        )
        add_arg(
            "--interval",
            help='keep running and look for files this often, such as "5 minutes"',
        )


def _table(argument: str) -> tuple[str, str]:
    table, _, location = argument.partition("=")
    if table not in Inputs.SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with one of {', '.join(Inputs.SCHEMAS)}"
        )
    return table, location


def _header(argument: str) -> tuple[str, str, str]:
    qualified_column, _, header = argument.partition("=")
    table, _, column = qualified_column.partition(".")
    if (
        table not in Inputs.SCHEMAS
        or column not in get_column_names(Inputs.SCHEMAS[table])
        or not header
    ):
        raise argparse.ArgumentTypeError(
            "expected NAME.COLUMN=HEADER with an input table and one of its columns"
        )
    return table, column, header


def _factory(argument: str) -> Callable[[], object]:
    try:
        return pkgutil.resolve_name(argument)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
