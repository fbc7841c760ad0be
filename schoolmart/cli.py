"""Clean school-system extracts, load the warehouse and query it."""

from __future__ import annotations

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from schoolmart import scratch
from schoolmart.jobs import (
    database_export,
    end_to_end,
    eu_funds_load,
    ingest,
    integrity,
    layout,
    office_cleaning,
    office_delivery,
    parquet_extracts,
    preflight,
    publication,
    registry_repair,
    staff_analysis,
    warehouse_load,
    warehouse_reset,
)
from schoolmart.jobs.reporting import log
from schoolmart.operators.profiling import (
    profile_columns,
    profile_numeric,
    profile_text,
)
from schoolmart.plans import get_named_queries
from schoolmart.session import build_session
from schoolmart.sources import csv_folder, csv_text, files, jdbc
from schoolmart.sources.extracts import (
    ENROLLMENT_FEED,
    EU_COST_LINES,
    EU_PROJECTS,
    REGISTRY,
    REGISTRY_UPDATES,
)
from schoolmart.streaming.enrollment import (
    DailyOrphanImpact,
    EnrollmentLoad,
    ProvinceTotals,
)
from schoolmart.streaming.inbox import Inbox, StreamJob
from schoolmart.streaming.registry import RegistryUpsert
from schoolmart.warehouse import catalog, deliveries
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import TABLES

PASSWORD_ENV_VAR = "SCHOOLMART_DB_PASSWORD"

_TABLES_BY_NAME = {table.name: table for table in TABLES}

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]

# Errors that are logged as a message, without a stack trace.
_EXPECTED_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    catalog.CatalogError,
    end_to_end.StageError,
    jdbc.DatabaseError,
    office_cleaning.TooManyColumnsError,
    registry_repair.RepairError,
)

_ARGUMENTS = {
    "raw": {"help": "folder with staff.csv, enrollment.csv and school_registry.csv"},
    "cleaned": {"help": "folder of the cleaned and summary CSV files"},
    "extracts": {"help": "folder of Parquet extracts, each named <extract>.parquet"},
    "warehouse": {"help": "location of the warehouse"},
    "output": {"help": "folder to write to"},
    "delivery": {
        "help": "folder with subfolders staff, enrollment or registry of CSV files"
    },
    "inbox": {"help": "folder in which Parquet deliveries arrive"},
    "state": {"help": "folder of the stream's tables and checkpoint"},
    "file": {"help": "a headered CSV file, or a folder of them"},
    "url": {"help": "JDBC URL of the database"},
    "database": {"help": "name of the database in Spark's catalog"},
    "statement": {"help": "Spark SQL over the warehouse's tables and views"},
    "name": {
        "help": "one of the queries that 'list' shows",
        "choices": get_named_queries(),
        "metavar": "name",
    },
    "--single-line": {
        "dest": "multiline",
        "action": "store_false",
        "help": "no field holds a line break, so the pass that checks for one is skipped",
    },
    "--clustered": {
        "action": "store_true",
        "help": "give the files separate key ranges",
    },
    "--append": {
        "action": "store_true",
        "help": "add the rows instead of replacing their years",
    },
    "--all": {
        "action": "store_true",
        "help": "all eight tables, and the four views as tables",
    },
    "--user": {
        "help": f"database user; the password is taken from ${PASSWORD_ENV_VAR}"
    },
    "--connections": {
        "type": int,
        "default": 16,
        "help": "most connections to open at once",
    },
    "--every": {
        "help": "keep running with this pause, such as '5 minutes'; else stop when done"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1_000,
        "help": "most files in one batch",
    },
    "--tables": {
        "nargs": "+",
        "choices": _TABLES_BY_NAME,
        "metavar": "table",
        "help": "only these",
    },
    "--file-mb": {"type": int, "default": 128, "help": "size of the files to write"},
    "--save": {"help": "write the whole result as Parquet to this new folder"},
}
_STREAM_OPTIONS = ("--every", "--files-per-batch")

_COMMANDS: dict[str, tuple[CommandHandler, tuple[str, ...]]] = {}


def _register_command(
    name: str, *arg_names: str
) -> Callable[[CommandHandler], CommandHandler]:
    def decorator(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return decorator


@_register_command("profile", "file", "--single-line")
def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the type, missing values, distinct values and numeric summary of each CSV column."""
    df = csv_folder.read_csv_inferred(spark, args.file, args.multiline)
    profile = profile_columns({args.file: df})
    if any(data_type != "string" for _, data_type in df.dtypes):
        numeric_profile = profile_numeric({args.file: df}).drop("n")
        profile = profile.join(numeric_profile, ["table_name", "column_name"], "left")
    return profile.drop("table_name")


@_register_command("profile-delivery", "delivery")
def _profile_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer column types and summarise numeric columns for CSV files with varying schemas."""
    fields = csv_text.explode_delivery_fields(
        csv_text.read_delivery(spark, args.delivery)
    )
    return profile_text(fields.withColumnRenamed("dataset", "table_name"))


@_register_command("import-csv", "raw", "extracts", "--single-line")
def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Convert the raw CSV files to Parquet extracts for the named queries."""
    parquet_extracts.import_raw(spark, args.raw, args.extracts, args.multiline)


@_register_command("analyse-staff", "raw", "cleaned", "--single-line")
def _analyse_staff(spark: SparkSession, args: Namespace) -> None:
    """Profile the staff extract and export it with three summaries."""
    staff_analysis.run(spark, args.raw, args.cleaned, args.multiline)


@_register_command("repair-registry", "raw", "cleaned", "--single-line")
def _repair_registry(spark: SparkSession, args: Namespace) -> None:
    """Add placeholders for schools that have enrollment but are missing from the registry."""
    registry_repair.run(spark, args.raw, args.cleaned, args.multiline)


@_register_command("reset", "warehouse")
def _reset(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate the eight tables."""
    warehouse_reset.run(Warehouse(spark, args.warehouse))


@_register_command("load", "cleaned", "warehouse", "--single-line", "--clustered")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the three cleaned CSV files. The load is idempotent."""
    warehouse = Warehouse(spark, args.warehouse, args.clustered)
    return warehouse_load.run(warehouse, args.cleaned, args.multiline).summary


@_register_command("run-all", "raw", "cleaned", "warehouse", "--single-line")
def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the raw extracts, reset the warehouse and load it."""
    return end_to_end.run(
        Warehouse(spark, args.warehouse), args.raw, args.cleaned, args.multiline
    )


@_register_command("load-parquet", "extracts", "warehouse", "--clustered", "--tables")
def _load_parquet(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the tables from Parquet extracts, skipping the EU facts if their extracts are missing."""
    warehouse = Warehouse(spark, args.warehouse, args.clustered)
    tables = [_TABLES_BY_NAME[name] for name in args.tables or ()]
    return warehouse_load.summarise_load(
        warehouse, parquet_extracts.load(warehouse, args.extracts, tables)
    )


@_register_command("load-delivery", "delivery", "warehouse")
def _load_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files with varying schemas into an existing warehouse. The load is idempotent."""
    delivery = csv_text.read_delivery(spark, args.delivery)
    return office_delivery.run(Warehouse(spark, args.warehouse), delivery)


@_register_command("clean-delivery", "delivery", "output")
def _clean_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV files with varying schemas into one export per dataset, quarantining bad records."""
    office_cleaning.run(csv_text.read_delivery(spark, args.delivery), args.output)


@_register_command("load-eu", "extracts", "warehouse")
def _load_eu(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load EU projects and cost lines against the existing school dimension."""
    inputs = [
        extract.read(spark, args.extracts) for extract in (EU_PROJECTS, EU_COST_LINES)
    ]
    return eu_funds_load.run(Warehouse(spark, args.warehouse), *inputs)


@_register_command("load-returns", "extracts", "warehouse", "--append")
def _load_returns(spark: SparkSession, args: Namespace) -> None:
    """Load new enrollment returns, overwriting the school years they cover."""
    feed = ENROLLMENT_FEED.read(spark, args.extracts)
    deliveries.load_returns(Warehouse(spark, args.warehouse), feed, append=args.append)


@_register_command("add-schools", "extracts", "warehouse")
def _add_schools(spark: SparkSession, args: Namespace) -> None:
    """Insert new schools from the registry updates, leaving existing rows unchanged."""
    deliveries.add_new_schools(
        Warehouse(spark, args.warehouse), REGISTRY_UPDATES.read(spark, args.extracts)
    )


@_register_command("update-schools", "extracts", "warehouse")
def _update_schools(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the latest registry update for each school."""
    updates = REGISTRY_UPDATES.read(spark, args.extracts)
    changes = deliveries.upsert_schools(Warehouse(spark, args.warehouse), updates)
    return changes.groupBy("outcome").count()


@_register_command("preflight", "extracts", "output")
def _preflight(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write out the rows that a load would reject, without running the load."""
    preflight.find_rejects(spark, args.extracts, files.join(args.output, "rejects"))
    return preflight.check_foreign_keys(
        spark, args.extracts, files.join(args.output, "violations")
    )


@_register_command("ingest", "delivery", "output")
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse CSV files with varying schemas into typed tables and extracts, and audit their headers."""
    return ingest.run_all(csv_text.read_delivery(spark, args.delivery), args.output)


@_register_command("audit", "warehouse")
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the stored tables against their keys and constraints."""
    return integrity.audit(Warehouse(spark, args.warehouse))


@_register_command("recluster", "warehouse", "--tables", "--file-mb")
def _recluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact fragmented tables into sorted files with non-overlapping key ranges."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (
        map(_TABLES_BY_NAME.get, args.tables) if args.tables else layout.SORTED_TABLES
    ):
        layout.compact(warehouse, table, args.file_mb * 2**20)
    return layout.inspect_sort_order(warehouse)


@_register_command("publish", "warehouse", "database")
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the tables and views in Spark's catalog. Later loads keep them up to date."""
    catalog.publish(Warehouse(spark, args.warehouse), args.database)
    return publication.summarise_catalog(spark, args.database)


def _database_from_args(args: Namespace) -> jdbc.Database:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return jdbc.Database(
        args.url, {k: v for k, v in credentials.items() if v}, args.connections
    )


@_register_command("export-db", "warehouse", "url", "--all", "--user", "--connections")
def _export_db(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export schools and enrollment to a relational database."""
    table_names = (
        database_export.EVERYTHING
        if args.all
        else database_export.SCHOOLS_AND_ENROLLMENT
    )
    return database_export.run(
        Warehouse(spark, args.warehouse), _database_from_args(args), table_names
    )


@_register_command("deploy-db", "warehouse", "url", "--user", "--connections")
def _deploy_db(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create and populate all eight tables in a relational database, with their keys and indexes."""
    return database_export.deploy(
        Warehouse(spark, args.warehouse), _database_from_args(args)
    )


def _run_stream(job: StreamJob, args: Namespace) -> None:
    job.start(Inbox(args.inbox, args.every, args.files_per_batch)).awaitTermination()


@_register_command("stream-returns", "inbox", "state", "warehouse", *_STREAM_OPTIONS)
def _stream_returns(spark: SparkSession, args: Namespace) -> None:
    """Load streaming enrollment returns exactly once, quarantining invalid rows."""
    _run_stream(EnrollmentLoad(Warehouse(spark, args.warehouse), args.state), args)


@_register_command("stream-totals", "inbox", "state", "extracts", *_STREAM_OPTIONS)
def _stream_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain student totals per year, province and level from streaming enrollment returns."""
    job = ProvinceTotals(REGISTRY.read(spark, args.extracts), args.state)
    _run_stream(job, args)
    return job.totals()


@_register_command("stream-orphans", "inbox", "state", "extracts", *_STREAM_OPTIONS)
def _stream_orphans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Monitor the daily share of students in unregistered schools."""
    job = DailyOrphanImpact(REGISTRY.read(spark, args.extracts), args.state)
    _run_stream(job, args)
    return job.days().orderBy("sent_day", ascending=False)


@_register_command("stream-registry", "inbox", "state", "extracts", *_STREAM_OPTIONS)
def _stream_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert streaming updates into the current registry."""
    job = RegistryUpsert(spark, args.state)
    job.initialise(REGISTRY.read(spark, args.extracts))
    _run_stream(job, args)
    return job.current()


@_register_command("sql", "warehouse", "statement", "--save")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the warehouse's tables and views by name."""
    catalog.publish_to_session(Warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


@_register_command("query", "name", "extracts", "--save")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on Parquet extracts."""
    return get_named_queries()[args.name](spark, args.extracts)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="schoolmart", description=__doc__)
    parser.add_argument("--show", type=int, default=50, help="result rows to print")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler, save=None)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = (
        build_session(f"schoolmart {args.command}")
        if owns_session
        else SparkSession.active()
    )
    try:
        result = args.action(spark, args)
        if args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show(args.show, truncate=60)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    finally:
        if owns_session:
            scratch.clear(spark)
    return 0
