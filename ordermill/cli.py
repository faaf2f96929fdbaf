"""Run the marketplace's warehouse loads, reports and queries on Spark."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import DataError
from ordermill.jobs import etl, studies, upkeep
from ordermill.quality.profiles import column_profile
from ordermill.queries import QUERIES
from ordermill.session import build_session
from ordermill.sources import csv
from ordermill.sources.parquet import ParquetTables, Tables
from ordermill.sources.schemas import SNAPSHOT_TABLES, STAR_SOURCES
from ordermill.storage import Scratch, save_table
from ordermill.streaming.lines import (
    DailySales,
    FactAppend,
    PendingRelease,
    UploadIngest,
)
from ordermill.streaming.orders import OrderState, ReviewMatch, StatusCounts
from ordermill.warehouse.catalog import Warehouse
from ordermill.warehouse.database import DEFAULT_BATCH_SIZE, Database
from ordermill.warehouse.loading import load_star

MAX_DISPLAY_ROWS = 60

STREAMS = {
    "uploads": UploadIngest,
    "order-state": OrderState,
    "status-counts": StatusCounts,
    "reviews": ReviewMatch,
}
STREAMS_WITH_LOOKUPS = {
    "fact": FactAppend,
    "release": PendingRelease,
    "daily-sales": DailySales,
}

# Read credentials from environment variables to keep them out of the process list.
CREDENTIAL_ENV_VARS = {"user": "ORDERMILL_DB_USER", "password": "ORDERMILL_DB_PASSWORD"}


def _etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CSV exports into the warehouse, quarantining invalid rows."""
    return etl.run_etl(
        spark, args.source, args.warehouse, args.namespace, dict(args.file)
    ).to_frame(spark)


def _transform(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Transform the CSV exports into the five processed CSV tables."""
    etl.transform(spark, args.source, args.processed, args.mode, dict(args.file))
    return etl.describe_processed(spark, args.processed)


def _create_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the warehouse's missing tables and views."""
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    warehouse.create_model()
    return warehouse.describe()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the processed tables into the warehouse, all or nothing."""
    return etl.load_processed(
        spark, args.processed, args.warehouse, args.namespace
    ).to_frame(spark)


def _load_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the processed tables into a relational database, all or nothing unless --rejected is set."""
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    database = Database(
        spark, args.url, credentials, args.batch_size, rejected_dir=args.rejected
    )
    star = etl.read_processed(spark, args.processed)
    return load_star(database, star, all_or_nothing=args.rejected is None).to_frame(
        spark
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the warehouse from incremental feeds and uploads, and count the fact rows by change action."""
    directories = args.source, args.deliveries, args.warehouse
    changes = upkeep.refresh_warehouse(
        spark, *directories, args.namespace, dict(args.file)
    )
    return changes.groupBy("action").count()


def _warehouse_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the warehouse's two views and reconcile them with the fact table by month."""
    return upkeep.save_warehouse_reports(
        spark, args.warehouse, args.reports, args.mode
    ).orderBy("month")


def _quality_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the profiling and data quality reports."""
    return studies.run_quality_reports(
        _load_exports(spark, args, SNAPSHOT_TABLES, keep_extra=True),
        args.reports,
        args.mode,
    )


def _business_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the sales, freight, delivery and satisfaction reports."""
    return studies.run_business_reports(
        _load_exports(spark, args, STAR_SOURCES), args.reports, args.mode
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer the schema of any CSV table and profile its columns."""
    return column_profile({args.path: csv.read_inferred(spark, args.path)}).drop(
        "table_name"
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query on Parquet exports."""
    query = QUERIES[args.name]
    if args.location and "location" not in inspect.signature(query).parameters:
        raise argparse.ArgumentError(
            None, f"{args.name} stores no tables, so it takes no --location"
        )
    result = query(
        spark, args.source, **({"location": args.location} if args.location else {})
    )
    return save_table(result, args.output) if args.output else result


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    if args.job in STREAMS:
        job = STREAMS[args.job](spark, args.state)
    elif args.lookups:
        job = STREAMS_WITH_LOOKUPS[args.job](
            spark, args.state, ParquetTables(spark, args.lookups)
        )
    else:
        raise argparse.ArgumentError(None, f"{args.job} needs --lookups")
    job.watch(args.inbox, args.interval).awaitTermination()
    return job.result()


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _load_exports(
    spark: SparkSession,
    args: argparse.Namespace,
    table_names: Sequence[str],
    keep_extra: bool = False,
) -> Tables:
    if args.format == "parquet":
        return ParquetTables(spark, args.source, table_names, keep_extra)
    return csv.land_sources(
        Scratch(spark), args.source, table_names, dict(args.file), keep_extra
    )


_QUERY_LIST = "\n".join(
    f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
).replace("%", "%%")

ARGUMENTS = {
    "source": {"help": "folder of the marketplace's exports"},
    "deliveries": {
        "help": "folder of the order feed, the customer feed and the uploads, as Parquet"
    },
    "processed": {"help": "folder of the five processed CSV tables"},
    "warehouse": {"help": "folder of the warehouse"},
    "reports": {"help": "folder for the reports"},
    "url": {
        "help": "JDBC URL; credentials are read from "
        + " and ".join(CREDENTIAL_ENV_VARS.values())
    },
    "path": {"help": "a CSV file, or a folder of part files"},
    "name": {"choices": QUERIES, "metavar": "name", "help": _QUERY_LIST},
    "job": {"choices": STREAMS | STREAMS_WITH_LOOKUPS},
    "inbox": {
        "help": "folder in which Parquet files arrive, in one subfolder per table"
    },
    "state": {"help": "folder for the job's checkpoint and tables"},
    "--namespace": {
        "default": "analytics",
        "help": "catalog database of the warehouse (default: %(default)s)",
    },
    "--file": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("TABLE", "NAME"),
        "help": "read TABLE from the file NAME instead of TABLE.csv",
    },
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "format of the exports",
    },
    "--mode": {
        "choices": ["errorifexists", "overwrite"],
        "default": "errorifexists",
        "help": "Spark's save mode",
    },
    "--batch-size": {
        "type": _parse_positive_int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "rows per batch (default: %(default)s)",
    },
    "--rejected": {"help": "load the valid rows and keep the others in this folder"},
    "--output": {"help": "save the whole result as Parquet in this new folder"},
    "--location": {
        "help": "keep the tables that the query stores in this folder instead of scratch space"
    },
    "--lookups": {
        "help": "folder of the Parquet exports in which lines find their order, product and seller"
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '5 minutes', instead of stopping when dry"
    },
}

COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], DataFrame], list[str]]
] = {
    "etl": (_etl, ["source", "warehouse", "--namespace", "--file"]),
    "transform": (_transform, ["source", "processed", "--mode", "--file"]),
    "create-model": (_create_model, ["warehouse", "--namespace"]),
    "load": (_load, ["processed", "warehouse", "--namespace"]),
    "load-database": (
        _load_database,
        ["processed", "url", "--batch-size", "--rejected"],
    ),
    "refresh": (
        _refresh,
        ["source", "deliveries", "warehouse", "--namespace", "--file"],
    ),
    "warehouse-report": (_warehouse_report, ["warehouse", "reports", "--mode"]),
    "quality-report": (
        _quality_report,
        ["source", "reports", "--format", "--mode", "--file"],
    ),
    "business-report": (
        _business_report,
        ["source", "reports", "--format", "--mode", "--file"],
    ),
    "profile": (_profile, ["path"]),
    "query": (_run_query, ["name", "source", "--output", "--location"]),
    "stream": (_run_stream, ["job", "inbox", "state", "--lookups", "--interval"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result. On invalid input, print the error and return 1."""
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        args.run(build_session(), args).show(MAX_DISPLAY_ROWS, truncate=False)
    except (argparse.ArgumentError, DataError, FileNotFoundError) as error:
        error_message = str(error)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        error_message = error.getMessageParameters()["errorMessage"]
    else:
        return 0
    print(f"ordermill: {error_message}", file=sys.stderr)
    return 1
