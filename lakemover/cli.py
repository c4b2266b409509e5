"""Command-line interface. Run `python -m lakemover <command> --help` for details on each job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakemover import settings
from lakemover.errors import ProtectedData
from lakemover.lake.housekeeping import UnknownDatabase, unused_folders
from lakemover.plans import migration
from lakemover.plans.resume import migrate_resumably
from lakemover.plans.runs import Run
from lakemover.session import build_session
from lakemover.tables import DelimitedText, Lake, Parquet, QuotedText
from lakemover.warehouse.managed import reconcile_database

JOBS = {
    "migrate-database": migration.migrate_database,
    "migrate-base-tables": migration.migrate_base_tables,
    "migrate-owned-databases": migration.migrate_owned_databases,
    "migrate-resumably": migrate_resumably,
    "import-database": migration.import_database,
    "import-tables": migration.import_tables,
    "promote-schema": migration.promote_schema,
    "promote-schemas": migration.promote_schemas,
}

# The argparse settings for each job parameter other than `lake` and `options`.
_ARGUMENT_SPECS = {
    "source": dict(required=True, metavar="FILE", help="JSON settings of the source"),
    "database": dict(required=True, help="the database, as the source spells it"),
    "databases": dict(required=True, nargs="+", help="the lake databases"),
    "owner": dict(required=True, help="the login whose databases are migrated"),
    "tables": dict(
        required=True, nargs="+", help="the tables, as the source spells them"
    ),
    "exclude": dict(
        nargs="*",
        metavar="TABLE",
        help="tables to leave out, in place of the job's default",
    ),
    "migration": dict(
        required=True, help="a name that all runs of this migration share"
    ),
    "warehouse": dict(
        metavar="FILE",
        type=settings.load_warehouse,
        help="JSON settings of a remote warehouse",
    ),
}

_REPORT_PACKAGES = (
    "plans",
    "sources",
    "lake",
    "warehouse",
    "reconcile",
    "catalog",
    "profiling",
    "history",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 on a table failure or count mismatch, and 2 if the job was rejected."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lakemover").setLevel(logging.INFO)
    spark = build_session(
        settings={"spark.sql.catalogImplementation": arguments.catalog}
    )
    try:
        return arguments.handler(spark, arguments)
    except (FileNotFoundError, ProtectedData, UnknownDatabase) as error:
        print(f"lakemover: {error}", file=sys.stderr)
        return 2


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir)` functions in each report package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"lakemover.{package}.queries")
        for package in _REPORT_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lakemover", description="Move databases into a lake and on into a warehouse."
    )
    parser.add_argument(
        "--catalog",
        choices=("hive", "in-memory"),
        default="hive",
        help="hive is the cluster's metastore, or one in the working directory; in-memory ends with the command",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, handler: Callable) -> None:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job, handler=handler)
        for parameter in inspect.signature(job).parameters:
            if parameter == "lake":
                _add_lake_flags(subparser)
            elif parameter == "options":
                _add_option_flags(subparser)
            else:
                subparser.add_argument(f"--{parameter}", **_ARGUMENT_SPECS[parameter])

    for name, job in JOBS.items():
        add_command(name, job, _migrate)
    add_command("reconcile", reconcile_database, _reconcile)
    add_command("unused-folders", unused_folders, _list_folders)

    queries = discover_queries()
    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query on a folder of tables.",
        epilog="\n".join(
            f"{name:30}{_get_doc_summary(function)}"
            for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(handler=_query)
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder of <table>.parquet"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else the first rows are shown",
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_lake_flags(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--lake-root", required=True, help="the folder under which lake databases lie"
    )
    parser.add_argument("--managed-root", help="another folder for the managed schemas")
    parser.add_argument(
        "--prefix", default="", help="put before every catalog name, for rehearsals"
    )


def _add_option_flags(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--types",
        choices=("native", "legacy"),
        default="native",
        help="the lake's column types",
    )
    parser.add_argument(
        "--format",
        choices=("parquet", "text", "quoted"),
        default="parquet",
        help="the lake's files",
    )
    parser.add_argument(
        "--delimiter", help="for text (default U+0001) and quoted text (default comma)"
    )
    parser.add_argument(
        "--quarantine-unsafe",
        action="store_true",
        help="set aside rows that text cannot hold",
    )
    parser.add_argument(
        "--if-exists",
        choices=("replace", "keep", "error"),
        default="replace",
        help="managed tables",
    )
    parser.add_argument("--warehouse", **_ARGUMENT_SPECS["warehouse"])
    parser.add_argument(
        "--concurrency",
        type=int,
        default=migration.Options.concurrency,
        help="tables at once",
    )


def _build_options(arguments: argparse.Namespace) -> migration.Options:
    format_kwargs = {"delimiter": arguments.delimiter} if arguments.delimiter else {}
    formats = {
        "parquet": Parquet(),
        "text": DelimitedText(**format_kwargs),
        "quoted": QuotedText(**format_kwargs),
    }
    warehouse_kwargs = {"warehouse": arguments.warehouse} if arguments.warehouse else {}
    return migration.Options(
        types=arguments.types,
        file_format=formats[arguments.format],
        quarantine_unsafe=arguments.quarantine_unsafe,
        if_exists=arguments.if_exists,
        concurrency=arguments.concurrency,
        raise_on_failure=False,
        **warehouse_kwargs,
    )


def _call_job(spark: SparkSession, arguments: argparse.Namespace):
    """Call the job with keyword arguments built from the CLI flags, omitting any that are unset."""
    builders = {
        "source": lambda: settings.load_source(spark, arguments.source),
        "lake": lambda: Lake(
            spark, arguments.lake_root, arguments.managed_root, arguments.prefix
        ),
        "options": lambda: _build_options(arguments),
    }
    job_kwargs = {
        name: builders[name]() if name in builders else getattr(arguments, name)
        for name in inspect.signature(arguments.job).parameters
    }
    return arguments.job(
        **{name: value for name, value in job_kwargs.items() if value is not None}
    )


def _migrate(spark: SparkSession, arguments: argparse.Namespace) -> int:
    run: Run = _call_job(spark, arguments)
    for step in sorted(
        run.steps, key=lambda step: (step.database_name, step.table_name, step.stage)
    ):
        print(
            f"{step.database_name}.{step.table_name}",
            step.stage,
            step.action or step.status,
            step.detail,
            sep="\t",
        )
    if run.error:
        print(run.error)
    return 0 if run.succeeded else 1


def _reconcile(spark: SparkSession, arguments: argparse.Namespace) -> int:
    rows = _call_job(spark, arguments).orderBy("table_name").collect()
    for row in rows:
        print(*row, sep="\t")
    return 0 if all(row.status == "match" for row in rows) else 1


def _list_folders(spark: SparkSession, arguments: argparse.Namespace) -> int:
    for folder in _call_job(spark, arguments):
        print(folder)
    return 0


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result_df = discover_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()
    return 0
