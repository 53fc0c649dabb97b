"""Command-line interface for the pipeline steps, from raw CSV to the final event table, and for snapshot queries."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.audits.deliveries import validate_event_files
from tillroll.discovery import discover_snapshot_queries
from tillroll.plans import build, loading, maintenance
from tillroll.runtime import start_session
from tillroll.sources.delivery import CsvDialect, InvalidFileError, read_folder
from tillroll.sources.warehouse import Warehouse

EXIT_FAILURE = 1
EXIT_FILES_REJECTED = 3

_LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "auto": "auto"}


def main(argv: Sequence[str] | None = None) -> int:
    options = parse_arguments(argv)
    # Job tables must outlive this process, so use a Hive metastore: the cluster's, or one in the working directory.
    catalog_impl = "hive" if options.handler is _run_job else "in-memory"
    return run(
        start_session(conf={"spark.sql.catalogImplementation": catalog_impl}), options
    )


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command and return the exit status."""
    try:
        return options.handler(spark, options)
    except (FileNotFoundError, InvalidFileError, maintenance.NeedsRebuild) as error:
        print(error, file=sys.stderr)
    except AnalysisException as error:
        if error.getCondition() not in ("TABLE_OR_VIEW_NOT_FOUND", "PATH_NOT_FOUND"):
            raise
        print(str(error).partition("\n")[0], file=sys.stderr)
    return EXIT_FAILURE


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Build and maintain a warehouse of shop events."
    )
    parser.add_argument(
        "--database",
        default="shop",
        help="the database that holds the tables (default: shop)",
    )
    parser.add_argument("--location", help="where a new database keeps its files")
    parser.add_argument(
        "--endings",
        choices=_LINE_ENDINGS,
        default="lf",
        help="how lines end; auto asks each file",
    )
    parser.add_argument(
        "--crlf",
        dest="endings",
        action="store_const",
        const="crlf",
        help="the same as --endings crlf",
    )
    parser.add_argument(
        "--line-breaks",
        action="store_true",
        help="allow line breaks inside quotes in event files",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *folder_args: str, handler=_run_job
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for folder_arg in folder_args:
            subparser.add_argument(folder_arg)
        return subparser

    add_command(
        "build",
        "run every step, replacing the tables of the delivered files",
        "events_folder",
        "catalog_folder",
    )
    add_command(
        "validate",
        "report which event files would load",
        "events_folder",
        handler=_validate,
    )
    add_command(
        "create-tables", "create an empty table for each event file", "events_folder"
    )
    load_parser = add_command(
        "load-events", "load each event file into its table", "events_folder"
    )
    load_parser.add_argument("--mode", choices=loading.LOAD_MODES, default="append")
    add_command(
        "load-catalog",
        "load item.csv, unless the catalogue table exists",
        "catalog_folder",
    )
    consolidate_parser = add_command(
        "consolidate", "append the monthly tables to the combined table"
    )
    consolidate_parser.add_argument(
        "--overwrite", action="store_true", help="drop the rows that it holds already"
    )
    add_command("clean", "remove events repeated within one second")
    add_command("enrich", "add or refresh each event's category and brand")
    add_command(
        "add-months",
        "add new monthly tables to a finished table, cleaning and enriching it again",
    )
    add_command(
        "build-in-stages",
        "combine, clean and enrich the loaded tables, resuming a stopped build",
    )
    add_command(
        "purge-crawlers",
        "delete all events of busy users who never put anything in a cart",
    )
    add_command(
        "unused-folders", "list the folders of replaced tables, which may be deleted"
    )

    queries = discover_snapshot_queries()
    query_parser = add_command(
        "query",
        "run a report or a trial of a job on a snapshot folder",
        handler=_run_query,
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("snapshot_folder")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show its first rows)",
    )
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:28}{function.__doc__}" for name, function in queries.items()
    )
    return parser.parse_args(argv)


def _build_dialect(options: argparse.Namespace) -> CsvDialect:
    return CsvDialect(_LINE_ENDINGS[options.endings], options.line_breaks)


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    return _print_report(
        validate_event_files(
            *read_folder(spark, options.events_folder, _build_dialect(options))
        ),
        "verdict",
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    result = discover_snapshot_queries()[options.name](spark, options.snapshot_folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse.open(spark, options.database, options.location)
    dialect = _build_dialect(options)
    match options.command:
        case "build":
            return _print_report(
                build.build_warehouse(
                    warehouse, options.events_folder, options.catalog_folder, dialect
                )
            )
        case "create-tables":
            return _print_report(
                loading.create_event_tables(warehouse, options.events_folder)
            )
        case "load-events":
            return _print_report(
                loading.load_event_files(
                    warehouse, options.events_folder, options.mode, dialect
                )
            )
        case "load-catalog":
            loaded = loading.load_catalog(
                warehouse, options.catalog_folder, newline=dialect.newline
            )
            print(
                "Loaded the catalogue."
                if loaded
                else "The catalogue table exists; nothing was loaded."
            )
        case "consolidate":
            print(
                "Combined:",
                *maintenance.consolidate(warehouse, overwrite=options.overwrite),
            )
        case "clean":
            maintenance.clean_table(warehouse)
        case "enrich":
            maintenance.enrich_table(warehouse)
        case "add-months":
            print("Added:", *maintenance.add_months(warehouse))
        case "build-in-stages":
            print("Ran:", *build.build_in_stages(warehouse))
        case "purge-crawlers":
            maintenance.purge_users(warehouse)
        case "unused-folders":
            print(*warehouse.unused_folders(), sep="\n")
    return 0


def _print_report(report: DataFrame, status_col: str = "status") -> int:
    """Print one line per file and return ``EXIT_FILES_REJECTED`` if any file was rejected, otherwise 0."""
    rows = report.orderBy("file_name").collect()
    for row in rows:
        print(
            "  ".join(
                f"{name}={value}"
                for name, value in row.asDict().items()
                if value is not None
            )
        )
    return (
        EXIT_FILES_REJECTED if any(row[status_col] == "rejected" for row in rows) else 0
    )
