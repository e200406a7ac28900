"""Command-line interface. Commands print a report and exit with 1 if the data is rejected or 2 if it is missing."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfload.declarations import with_loose_keys
from shelfload.functions.casts import build_timestamp_regex
from shelfload.operators import (
    conform,
    constraints,
    csv_checks,
    discovery,
    inference,
    profile,
    root_causes,
)
from shelfload.operators.encoding import check_encoding
from shelfload.plans.clean import CLEANED, CleaningRules, clean
from shelfload.plans.end_to_end import load_folder
from shelfload.plans.quarantine import refresh_with_quarantine, release_quarantined
from shelfload.plans.refresh import refresh
from shelfload.plans.stage import ERROR_BUDGET, stage
from shelfload.queries.listing import list_jobs
from shelfload.session import build_session
from shelfload.sources.csv_folder import read_folder
from shelfload.sources.csv_sink import csv_folder_path
from shelfload.sources.namespace import MissingTableError, Namespace
from shelfload.sources.warehouse import Warehouse

# A command's report and success flag.
CommandResult = tuple[DataFrame, bool]

INSPECTIONS = {
    "overview": csv_checks.overview,
    "rows": csv_checks.first_rows,
    "widths": csv_checks.field_widths,
    "sampled-widths": csv_checks.sampled_field_widths,
    "types": inference.type_profile,
    "losses": inference.inference_losses,
}
PROFILES = {
    "columns": profile.column_profile,
    "widths": profile.text_widths,
    "values": profile.frequent_values,
    "patterns": profile.value_patterns,
    "characters": profile.hidden_characters,
    "types": discovery.column_types,
    "keys": discovery.candidate_keys,
    "dependencies": discovery.dependencies,
}
CHECKS = {
    "primary-keys": constraints.primary_key_violations,
    "foreign-keys": constraints.foreign_key_violations,
    "conflicts": constraints.key_conflicts,
    "lengths": constraints.length_violations,
    "casts": conform.cast_losses,
    "causes": root_causes.blocking_keys,
}


def _inspect(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Inspect a folder of CSV files without loading or modifying anything."""
    source = read_folder(spark, options.folder)
    for file_path, error in sorted(source.faults.items()):
        print(f"{file_path} cannot be read: {error}")
    result_df = INSPECTIONS[options.aspect](source)
    return result_df.orderBy(result_df.columns[:3]), not source.faults


def _check_encoding(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Find files under a folder that are not valid UTF-8 and write the invalid lines to the errors namespace."""
    report_df = check_encoding(
        options.folder, Warehouse(spark, options.warehouse).errors
    )
    return report_df.orderBy("file_path"), report_df.where("NOT accepted").isEmpty()


def _parse_timestamp_format(argument: str) -> tuple[str, str]:
    col_name, _, fmt = argument.partition("=")
    build_timestamp_regex(fmt)
    return col_name, fmt


def _clean(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Profile a folder of CSV files, validate keys, normalize types and write the cleaned files."""
    target = Warehouse(spark, options.warehouse).clean
    formats_by_column: dict[str, list[str]] = {}
    for col_name, fmt in options.time_layout:
        formats_by_column.setdefault(col_name, []).append(fmt)
    rules = CleaningRules.for_tables(
        options.tables,
        text_columns=frozenset(options.keep_text),
        drop_empty_columns=options.drop_empty_columns,
        time_layouts=formats_by_column,
    )
    result = clean(read_folder(spark, options.folder), rules, target)
    if result.written:
        print(f"Cleaned files: {csv_folder_path(target, CLEANED)}")
    return result.report.orderBy("table_name", "column_no"), result.written


def _stage(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Stage each CSV file in a folder as an all-string table in the raw namespace."""
    warehouse = Warehouse(spark, options.warehouse, options.catalog)
    result = stage(read_folder(spark, options.folder), warehouse, options.error_budget)
    return result.report_with_reasons, not result.failed


def _profile(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Profile all raw tables, including undeclared ones."""
    raw = Warehouse(spark, options.warehouse).raw
    return PROFILES[options.aspect](raw.read_all()), True


def _check(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Report schema and constraint violations in the raw tables."""
    staged_dfs = Warehouse(spark, options.warehouse).raw.read_all(
        table.name for table in options.tables
    )
    return CHECKS[options.rule](staged_dfs, options.tables), True


def _refresh(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Rebuild the typed tables in final from raw, and publish them if all key and length constraints pass."""
    warehouse = Warehouse(spark, options.warehouse, options.catalog)
    staged_dfs = warehouse.raw.read_all(table.name for table in options.tables)
    if options.quarantine:
        return (
            refresh_with_quarantine(
                staged_dfs, options.tables, warehouse.final
            ).orderBy("table_name", "outcome"),
            True,
        )
    report_df = refresh(staged_dfs, options.tables, warehouse.final, warehouse.reports)
    return report_df, report_df.first().published


def _release(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Insert new keys from the given raw tables into final, and load the quarantined rows that depend on them."""
    warehouse = Warehouse(spark, options.warehouse, options.catalog)
    outcomes_df = release_quarantined(
        warehouse.raw.read_all(options.delivered), options.tables, warehouse.final
    )
    return (
        outcomes_df.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome"),
        True,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run the clean, stage and refresh steps end to end."""
    totals_df = load_folder(
        options.folder,
        options.tables,
        Warehouse(spark, options.warehouse, options.catalog),
    )
    return totals_df, totals_df.select("published").first().published


def _show(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Show a published table."""
    return Namespace(spark, options.namespace).read(options.table), True


def _run(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run a built-in job on a lending library's data folder."""
    job_kwargs = {"target": options.target} if options.target else {}
    return list_jobs()[options.job](spark, options.data_dir, **job_kwargs), True


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser(*names: str, **kwargs: object) -> argparse.ArgumentParser:
        parent_parser = argparse.ArgumentParser(add_help=False)
        parent_parser.add_argument(*names, **kwargs)
        return parent_parser

    folder = make_parent_parser("folder", help="folder with one CSV file per table")
    warehouse = make_parent_parser(
        "warehouse",
        help="folder for the namespaces clean, raw, errors, reports and final",
    )
    catalog = make_parent_parser(
        "--catalog",
        action="store_true",
        help="also register raw and final in Spark's catalog",
    )
    tables = make_parent_parser(
        "--tables",
        type=pkgutil.resolve_name,
        default="shelfload.lending.tables:LIBRARY",
        metavar="MODULE:NAME",
        help="the table declarations (default: %(default)s)",
    )
    loose_keys = make_parent_parser(
        "--loose-keys",
        nargs="*",
        metavar="TABLE.COLUMN",
        help="match these foreign keys, or all, regardless of case and trailing spaces",
    )
    rows = make_parent_parser(
        "--rows",
        type=int,
        default=50,
        help="how many rows of the result to print (default: %(default)s)",
    )
    output = make_parent_parser(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing it",
    )

    parser = argparse.ArgumentParser(
        prog="shelfload", description="Turn CSV files into typed, checked tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[..., CommandResult],
        *parents: argparse.ArgumentParser,
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, rows, output]
        )
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_argument = add_command("inspect", _inspect, folder)
    add_argument("aspect", choices=INSPECTIONS, nargs="?", default="overview")

    add_command("encoding", _check_encoding, folder, warehouse)

    add_argument = add_command("clean", _clean, folder, warehouse, tables)
    add_argument(
        "--time-layout",
        type=_parse_timestamp_format,
        action="append",
        default=[],
        metavar="COLUMN=LAYOUT",
        help="read a column as times in a layout such as 'M/d/yyyy H:mm'; repeat it to try several in order",
    )
    add_argument(
        "--keep-text",
        nargs="*",
        default=["contact_no"],
        metavar="COLUMN",
        help="never make these numbers",
    )
    add_argument(
        "--drop-empty-columns",
        action="store_true",
        help="leave out columns that hold no value",
    )

    add_argument = add_command("stage", _stage, folder, warehouse, catalog)
    add_argument(
        "--error-budget",
        type=int,
        default=ERROR_BUDGET,
        help="malformed records allowed per file",
    )

    add_argument = add_command("profile", _profile, warehouse)
    add_argument("aspect", choices=PROFILES, nargs="?", default="columns")

    add_argument = add_command("check", _check, warehouse, tables)
    add_argument("rule", choices=CHECKS)

    add_argument = add_command(
        "refresh", _refresh, warehouse, tables, catalog, loose_keys
    )
    add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of refusing everything",
    )

    add_argument = add_command(
        "release", _release, warehouse, tables, catalog, loose_keys
    )
    add_argument(
        "delivered",
        nargs="*",
        metavar="table",
        help="tables that have been staged again since the refresh",
    )

    add_command("load", _load, folder, warehouse, tables, catalog, loose_keys)

    add_argument = add_command("show", _show)
    add_argument("namespace", help="a folder such as WAREHOUSE/final")
    add_argument("table")

    add_argument = add_command("run", _run)
    add_argument(
        "job",
        choices=list_jobs(),
        metavar="job",
        help="one of the names that 'jobs' lists",
    )
    add_argument("data_dir", help="folder with one Parquet table per name")
    add_argument(
        "--target",
        help="namespace for the tables that the job writes (default: a scratch folder)",
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser, jobs = _build_parser(), list_jobs()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        print(
            "\n".join(
                f"{name:28}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return 0
    if (
        options.command == "run"
        and options.target
        and "target" not in inspect.signature(jobs[options.job]).parameters
    ):
        parser.error(f"{options.job} takes no --target; keep its result with --output")
    if getattr(options, "loose_keys", None) is not None:
        try:
            options.tables = with_loose_keys(options.tables, options.loose_keys)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfload").setLevel(logging.INFO)
    try:
        result_df, succeeded = options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(options.rows, truncate=60)
    except (FileNotFoundError, MissingTableError, conform.MissingColumnsError) as error:
        parser.exit(2, f"shelfload: {error}\n")
    except PySparkException as error:
        # The readers raise errors for invalid bytes and mismatched headers from within Spark tasks.
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        parser.exit(1, f"shelfload: {error.getMessageParameters()['errorMessage']}\n")
    return 0 if succeeded else 1
