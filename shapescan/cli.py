"""Command-line interface: ``python -m shapescan`` or ``spark-submit shapescan/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit

from shapescan.functions.literals import quoted
from shapescan.jobs.csv_profile import profile_csv
from shapescan.jobs.deliveries import DeliveryLoader
from shapescan.jobs.reports import (
    analyze_distributions,
    describe_records,
    publish_table_profiles,
)
from shapescan.plans.staging import scratch_scope
from shapescan.queries import (
    categorical,
    columns,
    distributions,
    estimates,
    files,
    fits,
    normality,
    numeric,
    upkeep,
)
from shapescan.session import create_session
from shapescan.sources.files import require_input
from shapescan.sources.layout import FIELDS, MEASURES
from shapescan.sources.records import read_deliveries, read_lines
from shapescan.sources.stores import replace_table
from shapescan.streaming.deliveries import StreamingDeliveryProfile

_REPORT_MODULES = (
    columns,
    numeric,
    categorical,
    distributions,
    normality,
    files,
    upkeep,
    estimates,
    fits,
)
_MAX_DISPLAY_ROWS = 40
_AUTO_LINE_SEPARATOR = None
_COLUMN_ORDER = (*FIELDS, *MEASURES, *files.EXPORTED_COLUMNS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, report_fn in sorted(_discover_reports().items()):
            print(f"{name:36}{inspect.getdoc(report_fn)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shapescan").setLevel(logging.INFO)
    try:
        options.run(spark or create_session(), options).show(
            _MAX_DISPLAY_ROWS, truncate=60
        )
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"shapescan: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shapescan", description="Profile tables and biopsy records with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, handler in {
        "describe": _describe,
        "distributions": _distributions,
        "load": _load,
        "follow": _follow,
    }.items():
        job_parser = add_command(name, handler)
        job_parser.add_argument(
            "input",
            help="a headerless CSV file of records, or a folder or pattern of them",
        )
        job_parser.add_argument("output_dir")
    csv_parser = add_command("profile-csv", _profile_csv)
    csv_parser.add_argument(
        "input", help="a headerless CSV file, or a folder or pattern of them"
    )
    csv_parser.add_argument("output_dir")
    csv_parser.add_argument(
        "names", nargs="+", help="the names of the fields, in order"
    )
    profile_parser = add_command("profile", _profile)
    profile_parser.add_argument("tables", nargs="+", help="Parquet files or folders")
    profile_parser.add_argument("output_dir")
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name",
        choices=sorted(_discover_reports()),
        metavar="name",
        help="see the list command",
    )
    report_parser.add_argument("data_dir", help="the folder with the lab tables")
    report_parser.add_argument("output_dir")
    subparsers.add_parser("list", help="List the ready-made reports.")
    return parser


def _describe(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Mode, median, mean, variance and quartiles of every field of CSV records."""
    return describe_records(
        spark, options.input, options.output_dir, _AUTO_LINE_SEPARATOR
    ).orderBy("field_no")


def _distributions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Histograms, shape and normality test of every feature of CSV records."""
    return analyze_distributions(
        spark, options.input, options.output_dir, _AUTO_LINE_SEPARATOR
    ).orderBy("feature_no")


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append CSV records to a typed table, skipping lines that are already loaded."""
    loader = DeliveryLoader(spark, f"{options.output_dir}/loaded")
    loader.load(read_deliveries(spark, options.input, _AUTO_LINE_SEPARATOR))
    return loader.records.read().groupBy("file_path").count()


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update each feature's range and moments from CSV files added to a directory since the last run."""
    job = StreamingDeliveryProfile(spark, f"{options.output_dir}/live_profile")
    job.catch_up(read_lines(spark, options.input, _AUTO_LINE_SEPARATOR, streaming=True))
    return job.current().orderBy("feature_no")


def _profile_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Summaries, histograms, shapes and normality tests of CSV files with any schema."""
    return profile_csv(spark, options.input, options.names, options.output_dir).orderBy(
        "field_no"
    )


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile every column of any Parquet tables."""
    paths = {PurePosixPath(path).stem: path for path in options.tables}
    if len(paths) < len(options.tables):
        raise ValueError("The tables need different names")
    for path in paths.values():
        require_input(spark, path)
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    column_order = lit(
        [[name, column] for name, table in tables.items() for column in table.columns]
    )
    profiles_df = publish_table_profiles(tables, options.output_dir)
    return profiles_df.orderBy(
        array_position(column_order, array("table_name", "feature"))
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in report, writing the result as Parquet to <name> and any other outputs to <name>_outputs."""
    report_fn = _discover_reports()[options.name]
    path = f"{options.output_dir}/{options.name}"
    report_kwargs = (
        {"output_dir": f"{path}_outputs"}
        if "output_dir" in inspect.signature(report_fn).parameters
        else {}
    )
    with scratch_scope(spark):
        return _sort_by_column_order(
            replace_table(report_fn(spark, options.data_dir, **report_kwargs), path)
        )


def _sort_by_column_order(df: DataFrame) -> DataFrame:
    """Sort by the columns before ``feature``, then the feature's position in its source table, then the rest."""
    if "feature" not in df.columns:
        return df
    sort_keys = [col(quoted(name)) for name in df.columns]
    sort_keys.insert(
        df.columns.index("feature"),
        array_position(lit(list(_COLUMN_ORDER)), col("feature")),
    )
    return df.orderBy(*sort_keys)


def _discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
