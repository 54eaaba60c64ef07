"""Run a job from the command line: ``python -m firsttry JOB --data FOLDER``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from firsttry.jobs import JOBS, has_parameter
from firsttry.models.catalog import TUNED_FOREST, load_settings
from firsttry.schema import TABLES
from firsttry.session import build_session
from firsttry.sources.folders import publish_table
from firsttry.sources.tables import is_parquet, read_table, find_table_path


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and show its result, optionally saving it."""
    args = parse_arguments(argv)
    spark_conf = dict(entry.split("=", 1) for entry in args.conf)
    with build_session(f"firsttry {args.job}", spark_conf) as spark:
        spark.sparkContext.setLogLevel(args.log_level)
        run(spark, args).show(args.show, truncate=40)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Resolve the input tables and run the job specified by ``args``."""
    tables = {}
    for name in TABLES:
        path = getattr(args, name)
        if not path and args.data:
            path = find_table_path(spark, args.data, name)
        if path and args.unquoted and not is_parquet(spark, path):
            tables[name] = read_table(spark, path, name, quoted=False)
        elif path:
            tables[name] = path
    job = JOBS[args.job]
    options = {
        x: getattr(args, x) for x in ("output", "comparisons") if has_parameter(job, x)
    }
    if has_parameter(job, "forest"):
        base_settings = (
            load_settings(spark, args.settings) if args.settings else TUNED_FOREST
        )
        options["forest"] = replace(base_settings, **args.forest)
    result = job(spark, tables, **options)
    return publish_table(result, args.result) if args.result else result


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line. Each job is a subcommand that uses its docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="firsttry", description="Run a job on tutoring logs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            parents=[_common_options()],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        if has_parameter(job, "output"):
            command.add_argument(
                "--output", metavar="FOLDER", required=True, help="where to write"
            )
        if has_parameter(job, "forest"):
            command.add_argument(
                "--settings", metavar="PATH", help="settings that a search stored"
            )
            hint = 'changes to the settings, such as {"n_trees": 50}'
            command.add_argument(
                "--forest", metavar="JSON", type=json.loads, default={}, help=hint
            )
        if has_parameter(job, "comparisons"):
            command.add_argument(
                "--comparisons", nargs=2, metavar=("RAW", "NORMALIZED")
            )
    return parser.parse_args(argv)


def _common_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    inputs = parser.add_argument_group("inputs (Parquet or tab-separated text)")
    inputs.add_argument(
        "--data", metavar="FOLDER", help="holds tables under their own names"
    )
    for name in TABLES:
        inputs.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")
    inputs.add_argument(
        "--unquoted", action="store_true", help="a quote in text is just a quote"
    )
    parser.add_argument(
        "--result", metavar="PATH", help="store the result as a Parquet table"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="rows to print"
    )
    parser.add_argument("--conf", metavar="KEY=VALUE", action="append", default=[])
    parser.add_argument("--log-level", default="ERROR")
    return parser
