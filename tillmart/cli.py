"""Command-line interface; see ``python -m tillmart --help``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmart import plans
from tillmart.plans.live import ingest_uploads
from tillmart.plans.loading import export_database_table
from tillmart.plans.refresh import full_refresh
from tillmart.session import build_session
from tillmart.sources.jdbc import Database

JOB_OPTIONS = ("output_folder", "state_folder", "database")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions in :mod:`tillmart.plans`, by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, job in functions:
            has_job_signature = list(inspect.signature(job).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and job.__module__ == module.name
                and not name.startswith("_")
            ):
                jobs[name] = job
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in discover_jobs().items()
        }
        print(
            "".join(f"{name:32}{summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    if args.command == "run":
        for name in (
            _get_job_options(args).keys()
            - inspect.signature(discover_jobs()[args.job]).parameters.keys()
        ):
            parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    result_df = _run_command(build_session(args.master), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "refresh":
            return full_refresh(
                spark, args.uploads, args.output, args.strict, args.multi_line
            )
        case "ingest":
            return ingest_uploads(spark, args.uploads, args.output)
        case "export-table":
            return export_database_table(
                spark, args.database, args.table, args.output, args.split
            )
        case _:
            return discover_jobs()[args.job](spark, args.data, **_get_job_options(args))


def _get_job_options(args: argparse.Namespace) -> dict:
    return {name: value for name in JOB_OPTIONS if (value := getattr(args, name))}


def _database(path: str) -> Database:
    try:
        return Database(**json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    uploads_help = "folder of headed ISO-8859-1 CSV files"
    database_help = (
        "JSON file with the JDBC 'url' and 'properties', which may hold a password"
    )

    parser = argparse.ArgumentParser(
        "tillmart", description="Retail invoice analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.set_defaults(save=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    refresh = subparsers.add_parser(
        "refresh", help="from CSV uploads to dashboard exports"
    )
    refresh.add_argument("uploads", help=uploads_help)
    refresh.add_argument(
        "output", help="folder for the raw table, quarantine, checks and exports"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="stop at an unreadable date"
    )
    refresh.add_argument(
        "--multi-line", action="store_true", help="quoted fields may span lines"
    )

    ingest = subparsers.add_parser(
        "ingest", help="append new CSV uploads to a raw table, each once"
    )
    ingest.add_argument("uploads", help=uploads_help)
    ingest.add_argument(
        "output", help="folder for the raw table, quarantine and checkpoint"
    )

    export = subparsers.add_parser(
        "export-table", help="export a database table or view as CSV"
    )
    export.add_argument("database", type=_database, help=database_help)
    export.add_argument("table")
    export.add_argument("output", help="folder for the export")
    export.add_argument(
        "--split", help="whole-number column by which to read in parallel"
    )

    subparsers.add_parser("list", help="list the jobs that 'run' can run")

    run = subparsers.add_parser("run", help="run one job on a folder of tables")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from 'list'"
    )
    run.add_argument("data", help="folder of the Parquet input tables")
    run.add_argument(
        "--save", help="write the whole result as Parquet to this new folder"
    )
    run.add_argument("--output-folder", help="where a loading or exporting job writes")
    run.add_argument(
        "--state-folder", help="where an incremental or streaming job keeps its state"
    )
    run.add_argument("--database", type=_database, metavar="FILE", help=database_help)
    return parser
