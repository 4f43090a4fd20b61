"""The command line. Master, memory and ``spark.checkpoint.dir`` come from Spark's own settings."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.catalog import JOBS
from tillbook.operators.star import Star
from tillbook.plans.report import (
    publish_encoded_report,
    publish_extracts,
    publish_report,
    publish_year,
)
from tillbook.sources.csv_files import ragged_csv_lines
from tillbook.sources.scratch import save_table
from tillbook.sources.tables import CALENDAR, PRODUCTS, SALES, STORES
from tillbook.upkeep.stored import StoredTable

_PUBLISHERS = {
    "report": publish_report,
    "encoded-report": publish_encoded_report,
    "extracts": publish_extracts,
    "year": publish_year,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid arguments, print the usage and exit with status 2."""
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Weekly retail sales reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    for name, publish in _PUBLISHERS.items():
        command = subparsers.add_parser(
            name, help=_get_doc_summary(publish), description=_get_doc_summary(publish)
        )
        for table in ("calendar", "product", "sales", "store"):
            command.add_argument(
                table, help=f"CSV file, or folder of CSV files, with the {table} table"
            )
        command.add_argument("output", help="folder for the JSON Lines documents")
        if publish is publish_year:
            command.add_argument("year", type=int, help="calendar year, such as 2020")
        command.add_argument(
            "--strict",
            action="store_true",
            help="stop on a ragged line, bad measure or bad date",
        )
        command.add_argument(
            "--ragged",
            help="folder for lists of the lines that are not as wide as their header",
        )
        command.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
        command.set_defaults(action=_publish, publish=publish)

    run_parser = subparsers.add_parser(
        "run", help="Run a job on a folder of Parquet tables."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        command = job_subparsers.add_parser(name, description=_get_doc_summary(job))
        command.add_argument("data_dir", help="folder with the input tables")
        command.add_argument(
            "output",
            help="folder for what the job writes, or else for its result as Parquet",
        )
        command.add_argument(
            "--result",
            help="folder for the result as Parquet, apart from what the job writes",
        )
        for option in inspect.signature(job).parameters.values():
            if option.annotation is bool:
                command.add_argument(f"--{option.name}", action="store_true")
            elif option.annotation is int:
                command.add_argument(
                    f"--{option.name}",
                    type=int,
                    default=option.default,
                    help="default: %(default)s",
                )
        command.set_defaults(action=_run_job, job=job)

    unused_folders_parser = subparsers.add_parser(
        "unused-folders", help="List the folders that a stored table no longer needs."
    )
    unused_folders_parser.add_argument("table", help="folder of the stored table")
    unused_folders_parser.set_defaults(action=_list_unused_folders)

    subparsers.add_parser("jobs", help="List the jobs.").set_defaults(action=_list_jobs)
    return parser


def _publish(arguments: argparse.Namespace) -> None:
    paths = arguments.calendar, arguments.product, arguments.sales, arguments.store
    if arguments.ragged:
        for table, path in zip((CALENDAR, PRODUCTS, SALES, STORES), paths):
            lines = ragged_csv_lines(
                _get_spark_session(), path, table.text_columns, arguments.multiline
            )
            print(
                f"{path}: {save_table(lines, f'{arguments.ragged}/{table.name}').count()} ragged line(s)"
            )
    star = Star.from_csv(
        _get_spark_session(),
        *paths,
        strict=arguments.strict,
        multiline=arguments.multiline,
    )
    options = {"year": arguments.year} if "year" in arguments else {}
    arguments.publish(star, arguments.output, **options)


def _run_job(arguments: argparse.Namespace) -> None:
    parameters = inspect.signature(arguments.job).parameters
    result = arguments.job(
        _get_spark_session(),
        **{
            name: value for name, value in vars(arguments).items() if name in parameters
        },
    )
    if arguments.result or "output" not in parameters:
        save_table(result, arguments.result or arguments.output)


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    for folder in StoredTable(
        _get_spark_session(), arguments.table, "struct<>"
    ).unused_folders():
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{_get_doc_summary(job)}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tillbook").getOrCreate()


def _get_doc_summary(function: object) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")
