"""CLI: ``firmatlas JOB SOURCE_DIR [options]``. Options are derived from each job's signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType

from pyspark.sql import DataFrame

from firmatlas.jobs import JOBS, Jobs
from firmatlas.operators.filters import Filters
from firmatlas.session import build_session
from firmatlas.sources.registry import UnreadableTableError
from firmatlas.workspace import exists

FILTER_TYPES = {field.name: field.type for field in dataclasses.fields(Filters)}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job and print the first rows of its result. Exit with status 1 on invalid input."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job, master, num_rows, save_path = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    spark_conf = dict(options.pop("conf", []))
    filters = {name: options.pop(name) for name in FILTER_TYPES if name in options}
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmatlas").setLevel(logging.INFO)
    try:
        if filters:
            options["filters"] = Filters(**filters)
        spark = build_session(master, spark_conf)
        if save_path and exists(spark, save_path):
            raise ValueError(f"--save needs a new path, and {save_path} exists")
        result = jobs[job](spark, **options)
    except (ValueError, UnreadableTableError) as error:
        parser.exit(1, f"firmatlas {job}: {error}\n")
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(num_rows, truncate=40)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="firmatlas", description="Run one job on a folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "source_dir", help="the folder of the tables or of the downloads"
    )
    parser.add_argument(
        "--master", default=None, help="the Spark master, such as local[*]"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show", default=20, type=int, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", default=None, metavar="PATH", help="write the result as Parquet"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation is Filters:
            group = parser.add_argument_group(
                "filters",
                "Giving any of these replaces the job's standing request as a whole.",
            )
            for name, annotation in FILTER_TYPES.items():
                group.add_argument(_to_cli_flag(name), **_reading(annotation))
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **_reading(parameter.annotation))
        else:
            help_text = f"default: {parameter.default}" if parameter.default else None
            kwargs = _reading(parameter.annotation)
            parser.add_argument(_to_cli_flag(parameter.name), help=help_text, **kwargs)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _reading(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "*", "metavar": "VALUE"}
    return {"type": date.fromisoformat if annotation is date else annotation}
