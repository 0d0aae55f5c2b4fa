"""Run a job from the command line. The job's keyword arguments are exposed as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import Any

from pyspark.errors import AnalysisException

from carbonstar.jobs import PACKAGES, Job, discover_jobs
from carbonstar.session import build_session
from carbonstar.sources.csv_folders import CsvFormat
from carbonstar.sources.roots import DEFAULT_ROOT, DATA_ROOT_ENV_VAR
from carbonstar.sources.star import Star


def _instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# argparse settings by type annotation. Parameters of other types are only available from Python.
_OPTIONS_BY_ANNOTATION: dict[str, dict[str, Any]] = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": _instant},
    "Selection": {"nargs": "*"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    csv_format = CsvFormat(dict(args.csv_column), args.csv_escape)
    star = Star.at(spark, args.root, csv_format=csv_format)
    job_kwargs = {name: getattr(args, name) for name in args.parameters}
    try:
        result = args.job(spark, star, **job_kwargs)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=False)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"carbonstar: error: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carbonstar", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for package in PACKAGES:
        for job in discover_jobs(package):
            description = inspect.getdoc(job).replace("``", "")
            subparser = subparsers.add_parser(
                job.__name__,
                help=description.splitlines()[0].replace("%", "%%"),
                description=description,
            )
            _add_job_options(subparser, job)
            _add_shared_options(subparser)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameter_names = []
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option_kwargs = _OPTIONS_BY_ANNOTATION.get(
            parameter.annotation.replace(" | None", "")
        )
        if option_kwargs is not None:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
            parameter_names.append(parameter.name)
    parser.set_defaults(job=job, parameters=parameter_names)


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    io_group = parser.add_argument_group("input and output")
    io_group.add_argument(
        "--root", help=f"data root; default: ${DATA_ROOT_ENV_VAR} or {DEFAULT_ROOT}"
    )
    io_group.add_argument(
        "--csv-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("HEADER", "COLUMN"),
        help="read the CSV column HEADER as COLUMN",
    )
    io_group.add_argument(
        "--csv-escape", default='"', help="what precedes a quote in a quoted value"
    )
    io_group.add_argument(
        "--master", help="Spark master; default: the one Spark is configured with"
    )
    io_group.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    io_group.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
