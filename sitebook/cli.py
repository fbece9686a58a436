"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from sitebook.catalog import Job, jobs
from sitebook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its result as Parquet or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, output_dir, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    result_df = job(build_session(), **options)
    if output_dir:
        result_df.write.parquet(output_dir, mode="errorifexists")
    else:
        result_df.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sitebook", description="Run a job on the tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a raw extract, or the output folder of another job"
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        required = parameter.default is inspect.Parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_get_argument_parser(parameter.annotation),
            required=required,
            default=argparse.SUPPRESS,
            help=(
                None
                if required or parameter.default is None
                else f"default: {parameter.default}"
            ),
        )


def _get_argument_parser(annotation: Any) -> Callable[[str], Any]:
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Mapping:
        return json.loads
    return {date: date.fromisoformat, Decimal: _parse_decimal_arg}.get(
        annotation, annotation
    )


def _parse_decimal_arg(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None
