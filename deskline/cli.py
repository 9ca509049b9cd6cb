"""Command-line interface: ``deskline <job> --data-dir ...``. Options are generated from each job's signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date
from itertools import chain
from types import ModuleType

from pyspark.sql import DataFrame

from deskline.plans import (
    call_analyses,
    call_intake,
    call_reports,
    call_steps,
    daily,
    predictions,
    sql_batch,
    streams,
    ticket_analyses,
    ticket_reports,
    ticket_steps,
)
from deskline.session import build_session
from deskline.sources.database import Database
from deskline.sources.reports import FORMAT_OPTIONS, ReportFolder

_JOB_MODULES = (
    daily,
    ticket_reports,
    call_reports,
    sql_batch,
    call_intake,
    call_analyses,
    ticket_analyses,
    predictions,
    streams,
)
_STEP_MODULES = (call_steps, ticket_steps)
_CONVERTERS = {date: date.fromisoformat, Database: Database.from_file}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskline", description="Help-desk and call-centre reporting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    _add_commands(subparsers.add_parser, _JOB_MODULES)
    trace_parser = subparsers.add_parser(
        "trace", help="Show what a single rule of the reports does."
    )
    _add_commands(
        trace_parser.add_subparsers(required=True, metavar="rule").add_parser,
        _STEP_MODULES,
    )
    return parser


def _command_name(job: Callable) -> str:
    return job.__name__.replace("_", "-")


def _jobs_of(module: ModuleType) -> list[Callable[..., DataFrame]]:
    """Return the public functions defined in ``module`` that are annotated to return a DataFrame."""
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    ]


def _add_commands(
    add_parser: Callable[..., argparse.ArgumentParser], modules: Sequence[ModuleType]
) -> None:
    for job in chain.from_iterable(map(_jobs_of, modules)):
        description = inspect.getdoc(job).replace("``", "")
        command = add_parser(
            _command_name(job),
            help=description.splitlines()[0],
            description=description,
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--save-in",
            help="write the result into this folder instead of showing its start",
        )
        command.add_argument("--save-as", choices=FORMAT_OPTIONS, default="parquet")


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        command.add_argument(option, action="store_true")
    # A scheduled run must not default to a hard-coded date or a temporary output directory.
    elif (
        parameter.default is parameter.empty
        or arg_type is date
        or parameter.name == "output_dir"
    ):
        command.add_argument(
            option, type=_CONVERTERS.get(arg_type, arg_type), required=True
        )
    else:
        command.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save_in")
    file_format = options.pop("save_as")
    spark = build_session()
    result = job(spark, **options)
    if save_dir:
        name = _command_name(job)
        write_stats = ReportFolder(spark, save_dir).write(
            name, result, options.get("as_of"), file_format
        )
        print(
            f"{save_dir}/{name}: {write_stats.n_rows} rows, {write_stats.n_columns} columns"
        )
    else:
        result.show()
