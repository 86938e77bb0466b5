"""Command-line interface. Each job's options are derived from its function signature."""

import argparse
import dataclasses
import datetime
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from eventlearn.catalog import JOBS
from eventlearn.session import get_session
from eventlearn.sources.folders import write_table


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one argument per parameter, expanding dataclass parameters into one argument per field."""
    for parameter in _get_parameters(function):
        param_type, kwargs = parameter.annotation, {}
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        if typing.get_origin(param_type) is Sequence:
            kwargs["nargs"] = "+"
        if typing.get_origin(param_type) in (Sequence, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        else:
            kwargs["type"] = (
                datetime.date.fromisoformat
                if param_type is datetime.date
                else param_type
            )
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _build_kwargs(function: Callable, options: argparse.Namespace) -> dict:
    return {
        p.name: (
            p.annotation(**_build_kwargs(p.annotation, options))
            if dataclasses.is_dataclass(p.annotation)
            else getattr(options, p.name)
        )
        for p in _get_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventlearn", description="Features, models and decisions from event logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(job_parser, job)
        job_parser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    job = JOBS[options.job]
    kwargs = _build_kwargs(job, options)
    result = job(get_session(), **kwargs)
    if options.result:
        write_table(result, options.result)
    else:
        result.show()
