"""Command-line interface: ``spendtrail JOB SOURCE [options]``. Options come from each job's keyword parameters."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from spendtrail.jobs import get_all_jobs
from spendtrail.session import build_session

_HELP = {
    "namespace": "the schema that tables are stored in; default: a new scratch one",
    "location": "the folder of the namespace; default: below the session's warehouse folder",
    "read_only": "only reopen what is stored",
    "version": "the model version to use; default: the serving one",
    "target": "the folder to write to; default: a new scratch one",
    "every": "keep running, with a micro-batch at this interval, such as '5 minutes'; default: end once caught up",
    "by_day": "partition the silver logs by event date",
    "resume": "skip the stages that the last attempt finished",
}


def _get_options(target: Callable) -> list[tuple[str, type, object]]:
    """Return the name, type and default of each optional parameter of a job or its config dataclass."""
    hints = typing.get_type_hints(target)
    return [
        (name, next(iter(typing.get_args(hints[name])), hints[name]), parameter.default)
        for name, parameter in inspect.signature(target).parameters.items()
        if parameter.default is not parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, arg_type, default in _get_options(target):
        flag = f"--{name.replace('_', '-')}"
        if dataclasses.is_dataclass(arg_type):
            _add_options(parser, arg_type)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true", help=_HELP.get(name))
        else:
            parser.add_argument(
                flag,
                type=date if arg_type is dt.date else arg_type,
                nargs="+" if isinstance(default, tuple) else None,
                default=default,
                help=_HELP.get(name, "default: %(default)s"),
            )


def _get_option_values(args: argparse.Namespace, target: Callable) -> dict[str, object]:
    return {
        name: (
            arg_type(**_get_option_values(args, arg_type))
            if dataclasses.is_dataclass(arg_type)
            else getattr(args, name)
        )
        for name, arg_type, _ in _get_options(target)
    }


def date(text: str) -> dt.date:
    """Parse a ``yyyy-mm-dd`` date. argparse shows this function's name in the error for an invalid value."""
    return dt.date.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key, value


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendtrail", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("source", help="the folder of the input tables")
        _add_options(command, job)
        command.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, rows are printed",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        command.add_argument(
            "--master", help="such as local[8]; spark-submit supplies its own"
        )
        command.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting, as key=value",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendtrail").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    result = args.job(spark, args.source, **_get_option_values(args, args.job))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)
