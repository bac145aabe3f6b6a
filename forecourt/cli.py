"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any, Literal

from pyspark.sql import DataFrame

from forecourt import plans, streaming
from forecourt.reporting import captured_reports
from forecourt.session import build_session


def discover_jobs(
    modules: Sequence[types.ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that take ``spark`` and ``data_dir``; defaults to the car jobs."""
    modules = modules or [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _argparse_options(parameter: inspect.Parameter) -> dict[str, Any]:
    """Build the ``add_argument`` options for a parameter from its annotation and default."""
    param_type = parameter.annotation
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    options_by_type = {
        bool: {"action": "store_true"},
        datetime: {"type": datetime.fromisoformat},
        Literal: {"choices": typing.get_args(param_type)},
        Sequence: {"nargs": "+"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }
    options = options_by_type.get(
        typing.get_origin(param_type) or param_type, {"type": param_type}
    )
    if parameter.default is inspect.Parameter.empty:
        return {**options, "required": True}
    # Scheduled CLI runs need the current time, whereas library calls default to a fixed one.
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    default = {"now": now, "current_year": now.year}.get(
        parameter.name, parameter.default
    )
    return {**options, "default": default, "help": "default: %(default)s"}


def build_parser(modules: Sequence[types.ModuleType] = ()) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Used-car listing analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    parser.add_argument(
        "--result-dir", help="new folder for the whole result, as Parquet"
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs(modules).items()):
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argparse_options(parameter)
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = ()
) -> int:
    """Run one job. The exit status is 1 when the job reports a failure."""
    options = vars(build_parser(modules).parse_args(argv))
    job, master, rows_to_show, result_dir = map(
        options.pop, ("job", "master", "show", "result_dir")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    with captured_reports() as reports:
        result_df = job(build_session(master), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = result_df.sparkSession.read.schema(result_df.schema).parquet(
            result_dir
        )
    if rows_to_show:
        result_df.show(rows_to_show)
    return 0 if all(report.ok for report in reports) else 1
