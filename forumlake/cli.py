"""Command-line interface: ``python -m forumlake JOB DATA_DIR [options]``.

Every job in ``forumlake.plans`` is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import warnings
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from forumlake.plans import (
    archive,
    erasure,
    integrity,
    layouts,
    loading,
    plan_logs,
    recency,
    scoring,
    segments,
    stores,
    streams,
    timelines,
)
from forumlake.session import build_session
from forumlake.sources.specs import ForeignKey
from forumlake.sources.store import DeletionPending

JOB_MODULES = (
    loading,
    integrity,
    erasure,
    archive,
    layouts,
    recency,
    segments,
    timelines,
    plan_logs,
    scoring,
    streams,
    stores,
)

# Always required, so that an omitted option can't erase a user by falling back to a default.
REQUIRED_OPTIONS = {"user_id", "subjects"}

# Exit code for a drop or erasure that left files from an earlier run pending deletion.
EXIT_INCOMPLETE = 3

_SHOW_DEFAULT = "default: %(default)s"


class _TablePath(str):
    """Path to a Parquet table that is loaded and passed to the job as a DataFrame."""


_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DataFrame: _TablePath,
    ForeignKey: ForeignKey.parse,
}


def discover_jobs(
    modules: Iterable[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame-returning functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
        if get_type_hints(job)["return"] is DataFrame
    }


def build_parser(
    modules: Iterable[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forumlake", description="Run a job on forum tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result", help="a new folder for the result; default: show it"
        )
        _add_job_arguments(subparser, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job, write or show its result, and return the exit code."""
    job_kwargs = {
        name: spark.read.parquet(value) if isinstance(value, _TablePath) else value
        for name, value in vars(args).items()
        if name not in ("job", "result")
    }
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always", DeletionPending)
        result_df = args.job(spark, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(50, truncate=120)
    for warning in caught:
        logging.getLogger(__name__).warning("%s", warning.message)
    return (
        EXIT_INCOMPLETE
        if any(warning.category is DeletionPending for warning in caught)
        else 0
    )


def main(
    argv: Sequence[str] | None = None, modules: Iterable[ModuleType] = JOB_MODULES
) -> int:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("forumlake").setLevel(logging.INFO)
    with build_session(f"forumlake {args.job.__name__}") as spark:
        return run(spark, args)


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        kwargs = _get_argparse_kwargs(hints[parameter.name])
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        elif parameter.name in REQUIRED_OPTIONS:
            subparser.add_argument(flag, required=True, **kwargs)
        elif kwargs:
            subparser.add_argument(
                flag, default=parameter.default, help=_SHOW_DEFAULT, **kwargs
            )


def _get_argparse_kwargs(hint: Any) -> dict[str, Any] | None:
    """Return ``add_argument`` kwargs for a type hint, or None if the CLI doesn't support it."""
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is UnionType:
        return _get_argparse_kwargs(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        item_kwargs = _get_argparse_kwargs(type_args[0])
        return item_kwargs and {**item_kwargs, "nargs": "+"}
    if hint is bool:
        return {"action": "store_true"}
    return {"type": _PARSERS[hint]} if hint in _PARSERS else None
