"""Command-line interface: ``python -m reelmill JOB --data DIR [--work DIR] [options]``.

Every job is a subcommand, and its keyword-only parameters are that subcommand's options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from reelmill.plans import (
    classification,
    cleaning,
    clustering,
    engagement,
    exploration,
    features,
    ingest,
    lookups,
    recommendation,
    refresh,
    store,
    text,
    validation,
)
from reelmill.session import build_session, temporary_staging
from reelmill.streaming import monitors, upserts

JOB_MODULES = (
    refresh,
    ingest,
    cleaning,
    features,
    store,
    lookups,
    exploration,
    text,
    recommendation,
    engagement,
    classification,
    validation,
    clustering,
    upserts,
    monitors,
)


def get_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Movie catalogue jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="the delivered tables"
        )
        command.add_argument(
            "--work", dest="work_dir", help="where tables and models are kept"
        )
        command.add_argument(
            "--output", help="a new folder that gets the result as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return the argparse options for a parameter of type bool, T, T | None or Sequence[T]."""
    type_hint = parameter.annotation
    if type_hint is bool:
        return {"action": "store_true"}
    options = {"type": (typing.get_args(type_hint) or [type_hint])[0]}
    if typing.get_origin(type_hint) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}


def show_reports_in_log() -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name, output, n_rows_to_show = (
        options.pop(key) for key in ("job", "output", "show")
    )
    show_reports_in_log()
    spark = build_session(f"reelmill {name}")
    with temporary_staging(spark):
        result = get_jobs()[name](spark, **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(n_rows_to_show, truncate=60)
