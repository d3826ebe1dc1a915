"""Command-line interface. Each job is a subcommand, with its keyword-only parameters as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tasteloom.plans import (
    end_to_end,
    estimates,
    evaluation,
    explicit_training,
    exploration,
    implicit_training,
    ingestion,
    preparation,
    recommendations,
)
from tasteloom.session import build_session
from tasteloom.sources.stored import publish
from tasteloom.streaming import ratings, requests

JOB_MODULES = (
    end_to_end,
    ingestion,
    exploration,
    preparation,
    explicit_training,
    implicit_training,
    evaluation,
    recommendations,
    estimates,
    ratings,
    requests,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tasteloom", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder that holds the job's input")
        subparser.add_argument(
            "--save-to", help="store the whole result in this folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_get_argument_options(parameter),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job, input_dir, output_dir, num_rows = (
        options.pop(key) for key in ("job", "folder", "save_to", "show")
    )
    result_df = job(build_session(f"tasteloom {job.__name__}"), input_dir, **options)
    if output_dir:
        result_df = publish(result_df, output_dir)
    result_df.show(num_rows, truncate=60)


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Return `add_argument` options for a parameter of type `T`, `T | None` or `Sequence[T]`."""
    if parameter.annotation is bool:
        return {"action": "store_true"}
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    is_list = typing.get_origin(parameter.annotation) is Sequence
    return {
        "type": value_type,
        "nargs": "+" if is_list else None,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
