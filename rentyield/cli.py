"""Run any job from the command line, with options generated from its signature."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import fields, replace
from importlib import import_module
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from rentyield import learning, plans, streaming
from rentyield.assumptions import Assumptions
from rentyield.session import build_session
from rentyield.sources.store import publish

JOB_PACKAGES = (plans, streaming, learning)
# Excluded from discovery: these modules contain helpers that match the job signature.
SUPPORT_MODULES = ("analysis", "runner")


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``JOB_PACKAGES``, keyed by name."""
    return discover_jobs(
        import_module(f"{package.__name__}.{module_info.name}")
        for package in JOB_PACKAGES
        for module_info in pkgutil.iter_modules(package.__path__)
        if module_info.name not in SUPPORT_MODULES
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions defined in ``modules`` that take a SparkSession and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job from ``offered`` (default: ``get_jobs()``); show and optionally publish its result."""
    options = vars(_build_parser(offered or get_jobs()).parse_args(argv))
    job = options.pop("job")
    result_table = options.pop("result_table")
    num_rows = options.pop("show")
    parameters = inspect.signature(job).parameters
    if "assumptions" in parameters:
        overrides = {
            field.name: options.pop(field.name) for field in fields(Assumptions)
        }
        options["assumptions"] = replace(parameters["assumptions"].default, **overrides)
    result_df = job(build_session(), **options)
    if result_table:
        result_df = publish(result_df, result_table)
    result_df.show(num_rows, truncate=False)


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentyield", description="Short-term rental investment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name == "assumptions":
                for field in fields(Assumptions):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--result-table",
            help="also store the whole result as a table in this folder",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: %(default)s)"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    arg_type = next(iter(get_args(annotation)), annotation)
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    elif arg_type is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
    else:
        nargs = "+" if isinstance(default, tuple | range) else None
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )
