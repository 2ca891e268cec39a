"""Command-line interface: one subcommand per job in :mod:`panelcast.plans`, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from panelcast.plans import (
    accuracy,
    boosting,
    features,
    folds,
    ingest,
    inspection,
    linear,
    runs,
    series,
    streams,
    training,
    updates,
)
from panelcast.session import start_session

_MODULES = (
    ingest,
    inspection,
    features,
    series,
    folds,
    training,
    linear,
    boosting,
    accuracy,
    runs,
    updates,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by subcommand name."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder with the input tables or CSV files"
        )
        _, _, *params = inspect.signature(job).parameters.values()
        for param in params:
            _add_option(subparser, param)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet to this new path",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--spark-ui",
            action="store_true",
            help="serve Spark's web page while the job runs",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job, save_path, n_rows_to_show, web_ui = (
        args.pop(name) for name in ("job", "save", "show", "spark_ui")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)

    spark = start_session(f"panelcast {job.__name__}", web_ui)
    result_df = job(spark, **args)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(n_rows_to_show, truncate=False)


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Add a CLI option for a scalar parameter. Objects such as estimators can only be passed from Python."""
    flag = "--" + param.name.replace("_", "-")
    param_type, *_ = get_args(param.annotation) or [param.annotation]
    common_kwargs = {
        "default": param.default,
        "help": None if param.default is None else "default: %(default)s",
    }
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif param_type in (str, int, float):
        parser.add_argument(flag, type=param_type, **common_kwargs)
