"""Command-line interface: one subcommand per job, with its simple parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import SparkSession

from deskmetrics.jobs import JOBS, Job, get_job_description
from deskmetrics.sources.synthetic import write_demo_desk

# argparse settings by parameter type. Parameters of other types are only available from Python.
_OPTION_STYLES = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Collection[date]: {"type": date.fromisoformat, "nargs": "+"},
}


def _add_subcommand(subparsers, function: Callable) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        function.__name__,
        help=get_job_description(function).replace("%", "%%"),
        description=inspect.getdoc(function),
    )
    subparser.set_defaults(function=function)
    subparser.add_argument("data_dir", help="the folder of the Parquet tables")
    _, _, *optional_params = inspect.signature(function).parameters.values()
    for parameter in optional_params:
        if parameter.annotation in _OPTION_STYLES:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_OPTION_STYLES[parameter.annotation],
            )
    return subparser


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with subcommands for ``jobs`` and ``write_demo_desk``."""
    parser = argparse.ArgumentParser(
        "deskmetrics", description="Support-desk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = _add_subcommand(subparsers, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet table"
        )
    _add_subcommand(subparsers, write_demo_desk)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> None:
    """Run one job and either preview its result or save it as Parquet."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    function = arguments.pop("function")
    save_path = arguments.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("deskmetrics").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"deskmetrics {function.__name__}"
    ).getOrCreate()
    result = function(spark, **arguments)
    if save_path:
        result.write.parquet(save_path)
    elif function in jobs:
        result.show(truncate=40)
