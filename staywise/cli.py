"""Command-line interface: ``python -m staywise JOB SOURCE [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from staywise.plans import (
    business,
    chain,
    evaluation,
    explanations,
    preparation,
    profiling,
    scoring,
    selection,
    training,
    warehouse,
)
from staywise.session import build_session
from staywise.streaming import requests as request_streams
from staywise.streaming import warehouse as warehouse_streams

_MODULES = (
    warehouse,
    business,
    profiling,
    preparation,
    training,
    selection,
    evaluation,
    explanations,
    scoring,
    chain,
    request_streams,
    warehouse_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show its first rows or write the full result to Parquet."""
    options = vars(_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    num_rows = options.pop("show")
    result_path = options.pop("save")
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    result = job(build_session(options.pop("master"), spark_conf), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(num_rows, truncate=60)


def _parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="staywise", description="Subscriber churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "source",
            help="a folder of tables, or the output location of an earlier job",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(
                    command, f"--{parameter.name.replace('_', '-')}", parameter.default
                )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit has set it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def _add_option(command: argparse.ArgumentParser, flag: str, default: object) -> None:
    if isinstance(default, bool):
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif default is None:
        command.add_argument(flag)
    else:
        command.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
