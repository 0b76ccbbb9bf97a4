"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from lapsewise import publishing
from lapsewise.plans.catalog import JOBS
from lapsewise.session import build_session
from lapsewise.sources.csv_files import export_csv
from lapsewise.sources.storage import write_table


class _KeyValueAction(argparse.Action):
    """Collect repeated ``--option KEY VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        setattr(
            namespace,
            self.dest,
            {**(getattr(namespace, self.dest) or {}), values[0]: values[1]},
        )


# ``add_argument`` settings for parameter types whose constructors cannot parse a command-line string.
_ARGUMENT_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat},
    bool: {"action": "store_true"},
    Mapping[str, str]: {
        "action": _KeyValueAction,
        "nargs": 2,
        "metavar": ("NAME", "SOURCE"),
    },
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters after the Spark session: its input (usually a data directory), then its options."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_job_subparser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    input_param, *options = _get_job_parameters(job)
    subparser.add_argument(
        input_param.name,
        help="the input; a data folder holds each table as <table>.parquet",
    )
    for option in options:
        option_type = (typing.get_args(option.annotation) or (option.annotation,))[0]
        argument_kwargs = _ARGUMENT_KWARGS_BY_TYPE.get(
            option_type, {"type": option_type}
        )
        subparser.add_argument(
            "--" + option.name.replace("_", "-"),
            default=option.default,
            **argument_kwargs,
        )
    output_group = subparser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet",
        metavar="PATH",
        help="write the result there instead of showing it",
    )
    output_group.add_argument("--to-csv", metavar="PATH", help="the same as CSV")


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="lapsewise", description="Churn and retention analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job)
    return parser


def _run_job(spark: SparkSession, job: Callable, args: argparse.Namespace) -> bool:
    """Run a job and write or show its result. Return False if the result contains a failed check, else True."""
    result_df = job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )
    if args.to_parquet:
        write_table(result_df, args.to_parquet)
    elif args.to_csv:
        export_csv(result_df, args.to_csv)
    else:
        result_df.show(truncate=40)
    return (
        publishing.PASSED not in result_df.columns
        or result_df.filter(f"NOT {publishing.PASSED}").isEmpty()
    )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable] = JOBS,
) -> int:
    """Run one command and return the exit status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    spark = spark or build_session(f"lapsewise {args.command}", args.master)
    return 0 if _run_job(spark, jobs[args.command], args) else 1
