"""Command-line interface for listing jobs and running one on a directory of input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.models import queries as models
from martwright.plans.activity import queries as activity
from martwright.plans.contacts import queries as contacts
from martwright.plans.features import queries as features
from martwright.plans.quality import queries as quality
from martwright.plans.resumes import queries as resumes
from martwright.plans.reviews import queries as reviews
from martwright.session import build_session
from martwright.sources.scratch import cleanup_scratch
from martwright.streaming import queries as streaming

Job = Callable[..., DataFrame]

_log = logging.getLogger("martwright")

# Maps a job parameter's type annotation to the argparse settings for its option.
_OPTION_TYPES = {
    date: {"type": date.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    float: {"type": float},
    int: {"type": int},
    int | None: {"type": int},
    Sequence[int]: {"type": int, "nargs": "*"},
    str | None: {"type": str},
}


def jobs() -> dict[str, Job]:
    """Return the public functions of the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (
            activity,
            contacts,
            features,
            reviews,
            resumes,
            quality,
            streaming,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _expand_options(parameter: inspect.Parameter) -> list[inspect.Parameter]:
    """Expand a dataclass parameter, such as a policy, into its fields. Keep others as they are."""
    if is_dataclass(parameter.annotation):
        return list(inspect.signature(parameter.annotation).parameters.values())
    return [parameter]


def _build_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    values = {
        option.name: getattr(args, option.name) for option in _expand_options(parameter)
    }
    if is_dataclass(parameter.annotation):
        return parameter.annotation(**values)
    return values[parameter.name]


def _add_job_subcommand(subparsers: argparse.Action, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "data_dir", help="folder that holds the input tables as NAME.parquet"
    )
    subparser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    subparser.add_argument(
        "--master", help="Spark master, if not started by spark-submit"
    )
    for parameter in _get_keyword_parameters(job):
        for option in _expand_options(parameter):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=date.today() if option.name == "run_date" else option.default,
                help="default: %(default)s",
                **_OPTION_TYPES[option.annotation],
            )


def _create_and_use_database(spark: SparkSession, name: str) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        _log.warning(
            "there is no metastore, so a later run will not find the tables of %s", name
        )
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [name])


def main(argv: Sequence[str] | None = None, offered: Sequence[Job] = ()) -> None:
    """Run the job named on the command line, then write its result or show the first rows.

    ``offered`` lists the available jobs and defaults to the data mart jobs.
    """
    parser = argparse.ArgumentParser(
        prog="martwright", description="Build and refresh data marts."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in offered or jobs().values():
        _add_job_subcommand(subparsers, job.__name__, job)
    args = parser.parse_args(argv)
    try:
        job_kwargs = {
            param.name: _build_argument(param, args)
            for param in _get_keyword_parameters(args.job)
        }
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = build_session(f"martwright {args.job.__name__}", args.master)
    if job_kwargs.get("database"):
        _create_and_use_database(spark, job_kwargs["database"])
    try:
        result_df = args.job(spark, args.data_dir, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
    finally:
        cleanup_scratch(spark)
