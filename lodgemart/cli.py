"""Command-line interface: ``python -m lodgemart <job> <folder> [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame

from lodgemart.jobs import JOBS
from lodgemart.operators.matching import MatchRule
from lodgemart.operators.selections import Selection
from lodgemart.session import get_session

Jobs = Mapping[str, Callable[..., DataFrame]]

# Parsers for non-string job arguments, keyed by parameter name.
_ARGUMENT_PARSERS: dict[str, Callable[[str], Any]] = {
    "selection": lambda text: Selection(**json.loads(text)),
    "rule": lambda text: MatchRule(**json.loads(text)),
    "since": datetime.fromisoformat,
    "delivered_at": datetime.fromisoformat,
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="lodgemart", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for param in inspect.signature(job).parameters.values():
            if not _is_python_only(param):
                _add_argument(subparser, param)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, output_dir, num_rows = (
        args.pop(name) for name in ("job", "save", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lodgemart").setLevel(logging.INFO)
    spark = get_session()
    result = jobs[job_name](spark, **args)
    if output_dir is not None:
        result.write.parquet(output_dir)
        result = spark.read.parquet(output_dir)
    result.show(num_rows, truncate=60)


def _is_python_only(param: inspect.Parameter) -> bool:
    """Return whether a parameter requires a Python object: the session or an optional model."""
    return param.name == "spark" or (param.name == "model" and param.default is None)


def _add_argument(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    hint = param.annotation
    accepts_str = hint is str or (isinstance(hint, UnionType) and str in get_args(hint))
    converter = str if accepts_str else _ARGUMENT_PARSERS.get(param.name, json.loads)
    if param.default is param.empty:
        parser.add_argument(param.name, type=converter)
    else:
        option = "--" + param.name.replace("_", "-")
        parser.add_argument(option, type=converter, default=argparse.SUPPRESS)
