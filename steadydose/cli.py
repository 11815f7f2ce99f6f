"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from steadydose.catalog import Job, discover_jobs
from steadydose.functions.temporal import TimestampLike
from steadydose.plans.common import MODELS, get_output_folder
from steadydose.session import build_session

DEFAULT_SHOW_ROWS = 20

# Help text for options whose default value is not self-explanatory.
OPTION_HELP = {
    "destination": "the folder to store tables in (default: a lasting one for data_dir, logged)",
    "model_dir": "the folder of the saved models (default: 'models' in the destination)",
    "strict_times": "stop before scoring if an event time cannot be read",
    "landing": "a folder in which Parquet files arrive (default: replay the stored table)",
    "every": "keep running at this interval, such as '1 minute' (default: stop when caught up)",
    "statement": "a Spark SQL query (default: adherence by income band)",
}


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, taking help and defaults from job docstrings and signatures."""
    parser = argparse.ArgumentParser(
        "steadydose", description="Medication-adherence analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the tables or files to read"
        )
        for param in _get_job_parameters(job):
            option = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                option, **{"default": param.default, **_get_argument_kwargs(param)}
            )
        subparser.add_argument(
            "--result", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run one of the ``offered`` jobs, then write its result or show the first rows."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("steadydose").setLevel(logging.INFO)

    job = (offered or discover_jobs())[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    spark = build_session(args.master)
    # Tables and models must persist between commands, so never default to a scratch directory.
    destination = (
        job_kwargs.get("destination") or get_output_folder(spark, args.data_dir).path
    )
    default_dirs = {"destination": destination, "model_dir": f"{destination}/{MODELS}"}
    job_kwargs |= {
        name: job_kwargs[name] or default_dirs[name]
        for name in job_kwargs.keys() & default_dirs.keys()
    }

    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(DEFAULT_SHOW_ROWS, truncate=60)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_argument_kwargs(param: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    default = param.default
    if param.annotation == TimestampLike:
        default = "now" if param.name == "as_of" else default
        help_text = f"a date, a time or 'now' (default: {default})"
        return {"type": _parse_datetime, "default": default, "help": help_text}
    if default is False:
        return {"action": "store_true", "help": OPTION_HELP.get(param.name)}
    if isinstance(default, Mapping):
        return {"type": json.loads, "help": "a JSON object"}
    if isinstance(default, tuple):
        return {"nargs": "+", "help": f"default: {' '.join(default)}"}
    if default is None or param.name in OPTION_HELP:
        return {"help": OPTION_HELP.get(param.name)}
    return {"type": type(default), "help": f"default: {default}"}


def _parse_datetime(text: str) -> datetime:
    try:
        return datetime.now() if text == "now" else datetime.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an ISO date or time, or 'now'"
        ) from None
