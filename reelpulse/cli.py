"""Command-line interface: ``python -m reelpulse JOB --data FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from functools import partial

from reelpulse.errors import ReelpulseError
from reelpulse.registry import FOLDER_JOB_MODULES, JOB_MODULES, discover_jobs
from reelpulse.session import build_session
from reelpulse.settings import Settings

# Maps each job parameter exposed on the CLI to its flag and argparse options.
_CLI_OPTIONS = {
    "output_dir": (
        "--output",
        {"metavar": "FOLDER", "help": "where the job keeps its tables"},
    ),
    "dates": (
        "--dates",
        {
            "nargs": "+",
            "type": date.fromisoformat,
            "metavar": "DATE",
            "help": "only these days",
        },
    ),
    "redo": (
        "--redo",
        {"action": "store_true", "help": "also run the stages that are finished"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on an unreadable document"},
    ),
    "budget": (
        "--budget",
        {"type": int, "metavar": "UNITS", "help": "the daily quota"},
    ),
    "vocabulary": (
        "--vocabulary",
        {"metavar": "FILE", "help": "the tokenizer's vocabulary"},
    ),
    "every": (
        "--every",
        {"metavar": "INTERVAL", "help": "keep following the folder, e.g. '10 minutes'"},
    ),
    "max_files": (
        "--max-files",
        {"type": int, "metavar": "N", "help": "the most files in one batch"},
    ),
    "archive_dir": (
        "--archive",
        {"metavar": "FOLDER", "help": "where files are moved once they are stored"},
    ),
    "rows_per_file": (
        "--rows-per-file",
        {"type": int, "metavar": "N", "help": "the size of compacted files"},
    ),
    "buckets": (
        "--buckets",
        {"type": int, "metavar": "N", "help": "the number of buckets of a new table"},
    ),
    "url_prefix": (
        "--url-prefix",
        {"help": "what a video's id is appended to in links"},
    ),
}

# Columns included in saved results but omitted from console output.
_PRIVATE_COLUMNS = ("address",)


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> int:
    """Run one of ``jobs`` (the video jobs by default), show or save its result, and return the exit code."""
    jobs = jobs or discover_jobs([*JOB_MODULES, *FOLDER_JOB_MODULES])
    options = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log = logging.getLogger("reelpulse")
    log.setLevel(logging.INFO)

    job = jobs[options["job"]]
    job_kwargs = {name: options[name] for name in _CLI_OPTIONS if name in options}
    if overrides := {
        field.name: options[field.name]
        for field in fields(Settings)
        if field.name in options
    }:
        job_kwargs["settings"] = replace(
            inspect.signature(job).parameters["settings"].default, **overrides
        )
    try:
        result_df = job(
            build_session(options.get("master")), options["data"], **job_kwargs
        )
    except ReelpulseError as error:
        log.error("%s", error)
        return 1
    if "save" in options:
        result_df.write.parquet(options["save"])
    else:
        result_df.drop(*_PRIVATE_COLUMNS).show(truncate=40)
    return 0


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelpulse", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="the folder of the input tables",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        job_params = inspect.signature(job).parameters
        for param_name, (flag, argparse_kwargs) in _CLI_OPTIONS.items():
            if param_name in job_params:
                subparser.add_argument(flag, dest=param_name, **argparse_kwargs)
        if "settings" in job_params:
            _add_settings_arguments(subparser, job_params["settings"].default)
    return parser


def _add_settings_arguments(
    parser: argparse.ArgumentParser, defaults: Settings
) -> None:
    group = parser.add_argument_group("settings")
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        default = getattr(defaults, field.name)
        if isinstance(default, tuple):
            group.add_argument(
                flag,
                type=partial(_parse_comma_separated, type(default[0])),
                help="comma-separated",
            )
        else:
            group.add_argument(
                flag, type=type(default), metavar="N", help=f"default {default}"
            )


def _parse_comma_separated(kind: type, text: str) -> tuple:
    return tuple(map(kind, text.split(",")))
