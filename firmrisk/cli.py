"""Run any job from the command line: `python -m firmrisk <job> --help`."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from firmrisk.errors import FitError, InputError
from firmrisk.plans import (
    audit,
    balancing,
    classification,
    cleaning,
    cohort,
    features,
    inspection,
    intake,
    merging,
    panel_models,
    rating,
    ratios,
    scoring,
    study,
)
from firmrisk.plans.settings import DEFAULT_SETTINGS, Settings
from firmrisk.session import create_session, discarding_intermediates
from firmrisk.sources.store import Store
from firmrisk.streaming import filings, uploads

JOB_MODULES = (
    study,
    intake,
    audit,
    inspection,
    cleaning,
    ratios,
    features,
    balancing,
    cohort,
    classification,
    panel_models,
    rating,
    scoring,
    merging,
    filings,
    uploads,
)
FOLDER_HELP = {
    "data_dir": "folder of the input tables",
    "upload_dir": "folder of .xlsx files",
    "export_dir": "folder of CSV exports",
    "model_dir": "output folder of a job that has stored a scorecard",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `JOB_MODULES` that take a `spark` parameter, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(member).parameters
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a CLI option for a job parameter, inferring its type from the default value."""
    if isinstance(default, Mapping):
        kwargs = {"type": json.loads, "metavar": "JSON"}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    elif isinstance(default, datetime.date):
        kwargs = {"type": datetime.date.fromisoformat}
    else:
        kwargs = {"type": int if default is None else type(default)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="firmrisk", description="Credit-default and survival analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--output",
            required=True,
            help="folder for the table `result` and the job's other tables",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in FOLDER_HELP:
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag, required=True, help=FOLDER_HELP[parameter.name]
                )
            elif parameter.name == "settings":
                for setting, default in dataclasses.asdict(DEFAULT_SETTINGS).items():
                    _add_option(command, setting, default)
            elif parameter.name not in ("spark", "output"):
                _add_option(command, parameter.name, parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, write its result and show the first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("firmrisk").setLevel(logging.INFO)

    job = discover_jobs()[options["job"]]
    spark = create_session()
    settings = Settings(
        **{
            name: options[name]
            for name in dataclasses.asdict(DEFAULT_SETTINGS)
            if name in options
        }
    )
    job_args = options | {"spark": spark, "settings": settings}
    try:
        with discarding_intermediates(spark):
            result = job(
                **{name: job_args[name] for name in inspect.signature(job).parameters}
            )
            Store(spark, options["output"]).write("result", result).show()
    except (InputError, FitError) as error:
        print(f"{options['job']}: {error}", file=sys.stderr)
        return 1
    return 0
