"""The command line: one subcommand per job, with one option per setting that the job has."""

import argparse
import dataclasses
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from wardlens.errors import MissingColumnsError, NotEnoughDataError, StageError
from wardlens.jobs import all_jobs
from wardlens.session import build_session
from wardlens.sources.published import outputs_under, publish_csv, publish_parquet

_PUBLISHERS = {"parquet": publish_parquet, "csv": publish_csv}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the chosen job, save its result if asked to, and show the first rows and where each output now lies.

    Returns the exit status.
    """
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    job = all_jobs()[options["job"]]
    try:
        result = job(
            build_session(), options["data_dir"], **job_arguments(job, options)
        )
    except (MissingColumnsError, NotEnoughDataError, StageError) as error:
        print(f"wardlens: {error}", file=sys.stderr)
        return 1
    if options["save"]:
        result = _PUBLISHERS[options["format"]](result, options["save"])
    result.show(options["show"], truncate=40)
    for folder in filter(None, (options.get("out_dir"), options["save"])):
        for output in outputs_under(result.sparkSession, folder.rstrip("/")):
            latest = output.versions()[-1]
            print(
                f"{output.path}: {latest.folder if latest.complete else 'changed batch by batch'}"
            )
    return 0


def build_parser() -> argparse.ArgumentParser:
    """The subcommands and their options, taken from the jobs' docstrings and parameters."""
    parser = argparse.ArgumentParser(
        "wardlens", description="Analytics for municipal service requests."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, help=description.partition("\n\n")[0], description=description
        )
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument("--save", metavar="PATH", help="publish the result there")
        command.add_argument(
            "--format",
            choices=_PUBLISHERS,
            default="parquet",
            help="the format for --save",
        )
        command.add_argument(
            "--show",
            type=int,
            default=25,
            metavar="ROWS",
            help="how many result rows to print",
        )
        for setting in _get_job_parameters(job):
            if dataclasses.is_dataclass(setting.annotation):
                for field in dataclasses.fields(setting.annotation):
                    _add_option(command, field.name, field.type, field.default)
            else:
                _add_option(command, setting.name, setting.annotation, setting.default)
    return parser


def job_arguments(job: Callable, options: dict[str, object]) -> dict[str, object]:
    """The job's keyword arguments, with grouped settings such as the study put back together."""
    arguments = {}
    for setting in _get_job_parameters(job):
        group = setting.annotation
        if dataclasses.is_dataclass(group):
            arguments[setting.name] = group(
                **{
                    field.name: options[field.name]
                    for field in dataclasses.fields(group)
                }
            )
        else:
            arguments[setting.name] = options[setting.name]
    return arguments


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """A job's parameters after the session and the data folder."""
    return list(inspect.signature(job).parameters.values())[2:]


class _KeyValueAction(argparse.Action):
    """Collects words of the form ``a=b`` into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        setattr(
            namespace, self.dest, dict(value.rpartition("=")[::2] for value in values)
        )


def _add_option(
    command: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    details = {"default": default, "help": "default: %(default)s"}
    if name == "out_dir":
        details = {
            "required": True,
            "help": "where outputs go; name the same folder again to resume or replace them",
        }
    if isinstance(kind, types.UnionType):
        kind = typing.get_args(kind)[0]
    if typing.get_origin(kind) is Mapping:
        details |= {"action": _KeyValueAction, "metavar": "FROM=TO"}
    if typing.get_args(kind):
        details["nargs"] = (
            len(typing.get_args(kind)) if typing.get_origin(kind) is tuple else "+"
        )
        kind = typing.get_args(kind)[0]
    if kind is bool:
        command.add_argument(flag, action=argparse.BooleanOptionalAction, **details)
    else:
        command.add_argument(
            flag, type=datetime.fromisoformat if kind is datetime else kind, **details
        )
