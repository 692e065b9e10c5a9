"""Command-line interface: ``python -m lendhall JOB DATA_DIR [options]``.

Each job is a subcommand whose options are the job's parameters. ``@FILE`` reads additional
arguments from a file, one per line, which keeps database credentials off the command line.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from lendhall.jobs import (
    analytics,
    desk,
    history,
    models,
    quality,
    removals,
    reports,
    search,
    storage,
    streams,
)
from lendhall.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    storage,
    desk,
    removals,
    history,
    reports,
    search,
    quality,
    analytics,
    models,
    streams,
)


class _Pairs(argparse.Action):
    """Parses ``KEY=VALUE`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes KEY=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


_OPTION_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str] | None: {"action": _Pairs, "nargs": "+", "metavar": "KEY=VALUE"},
}

_HELP = {
    "data_dir": "the folder with the feeds, and with the tables as files or as a saved library",
    "library_dir": "the saved library to work on; a changing job starts it from data_dir if new",
    "output_dir": "where to save; by default a new folder under spark.checkpoint.dir",
    "feed_dir": "the folder to follow; by default the recorded feed in data_dir is streamed",
    "checkpoint_dir": "where the streams keep checkpoints; by default within the library's folder",
    "adopt_checkpoint": "go on from a refused checkpoint, skipping the files that it has read",
    "max_files": "the most files of the feed folder in one batch",
    "every": "keep following the feed folder at this interval, such as '1 minute'",
    "later_dir": "the library to compare with; by default the later_ tables in data_dir",
    "history_dir": "the output folder of library_history",
    "script_paths": "the script files, or folders of them, in order",
    "url": "the JDBC address",
    "properties": "options of the connection, such as user and password",
}


def _get_job_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    return (p for p in inspect.signature(job).parameters.values() if p.name != "spark")


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        name, default = parameter.name, parameter.default
        default_help = (
            None if default in (None, parameter.empty) else "default: %(default)s"
        )
        kwargs = {
            "help": _HELP.get(name, default_help),
            **_OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        }
        if is_dataclass(parameter.annotation):
            _add_options(subparser, parameter.annotation)
        elif default is parameter.empty:
            subparser.add_argument(name, **kwargs)
        elif name == "data_dir":
            subparser.add_argument(name, nargs="?")
        else:
            default = date.today() if name == "run_date" else default
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **kwargs
            )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        if is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_job_kwargs(parameter.annotation, args))
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(job)
    }


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lendhall", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result-dir", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lendhall").setLevel(logging.INFO)
    job = jobs[args.job]
    result = job(build_session(), **_build_job_kwargs(job, args))
    if args.result_dir:
        result.write.parquet(args.result_dir)
    else:
        result.show(args.show, truncate=60)
