"""Command-line interface to list, describe and run jobs, and to check table readiness."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from sparkbi.readiness.polls import (
    READY_MESSAGE,
    TableName,
    TableNotReady,
    require_loaded,
)
from sparkbi.registry import get_all_jobs
from sparkbi.session import build_session
from sparkbi.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, defaulting to the process's command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sparkbi").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def parse_settings(job_func: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` pairs: strings verbatim, callables as ``module:name``, and everything else as JSON."""
    parameters = _get_job_parameters(job_func)
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise ValueError(
                f"{job_func.__name__} has no setting {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        if parameters[name].annotation in (str, str | None):
            settings[name] = raw_value
        elif callable(parameters[name].default):
            settings[name] = pkgutil.resolve_name(raw_value)
        else:
            settings[name] = json.loads(raw_value)
    for name, parameter in parameters.items():
        if parameter.default is parameter.empty and name not in settings:
            raise ValueError(f"{job_func.__name__} needs {name}")
    return settings


def _get_job_parameters(job_func: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(job_func).parameters.items())[2:])


def _list(_: argparse.Namespace) -> None:
    for name, job_func in get_all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job_func).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    job_func = get_all_jobs()[options.job]
    print(inspect.getdoc(job_func), end="\n\n")
    for name, parameter in _get_job_parameters(job_func).items():
        default = getattr(parameter.default, "__name__", repr(parameter.default))
        print(
            f"  {name} (required)"
            if parameter.default is parameter.empty
            else f"  {name} = {default}"
        )


def _run(options: argparse.Namespace) -> None:
    job_func = get_all_jobs()[options.job]
    try:
        settings = parse_settings(job_func, options.settings)
    except (ValueError, ImportError, AttributeError) as error:
        raise SystemExit(f"Bad setting: {error}") from error
    result = job_func(build_session(options.master), options.data_dir, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _gate(options: argparse.Namespace) -> None:
    polls = read_table(build_session(options.master), options.data_dir, "status_polls")
    try:
        require_loaded(polls, options.table)
    except TableNotReady as error:
        raise SystemExit(str(error)) from error
    print(READY_MESSAGE)


def _build_parser() -> argparse.ArgumentParser:
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument("job", choices=list(get_all_jobs()), metavar="job")
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("data_dir", help="the folder that holds the input tables")
    data_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="sparkbi", description="Reshape, check and deliver reporting data."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    describe = subparsers.add_parser(
        "describe", parents=[job_parser], help="show what a job does and its settings"
    )
    describe.set_defaults(command=_describe)
    run = subparsers.add_parser(
        "run", parents=[job_parser, data_parser], help="run a job"
    )
    run.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="settings of the job, such as its target",
    )
    run.add_argument(
        "--output",
        help="store the result as Parquet in this new folder instead of showing it",
    )
    run.set_defaults(command=_run)
    gate = subparsers.add_parser(
        "gate", parents=[data_parser], help="fail unless a table has finished loading"
    )
    gate.add_argument("table", type=TableName.parse, help="project.dataset.table")
    gate.set_defaults(command=_gate)
    return parser
