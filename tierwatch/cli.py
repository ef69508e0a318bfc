"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tierwatch import catalog
from tierwatch.plans.inputs import shared_scores
from tierwatch.session import build_session
from tierwatch.sources.formats import WRITE_OPTIONS
from tierwatch.sources.warehouse import open_warehouse

_MULTIPLE_JOBS_COMMAND = "several"
_PARSERS = {date: date.fromisoformat, dict: json.loads}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, catalog.Job] | None = None
) -> None:
    """Run the requested jobs and show or save their results. `jobs` defaults to the catalog."""
    jobs = jobs or catalog.jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierwatch").setLevel(logging.INFO)
    spark = build_session(f"tierwatch {args.command}", args.master, dict(args.conf))
    with shared_scores(spark):
        for name in (
            args.jobs if args.command == _MULTIPLE_JOBS_COMMAND else [args.command]
        ):
            job = jobs[name]
            job_kwargs = {
                p.name: getattr(args, p.name)
                for p in _get_job_parameters(job)
                if p.name in args
            }
            _output_result(name, job(spark, args.data_dir, **job_kwargs), args)


def _output_result(name: str, result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.result_dir:
        warehouse = open_warehouse(
            result_df.sparkSession, args.result_dir, args.data_dir
        )
        warehouse.section(file_format=args.result_format).replace(
            f"{name}_result", result_df
        )
    elif args.rows:
        print(name)
        result_df.show(args.rows, truncate=48)


def build_parser(
    jobs: Mapping[str, catalog.Job] | None = None,
) -> argparse.ArgumentParser:
    jobs = jobs or catalog.jobs()
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "data_dir", help="the folder that holds the input tables"
    )
    run_group = common_parser.add_argument_group("running and results")
    run_group.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_group.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    run_group.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    run_group.add_argument(
        "--result-dir", help="save the whole result here instead of showing it"
    )
    run_group.add_argument(
        "--result-format", choices=list(WRITE_OPTIONS), default="parquet"
    )

    parser = argparse.ArgumentParser(
        "tierwatch", description="Supplier sourcing-risk analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    multi_job_parser = subparsers.add_parser(
        _MULTIPLE_JOBS_COMMAND,
        parents=[common_parser],
        help="Run several jobs that keep no tables, scoring only once.",
    )
    read_only_jobs = [
        name
        for name, job in jobs.items()
        if "output_dir" not in inspect.signature(job).parameters
    ]
    multi_job_parser.add_argument(
        "jobs", nargs="+", choices=read_only_jobs, metavar="JOB"
    )
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        for parameter in _get_job_parameters(job):
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
    return parser


def _get_job_parameters(job: catalog.Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.name == "output_dir":
        return {
            "required": True,
            "help": "the folder in which the job keeps its tables",
        }
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    param_type = get_origin(param_type) or param_type
    help_text = "a JSON object" if param_type is dict else "default: %(default)s"
    kwargs = {"default": parameter.default, "help": help_text}
    if param_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    return {**kwargs, "type": _PARSERS.get(param_type, param_type)}


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value
