"""Command-line interface to build, refresh and query a published folder, or list and run jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from carespine.catalog import JOBS
from carespine.directory.published import LOOKUPS, extract_sheets, run_lookup
from carespine.plans.bridge import DEFAULT_THRESHOLD
from carespine.plans.build import run_build
from carespine.plans.inputs import BuildOptions, SourcePaths
from carespine.plans.publishing import report_oversized_tables
from carespine.refresh.master import refresh_published
from carespine.runtime.scratch import temporary_scratch
from carespine.runtime.session import start_session
from carespine.sources.layouts import ColumnMaps
from carespine.sources.sinks import FILE_FORMATS, write_output
from carespine.sources.tables import SCHEMAS

# Parsers for --set values, keyed by the job parameter's type annotation.
_CONVERTERS = {int: int, float: float, bool: {"true": True, "false": False}.__getitem__}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Master URL, memory and threads come from the Spark configuration."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("carespine").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build(arguments: argparse.Namespace) -> None:
    overrides = (
        json.loads(arguments.column_map.read_text()) if arguments.column_map else {}
    )
    sources = SourcePaths(
        arguments.registry,
        arguments.facilities,
        arguments.enrollments,
        arguments.reassignments,
    )
    options = BuildOptions(
        file_format=arguments.format,
        threshold=arguments.threshold,
        exact_names=arguments.exact_names,
        trusted_unique=arguments.trusted_unique,
        state=arguments.state,
        quarantine_lines=arguments.quarantine_lines,
        column_maps=ColumnMaps().with_overrides(overrides),
    )
    with _session() as spark:
        build = run_build(
            spark, sources, arguments.out, options, resume=arguments.resume
        )
        if arguments.state:
            report_oversized_tables(build)


def _refresh(arguments: argparse.Namespace) -> None:
    with _session() as spark:
        updates = spark.read.schema(SCHEMAS["registry_updates"]).parquet(
            arguments.updates
        )
        refresh_published(spark, arguments.published, updates).groupBy(
            "change_type"
        ).count().show()


def _look_up(arguments: argparse.Namespace) -> None:
    query_fn, tables = LOOKUPS[arguments.lookup]
    settings = _parse_job_settings(query_fn, arguments.set, given=len(tables))
    with _session() as spark:
        result = run_lookup(spark, arguments.published, arguments.lookup, **settings)
        if arguments.out:
            write_output(
                result, arguments.out, f"{arguments.lookup}_result", arguments.format
            )
        else:
            result.show(truncate=False)


def _extract(arguments: argparse.Namespace) -> None:
    with _session() as spark:
        extract_sheets(spark, arguments.published, arguments.out).show(truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    settings = _parse_job_settings(job, arguments.set)
    if "out_dir" in inspect.signature(job).parameters:
        settings["out_dir"] = arguments.out
    with _session() as spark:
        result = job(spark, arguments.data, **settings)
        write_output(result, arguments.out, f"{arguments.job}_result", arguments.format)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


@contextmanager
def _session() -> Iterator[SparkSession]:
    spark = SparkSession.getActiveSession() or start_session()
    with temporary_scratch(spark):
        yield spark


def _parse_job_settings(
    job: Callable, assignments: Sequence[str], given: int = 2
) -> dict[str, object]:
    parameters = dict(list(inspect.signature(job).parameters.items())[given:])
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            settings[name] = _CONVERTERS.get(parameters[name].annotation, str)(
                raw_value
            )
        except (KeyError, ValueError):
            supported = ", ".join(map(str, parameters.values())) or "no parameters"
            raise SystemExit(
                f"cannot set {assignment}: {job.__name__} takes {supported}"
            ) from None
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carespine")
    commands = parser.add_subparsers(required=True)

    build = commands.add_parser(
        "build", help="build the seven tables from source files"
    )
    build.set_defaults(command=_build)
    for source in ("registry", "facilities", "enrollments", "reassignments"):
        is_required = source in ("registry", "facilities")
        build.add_argument(
            f"--{source}", required=is_required, help="CSV or Parquet path or glob"
        )
    build.add_argument("--out", required=True, help="output folder")
    build.add_argument("--format", choices=FILE_FORMATS, default="csv")
    build.add_argument(
        "--threshold", type=float, default=DEFAULT_THRESHOLD, help="lowest score"
    )
    build.add_argument("--state", help="use only this state's providers and facilities")
    build.add_argument(
        "--column-map", type=Path, help="JSON file {source: {column: header}}"
    )
    flags = {
        "--exact-names": "link only identical cleaned names",
        "--trusted-unique": "the registry has one row per NPI; skip deduplication and sorting",
        "--quarantine-lines": "set broken registry lines aside instead of failing",
        "--resume": "keep the tables that an earlier run finished and that are up to date",
    }
    for flag, help_text in flags.items():
        build.add_argument(flag, action="store_true", help=help_text)

    refresh = commands.add_parser(
        "refresh", help="apply registry updates to a published folder"
    )
    refresh.set_defaults(command=_refresh)
    refresh.add_argument(
        "--updates", required=True, help="Parquet path or glob of the updates"
    )

    lookup = commands.add_parser(
        "lookup", help="answer a lookup from a published folder"
    )
    lookup.set_defaults(command=_look_up)
    lookup.add_argument("lookup", choices=LOOKUPS)
    lookup.add_argument(
        "--out", help="folder for the answer; without it, the first rows are shown"
    )

    extract = commands.add_parser(
        "extract", help="cut a published master into spreadsheet files"
    )
    extract.set_defaults(command=_extract)
    extract.add_argument("--out", required=True, help="output folder")
    for command in (refresh, lookup, extract):
        command.add_argument(
            "--published", required=True, help="the output folder of a build"
        )

    run = commands.add_parser(
        "run", help="run a job on a data folder and write its result"
    )
    run.set_defaults(command=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder of <table>.parquet source tables"
    )
    run.add_argument("--out", required=True, help="output folder")
    for command in (lookup, run):
        command.add_argument("--format", choices=["csv", "parquet"], default="parquet")
        command.add_argument(
            "--set", action="append", default=[], metavar="PARAMETER=VALUE"
        )

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
