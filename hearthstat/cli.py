"""Command-line interface: run the report, run a single job, load downloads or inspect the registry."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from hearthstat import plans, streaming
from hearthstat.ml.features import NoTrainingRowsError
from hearthstat.plans.archives import (
    convert_csv_parts,
    load_downloads,
    merge_csv_folders,
)
from hearthstat.plans.stages import STAGES, run_all_stages
from hearthstat.schema import YEAR
from hearthstat.session import build_session
from hearthstat.sources.inputs import MissingInputError
from hearthstat.sources.registry import history
from hearthstat.sources.workspace import Workspace
from hearthstat.sources.zips import read_downloads


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover and return all registered job functions, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(plans.JOBS.items()))


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job_func in jobs().items():
        print(f"{name:30}{inspect.getdoc(job_func).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> DataFrame:
    job_func = jobs()[arguments.name]
    options = dict(arguments.option)
    signature = inspect.signature(job_func)
    if arguments.output and "output_dir" in signature.parameters:
        options["output_dir"] = arguments.output
    try:
        signature.bind(None, arguments.data, **options)
    except TypeError as error:
        raise SystemExit(f"hearthstat: {arguments.name}: {error}") from None
    spark = build_session()
    result = job_func(spark, arguments.data, **options)
    if not arguments.output:
        return result
    with Workspace(spark, arguments.output) as workspace:
        return workspace.publish_table(
            f"results/{arguments.name}", result, "table"
        ).frame


def _run_report(arguments: argparse.Namespace) -> DataFrame:
    return run_all_stages(
        build_session(), arguments.data, arguments.output, arguments.stage or STAGES
    )


def _load(arguments: argparse.Namespace) -> DataFrame:
    with Workspace(build_session(), arguments.output) as workspace:
        core_table = load_downloads(
            workspace, read_downloads(workspace.spark, arguments.downloads)
        )
    return core_table.frame.groupBy("archive_name").count()


def _merge(arguments: argparse.Namespace) -> DataFrame:
    return (
        merge_csv_folders(build_session(), arguments.extracted, arguments.output)
        .groupBy("archive_name")
        .count()
    )


def _convert(arguments: argparse.Namespace) -> DataFrame:
    df = convert_csv_parts(build_session(), arguments.parts, arguments.output)
    return df.groupBy(YEAR).count().orderBy(YEAR)


def _history(arguments: argparse.Namespace) -> DataFrame:
    return (
        history(Workspace(build_session(), arguments.output).registry_lines())
        .drop("line_id")
        .orderBy("position_no")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthstat", description="Home energy certificate analytics on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, summary: str, **folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for option, help_text in folder_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="FOLDER", help=help_text
            )
        return subparser

    data_help = "holds the input tables"
    output_help = "takes the tables, reports, models and registry"
    run_parser = add_command(
        "run",
        _run_report,
        "Run the whole report, or resume it.",
        data=data_help,
        output=output_help,
    )
    run_parser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    job_parser = add_command("job", _run_job, "Run one job.", data=data_help)
    job_parser.add_argument(
        "name", choices=jobs(), metavar="NAME", help="one of those that 'jobs' lists"
    )
    job_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="takes the job's result and whatever else it writes",
    )
    job_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a parameter",
    )
    add_command("jobs", _list_jobs, "List the jobs.")
    add_command(
        "load",
        _load,
        "Unpack zip files and merge them.",
        downloads="holds the zip files",
        output=output_help,
    )
    add_command(
        "merge",
        _merge,
        "Merge unpacked files.",
        extracted="holds one folder per archive",
        output=output_help,
    )
    add_command(
        "convert",
        _convert,
        "Rewrite CSV part files as Parquet.",
        parts="holds the part files",
        output=output_help,
    )
    add_command(
        "history",
        _history,
        "Show the artifact registry, newest first.",
        output="holds the registry",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthstat").setLevel(logging.INFO)
    try:
        result = arguments.action(arguments)
    except (MissingInputError, NoTrainingRowsError) as error:
        raise SystemExit(f"hearthstat: {error}") from None
    if result is not None:
        result.show(arguments.show, truncate=60)
