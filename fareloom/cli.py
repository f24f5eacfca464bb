"""Command-line interface with one subcommand per job, exposing the job's parameters as options.

Unlike the library, the CLI defaults to the current system time, so schedulers don't need to pass dates.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from fareloom.defaults import Run
from fareloom.jobs import JOBS, Job
from fareloom.plans import tools
from fareloom.session import get_session, new_scratch_path
from fareloom.streaming.ingest import AVAILABLE_NOW, TriggerConfig

COMMANDS = {
    **JOBS,
    "sql": tools.sql,
    "compact_tables": tools.compact_tables,
    "unused_folders": tools.unused_folders,
}

# Exit code for a quality job that completes with failing checks. Crashes exit with 1 and usage errors with 2.
EXIT_CHECK_FAILED = 3

# Help text for shared options. Job-specific options are documented in each job's docstring.
_OPTION_HELP = {
    "raw_dir": "the folder of the raw tables",
    "warehouse_dir": "the folder of the stored tables; without it, nothing is read from or kept for other runs",
    "as_of": "the business date, from which days of inactivity are counted",
    "synced_through": "see the raw tables as they stood at this UTC time",
    "lookback_hours": "how far behind the newest stored row a late row may be",
    "full_refresh": "replace the tables from the whole raw data",
    "tolerances": "the percentage of rows that may fail a check, each as MODEL.COLUMN.CHECK=PERCENT",
    "files_per_batch": "the most files that one batch takes from each raw table",
    "every": "keep running, and look for new files at this interval, such as '1 minute'",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, optionally write its result, print the first rows and return the exit code."""
    options = vars(_build_parser(datetime.now(timezone.utc)).parse_args(argv))
    job = COMMANDS[options.pop("job")]
    output_path = options.pop("output")
    num_rows = options.pop("show")
    parameters = inspect.signature(job).parameters
    if "runs" in parameters:
        options["runs"] = [Run(*map(options.pop, Run._fields))]
    if "pace" in parameters:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )
    if "tolerances" in parameters:
        options["tolerances"] = dict(options["tolerances"])

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    spark = get_session()
    result_df = job(spark, **options)
    is_quality_check = (
        job.__module__.startswith("fareloom.quality") and "status" in result_df.columns
    )
    if output_path or is_quality_check:
        result_df = _materialize_result(
            result_df, output_path or new_scratch_path(spark, "verdict")
        )
    result_df.show(num_rows, truncate=False)
    return (
        EXIT_CHECK_FAILED
        if is_quality_check
        and not result_df.filter("status in ('fail', 'error')").isEmpty()
        else 0
    )


def _materialize_result(result_df: DataFrame, path: str) -> DataFrame:
    result_df.write.parquet(path)
    return result_df.sparkSession.read.schema(result_df.schema).parquet(path)


def _build_parser(now: datetime) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fareloom",
        description="Build, check and query the ride-hailing warehouse.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job, now
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job, now: datetime) -> None:
    time_defaults = {
        "as_of": now.date(),
        "predicted_on": now.date(),
        "checked_at": now,
        "moments": [now],
    }
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if name == "runs":
            _add_option(parser, "as_of", date, now.date())
            _add_option(parser, "synced_through", datetime, None)
        elif name == "pace":
            _add_option(parser, "files_per_batch", int, AVAILABLE_NOW.files_per_batch)
            _add_option(parser, "every", str, AVAILABLE_NOW.every)
        elif name == "tolerances":
            parser.add_argument(
                "--tolerances",
                type=_parse_tolerance,
                nargs="*",
                default=[],
                help=_OPTION_HELP[name],
            )
        elif name != "spark":
            _add_option(
                parser,
                name,
                parameter.annotation,
                time_defaults.get(name, parameter.default),
            )
    parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows to print (default: 50)"
    )


def _parse_tolerance(text: str) -> tuple[str, float]:
    check, percent = text.split("=")
    return check, float(percent)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    value_type = next(iter(get_args(annotation)), annotation)
    help_text = _OPTION_HELP.get(name, "")
    if value_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
        return
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        flag,
        type=value_type.fromisoformat if value_type in (date, datetime) else value_type,
        nargs="*" if get_origin(annotation) is Sequence else None,
        required=is_required,
        default=default,
        help=(
            help_text
            if is_required or default is None
            else f"{help_text} (default: %(default)s)"
        ),
    )
