"""Command-line interface: ``tidemark <job> <input folder> [options]``. Options come from each job's signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tidemark.errors import TidemarkError
from tidemark.jobs import JOBS
from tidemark.plans.monitoring import monitor_drift, monitor_json_logs
from tidemark.plans.validation import validate_dataset
from tidemark.session import build_session

EXIT_FAILED = 1
EXIT_RETRAIN = 3

JobRegistry = Mapping[str, Sequence[Callable[..., DataFrame]]]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if parameter.name == "output_dir":
        parser.add_argument(
            flag, required=True, help="folder for the job's tables, models and reports"
        )
        return
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        value_type, *_ = get_args(annotation) or [annotation]
        kwargs = {
            "type": value_type,
            "nargs": "+" if get_origin(annotation) is Sequence else None,
        }
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _add_job(parser: argparse.ArgumentParser, job: Callable[..., DataFrame]) -> None:
    parser.add_argument("data_dir", help="folder with the input tables or files")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        _add_option(parser, parameter)
    common = parser.add_argument_group("options of every job")
    common.add_argument(
        "--result",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows of the result to print (default: 20)",
    )
    common.add_argument(
        "--master", help="Spark master, if spark-submit or the Spark defaults name none"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.set_defaults(
        job=job, **({"enforce": True} if job is validate_dataset else {})
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser(offered: JobRegistry = JOBS) -> argparse.ArgumentParser:
    overview = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(
                    f"  {job.__name__:<27}{inspect.getdoc(job).splitlines()[0]}"
                    for job in jobs
                ),
            ]
        )
        for topic, jobs in offered.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="tidemark", epilog=overview, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        metavar="job", required=True, help="one of the jobs below"
    )
    for jobs in offered.values():
        for job in jobs:
            _add_job(
                subparsers.add_parser(
                    job.__name__,
                    description=inspect.getdoc(job),
                    formatter_class=formatter,
                ),
                job,
            )
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry = JOBS) -> int:
    """Run a job. Return 0 on success, ``EXIT_FAILED`` on error, or ``EXIT_RETRAIN`` if drift requires retraining."""
    options = vars(build_parser(offered).parse_args(argv))
    job, result_path, rows_to_show = (
        options.pop(name) for name in ("job", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = build_session(
        f"tidemark {job.__name__}", options.pop("master"), dict(options.pop("conf"))
    )
    try:
        result = job(spark, **options)
    except TidemarkError as error:
        print(f"tidemark {job.__name__}: {error}", file=sys.stderr)
        return EXIT_FAILED
    if result_path:
        result.write.parquet(result_path)
        result = spark.read.parquet(result_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
    return (
        EXIT_RETRAIN
        if job in (monitor_drift, monitor_json_logs) and result.first().retrain
        else 0
    )
