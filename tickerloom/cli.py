"""Command-line interface: `python -m tickerloom JOB --data-dir DIR [--out-dir DIR] [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from tickerloom.functions.dates import LOCAL_ZONE
from tickerloom.jobs import JOB_ARGUMENTS, Job, all_jobs
from tickerloom.session import build_session
from tickerloom.sources.files import write_files
from tickerloom.streaming.runner import stopping_on_signals


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, master, save_to, save_as = (
        options.pop(name) for name in ("job", "master", "save_to", "save_as")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)

    spark = build_session(master)
    with stopping_on_signals(spark) as stop_event:
        result_df = job(spark, **options)
    if stop_event.is_set():
        raise SystemExit(
            0 if options.get("follow") else "Stopped before the job was done."
        )
    if save_to:
        write_files(result_df, save_to, save_as)
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword argument."""
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Run a market or ledger job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the landed tables"
        )
        subparser.add_argument(
            "--out-dir", help="folder that jobs write to and build on"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets one"
        )
        subparser.add_argument("--save-to", help="folder to add the result to")
        subparser.add_argument(
            "--save-as", choices=("parquet", "csv", "json"), default="parquet"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if name in JOB_ARGUMENTS:
            continue
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
            **_get_argparse_kwargs(parameter.annotation),
        )


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    """Map a type annotation to argparse options. Optional types parse an empty string as None."""
    is_optional = isinstance(annotation, types.UnionType)
    arg_type = typing.get_args(annotation)[0] if is_optional else annotation
    if arg_type is bool:
        return {"action": "store_true"}
    if typing.get_origin(arg_type) is Sequence:
        return {"nargs": "+", "type": typing.get_args(arg_type)[0]}
    parse: Callable = {date: date.fromisoformat, datetime: _parse_timestamp}.get(
        arg_type, arg_type
    )

    def value(text: str) -> object:
        return None if is_optional and not text else parse(text)

    return {"type": value}


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to `LOCAL_ZONE` if it has no UTC offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=ZoneInfo(LOCAL_ZONE))
    )
