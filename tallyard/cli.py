"""Run a job from the command line: ``python -m tallyard <job> --source ... [options]``.

CLI options are generated from each job's function signature, so the two stay in sync.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyard import plans
from tallyard.errors import MissingColumnError, ModelNotFoundError, SourceNotFoundError
from tallyard.session import build_session
from tallyard.sources import JdbcDatabase, load_table, open_store
from tallyard.sources.schemas import SCHEMAS
from tallyard.streaming import answers, totals
from tallyard.streaming.feeds import read_parquet_stream, read_results

_STREAMING_JOBS = (
    totals.track_vendor_spend,
    totals.track_monthly_freight,
    totals.track_billing_status,
    answers.flag_invoices,
    answers.quote_requests,
    answers.score_requests,
)

_HELP = {
    "source": "a Parquet folder, SQLite file(s), catalog:<database> or a JDBC URL",
    "stored_purchases": "the source that holds the purchases table",
    "output": "where the job's report tables go; without it they last only for this run",
    "model_dir": "the folder of the saved model",
    "folder": "the stream's own folder, for its checkpoint and tables",
    **{table: f"the folder in which {table} files arrive" for table in SCHEMAS},
}


def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``tallyard.plans`` functions whose parameters start with ``(spark, source)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "source",
            ]
            if (
                has_job_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Procurement analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*batch_jobs().values(), *_STREAMING_JOBS, read_results):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        if job in _STREAMING_JOBS:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files that one batch takes",
            )
        else:
            subparser.add_argument(
                "--save-to",
                help="a store to write the result to, as a table named after the job",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=50,
                help="the rows to print if the result is not saved",
            )
        subparser.add_argument(
            "--jdbc-options",
            type=Path,
            help="a JSON file with the user, password and other options",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit has set it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyard").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = _call_with_options(args.job, spark, args)
    except (MissingColumnError, ModelNotFoundError, SourceNotFoundError) as error:
        print(f"tallyard: {error}", file=sys.stderr)
        return 1

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.save_to:
        open_store(_with_credentials(args.save_to, args)).write(
            result, args.job.__name__
        )
    else:
        result.show(args.show, truncate=40)
    return 0


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add one CLI option per parameter. A parameter with a dataclass default expands to one option per field."""
    for name, param in inspect.signature(target).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = param.default
        if is_dataclass(default):
            _add_options(parser, type(default))
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                nargs="+",
                type=type(default[0]),
                default=default,
                help="default: %(default)s",
            )
        elif param.annotation is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif param.annotation in (int, float):
            parser.add_argument(
                flag,
                type=param.annotation,
                default=default,
                help="default: %(default)s",
            )
        elif name != "spark":
            parser.add_argument(
                flag,
                required=default is param.empty,
                default=default,
                help=_HELP.get(name),
            )


def _call_with_options(
    target: Callable, spark: SparkSession, args: argparse.Namespace
) -> object:
    def resolve_arg(name: str, default: object) -> object:
        if name == "spark":
            return spark
        if is_dataclass(default):
            return _call_with_options(type(default), spark, args)
        value = _with_credentials(getattr(args, name), args)
        if name in SCHEMAS:
            return read_parquet_stream(spark, value, name, args.files_per_batch)
        return (
            load_table(spark, value, "purchases")
            if name == "stored_purchases"
            else value
        )

    return target(
        **{
            name: resolve_arg(name, param.default)
            for name, param in inspect.signature(target).parameters.items()
        }
    )


def _with_credentials(value: object, args: argparse.Namespace) -> object:
    """Attach credentials to a JDBC URL from a file, keeping them out of the process list and shell history."""
    if isinstance(value, str) and value.startswith("jdbc:") and args.jdbc_options:
        return JdbcDatabase(value, options=json.loads(args.jdbc_options.read_text()))
    return value
