"""Command-line interface. Each subcommand runs a job and derives its arguments from the job's signature."""

import argparse
import inspect
import sys
import typing
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from hirelens.operators.integrity import IntegrityError
from hirelens.plans import (
    export,
    ingest,
    maintenance,
    refresh,
    report,
    transform,
    warehouse,
)
from hirelens.queries.catalog import QUERIES, run_query
from hirelens.session import build_session
from hirelens.streaming.jobs import follow_arrivals

COMMANDS = {
    "ingest-postings": ingest.ingest_postings,
    "ingest-survey": ingest.ingest_survey,
    "ingest-feeds": ingest.ingest_feeds,
    "ingest-pages": ingest.ingest_pages,
    "generate": ingest.generate_listings,
    "clean": transform.clean_listings,
    "tag": transform.extract_skills,
    "build-star": transform.build_star,
    "load": warehouse.load_warehouse,
    "load-typed": warehouse.load_typed_listings,
    "describe": warehouse.describe_warehouse,
    "sql": warehouse.query_warehouse,
    "export": export.export_bi_tables,
    "report": report.write_market_report,
    "refresh": refresh.refresh_market,
    "refresh-batch": refresh.refresh_from_batch,
    "trace": ingest.trace_feed,
    "history": transform.write_listing_history,
    "upsert": maintenance.upsert_listings,
    "merge-pairs": maintenance.merge_staged_pairs,
    "retag": maintenance.retag_skills,
    "stream": follow_arrivals,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional and the rest are options."""
    parser = argparse.ArgumentParser(
        prog="hirelens", description="Job-market analytics on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; by default that of spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the queries that can be run by name.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _get_docstring_summary(func) -> str:
    return func.__doc__.partition("\n")[0]


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        subparser.add_argument(option, action="store_true")
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        subparser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    master = args.pop("master")
    spark_conf = dict(setting.partition("=")[::2] for setting in args.pop("conf"))
    if command == "queries":
        sys.stdout.write(
            "".join(
                f"{name}: {_get_docstring_summary(query)}\n"
                for name, query in QUERIES.items()
            )
        )
        return
    try:
        result = COMMANDS[command](build_session(master, spark_conf), **args)
        result.show()
    except (AnalysisException, FileNotFoundError, ValueError, IntegrityError) as exc:
        parser.exit(1, f"hirelens {command}: {exc}\n")
    if result.refused:
        parser.exit(
            1, f"hirelens {command}: the input was refused, and nothing was written\n"
        )
