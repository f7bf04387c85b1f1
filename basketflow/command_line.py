"""Command-line interface for running a pipeline stage, the full pipeline or a single analysis."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketflow.mining.rules import MIN_SUPPORT
from basketflow.plans.end_to_end import run_pipeline
from basketflow.plans.ingestion import ingest_folder
from basketflow.plans.report import report_on
from basketflow.plans.silver import build_silver
from basketflow.queries.index import get_analyses
from basketflow.session import local_settings, start_session
from basketflow.sources.store import MissingTableError, Store

MAX_DISPLAY_ROWS = 100

log = logging.getLogger("basketflow")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "list":
        for name, analysis in get_analyses().items():
            print(f"{name}: {inspect.getdoc(analysis).splitlines()[0]}")
        return 0
    spark = start_session(local_settings(args.local) if args.local else None)
    try:
        _run(spark, args).show(MAX_DISPLAY_ROWS, truncate=60)
    except (FileNotFoundError, MissingTableError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store.at(spark, args.store)
    match args.command:
        case "ingest":
            return ingest_folder(args.exports, store, args.multiline)
        case "clean":
            return build_silver(store, args.run_date, date_forms=args.date_forms)
        case "report":
            return report_on(
                store, args.statuses, args.states, args.categories, args.min_support
            )
        case "all":
            return run_pipeline(
                args.exports, store, args.run_date, args.multiline, args.date_forms
            )
    analysis = get_analyses()[args.name]
    available_kwargs = {
        "target": store.root,
        "run_date": args.run_date,
        "cutoff": args.cutoff,
    }
    accepted_params = inspect.signature(analysis).parameters
    kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if value and name in accepted_params
    }
    result_df = analysis(spark, args.tables, **kwargs)
    store.replace(f"{args.name}_result", result_df)
    return store.read(f"{args.name}_result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketflow", description="Order analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings to suit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    ingest_parser = subparsers.add_parser(
        "ingest", help="load a folder of CSV exports into raw tables"
    )
    clean_parser = subparsers.add_parser(
        "clean", help="audit the raw tables and clean them into silver tables"
    )
    report_parser = subparsers.add_parser(
        "report", help="build the report from the silver tables"
    )
    all_parser = subparsers.add_parser("all", help="ingest, clean and report")
    analyse_parser = subparsers.add_parser(
        "analyse", help="run one analysis and store its result as the table NAME_result"
    )
    subparsers.add_parser("list", help="list the analyses")

    for subparser in (ingest_parser, all_parser):
        subparser.add_argument("exports", help="the folder of CSV files")
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="let quoted fields hold line breaks",
        )
    for subparser in (clean_parser, all_parser):
        subparser.add_argument(
            "--date-forms",
            nargs="+",
            default=(),
            metavar="FORM",
            help="further forms of dates, such as d/M/yy",
        )
    analyse_parser.add_argument("name", choices=get_analyses(), metavar="NAME")
    analyse_parser.add_argument(
        "tables", help="the store or folder that holds the raw tables"
    )
    analyse_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="models learn from the orders before this day",
    )
    for subparser in (
        ingest_parser,
        clean_parser,
        report_parser,
        all_parser,
        analyse_parser,
    ):
        subparser.add_argument("store", help="the folder of the store to write to")
    for subparser in (clean_parser, all_parser, analyse_parser):
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    report_parser.add_argument(
        "--statuses",
        nargs="*",
        help="default: every status; given no values: lines without one too",
    )
    report_parser.add_argument("--states", nargs="*", help="default: all")
    report_parser.add_argument("--categories", nargs="*", help="default: all")
    report_parser.add_argument(
        "--min-support",
        type=int,
        default=MIN_SUPPORT,
        help="the baskets that a pair must share",
    )
    return parser
