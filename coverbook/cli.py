"""The command line: ``python -m coverbook <command> ...``."""

import argparse
from collections.abc import Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from coverbook.catalog import discover_queries
from coverbook.jobs import backfill, exporting, loading, publishing
from coverbook.schema import CORE_TABLES
from coverbook.session import build_session
from coverbook.sources import files
from coverbook.sources.book import Book
from coverbook.sources.delivery import Delivery, HeaderError

MAX_DISPLAY_ROWS = 100

_BY_HEADER_HELP = (
    "accept any column order, quoted line breaks and long decimals, but no bad line"
)


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(MAX_DISPLAY_ROWS, truncate=40)


def _show_reports(
    spark: SparkSession, folder: str, reports: Sequence[publishing.Report]
) -> None:
    for report in reports:
        _show(
            report.name, files.read_table(spark, folder, report.name).orderBy("posicao")
        )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the four tables of a Parquet book as CSV."""
    tables = dict(zip(CORE_TABLES, Book(spark, args.input).core_tables()))
    _show("Control totals", exporting.export_tables(tables, args.output))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV files into a Parquet book."""
    delivery = Delivery(spark, args.input)
    book = Book(spark, args.output)
    if args.by_header:
        loaded = loading.build_record_digest(loading.load_by_header(delivery, book))
        _show("Records per table", loaded.groupBy("tabela").count())
    else:
        accounts = loading.load_delivery(delivery, book)
        _show("Lines per file", accounts.orderBy("rejeitadas", ascending=False))


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV files and publish the five short reports."""
    delivery = Delivery(spark, args.input)
    publishing.summarize_delivery(delivery, args.output, args.as_of, args.by_header)
    _show_reports(spark, args.output, publishing.SHORT_REPORTS)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the five full reports on a Parquet book, or finish a run that was stopped."""
    publishing.publish_reports(Book(spark, args.input), args.output, args.as_of)
    _show_reports(spark, args.output, publishing.FULL_REPORTS)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill in the history of the lapse report for the month ends in a range."""
    book = Book(spark, args.input)
    history = backfill.backfill_lapse_history(
        book, args.output, args.first, args.last, args.rerun
    )
    _show(backfill.HISTORY_TABLE, history.orderBy("data_base", "ramo", "risco_lapso"))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query on a Parquet book, and store its result under the query's name."""
    query = discover_queries()[args.name]
    given = {"output_dir": args.output, "as_of": args.as_of}
    taken = {name: given[name] for name in signature(query).parameters if name in given}
    result = query(spark, args.input, **taken)
    _show(args.name, files.write_table(result, args.output, args.name))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coverbook", description="Insurance portfolio analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(folder, help=f"{folder} folder or URI")
        if run in (_load, _summarize):
            added.add_argument("--by-header", action="store_true", help=_BY_HEADER_HELP)
        return added

    command(_export, "input", "output")
    command(_load, "input", "output")
    history = command(_backfill, "input", "output")
    history.add_argument("--first", type=date.fromisoformat, required=True)
    history.add_argument("--last", type=date.fromisoformat, required=True)
    history.add_argument(
        "--rerun", action="store_true", help="also replace finished dates"
    )
    for run in (_summarize, _publish, _query):
        dated = command(run, "input", "output")
        dated.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
        if run is _query:
            dated.add_argument(
                "name", choices=discover_queries(), metavar="name", help="%(choices)s"
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, which stores its result in full, and print the first rows."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, FileExistsError, HeaderError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
