"""Clean, model and report on bank transactions with Apache Spark."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from bankmart import commands
from bankmart.catalogue import discover_queries
from bankmart.quality.star_audits import StarIntegrityError
from bankmart.schema import SchemaValidationError
from bankmart.sources.csv_format import STANDARD_CSV

_STORAGE_HELP = "a folder of Parquet tables, data:FOLDER, catalog:DATABASE, a jdbc: URL"
_STAR_HELP = f"{_STORAGE_HELP} or store:FOLDER"
_TARGET_HELP = f"{_STORAGE_HELP} or csv:FOLDER"
_DATA_HELP = "the folder with the bank's Parquet tables"
_OUTPUT_HELP = "save the whole result as Parquet in a new folder"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Arguments are validated before the Spark session starts."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bankmart").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (SchemaValidationError, StarIntegrityError) as validation_error:
        sys.exit(f"bankmart: {validation_error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bankmart", description=__doc__)
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON file with user, password and so on",
    )
    parser.add_argument(
        "--partition-by-day",
        action="store_true",
        help="write transactions in a folder per day",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[commands.Arguments], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, fail=subparser.error)
        return subparser

    load = add_command("load", commands.load)
    load.add_argument("kind", choices=commands.LOADS)
    _add_csv_source_arguments(load)
    load.add_argument("target", help=_TARGET_HELP)
    load.add_argument(
        "--export", metavar="FOLDER", help="where the lenient load puts its CSV copy"
    )
    load.add_argument(
        "--stop-on-unreadable",
        action="store_true",
        help="fail rather than drop an unreadable row",
    )
    load.add_argument(
        "--stamped-dates",
        action="store_true",
        help="read ISO dates and dates with a time of day",
    )

    report = add_command("report", commands.report)
    report.add_argument("star", help=_STAR_HELP)
    report.add_argument("target", help=_TARGET_HELP)

    add_command("audit", commands.audit).add_argument("star", help=_STAR_HELP)

    sql = add_command("sql", commands.sql)
    sql.add_argument("star", help=_STAR_HELP)
    sql.add_argument("statement")
    sql.add_argument("--output", metavar="FOLDER", help=_OUTPUT_HELP)

    publish = add_command("publish", commands.publish)
    publish.add_argument("star", help=_STAR_HELP)
    publish.add_argument("targets", nargs="+", metavar="target", help=_TARGET_HELP)

    open_store = add_command("open-store", commands.open_store)
    open_store.add_argument("star", help=_STAR_HELP)
    open_store.add_argument("store", help="a new folder")

    refresh = add_command("refresh", commands.refresh)
    refresh.add_argument("store", help="the folder given to open-store")
    refresh.add_argument("staged", help="Parquet files of staged records")
    refresh.add_argument(
        "delivery", help="a name for these records; each name is applied once"
    )

    erase = add_command("erase", commands.erase)
    erase.add_argument("store", help="the folder given to open-store")
    erase.add_argument(
        "cutoff", type=date.fromisoformat, help="keep those active from this day on"
    )

    stream = add_command("stream", commands.stream)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "inbox", help="where files arrive: CSV for the job 'files', else Parquet"
    )
    stream.add_argument(
        "store", help="the job's own folder, for its tables and its checkpoint"
    )
    stream.add_argument("--star", help=_STAR_HELP)
    stream.add_argument(
        "--interval", help="keep running, with a batch every '1 minute', say"
    )

    compact = add_command("compact", commands.compact)
    compact.add_argument("store", help="a store to which no job is writing")
    compact.add_argument("table")

    import_files = add_command("import", commands.import_files)
    import_files.add_argument("kind", choices=["records", "lines", "partner-lines"])
    _add_csv_source_arguments(import_files)
    import_files.add_argument("data_dir", help=_DATA_HELP)

    query = add_command("query", commands.query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see: bankmart list"
    )
    query.add_argument("data_dir", help=_DATA_HELP)
    query.add_argument("--output", metavar="FOLDER", help=_OUTPUT_HELP)

    add_command("list", commands.list_queries)
    return parser


def _add_csv_source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="a CSV file, or a folder tree of them")
    parser.add_argument(
        "--separator", default=STANDARD_CSV.separator, help="between fields"
    )
    parser.add_argument("--quote", default=STANDARD_CSV.quote, help="around a field")
    parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no value holds a line break, so that many tasks can read one large file",
    )
    parser.add_argument(
        "--check-header",
        action="store_true",
        help="refuse files with other or swapped columns",
    )
