"""Handlers for the CLI subcommands."""

import argparse
import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bankmart import schema
from bankmart.catalogue import discover_queries
from bankmart.maintenance.erasure import erase_dormant
from bankmart.maintenance.refresh import init_star, refresh_star
from bankmart.operators.outliers import column_fences
from bankmart.plans import loads, partners
from bankmart.quality.star_audits import integrity_report
from bankmart.reports.pack import run_report_pack
from bankmart.session import start_session
from bankmart.sources.csv_format import STANDARD_CSV, CsvDialect
from bankmart.sources.database import JdbcDatabase
from bankmart.sources.deliveries import read_lines
from bankmart.sources.feed import read_feed
from bankmart.sources.tables import (
    CSV_LINES,
    PARTNER_LINES,
    RAW_TRANSACTIONS,
    DataFolder,
)
from bankmart.sources.targets import (
    CatalogDatabase,
    CsvFolder,
    ParquetFolder,
    Target,
    replace_tables,
)
from bankmart.sources.versioned import VersionedTables
from bankmart.star import TRANSACTION_TABLE, Star
from bankmart.streaming import records, summaries
from bankmart.streaming.inbox import read_parquet_stream
from bankmart.streaming.runner import StreamSink

Arguments = argparse.Namespace

_LINE_BASED_LOADS = ("deliveries", "partners")
LOADS = ("conformed", *_LINE_BASED_LOADS, "strict", "basic", "lenient")

_STAR_STREAMS = ("alerts", "gender-quarters")
STREAMS = (
    "files",
    "clean",
    "dedup",
    "customers",
    "location-hours",
    "quality",
    *_STAR_STREAMS,
)


def load(arguments: Arguments) -> None:
    """Clean CSV files and overwrite a star schema with the result."""
    kind = arguments.kind
    source = arguments.source
    fail_fast = arguments.stop_on_unreadable
    dialect = _build_csv_dialect(arguments)
    allow_timestamps = arguments.stamped_dates
    if (kind == "lenient") != bool(arguments.export):
        arguments.fail("--export is needed by the lenient load, and by no other")
    if fail_fast and kind in ("lenient", *_LINE_BASED_LOADS):
        arguments.fail(f"the {kind} load never stops on unreadable text")
    if kind in _LINE_BASED_LOADS and dialect != STANDARD_CSV:
        arguments.fail(
            f"{kind} must use commas and double quotes, and take no other CSV option"
        )
    if allow_timestamps and kind not in ("conformed", "lenient", "partners"):
        arguments.fail(f"the {kind} load reads plain slash dates only")

    spark = start_session()
    target = _resolve_target(arguments, arguments.target)
    match kind:
        case "conformed":
            loads.conformed_load(
                read_feed(spark, source, dialect), target, fail_fast, allow_timestamps
            )
        case "deliveries":
            loads.load_deliveries(spark, source, target)
        case "partners":
            partners.load_partner_folder(spark, source, target)
        case "strict":
            loads.strict_load(spark, source, target, fail_fast, dialect)
        case "basic":
            loads.basic_load(spark, source, target, fail_fast, dialect)
        case "lenient":
            loads.lenient_load(
                spark,
                source,
                arguments.export,
                target,
                dialect=dialect,
                stamped_dates=allow_timestamps,
            )


def report(arguments: Arguments) -> None:
    """Write the eight standard reports and the time dimension."""
    _show(
        run_report_pack(
            _read_star(arguments), _resolve_target(arguments, arguments.target)
        )
    )


def audit(arguments: Arguments) -> None:
    """Check a star schema's keys and value ranges."""
    _show(integrity_report(_read_star(arguments)))


def sql(arguments: Arguments) -> None:
    """Run a Spark SQL query on dim_customer, fact_transaction and dim_time."""
    _read_star(arguments).create_views()
    _save_or_show(start_session().sql(arguments.statement), arguments.output)


def publish(arguments: Arguments) -> None:
    """Copy a star schema to one or more targets, overwriting the existing tables."""
    targets = [_resolve_target(arguments, target) for target in arguments.targets]
    replace_tables(targets, _read_star(arguments).tables())


def open_store(arguments: Arguments) -> None:
    """Initialise a versioned store from a star schema for incremental refreshes."""
    init_star(VersionedTables(start_session(), arguments.store), _read_star(arguments))


def refresh(arguments: Arguments) -> None:
    """Apply a delivery of staged records to the star schema in a versioned store."""
    spark = start_session()
    staged = spark.read.parquet(arguments.staged)
    schema.require_columns(staged, schema.STAGED_FEED, arguments.staged)
    store = VersionedTables(spark, arguments.store)
    refresh_star(store, staged.select(*schema.STAGED_FEED), arguments.delivery)


def erase(arguments: Arguments) -> None:
    """Erase dormant customers from a store and list the obsolete directories still to delete."""
    erasure = erase_dormant(
        VersionedTables(start_session(), arguments.store), arguments.cutoff
    )
    for directory in erasure.folders_to_remove:
        print(directory)


def stream(arguments: Arguments) -> None:
    """Start or resume a streaming job."""
    if arguments.job in _STAR_STREAMS and not arguments.star:
        arguments.fail(f"the job {arguments.job} needs --star")
    sink = StreamSink(
        VersionedTables(start_session(), arguments.store), arguments.interval
    )
    _start_stream(arguments, sink).awaitTermination()


def _start_stream(arguments: Arguments, sink: StreamSink) -> StreamingQuery:
    def read_source(columns: schema.Columns = schema.STAGED_FEED) -> DataFrame:
        return read_parquet_stream(sink.store.spark, arguments.inbox, columns)

    match arguments.job:
        case "files":
            return records.load_arriving_files(arguments.inbox, sink)
        case "clean":
            return records.clean_lines(read_source(schema.DELIVERED_LINES), sink)
        case "dedup":
            return records.deduplicate_transactions(read_source(), sink)
        case "alerts":
            (fences,) = column_fences(_read_star(arguments).transactions, ["amount"])
            return records.alert_on_outliers(read_source(), fences, sink)
        case "customers":
            return summaries.track_customers(read_source(), sink)
        case "location-hours":
            return summaries.track_location_hours(read_source(), sink)
        case "gender-quarters":
            return summaries.track_gender_quarters(
                read_source(), _read_star(arguments).customers, sink
            )
        case "quality":
            return summaries.track_feed_quality(read_source(), sink)


def compact(arguments: Arguments) -> None:
    """Compact a versioned table into a single set of evenly sized files."""
    VersionedTables(start_session(), arguments.store).compact(arguments.table)


def import_files(arguments: Arguments) -> None:
    """Import CSV files into a data directory, as records or raw lines, for the built-in queries."""
    spark = start_session()
    data_folder = DataFolder(spark, arguments.data_dir)
    if table := {"lines": CSV_LINES, "partner-lines": PARTNER_LINES}.get(
        arguments.kind
    ):
        data_folder.replace(table, read_lines(spark, arguments.source))
    else:
        feed = read_feed(spark, arguments.source, _build_csv_dialect(arguments))
        data_folder.replace(RAW_TRANSACTIONS, feed)


def query(arguments: Arguments) -> None:
    """Run a built-in query on a data directory, and show its first rows or save the full result."""
    result = discover_queries()[arguments.name](start_session(), arguments.data_dir)
    _save_or_show(result, arguments.output)


def list_queries(arguments: Arguments) -> None:
    """List the built-in queries."""
    for name, function in discover_queries().items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")


def _build_csv_dialect(arguments: Arguments) -> CsvDialect:
    return CsvDialect(
        arguments.separator,
        arguments.quote,
        arguments.one_line_records,
        arguments.check_header,
    )


def _resolve_storage(arguments: Arguments, uri: str) -> Target:
    spark = start_session()
    partition_keys = (
        {TRANSACTION_TABLE: ["transaction_date"]} if arguments.partition_by_day else {}
    )
    match uri.split(":", 1):
        case ["jdbc", _]:
            options_file = arguments.jdbc_options
            return JdbcDatabase(
                spark, uri, json.loads(options_file.read_text()) if options_file else {}
            )
        case ["catalog", name]:
            return CatalogDatabase(spark, name, partition_keys)
        case ["csv", path]:
            return CsvFolder(spark, path, partition_keys)
        case ["data", path]:
            return DataFolder(spark, path, partition_keys)
    return ParquetFolder(spark, uri, partition_keys)


def _resolve_target(arguments: Arguments, uri: str) -> Target:
    if uri.startswith("catalog:"):
        CatalogDatabase.create(start_session(), uri.removeprefix("catalog:"))
    return _resolve_storage(arguments, uri)


def _read_star(arguments: Arguments) -> Star:
    if arguments.star.startswith("csv:"):
        arguments.fail("CSV keeps no types, so a star cannot be read from it")
    if arguments.star.startswith("store:"):
        source = VersionedTables(
            start_session(), arguments.star.removeprefix("store:")
        ).snapshot()
    else:
        source = _resolve_storage(arguments, arguments.star)
    star = Star.read(source).with_report_types()
    star.require_report_columns()
    return star


def _show(result: DataFrame) -> None:
    result.show(truncate=40)


def _save_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        _show(result)
