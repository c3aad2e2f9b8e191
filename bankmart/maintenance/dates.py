"""Extend the time dimension so that joining to it drops no transactions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bankmart import schema
from bankmart.operators.mapping import union_all
from bankmart.sources.versioned import VersionedTables
from bankmart.star import TIME_TABLE, time_table


def init_time_table(store: VersionedTables, dates: DataFrame) -> None:
    """Initialize the store's time table from an existing table, with ``added`` set to false."""
    store.open_table(
        TIME_TABLE, dates.select(*schema.DATES).withColumn("added", lit(False))
    )


def add_missing_dates(
    store: VersionedTables, transaction_tables: Iterable[DataFrame]
) -> None:
    """Append missing transaction dates to the time table, with ``added`` set to true. Idempotent."""
    required_dates = time_table(
        union_all(df.select("transaction_date") for df in transaction_tables)
    )
    missing_dates = required_dates.join(store.read(TIME_TABLE), "date", "left_anti")
    with store.change(TIME_TABLE) as change:
        change.append(TIME_TABLE, missing_dates.withColumn("added", lit(True)))
