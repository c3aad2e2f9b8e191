"""Builders for small test DataFrames, with defaults so tests specify only the relevant fields."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from bankmart import schema
from bankmart.session import create_summary_df
from bankmart.star import Star
from tests.odd_tables import date_row

DAY = date(2023, 8, 2)

_FEED_ROW = dict(
    zip(
        schema.FEED_COLUMNS,
        ("T1", "C1", "26/11/87", "F", "PUNE", "500", "13/8/23", "90000", "25"),
    )
)
_STAGED_ROW = dict(
    zip(
        schema.FEED_COLUMNS,
        ("T1", "C1", date(1987, 11, 26), "F", "PUNE", 500.0, DAY, 90000, 25.0),
    )
)


def table(spark: SparkSession, rows: Iterable[Sequence], **columns: str) -> DataFrame:
    return create_summary_df(spark, list(rows), columns)


def evaluate(
    spark: SparkSession, expression: Column, rows: Iterable, **columns: str
) -> list:
    """Evaluate an expression for each row. With a single column, pass the rows as scalars."""
    rows = [(row,) for row in rows] if len(columns) == 1 else rows
    return [
        value for (value,) in table(spark, rows, **columns).select(expression).collect()
    ]


def feed(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a raw string feed with one row per dict of overrides, applied to valid defaults."""
    return table(
        spark,
        ([*(_FEED_ROW | override).values()] for override in overrides),
        **schema.RAW_FEED
    )


def staged(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build staged records arriving a day apart, one per dict of overrides to valid defaults."""
    first_arrival = datetime(2023, 9, 1)
    rows = (
        {"arrival_id": i, "arrived_at": first_arrival + timedelta(i), **_STAGED_ROW}
        | override
        for i, override in enumerate(overrides)
    )
    return table(spark, ([*row.values()] for row in rows), **schema.STAGED_FEED)


def customers(spark: SparkSession, *overrides: dict) -> DataFrame:
    records = ({**_STAGED_ROW, "age": 36} | override for override in overrides)
    rows = ([record[name] for name in schema.CUSTOMERS] for record in records)
    return table(spark, rows, **schema.CUSTOMERS)


def transactions(spark: SparkSession, *overrides: dict) -> DataFrame:
    return staged(spark, *overrides).select(*schema.TRANSACTIONS)


def star(
    spark: SparkSession, customer_rows: list[dict], transaction_rows: list[dict]
) -> Star:
    """Build a star schema whose time dimension contains exactly the transaction dates."""
    dates = {row.get("transaction_date", DAY) for row in transaction_rows}
    return Star(
        customers(spark, *customer_rows),
        transactions(spark, *transaction_rows),
        table(spark, map(date_row, dates), **schema.DATES),
    )
