"""Star schema: a transaction fact table with customer and time dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bankmart import schema
from bankmart.functions.dates import calendar_attributes
from bankmart.functions.text import parse_integer, parse_number
from bankmart.operators.dedup import last_per_key
from bankmart.operators.joins import broadcast_if_small
from bankmart.operators.mapping import Tables
from bankmart.sources.targets import TableSource

CUSTOMER_TABLE = "dim_customer"
TRANSACTION_TABLE = "fact_transaction"
TIME_TABLE = "dim_time"
HISTORY_TABLE = "transaction_history"

_CUSTOMER_DETAIL_COLUMNS = (
    "customer_id",
    "customer_dob",
    "gender",
    "location",
    "account_balance",
    "age",
)
_TEXT_PARSERS = {"double": parse_number, "bigint": parse_integer}


@dataclass(frozen=True)
class Star:
    """The fact and dimension tables of the star schema.

    Transactions join customers on ``customer_id`` and dates on ``transaction_date = date``. Keys
    are not enforced and some loads produce duplicate customers, so jobs must not assume unique IDs.
    """

    customers: DataFrame
    transactions: DataFrame
    dates: DataFrame

    @classmethod
    def read(cls, source: TableSource) -> "Star":
        """Read the star schema tables written by a load."""
        return cls(*map(source.read, (CUSTOMER_TABLE, TRANSACTION_TABLE, TIME_TABLE)))

    def tables(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by table name."""
        return {
            CUSTOMER_TABLE: self.customers,
            TRANSACTION_TABLE: self.transactions,
            TIME_TABLE: self.dates,
        }

    def create_views(self) -> None:
        """Register each table as a session-scoped temporary view for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def require_report_columns(self) -> None:
        """Raise SchemaValidationError unless the tables have the columns and types reports need."""
        schema.require_columns(self.customers, schema.CUSTOMERS, CUSTOMER_TABLE)
        schema.require_columns(
            self.transactions, schema.TRANSACTIONS, TRANSACTION_TABLE
        )
        schema.require_columns(self.dates, schema.DATES, TIME_TABLE)

    def with_report_types(self) -> "Star":
        """Cast the lenient load's tables for reports: strings to numbers, timestamps to dates."""
        return Star(
            _cast_to_schema(self.customers, schema.CUSTOMERS),
            _cast_to_schema(self.transactions, schema.TRANSACTIONS),
            _cast_to_schema(self.dates, schema.DATES),
        )

    def dated_transactions(self, *attributes: str) -> DataFrame:
        """Inner join transactions to the time dimension, adding the given date attributes."""
        dates_df = self.dates.select(col("date").alias("transaction_date"), *attributes)
        return self.transactions.join(broadcast_if_small(dates_df), "transaction_date")


def _cast_to_schema(df: DataFrame, columns: schema.Columns) -> DataFrame:
    source_types = dict(df.dtypes)
    return df.select(
        *(
            (
                _TEXT_PARSERS[target_type](name).alias(name)
                if source_types[name] == "string" and target_type in _TEXT_PARSERS
                else col(name).cast(target_type)
            )
            for name, target_type in columns.items()
            if name in source_types
        )
    )


def build_customer_table(cleaned: DataFrame) -> DataFrame:
    """Return one row per customer, with all attributes taken from their latest transaction."""
    df = cleaned.select(*schema.EVENT_ORDER, *schema.CUSTOMERS)
    return last_per_key(df, ["customer_id"], schema.EVENT_ORDER).select(
        *schema.CUSTOMERS
    )


def build_customer_detail_table(cleaned: DataFrame) -> DataFrame:
    """Return customer attributes at transaction grain. Joins to this table fan out."""
    return cleaned.select(*_CUSTOMER_DETAIL_COLUMNS)


def build_transaction_table(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(*schema.TRANSACTIONS)


def time_table(transactions_df: DataFrame) -> DataFrame:
    """Build the time dimension with one row per distinct transaction date. Gaps are not filled."""
    dates_df = (
        transactions_df.select(col("transaction_date").alias("date"))
        .dropna()
        .distinct()
    )
    return dates_df.withColumns(calendar_attributes("date"))


def time_table_step(tables: Tables) -> Tables:
    """Apply ``time_table`` to the first input table, as a pluggable pipeline step."""
    return {TIME_TABLE: time_table(next(iter(tables.values())))}


def conformed_star(cleaned: DataFrame) -> Star:
    """Build a star with all transactions and unique dimension keys, so joins preserve totals."""
    return Star(
        build_customer_table(cleaned),
        build_transaction_table(cleaned),
        time_table(cleaned),
    )


def detailed_star(cleaned: DataFrame) -> Star:
    """Build a star with one customer row per transaction.

    The customer join fans out: each of a customer's n transactions is counted n times.
    """
    return Star(
        build_customer_detail_table(cleaned),
        build_transaction_table(cleaned),
        time_table(cleaned),
    )


def newest_only_star(newest: DataFrame) -> Star:
    """Build a star from rows already deduplicated to one transaction per customer."""
    return Star(
        newest.select(*schema.CUSTOMERS),
        build_transaction_table(newest),
        time_table(newest),
    )
