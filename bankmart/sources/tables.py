"""Access to the bank's data folder, which stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from bankmart import schema
from bankmart.operators.partitioning import spread
from bankmart.sources.targets import ParquetFolder
from bankmart.star import CUSTOMER_TABLE, TIME_TABLE, TRANSACTION_TABLE, Star

RAW_TRANSACTIONS = "raw_transactions"
CSV_LINES = "csv_lines"
PARTNER_LINES = "partner_lines"
STAGED_TRANSACTIONS = "staged_transactions"
MART_CUSTOMERS = "mart_customers"
MART_TRANSACTIONS = "mart_transactions"
MART_DATES = "mart_dates"

MART_TABLES = (MART_CUSTOMERS, MART_TRANSACTIONS, MART_DATES)
_MART_NAMES = dict(zip((CUSTOMER_TABLE, TRANSACTION_TABLE, TIME_TABLE), MART_TABLES))

TABLE_COLUMNS = {
    RAW_TRANSACTIONS: schema.RAW_FEED,
    CSV_LINES: schema.DELIVERED_LINES,
    PARTNER_LINES: schema.DELIVERED_LINES,
    STAGED_TRANSACTIONS: schema.STAGED_FEED,
    MART_CUSTOMERS: schema.CUSTOMERS,
    MART_TRANSACTIONS: schema.TRANSACTIONS,
    MART_DATES: schema.DATES,
}


class DataFolder(ParquetFolder):
    """A target backed by the data folder. Star schema tables are stored as its mart tables."""

    def path(self, table: str) -> str:
        return table_path(self.folder, _MART_NAMES.get(table, table))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(schema.to_ddl(TABLE_COLUMNS[name])).parquet(
        table_path(data_dir, name)
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema stored in its files, for validation and profiling jobs."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, partitioned so that parsing uses all cores even for a single file."""
    return spread(read_table(spark, data_dir, RAW_TRANSACTIONS))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    return Star(*(read_table(spark, data_dir, name) for name in MART_TABLES))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
