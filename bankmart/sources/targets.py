"""Storage targets for named tables. A load can write to any of them."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from bankmart.session import run_in_parallel
from bankmart.sources import files
from bankmart.sources.csv_format import STANDARD_CSV
from bankmart.workspace import new_scratch_path, unique_name

# Partition columns by table name. Tables without an entry are not partitioned.
PartitionKeys = Mapping[str, Sequence[str]]


class TableSource(Protocol):
    def read(self, table: str) -> DataFrame:
        """Read all rows and columns of the table."""


class Target(TableSource, Protocol):
    """A writable table store. Writes may return the row count reported by the target."""

    def replace(self, table: str, rows: DataFrame) -> int | None:
        """Overwrite the table's schema and data."""

    def append(self, table: str, rows: DataFrame) -> int | None:
        """Append the rows without deduplicating, creating the table if it does not exist."""


def _partitioned_writer(
    rows: DataFrame, partition_keys: Sequence[str] | None
) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_keys``, if any.

    Rebalancing writes one file per small partition and splits large partitions across tasks.
    """
    if not partition_keys:
        return rows.write
    return rows.hint("rebalance", *partition_keys).write.partitionBy(*partition_keys)


@dataclass(frozen=True)
class TableFolder(ABC):
    """Base class for file-based targets that store each table in its own subfolder."""

    spark: SparkSession
    folder: str
    partition_keys: PartitionKeys = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def replace(self, table: str, rows: DataFrame) -> None:
        """Write to a staging folder and swap it in, archiving the old table under ``_replaced``.

        Spark's overwrite mode deletes first, which loses the table if the job fails or if ``rows``
        reads from that same table.
        """
        path = self.path(table)
        if not files.exists(self.spark, path):
            self.append(table, rows)
            return
        version = unique_name(table)
        self._write(table, rows, f"{self.folder}/_{version}")
        files.move(self.spark, path, f"{self.folder}/_replaced/{version}")
        files.move(self.spark, f"{self.folder}/_{version}", path)

    def append(self, table: str, rows: DataFrame) -> None:
        self._write(table, rows, self.path(table))

    def _write(self, table: str, rows: DataFrame, path: str) -> None:
        writer = _partitioned_writer(rows, self.partition_keys.get(table))
        self._with_format(writer).save(path, mode="append")

    @abstractmethod
    def _with_format(self, writer: DataFrameWriter) -> DataFrameWriter:
        """Configure the writer for this target's file format."""


class ParquetFolder(TableFolder):
    """Tables stored as Parquet. An empty partitioned table has no data files and cannot be read."""

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "ParquetFolder":
        """Create a target at a new scratch path in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def _with_format(self, writer: DataFrameWriter) -> DataFrameWriter:
        return writer.format("parquet")


@dataclass(frozen=True)
class CsvFolder(TableFolder):
    """Tables stored as compressed CSV files with headers. Empty strings are read back as null."""

    compression: str = "snappy"

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table with ``schema``. CSV stores no types, so columns default to strings."""
        reader = self.spark.read.options(**STANDARD_CSV.read_options())
        return reader.csv(self.path(table), schema=schema)

    def _with_format(self, writer: DataFrameWriter) -> DataFrameWriter:
        options = STANDARD_CSV.write_options()
        return writer.format("csv").options(**options, compression=self.compression)


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the session's catalog, whose tables SQL users can query by name."""

    spark: SparkSession
    name: str
    partition_keys: PartitionKeys = field(default_factory=dict)

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "CatalogDatabase":
        """Create the database if it does not exist, at ``location`` or in the warehouse folder."""
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        if location is None:
            spark.sql(statement, {"name": name})
        else:
            spark.sql(
                f"{statement} LOCATION :location", {"name": name, "location": location}
            )
        return cls(spark, name)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "CatalogDatabase":
        """Create a uniquely named database at a new scratch path in the cluster's shared folder."""
        return cls.create(spark, unique_name(purpose), new_scratch_path(spark, purpose))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")

    def replace(self, table: str, rows: DataFrame) -> None:
        self._write(table, rows, "overwrite")

    def append(self, table: str, rows: DataFrame) -> None:
        self._write(table, rows, "append")

    def _write(self, table: str, rows: DataFrame, mode: str) -> None:
        _partitioned_writer(rows, self.partition_keys.get(table)).saveAsTable(
            f"{self.name}.{table}", mode=mode
        )


def replace_tables(targets: Sequence[Target], tables: Mapping[str, DataFrame]) -> None:
    """Replace every table in every target in parallel. Checkpoint shared inputs before calling."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(target.replace, name, rows)
        for target in targets
        for name, rows in tables.items()
    ]
    run_in_parallel(spark, writes)


def replace_and_read(target: Target, table: str, rows: DataFrame) -> DataFrame:
    """Replace a table and read it back from the target."""
    target.replace(table, rows)
    return target.read(table)
