"""Versioned Parquet tables with atomic multi-table commits, for jobs that must be restartable.

Replacing directories one by one is not atomic, and requires a copy on an object store. Instead, a
transaction writes only new directories, followed by a small commit file listing each table's
segments. Readers use the latest commit, so they never see uncommitted files.

    <folder>/data/piece=<table>_<random>/   immutable segment from one write, optionally partitioned
    <folder>/commits/00000007.json          table metadata as of the seventh commit

Spark handles partition discovery and pruning. Appends automatically compact small segments, so a
table has a few dozen at most. Concurrent writers are not supported.
"""

import copy
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from bankmart.functions.columns import any_of
from bankmart.schema import SchemaValidationError, to_ddl
from bankmart.session import session_settings
from bankmart.sources import files
from bankmart.workspace import new_scratch_path, unique_name

# Compact once this many trailing segments total at least twice the size of the oldest among them.
COMPACTION_THRESHOLD = 8

_SEGMENT = "piece"
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"

Transform = Callable[[DataFrame], DataFrame]


class _Segment(TypedDict):
    name: str
    bytes: int
    replaced_days: list[str]


class _Table(TypedDict):
    columns: dict[str, str]
    by_day: str | None
    pieces: list[_Segment]


class _Commit(TypedDict):
    version: int
    progress: dict[str, int]
    tables: dict[str, _Table]


def is_in_dates(column: str, days: Collection[date | str]) -> Column:
    """Build a date IN predicate as a single expression, regardless of the number of dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"{column} IN ({date_literals})") if days else lit(False)


def collect_distinct_dates(rows: DataFrame, column: str) -> set[date]:
    return {day for (day,) in rows.select(column).distinct().collect()}


@dataclass(frozen=True)
class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    spark: SparkSession
    folder: str
    tables: dict[str, _Table]

    def read(self, table: str) -> DataFrame:
        return self._scan(self.tables[table])

    def pieces(self, table: str) -> int:
        return len(self.tables[table]["pieces"])

    def _scan(self, table: _Table) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(table["columns"] | {_SEGMENT: "string"}))
        parallelism = self.spark.sparkContext.defaultParallelism
        paths = [self._path(segment["name"]) for segment in table["pieces"]]
        is_replaced = any_of(
            (col(_SEGMENT) == segment["name"])
            & is_in_dates(table["by_day"], segment["replaced_days"])
            for segment in table["pieces"]
            if segment["replaced_days"]
        )
        # By default, Spark would launch one file-listing task per date partition.
        with session_settings(self.spark, {_LISTING_PARALLELISM: str(parallelism)}):
            df = reader.option("basePath", f"{self.folder}/data").parquet(*paths)
        return df.filter(~is_replaced).select(*table["columns"])

    def _path(self, segment_name: str) -> str:
        return f"{self.folder}/data/{_SEGMENT}={segment_name}"


class VersionedTables:
    """A store of versioned tables under one directory, with durable job progress tracking."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._commit = _Commit(version=0, progress={}, tables={})
        self._own_paths: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "VersionedTables":
        """Create an empty store under the cluster's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def has(self, table: str) -> bool:
        return table in self._newest()["tables"]

    def progress(self, job_name: str) -> int:
        """Return the number of steps committed for the given job."""
        return self._newest()["progress"].get(job_name, 0)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.folder, self._newest()["tables"])

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    def open_table(
        self, table: str, rows: DataFrame, by_day: str | None = None
    ) -> None:
        """Create a table from ``rows`` if it does not exist. An existing table is unchanged."""
        if not self.has(table):
            with self.change(table) as txn:
                txn.replace(table, rows, by_day)

    def compact(self, table: str) -> None:
        """Rewrite a table as a single segment of evenly sized files."""
        with self.change(f"{table}/compaction") as txn:
            txn.fold(table, first=0)

    def discard_old_versions(self) -> list[str]:
        """Delete files written by this instance that no table references any more.

        Unreferenced directories from other runs may still have readers, so they are not deleted.
        Their paths are returned for the store's owner to delete or let expire.
        """
        snapshot = self.snapshot()
        data_dir = f"{self.folder}/data"
        unreferenced = {
            f"{data_dir}/{name}": [""]
            for name in files.list_names(self.spark, data_dir)
        }
        for table in snapshot.tables.values():
            for segment in table["pieces"]:
                replaced_partitions = [
                    f"/{table['by_day']}={day}" for day in segment["replaced_days"]
                ]
                unreferenced[snapshot._path(segment["name"])] = replaced_partitions
        skipped_dirs = []
        for path, suffixes in unreferenced.items():
            for directory in (path + suffix for suffix in suffixes):
                if path in self._own_paths:
                    files.remove(self.spark, directory)
                elif files.exists(self.spark, directory):
                    skipped_dirs.append(directory)
        return skipped_dirs

    @contextmanager
    def change(self, job_name: str, step: int = 1) -> Iterator["Change"]:
        """Open a transaction that atomically commits the block's writes and the job's progress."""
        base_commit = self._newest()
        txn = Change(
            self.spark,
            self.folder,
            copy.deepcopy(base_commit["tables"]),
            self._own_paths,
        )
        yield txn
        new_commit = _Commit(
            version=base_commit["version"] + 1,
            progress={**base_commit["progress"], job_name: step},
            tables=txn.tables,
        )
        files.create_json(
            self.spark, self._commit_path(new_commit["version"]), new_commit
        )
        self._commit = new_commit

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:08d}.json"

    def _newest(self) -> _Commit:
        """Find the latest commit. Versions are contiguous, so exponential search avoids listing."""
        version, stride = self._commit["version"], 1
        while stride:
            if files.exists(self.spark, self._commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version > self._commit["version"]:
            self._commit = files.read_json(self.spark, self._commit_path(version))
        return self._commit


@dataclass(frozen=True)
class Change(Snapshot):
    """A transaction whose writes become visible when its ``VersionedTables.change`` block exits."""

    written_paths: set[str]

    def replace(self, table: str, rows: DataFrame, by_day: str | None = None) -> None:
        """Overwrite the table's schema and data.

        Args:
            by_day: a non-null date column used to partition this and all later writes.
        """
        self.tables[table] = self._write(table, rows, by_day)

    def append(
        self, table: str, rows: DataFrame, combine: Transform | None = None
    ) -> None:
        """Append rows, creating the table if needed, and compact recent segments at the threshold.

        A segment is rewritten only once at least as much data has been appended after it, so the
        amortised cost of an append is O(append size * log(table size)).

        Args:
            combine: merges rows during compaction, e.g. the partial aggregates of a summary table.
        """
        by_day = self.tables[table]["by_day"] if table in self.tables else None
        self._extend(table, self._write(table, rows, by_day), combine)

    def replace_days(self, table: str, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the given date partitions with ``rows``, leaving other partitions untouched."""
        if not self.tables[table]["by_day"]:
            raise ValueError(f"{table} is not partitioned by day")
        for segment in self.tables[table]["pieces"]:
            segment["replaced_days"] = sorted(
                {*segment["replaced_days"], *map(str, days)}
            )
        self.append(table, rows)

    def fold(self, table: str, first: int, combine: Transform | None = None) -> None:
        """Compact a table's segments from index ``first`` onwards into a single segment."""
        metadata = self.tables[table]
        df = self._scan(metadata | {"pieces": metadata["pieces"][first:]})
        df = combine(df) if combine else df.hint("rebalance")
        metadata["pieces"][first:] = self._write(table, df, metadata["by_day"])[
            "pieces"
        ]

    def move(self, source: str, table: str, append: bool = False) -> None:
        """Reassign the files of ``source`` to ``table``, overwriting it or appending to it."""
        if not append:
            self.tables.pop(table, None)
        self._extend(table, self.tables.pop(source))

    def _extend(
        self, table: str, incoming: _Table, combine: Transform | None = None
    ) -> None:
        metadata = self.tables.setdefault(table, incoming | {"pieces": []})
        expected_ddl = to_ddl(metadata["columns"])
        actual_ddl = to_ddl(incoming["columns"])
        if expected_ddl != actual_ddl:
            raise SchemaValidationError(
                f"{table} has the columns {expected_ddl}, not {actual_ddl}"
            )
        metadata["pieces"] += incoming["pieces"]
        sizes = [segment["bytes"] for segment in metadata["pieces"]]
        if start_indices := [
            i
            for i in range(len(sizes) - COMPACTION_THRESHOLD + 1)
            if 2 * sizes[i] <= sum(sizes[i:])
        ]:
            self.fold(table, start_indices[0], combine)

    def _write(self, table: str, rows: DataFrame, by_day: str | None) -> _Table:
        path = self._path(name := unique_name(table))
        if by_day:
            # Rebalancing writes one file per small date partition, however many tasks hold its
            # rows. Coalescing would not reduce the file count, and one task would write them all.
            with session_settings(self.spark, {_COALESCE_PARTITIONS: "false"}):
                rows.hint("rebalance", by_day).write.parquet(path, partitionBy=by_day)
        else:
            rows.write.parquet(path)
        self.written_paths.add(path)
        segment = _Segment(
            name=name, bytes=files.total_bytes(self.spark, path), replaced_days=[]
        )
        return _Table(columns=dict(rows.dtypes), by_day=by_day, pieces=[segment])
