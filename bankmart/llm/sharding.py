"""Shards clustered along a Hilbert curve over several metadata columns.

Sorting by one column enables file skipping for that column only. Rows that are adjacent on the
curve are similar in every dimension, so each file covers a small bounding box and a filter on any
dimension prunes most files. A shard directory contains::

    rows/shard=N/*.parquet   curve ranges: ``curve_index`` and the full row as ``document``
    zones/                   zone maps: each file's first slot and the min/max of each dimension
    layout.json              the dimensions and the schema; written last
"""

import functools
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from bankmart.functions.columns import all_of, quoted
from bankmart.llm.bins import equal_weight_bin
from bankmart.llm.hilbert import hilbert_index
from bankmart.operators.joins import broadcast_if_small
from bankmart.session import run_in_parallel
from bankmart.sources import files
from bankmart.workspace import unique_name

BITS_PER_DIMENSION = 8

Ranges = Mapping[str, tuple[Any, Any]]


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text (0 if null), plus one byte for a terminator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


class CurveShards:
    """Reader for a shard directory fully written by ``write_shards``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        layout = files.read_json(spark, f"{path}/layout.json")
        self.spark = spark
        self.folder = path
        self.dimensions = layout["dimensions"]
        self._schema = StructType.fromJson(layout["schema"])
        self.zones = spark.read.parquet(f"{path}/zones")

    def files_within(self, ranges: Ranges) -> list[str]:
        """Return the files that may contain rows within the inclusive per-dimension ranges."""
        overlaps = all_of(
            (col("highest")[name] >= low) & (col("lowest")[name] <= high)
            for name, (low, high) in ranges.items()
        )
        return sorted(
            row.file for row in self.zones.filter(overlaps).select("file").collect()
        )

    def read(self, ranges: Ranges | None = None) -> DataFrame:
        """Read ``shard``, ``slot``, ``curve_index`` and ``document``, filtered by ranges if given.

        A slot is a row's zero-based position within its shard, in curve order.
        """
        reader = self.spark.read.schema(self._schema)
        base_path = f"{self.folder}/rows"
        if not ranges:
            df = reader.parquet(base_path)
        elif file_names := self.files_within(ranges):
            paths = (f"{base_path}/{name}" for name in file_names)
            df = reader.option("basePath", base_path).parquet(*paths)
            df = df.filter(
                all_of(
                    _document_field(name).between(*bounds)
                    for name, bounds in ranges.items()
                )
            )
        else:
            df = reader.parquet(base_path).filter(lit(False))
        indexed_df = df.withColumns(
            {"file": _shard_file_path(), "place": col("_metadata.row_index")}
        )
        offsets = broadcast_if_small(
            self.zones.select("file", "first_slot"), max_rows=1_000_000
        )
        slot = (col("first_slot") + col("place")).alias("slot")
        return indexed_df.join(offsets, "file").select(
            "shard", slot, "curve_index", "document"
        )


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    shards: int,
    balance: str = "rows",
    bits: int = BITS_PER_DIMENSION,
) -> CurveShards:
    """Write all rows to a new directory in curve order, split into ``shards`` contiguous ranges.

    Each dimension is quantised by rank into ``2**bits`` cells, nulls first, so it may be skewed and
    of any sortable type. Rows within a cell are ordered by ``doc_id`` and may span shards. Cell and
    shard boundaries are computed on a narrow projection. The texts are shuffled once, into
    partitions of equal byte size, so a large shard has many files.

    Rows with the same cell and id (including null) stay in one shard, in unspecified order; this is
    the only source of imbalance. If there are fewer rows than shards, some shards are empty.

    Args:
        balance: ``rows`` for row counts that differ by at most one, or ``bytes`` for
            ``stored_size`` totals within one document of the mean.
    """
    weights = {"rows": lit(1), "bytes": stored_size(col("text"))}
    if balance not in weights or shards < 1:
        raise ValueError("ask for at least one shard, balanced by 'rows' or by 'bytes'")
    spark = docs.sparkSession
    index_col = unique_name("index")
    partition_id_col = unique_name("origin")
    indexed_df = _with_curve_index(docs, index_col, dimensions, bits)
    shard = equal_weight_bin(
        indexed_df, struct(index_col, "doc_id"), weights[balance], shards
    )

    # Long texts may cluster on the curve, so balance tasks by bytes rather than by row count.
    # The source partition id is a tiebreaker that lets rows with equal keys span several tasks.
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged_df = indexed_df.withColumn(partition_id_col, spark_partition_id())
    task = equal_weight_bin(
        tagged_df,
        struct(index_col, "doc_id", partition_id_col),
        weights["bytes"],
        num_tasks,
    )
    assigned_df = tagged_df.select(
        col(index_col).alias("curve_index"),
        struct(*map(quoted, docs.columns)).alias("document"),
        shard.alias("shard"),
        task.alias("task"),
    )
    partitioned_df = assigned_df.repartitionById(num_tasks, "task").drop("task")
    sorted_df = partitioned_df.sortWithinPartitions(
        "shard", "curve_index", _document_field("doc_id")
    )
    sorted_df.write.parquet(f"{path}/rows", partitionBy="shard", compression="zstd")
    stored_df = spark.read.schema(partitioned_df.schema).parquet(f"{path}/rows")
    _build_zone_maps(stored_df, dimensions).write.parquet(f"{path}/zones")
    layout = {
        "dimensions": list(dimensions),
        "schema": partitioned_df.schema.jsonValue(),
    }
    files.create_json(spark, f"{path}/layout.json", layout)
    return CurveShards(spark, path)


def _document_field(name: str) -> Column:
    return col("document")[name]


def _shard_file_path() -> Column:
    return concat(lit("shard="), "shard", lit("/"), "_metadata.file_name")


def _with_curve_index(
    docs: DataFrame, index_col: str, dimensions: Sequence[str], bits: int
) -> DataFrame:
    quantisers = [
        functools.partial(equal_weight_bin, docs, col(quoted(name)), lit(1), 1 << bits)
        for name in dimensions
    ]
    binned_df = docs.withColumn(
        index_col, array(*run_in_parallel(docs.sparkSession, quantisers))
    )
    coordinates = [col(index_col)[axis] for axis in range(len(dimensions))]
    return binned_df.withColumn(index_col, hilbert_index(coordinates, bits))


def _build_zone_maps(stored_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    sort_key = struct("curve_index", _document_field("doc_id"))
    zones = stored_df.groupBy("shard", _shard_file_path().alias("file")).agg(
        count("*").alias("n_rows"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        struct(
            *(F.min(_document_field(name)).alias(name) for name in dimensions)
        ).alias("lowest"),
        struct(
            *(F.max(_document_field(name)).alias(name) for name in dimensions)
        ).alias("highest"),
    )
    cumulative_window = Window.partitionBy("shard").orderBy("first", "last", "file")
    first_slot = F.sum("n_rows").over(cumulative_window) - col("n_rows")
    return zones.withColumn("first_slot", first_slot).drop("first", "last")
