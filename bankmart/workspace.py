"""Scratch storage for intermediate results that survives executor loss.

Everything is written under the cluster's ``spark.checkpoint.dir``. The library never deletes from
that directory, so configure a retention policy for it.
"""

import logging
import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bankmart.session import session_settings

log = logging.getLogger(__name__)

# Allow more open writers than a boolean has values, so Spark need not sort rows by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bankmart-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, logging it so the output can be found."""
    path = f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"
    log.info("writing to %s", path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so later passes do not recompute it."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def written(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, so the optimizer sees its actual size.

    By contrast, ``checkpoint`` inherits the size estimate of the upstream plan. That can lead to a
    poor join strategy, and the estimate compounds in iterative self-joins.

    Args:
        split_by: a boolean column to partition by, so that filters on it benefit from partition
            pruning. It should be the last column.
    """
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/{unique_name('intermediate')}"
    if split_by is None:
        rows.write.parquet(path)
    else:
        with session_settings(spark, _CONCURRENT_WRITERS_CONF):
            rows.write.partitionBy(split_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, split_by: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame with ``written`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return written(rows.observe(observation, *metric_exprs), split_by), observation.get
