"""Repartition large files and large groups that would otherwise run in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from bankmart.workspace import checkpoint

SLICE_COLUMN = "_slice"


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it would otherwise leave most cores idle.

    This is worthwhile before expensive per-row work, such as parsing a few non-splittable files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def with_ordered_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition into evenly sized slices and add the partition ID as ``SLICE_COLUMN``.

    With the group key first in ``order_by``, a window over (key, slice) never holds more than one
    partition of rows, however large the group. A slice's offset within its group is then the sum
    of the totals of the group's preceding slices.

    Spark resamples the range boundaries on each evaluation, so the result is checkpointed.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )
