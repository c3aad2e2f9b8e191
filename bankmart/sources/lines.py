"""Assign line numbers in text files that are split into blocks and read in parallel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from bankmart.operators.joins import broadcast_if_small
from bankmart.workspace import checkpoint

# The columns that identify a block.
BLOCK_KEYS = ["file_path", "file_block_start"]


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines of each file in a text scan.

    Returns ``line_no``, ``line_text``, the ``BLOCK_KEYS`` columns and ``file_modification_time``.
    A line's number is its position in its block plus the line counts of the file's preceding
    blocks, so no file has to be sorted or shuffled to a single task.
    """
    # Checkpoint the lines because Spark recomputes file splits for each scan.
    lines_df = checkpoint(
        text_df.select(
            *(f"_metadata.{name}" for name in (*BLOCK_KEYS, "file_modification_time")),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offset = (
        F.sum(count("*")).over(cumulative_window) - count("*") - F.min("position") + 1
    )
    offsets_df = checkpoint(lines_df.groupBy(*BLOCK_KEYS).agg(offset.alias("shift")))
    return (
        lines_df.join(broadcast_if_small(offsets_df), BLOCK_KEYS)
        .withColumn("line_no", col("position") + col("shift"))
        .drop("position", "shift")
    )
