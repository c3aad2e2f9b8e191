"""Write streams to tables with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bankmart.session import session_settings
from bankmart.sources.versioned import Change, Transform, VersionedTables

_BATCHES = "stream_batches"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Unbounded state must be kept on disk and checkpointed incrementally rather than in full.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSink:
    """The output tables, checkpoint location and trigger of one streaming job.

    Attributes:
        interval: the trigger interval, such as ``"1 minute"``. If unset, the job processes all
            available data and stops, to be restarted by a scheduler.
    """

    store: VersionedTables
    interval: str | None = None

    def read(self, table: str) -> DataFrame:
        """Read the committed rows of one of the job's output tables."""
        if self.store.has(table):
            return self.store.read(table)
        return self.store.spark.read.parquet(self._appended(table))

    def append(
        self, stream_df: DataFrame, table: str, conf: dict[str, str] | None = None
    ) -> StreamingQuery:
        """Append the stream to a plain Parquet directory using Spark's built-in file sink."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self._appended(table)
        )
        return self._run(writer, conf or {})

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, Change], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query, committing ``write_batch`` output and progress atomically."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < self.store.progress(_BATCHES):
                # Already committed before a restart. Spark must still run it to update its state.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.store.change(_BATCHES, step=batch_id + 1) as txn:
                write_batch(batch_df, txn)

        return self._run(
            stream_df.writeStream.foreachBatch(commit_batch).outputMode(output_mode), {}
        )

    def keep_summary(
        self, stream_df: DataFrame, table: str, summarise: Transform, combine: Transform
    ) -> StreamingQuery:
        """Append each micro-batch's partial aggregates to a table. No other state is needed.

        The store periodically compacts the partial aggregates, so the cost of a batch scales with
        its own size rather than the table's. ``read_summary`` returns totals as of the last batch.

        Args:
            summarise: aggregates a micro-batch to one row per key.
            combine: merges partial aggregates to one row per key. Must be order-independent.
        """
        return self.start(
            stream_df,
            lambda batch_df, txn: txn.append(table, summarise(batch_df), combine),
        )

    def _appended(self, table: str) -> str:
        return f"{self.store.folder}/{table}"

    def _run(self, writer: DataStreamWriter, conf: dict[str, str]) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(
            self.store.spark, _default_partition_conf(self.store.spark) | conf
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.store.folder}/stream"
            )


def read_summary(store: VersionedTables, table: str, combine: Transform) -> DataFrame:
    """Read a table written by ``keep_summary``, merging partial aggregates to one row per key."""
    snapshot = store.snapshot()
    df = snapshot.read(table)
    return combine(df) if snapshot.pieces(table) > 1 else df


def _default_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Use one state partition per core unless configured. Spark never coalesces them later."""
    configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    return {
        _SHUFFLE_PARTITIONS: configured_partitions
        or str(spark.sparkContext.defaultParallelism)
    }
