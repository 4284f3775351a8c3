"""Streaming query runner that commits each micro-batch to the store exactly once."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenderloom.session import changed_settings, is_local
from tenderloom.settings import Run
from tenderloom.sources.store import ConcurrentModificationError, Step, Store

BatchWriter = Callable[[DataFrame, Store, Step], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State is unbounded, so keep it on disk in RocksDB and use changelog checkpointing.
# Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    Attributes:
        every: Processing-time interval, such as "2 minutes", at which the query checks for new
            files until stopped. If omitted, the query processes all available files and terminates.
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def batch_time(self, run: Run) -> datetime:
        """Return the micro-batch timestamp: the current time if `every` is set, otherwise `run.as_of`."""
        return datetime.now(timezone.utc) if self.every else run.as_of


def run_stream(
    name: str,
    df: DataFrame,
    write_batch: BatchWriter,
    store: Store,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> Store:
    """Call `write_batch` on each micro-batch of `df`, and return a store snapshot once the query terminates.

    `write_batch` receives a fresh snapshot each time, so it sees commits from other jobs. Spark may
    replay the last batch after a restart; a batch that was already committed is not written again.
    """
    spark = store.spark
    data_dir = store.data_dir
    root = store.root

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        while True:
            snapshot = Store(batch.sparkSession, data_dir, root)
            step = snapshot.step(name, str(batch_id))
            if step.done:
                # The batch must still be consumed so that Spark's state store advances.
                return batch.write.format("noop").mode("append").save()
            # On a write conflict, retry the batch against the latest snapshot.
            with suppress(ConcurrentModificationError):
                write_batch(batch, snapshot, step)
                return step.commit()

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    query = _start_query(
        spark, writer.option("checkpointLocation", f"{root}/_streams/{name}")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Store(spark, data_dir, root)


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query under temporary config overrides. The query keeps a copy of the session config at startup."""
    overrides = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    if is_local(spark):
        # Each partition has its own state stores, so in local mode more than one partition per core only adds overhead.
        overrides[_SHUFFLE_PARTITIONS_KEY] = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
    with changed_settings(spark, overrides):
        return writer.start()
