"""Helpers for starting and resuming streaming queries.

Records may arrive months late and must not be dropped, so no job sets a watermark. State is stored
off-heap in RocksDB or in warehouse tables. Each micro-batch writes only the files it changes and
commits them under its label, which makes retries after a failure idempotent.
"""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from steadydose.session import is_local, session_settings, shuffle_partitions
from steadydose.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

# State store settings used unless the session overrides them.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily changes the session config, so queries must start one at a time.
_query_start_lock = threading.Lock()


def batch_label(batch_id: int) -> str:
    """Return the commit label for a micro-batch."""
    return f"batch-{batch_id}"


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    store: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``store`` with each micro-batch's new or updated rows and its ID.

    ``store`` must write ``table`` last, under the batch's label. ``every`` is the trigger interval,
    such as ``"1 minute"``. If omitted, the query processes all available data and stops.
    Checkpoints are stored in the warehouse, so restarting with the same one resumes the query.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.holds(table, batch_label(batch_id)):
            # The batch is already committed, but must still be consumed to update the state store.
            batch_df.count()
        else:
            store(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _query_start_lock, session_settings(
        stream_df.sparkSession, _state_settings(stream_df.sparkSession)
    ):
        return (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation", (warehouse.folder / "checkpoints" / table).path
            )
            .trigger(**trigger)
            .foreachBatch(write_batch_once)
            .start()
        )


def rereads_batch(store: BatchWriter) -> BatchWriter:
    """Wrap a writer to fully cache each batch, so that repeated reads do not recompute it."""

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_df.count()
            store(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return write_cached_batch


def _state_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        name: spark.conf.get(name, default) for name, default in STATE_DEFAULTS.items()
    }
    if is_local(spark):
        # Every batch commits a state store per partition, so use at most one per core locally.
        num_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings
