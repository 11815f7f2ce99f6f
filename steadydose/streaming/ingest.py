"""Exactly-once ingestion of the activity stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from steadydose.operators.activity import with_event_time
from steadydose.sources.loader import quarantine_table_name
from steadydose.sources.warehouse import APPEND, Warehouse
from steadydose.streaming.runner import batch_label, rereads_batch, start
from steadydose.streaming.sources import deduplicate_events

DATED_EVENTS = "dated_events"


def ingest_events(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends new events, with their event time and date, to ``dated_events``.

    Events without an event time go to its quarantine table. Both outputs are deduplicated.
    """

    @rereads_batch
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        has_event_time = col("event_time").isNotNull()
        quarantined_events = batch_df.filter(~has_event_time).select(*events.columns)
        warehouse.write(
            quarantine_table_name(DATED_EVENTS), quarantined_events, APPEND, label
        )
        warehouse.write(DATED_EVENTS, batch_df.filter(has_event_time), APPEND, label)

    unique_events = with_event_time(deduplicate_events(events))
    unique_events = unique_events.withColumn(
        "event_date", col("event_time").cast("date")
    )
    return start(unique_events, warehouse, DATED_EVENTS, write_batch, every)
