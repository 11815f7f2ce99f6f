"""Daily counts per channel, aggregated from the activity stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from steadydose.functions import events as ev
from steadydose.operators.activity import dated
from steadydose.sources.warehouse import Warehouse
from steadydose.streaming.runner import batch_label, start
from steadydose.streaming.sources import deduplicate_events

DAILY_ACTIVITY = "daily_activity"


def keep_daily_activity(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``daily_activity`` by event date, however late events arrive."""
    key_columns = ["event_date", "channel"]
    count_conditions = {
        "refills": ev.is_refill(),
        "reminders": ev.is_reminder(),
        "ignored_reminders": ev.is_ignored_reminder(),
        "coverage_checks": ev.is_coverage_check(),
        "failed_checks": ev.is_failed_check(),
    }
    flagged_events = dated(events).select(
        "id",
        col("event_time").cast("date").alias("event_date"),
        ev.channel().alias("channel"),
        ev.session_seconds().alias("seconds"),
        *(condition.alias(name) for name, condition in count_conditions.items()),
    )
    daily_counts = (
        deduplicate_events(flagged_events)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("event_count"),
            *(count_if(name).alias(name) for name in count_conditions),
            F.sum("seconds").alias("session_seconds"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = lit(batch_id).cast("bigint")
        warehouse.merge(
            DAILY_ACTIVITY, batch_df, key_columns, version, label=batch_label(batch_id)
        )

    return start(daily_counts, warehouse, DAILY_ACTIVITY, write_batch, every)
