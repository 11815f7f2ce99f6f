"""Sessionization of patient events that may arrive out of order.

Spark's session windows require a watermark, which drops late events, and process a whole account in
one task. Instead, sessions are stored as intervals, and each batch merges with those it affects.
The table is partitioned by week, so a batch reads and rewrites only the weeks its events affect.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, floor, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from steadydose.functions import events as ev
from steadydose.functions.numeric import flag
from steadydose.functions.temporal import timestamp_literal, whole_seconds
from steadydose.operators.activity import dated, filter_patient_events
from steadydose.operators.joins import skew_join
from steadydose.sources.warehouse import Warehouse, get_partition_ids
from steadydose.streaming.runner import batch_label, rereads_batch, start
from steadydose.streaming.sources import deduplicate_events

ACTIVITY_SESSIONS = "activity_sessions"

_KEY_COLUMNS = ("patient_id", "session_start", "session_end")
_COUNT_COLUMNS = ("event_count", "failed_checks", "refills")

_WEEK = timedelta(days=7)
# Sessions longer than a day are rare (shared accounts) and go in a dedicated partition.
_DAY = timedelta(days=1)
_LONG_SESSIONS_PARTITION = -1


def keep_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Start a query that maintains ``activity_sessions``.

    A new session begins after more than ``gap`` of inactivity.
    """
    event_intervals = dated(filter_patient_events(events)).select(
        "id",
        "patient_id",
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).alias("event_count"),
        flag(ev.is_failed_check()).alias("failed_checks"),
        flag(ev.is_refill()).alias("refills"),
    )

    @rereads_batch
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = _pieces(batch_df, gap).withColumn("is_stored", lit(False))
        if warehouse.exists(ACTIVITY_SESSIONS):
            stored_sessions = _find_extendable_sessions(warehouse, batch_df, gap)
            partial_sessions = partial_sessions.unionByName(
                stored_sessions.withColumn("is_stored", lit(True))
            )
        warehouse.merge(
            ACTIVITY_SESSIONS,
            _compute_session_changes(partial_sessions, gap),
            _KEY_COLUMNS,
            version=lit(batch_id).cast("bigint"),
            removed=col("is_absorbed"),
            columns=[*_KEY_COLUMNS, *_COUNT_COLUMNS],
            label=batch_label(batch_id),
            part=when(_is_long_session(), _LONG_SESSIONS_PARTITION).otherwise(
                _time_bucket(col("session_start"), _WEEK)
            ),
        )

    return start(
        deduplicate_events(event_intervals),
        warehouse,
        ACTIVITY_SESSIONS,
        write_batch,
        every,
    )


def _pieces(event_intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events into partial sessions by patient and time bucket of length ``gap``.

    Events in the same bucket always share a session, so even a busy account has one row per bucket.
    """
    partial_sessions = event_intervals.groupBy(
        "patient_id", _time_bucket(col("session_start"), gap).alias("slot")
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    return partial_sessions.drop("slot")


def _time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    return floor(
        whole_seconds(timestamp_literal(datetime.min), timestamp)
        / int(bucket_size.total_seconds())
    )


def _is_long_session() -> Column:
    return col("session_end") - col("session_start") > lit(_DAY)


def _find_extendable_sessions(
    warehouse: Warehouse, event_intervals: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions that new events for the same patient could extend.

    Candidates are long sessions and those starting up to about a day before an event, so even for a
    shared account the result is limited to the days around the batch's events.
    """

    def candidate_buckets(bucket_size: timedelta) -> Column:
        event_time = col("session_start")
        first_bucket = _time_bucket(event_time - lit(_DAY + gap), bucket_size)
        last_bucket = _time_bucket(event_time + lit(gap), bucket_size)
        return explode(
            concat(sequence(first_bucket, last_bucket), lit([_LONG_SESSIONS_PARTITION]))
        )

    sessions = warehouse.read(
        ACTIVITY_SESSIONS, get_partition_ids(event_intervals, candidate_buckets(_WEEK))
    )
    day_bucket = when(_is_long_session(), _LONG_SESSIONS_PARTITION).otherwise(
        _time_bucket(col("session_start"), _DAY)
    )
    join_keys_df = event_intervals.select(
        "patient_id", candidate_buckets(_DAY).alias("day")
    ).distinct()
    return skew_join(
        sessions.withColumn("day", day_bucket),
        join_keys_df,
        join_keys_df.columns,
        "semi",
    ).drop("day")


def _compute_session_changes(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Return upserts for sessions with new events and deletes for the sessions they supersede."""
    patient_window = Window.partitionBy("patient_id").orderBy(
        "session_start", "is_stored"
    )
    previous_max_end = F.max("session_end").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_session = flag(col("session_start") - previous_max_end > lit(gap))
    sessionized_df = partial_sessions.withColumn(
        "after_pause", starts_new_session
    ).withColumn("session_no", F.sum("after_pause").over(patient_window))

    session_window = Window.partitionBy("patient_id", "session_no")
    start_time = F.min("session_start").over(session_window)
    end_time = F.max("session_end").over(session_window)
    first_new_start = F.min(when(~col("is_stored"), col("session_start"))).over(
        session_window
    )
    is_extended = (start_time < col("session_start")) | (end_time > col("session_end"))
    # The first new row in each session emits the upsert. A stored row emits only its own delete.
    is_stored = col("is_stored")
    should_emit = when(is_stored, is_extended).otherwise(
        col("session_start") == first_new_start
    )
    return sessionized_df.select(
        "patient_id",
        when(is_stored, col("session_start"))
        .otherwise(start_time)
        .alias("session_start"),
        when(is_stored, col("session_end")).otherwise(end_time).alias("session_end"),
        *(F.sum(name).over(session_window).alias(name) for name in _COUNT_COLUMNS),
        is_stored.alias("is_absorbed"),
        should_emit.alias("reports"),
    ).filter("reports")
