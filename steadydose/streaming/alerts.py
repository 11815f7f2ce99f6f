"""Alerts for reminders with no successful refill by their due time.

Time is bucketed into periods as long as the refill window. Each reminder's window then spans the
rest of its own period and the start of the next, so two timestamps determine its status: the
patient's last refill in that period and their first in the next. This avoids a pairwise join of
reminders and refills. Both tables are partitioned by period, so a batch reads and rewrites only the
partitions its events affect.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit, when
from pyspark.sql.streaming import StreamingQuery

from steadydose.functions import events as ev
from steadydose.functions.temporal import (
    TimestampLike,
    timestamp_literal,
    whole_seconds,
)
from steadydose.operators.activity import dated, filter_patient_events
from steadydose.operators.joins import skew_join
from steadydose.sources.scratch import materialize
from steadydose.sources.warehouse import Warehouse, get_partition_ids
from steadydose.streaming.runner import batch_label, rereads_batch, start

OPEN_REMINDERS = "open_reminders"
REFILL_PERIODS = "refill_periods"

_PERIOD_KEY = ("patient_id", "period")
_REMINDER_COLUMNS = (
    "reminder_id",
    "patient_id",
    "channel",
    "reminder_time",
    "due_time",
)


def keep_open_reminders(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Start a query that maintains ``open_reminders``.

    A successful refill clears every reminder for that patient that precedes it and is not yet
    overdue in event time, regardless of arrival order. Duplicate events produce the same rows, so
    no deduplication state is needed.
    """
    relevant_events = dated(
        filter_patient_events(events).filter(
            ev.is_reminder() | ev.is_successful_refill()
        )
    )
    seconds = whole_seconds(timestamp_literal(datetime.min), col("event_time"))
    bucketed_events = relevant_events.select(
        "id",
        "patient_id",
        "channel",
        "event_time",
        floor(seconds / within.total_seconds()).alias("period"),
        ev.is_reminder().alias("is_reminder"),
    )

    @rereads_batch
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        version = lit(batch_id).cast("bigint")
        reminder_events = batch_df.filter("is_reminder")
        period = col("period")
        reminders = _select_reminders(reminder_events, within).withColumn(
            "is_open", lit(False)
        )
        refills = new_refills = _aggregate_refill_periods(
            batch_df.filter(~col("is_reminder"))
        )
        if warehouse.exists(OPEN_REMINDERS):
            periods = get_partition_ids(batch_df, explode(array(period, period - 1)))
            affected_reminders = _filter_by_period_keys(
                warehouse.read(OPEN_REMINDERS, periods), new_refills
            )
            reminders = reminders.unionByName(
                affected_reminders.withColumn("is_open", lit(True))
            )
            period_keys = reminder_events.select(*_PERIOD_KEY).union(
                new_refills.select(*_PERIOD_KEY)
            )
            existing_refills = _filter_by_period_keys(
                warehouse.read(REFILL_PERIODS, periods), period_keys
            )
            refills = (
                existing_refills.unionByName(new_refills)
                .groupBy(*_PERIOD_KEY)
                .agg(*_refill_boundary_aggregates())
            )
        refills = materialize(refills)
        warehouse.merge(
            REFILL_PERIODS, refills, _PERIOD_KEY, version, label=label, part=period
        )

        reminders_with_refills = skew_join(reminders, refills, _PERIOD_KEY)
        status_changed = when(col("is_open"), _is_cleared()).otherwise(~_is_cleared())
        warehouse.merge(
            OPEN_REMINDERS,
            reminders_with_refills.filter(status_changed),
            [*_PERIOD_KEY, "reminder_id"],
            version,
            removed=col("is_open"),
            columns=[*_REMINDER_COLUMNS, "period"],
            label=label,
            part=period,
        )

    return start(bucketed_events, warehouse, OPEN_REMINDERS, write_batch, every)


def get_due_alerts(warehouse: Warehouse, as_of: TimestampLike) -> DataFrame:
    """Return the open reminders that are due at or before ``as_of``."""
    due_reminders = warehouse.read(OPEN_REMINDERS).filter(
        col("due_time") <= timestamp_literal(as_of)
    )
    return due_reminders.select(*_REMINDER_COLUMNS)


def _select_reminders(events: DataFrame, within: timedelta) -> DataFrame:
    return events.select(
        col("id").alias("reminder_id"),
        *_PERIOD_KEY,
        "channel",
        col("event_time").alias("reminder_time"),
        (col("event_time") + lit(within)).alias("due_time"),
    ).distinct()


def _aggregate_refill_periods(refills: DataFrame) -> DataFrame:
    """Return each patient's last refill time in each period and first in the following period."""
    target_period = explode(array("period", col("period") - 1)).alias("served")
    is_same_period = col("served") == col("period")
    candidate_refills = refills.select("*", target_period).select(
        "patient_id",
        col("served").alias("period"),
        when(is_same_period, col("event_time")).alias("last_in_period"),
        when(~is_same_period, col("event_time")).alias("first_in_next"),
    )
    return candidate_refills.groupBy(*_PERIOD_KEY).agg(*_refill_boundary_aggregates())


def _refill_boundary_aggregates() -> list[Column]:
    return [
        F.max("last_in_period").alias("last_in_period"),
        F.min("first_in_next").alias("first_in_next"),
    ]


def _filter_by_period_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return skew_join(df, keys_df.select(*_PERIOD_KEY).distinct(), _PERIOD_KEY, "semi")


def _is_cleared() -> Column:
    refilled_in_period = col("last_in_period") > col("reminder_time")
    refilled_in_next_period = col("first_in_next") <= col("due_time")
    return coalesce(refilled_in_period | refilled_in_next_period, lit(False))
