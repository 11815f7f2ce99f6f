"""Cleaning, flagging and ordering of activity log events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct

from steadydose.functions import events as ev
from steadydose.functions.numeric import flag
from steadydose.functions.temporal import TimestampLike, timestamp_literal, whole_days
from steadydose.operators.ordering import with_row_numbers

# Default age in days for events without a valid timestamp.
UNDATED_AGE_DAYS = 90


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null for undated events."""
    return events.withColumn("event_time", ev.event_time())


def filter_patient_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``patient_id``, whether or not the patient is registered."""
    return events.filter(col("patient_id").isNotNull())


def dated(events: DataFrame) -> DataFrame:
    """Add ``event_time`` and keep only events with a parseable timestamp."""
    # Predicate pushdown would inline a plain expression into the filter and parse each timestamp
    # twice. Spark does not push the filter through a generator.
    parsed = events.withColumn("event_time", explode(array(ev.event_time())))
    return parsed.filter(col("event_time").isNotNull())


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event with ``id`` and ``columns``. Rows sharing an id are duplicates.

    Projecting first keeps long text out of the shuffle, and duplicates are combined map-side.
    """
    return events.select("id", *columns).distinct()


def recency_sort_keys() -> list[Column]:
    """Return sort keys that order events from earliest to latest.

    Undated events sort after all dated ones, and the highest id counts as latest in a tie.
    """
    return [col("event_time").isNull().alias("undated"), col("event_time"), col("id")]


def build_event_features(
    events: DataFrame, as_of: TimestampLike, *extra_cols: Column | str
) -> DataFrame:
    """Build per-event features: imputed values, 0/1 flags and age in days at ``as_of``.

    Events after ``as_of`` have negative ages. ``extra_cols`` selects additional raw event columns.
    """
    age = whole_days(col("event_time"), timestamp_literal(as_of))
    return with_event_time(events).select(
        "id",
        "patient_id",
        "event_time",
        ev.supplied_days().alias("supply_days"),
        ev.prescribed_days().alias("prescribed_medication_days"),
        ev.session_seconds().alias("session_duration"),
        ev.attempts().alias("attempt_count"),
        flag(ev.is_answered()).alias("refill_reminder_response"),
        (ev.prescribed_days().cast("bigint") - ev.supplied_days()).alias("days_diff"),
        flag(ev.is_short_refill()).alias("short_refill"),
        flag(ev.is_coverage_check()).alias("coverage_check"),
        flag(ev.is_failed_check()).alias("coverage_check_fail"),
        flag(ev.is_reminder()).alias("reminder_event"),
        flag(ev.is_ignored_reminder()).alias("reminder_ignored"),
        flag(ev.is_refill()).alias("is_refill"),
        coalesce(age, lit(UNDATED_AGE_DAYS)).alias("days_since_last"),
        flag(ev.is_short_supply()).alias("supply_short"),
        ev.adherence_ratio().alias("adherence_ratio"),
        *extra_cols,
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each patient's latest event by :func:`recency_sort_keys`, with its ``event_time``."""
    parsed = with_event_time(filter_patient_events(events))
    payload_cols = [name for name in events.columns if name not in ("id", "patient_id")]
    latest = parsed.groupBy("patient_id").agg(
        F.max(struct(*recency_sort_keys(), *payload_cols)).alias("event")
    )
    return latest.select("patient_id", "event.*").select(*parsed.columns)


def build_event_timeline(events: DataFrame) -> DataFrame:
    """Assign global and per-patient row numbers, ordered by patient, time and id.

    Rows without a patient sort last, as do undated events within each patient.
    """
    keyed = with_event_time(events).select(
        col("patient_id").isNull().alias("no_patient"),
        "patient_id",
        *recency_sort_keys(),
        "event_type",
    )
    numbered = with_row_numbers(
        keyed, ["no_patient", "patient_id"], ["undated", "event_time", "id"]
    )
    return numbered.select(
        "row_no",
        "patient_id",
        col("group_row_no").alias("patient_row_no"),
        "id",
        "event_time",
        "event_type",
    )
