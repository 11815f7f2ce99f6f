"""Adherence metrics derived from deduplicated refill events.

A *fill* is a timestamped, successful refill that supplied at least one day of medicine.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from steadydose.functions import events as ev
from steadydose.functions.temporal import (
    TimestampLike,
    timestamp_literal,
    month_start,
    whole_days,
    whole_seconds,
)
from steadydose.operators.activity import (
    dated,
    filter_patient_events,
    deduplicate_events,
)
from steadydose.operators.income import with_income_band
from steadydose.operators.ordering import with_nearest_non_null


def get_fills(events: DataFrame) -> DataFrame:
    """Return one row per fill with ``id``, ``patient_id``, ``event_time`` and ``supply_days``."""
    fills = dated(filter_patient_events(events).filter(ev.is_fill()))
    return deduplicate_events(fills, "patient_id", "event_time", "supply_days")


def refill_gaps(events: DataFrame) -> DataFrame:
    """Compute the days between consecutive fills and the gap beyond the earlier fill's supply."""
    fills = get_fills(events).withColumn("fill_date", col("event_time").cast("date"))
    fill = struct("id", "fill_date", "supply_days")
    fill_pairs = with_nearest_non_null(
        fills, "patient_id", ["event_time", "id"], fill, "previous"
    )
    days_between = datediff("fill_date", "previous.fill_date").cast("bigint")
    return fill_pairs.select(
        "id",
        "patient_id",
        "fill_date",
        "supply_days",
        col("previous.id").alias("previous_id"),
        days_between.alias("days_between"),
        (days_between - col("previous.supply_days")).alias("gap_days"),
    )


def reminder_to_refill(
    events: DataFrame, max_wait: timedelta = timedelta(days=7)
) -> DataFrame:
    """Match each reminder to the patient's next refill, of any outcome, within ``max_wait``."""
    relevant_events = filter_patient_events(events).filter(
        ev.is_reminder() | ev.is_refill()
    )
    deduped = deduplicate_events(
        dated(relevant_events),
        "patient_id",
        "event_time",
        ev.is_reminder().alias("is_reminder"),
        ev.is_answered().alias("answered"),
    )
    # Refills sort before reminders on timestamp ties, so only strictly later refills match.
    sort_keys = ["event_time", "is_reminder", "id"]
    refill = when(~col("is_reminder"), struct("id", "event_time"))
    matched = with_nearest_non_null(
        deduped, "patient_id", sort_keys, refill, "next", after=True
    )

    reminder_time = col("event_time")
    refill_time = col("next.event_time")
    is_in_window = refill_time - reminder_time <= lit(max_wait)
    return matched.filter("is_reminder").select(
        col("id").alias("reminder_id"),
        "patient_id",
        reminder_time.alias("reminder_time"),
        "answered",
        when(is_in_window, col("next.id")).alias("refill_id"),
        when(is_in_window, whole_seconds(reminder_time, refill_time)).alias(
            "wait_seconds"
        ),
    )


def refills_after_coverage_check(events: DataFrame) -> DataFrame:
    """Compute the monthly short refill rate by the result of the patient's last coverage check."""
    relevant_events = filter_patient_events(events).filter(
        ev.is_coverage_check() | ev.is_refill()
    )
    check_result = when(ev.is_failed_check(), "failed").when(
        ev.is_coverage_check(), "other"
    )
    deduped = deduplicate_events(
        dated(relevant_events),
        "patient_id",
        "event_time",
        ev.is_refill().alias("is_refill"),
        ev.is_short_refill().alias("is_short"),
        check_result.alias("result"),
    )
    # Checks sort before refills on timestamp ties, so a simultaneous check also matches.
    sort_keys = ["event_time", "is_refill", "id"]
    matched = with_nearest_non_null(
        deduped, "patient_id", sort_keys, col("result"), "last_check"
    )
    grouped = matched.filter("is_refill").groupBy(
        month_start(col("event_time")).alias("month_start"),
        coalesce("last_check", lit("none")).alias("last_check"),
    )
    return grouped.agg(*_short_refill_metrics(count("*"), count_if("is_short")))


def short_supply_by_income(
    patients: DataFrame, events: DataFrame, bands: DataFrame
) -> DataFrame:
    """Compute the short refill rate per income band, both pooled and averaged by patient.

    A patient registered in multiple bands is assigned to the lowest.
    """
    grades = (
        with_income_band(patients, bands)
        .groupBy(col("id").alias("patient_id"))
        .agg(F.min("grade").alias("grade"))
    )
    refills = deduplicate_events(
        filter_patient_events(events).filter(ev.is_refill()),
        "patient_id",
        ev.is_short_refill().alias("short"),
    )
    per_patient = refills.groupBy("patient_id").agg(
        *_short_refill_metrics(count("*"), count_if("short"))
    )
    return (
        per_patient.join(grades, "patient_id")
        .groupBy("grade")
        .agg(
            count("*").alias("patients"),
            *_short_refill_metrics(F.sum("refills"), F.sum("short_refills")),
            avg("short_rate").alias("mean_patient_short_rate"),
        )
    )


def lapsed_patients(
    patients: DataFrame,
    events: DataFrame,
    as_of: TimestampLike,
    lookback: timedelta = timedelta(days=90),
) -> DataFrame:
    """Return the last fill and most used channel of chronic patients without a recent fill."""
    past_events = dated(filter_patient_events(events)).filter(
        col("event_time") < timestamp_literal(as_of)
    )
    deduped = deduplicate_events(
        past_events,
        "patient_id",
        nullif(ev.channel(), lit("")).alias("channel"),
        when(ev.is_fill(), col("event_time")).alias("fill_time"),
    )
    by_channel = deduped.groupBy("patient_id", "channel").agg(
        count("channel").alias("uses"), F.max("fill_time").alias("fill_time")
    )
    by_patient = by_channel.groupBy(col("patient_id").alias("id")).agg(
        F.max("fill_time").alias("last_fill"),
        min_by("channel", struct(-col("uses"), "channel")).alias("usual_channel"),
    )

    chronic_ids = (
        patients.filter(col("patient_condition") == "chronic").select("id").dropna()
    )
    last_fill = col("last_fill")
    lapsed = (
        chronic_ids.distinct()
        .join(by_patient, "id", "left")
        .filter(
            last_fill.isNull() | (last_fill < timestamp_literal(as_of) - lit(lookback))
        )
    )
    days_since_fill = whole_days(last_fill, timestamp_literal(as_of)).alias(
        "days_since_fill"
    )
    return lapsed.select("id", last_fill, days_since_fill, "usual_channel")


def _short_refill_metrics(refill_count: Column, short_count: Column) -> list[Column]:
    return [
        refill_count.alias("refills"),
        short_count.alias("short_refills"),
        (short_count / refill_count).alias("short_rate"),
    ]
