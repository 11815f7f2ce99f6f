"""How patients use the service: reminders, coverage checks and reach. Copies count once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    hour,
    lag,
    lead,
    least,
    posexplode,
    unix_date,
)

from steadydose.functions import events as ev
from steadydose.functions.temporal import month_start
from steadydose.operators.activity import (
    dated,
    filter_patient_events,
    deduplicate_events,
)


def reminder_response(events: DataFrame) -> DataFrame:
    """Per channel and hour of the day: reminders sent, answered, and patients reached."""
    reminders = deduplicate_events(
        events.filter(ev.is_reminder()),
        "patient_id",
        ev.channel().alias("channel"),
        hour(ev.event_time()).alias("hour_of_day"),
        ev.is_answered().alias("is_answered"),
    )
    return reminders.groupBy("channel", "hour_of_day").agg(
        count("*").alias("reminders"),
        count_if("is_answered").alias("answered"),
        (count_if("is_answered") / count("*")).alias("response_rate"),
        count_distinct("patient_id").alias("patients"),
    )


def coverage_outcomes(events: DataFrame) -> DataFrame:
    """Per month and channel: how coverage checks ended, and how many tries they took."""
    checks = deduplicate_events(
        events.filter(ev.is_coverage_check()),
        month_start(ev.event_time()).alias("month_start"),
        ev.channel().alias("channel"),
        ev.attempts().alias("attempts"),
        *(
            ev.has_outcome(name).alias(name)
            for name in ("success", "failed", "abandoned")
        ),
    )
    succeeded, failed, abandoned = map(count_if, ("success", "failed", "abandoned"))
    return checks.groupBy("month_start", "channel").agg(
        count("*").alias("checks"),
        succeeded.alias("succeeded"),
        failed.alias("failed"),
        abandoned.alias("abandoned"),
        (count("*") - succeeded - failed - abandoned).alias("other_outcomes"),
        ((failed + abandoned) / count("*")).alias("fail_rate"),
        avg("attempts").alias("mean_attempts"),
    )


def rolling_active_patients(
    events: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Per day with activity: new patients, and distinct patients over each trailing span of days.

    Counts are exact without repeating a patient for every day of a span. A patient enters a span's
    count on an active day and leaves it when the span has passed or their next active day takes
    over, so each count is a running total of entries and exits. Every window here holds at most
    one row per calendar day.
    """
    day = unix_date(col("event_time").cast("date")).alias("day")
    active = dated(filter_patient_events(events)).select("patient_id", day).distinct()

    history = Window.partitionBy("patient_id").orderBy("day")
    leaves = [least(col("day") + span, lead("day").over(history)) for span in spans]
    moves = active.select(
        lag("day").over(history).isNull().alias("is_first"),
        array("day", *leaves).alias("days"),
    ).select("is_first", posexplode("days").alias("move", "day"))

    enters = col("move") == 0
    daily = moves.groupBy("day").agg(
        count_if(enters & col("is_first")).alias("first_seen"),
        count_if(enters).alias("active_1_day"),
        *(
            count_if(col("move") == n).alias(f"left_{span}")
            for n, span in enumerate(spans, 1)
        ),
    )

    def active_within(span: int) -> Column:
        change = col("active_1_day") - col(f"left_{span}")
        return F.sum(change).over(Window.orderBy("day")).alias(f"active_{span}_days")

    counts = daily.select(
        date_from_unix_date("day").alias("activity_date"),
        "first_seen",
        "active_1_day",
        *map(active_within, spans),
    )
    return counts.filter(col("active_1_day") > 0)
