"""The main scoring model: four behaviour scores from events, blended with demographics.

Events are aggregated to one small row per patient before the join to the patients table. The
aggregates are sums and one maximum, so they support map-side partial aggregation regardless of
skew, and the same aggregates serve batch runs, streams and backfills.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from steadydose.functions import scores
from steadydose.functions.numeric import flag
from steadydose.functions.temporal import TimestampLike, timestamp_literal
from steadydose.operators.activity import (
    build_event_features,
    recency_sort_keys,
    filter_patient_events,
)
from steadydose.operators.joins import many_to_many_join, skew_join
from steadydose.schemas import (
    ADHERENCE,
    AWARENESS,
    BEHAVIOUR_SCORES,
    COVERAGE_CONFUSION,
    DEMOGRAPHIC,
    MATRIX_SCORES,
    PRICE_SENSITIVITY,
    REFILL_REMINDER,
)
from steadydose.sources.scratch import materialize

# Maps each additive total to the event feature that it sums.
SUMMED_FEATURES = {
    "short_refills": "short_refill",
    "checks": "coverage_check",
    "failed_checks": "coverage_check_fail",
    "ignored_reminders": "reminder_ignored",
    "age_days": "days_since_last",
}


def history_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce event features to the model's inputs."""
    # Session duration and response also break ties between events with duplicate or null ids.
    event = struct(
        *recency_sort_keys(),
        "session_duration",
        "refill_reminder_response",
        "days_since_last",
    )
    return [
        count("*").alias("events_seen"),
        *(F.sum(feature).alias(name) for name, feature in SUMMED_FEATURES.items()),
        F.max(event).alias("latest"),
    ]


def aggregate_history(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Aggregate events per patient ``id`` without deduplicating. Supports streaming input."""
    features = build_event_features(filter_patient_events(events), as_of)
    totals = features.groupBy("patient_id").agg(*history_aggregates())
    return totals.withColumnRenamed("patient_id", "id")


def history_metric_columns() -> dict[str, Column]:
    """Return metrics derived from history totals. Rates and mean age are over all event types."""
    return {
        "short_refill_count": col("short_refills"),
        "coverage_check_attempts": col("checks"),
        "coverage_check_fail_rate": col("failed_checks") / col("events_seen"),
        "reminder_ignore_rate": col("ignored_reminders") / col("events_seen"),
        "avg_reminder_response_delay": col("age_days") / col("events_seen"),
    }


def behaviour_score_columns(grade: Column) -> dict[str, Column]:
    """Return the four behaviour score expressions, which are null where the totals are null."""
    metrics = history_metric_columns()
    return {
        PRICE_SENSITIVITY: scores.price_sensitivity(
            grade, metrics["short_refill_count"]
        ),
        AWARENESS: scores.awareness(
            col("latest.days_since_last"),
            col("latest.session_duration"),
            col("latest.refill_reminder_response"),
        ),
        COVERAGE_CONFUSION: scores.coverage_confusion(
            metrics["coverage_check_attempts"], metrics["coverage_check_fail_rate"]
        ),
        REFILL_REMINDER: scores.refill_reminder(
            metrics["reminder_ignore_rate"], metrics["avg_reminder_response_delay"]
        ),
    }


def with_behaviour_scores(
    patients: DataFrame, events: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Add the four behaviour scores to patient rows. Patients without events get nulls."""
    patients = patients.drop(*MATRIX_SCORES)
    joined = skew_join(patients, aggregate_history(events, as_of), "id")
    scored = joined.withColumns(behaviour_score_columns(scores.grade_number()))
    return scored.select(*patients.columns, *BEHAVIOUR_SCORES)


def with_demographic_score(patients: DataFrame) -> DataFrame:
    """Add ``demographic_score`` to patient rows."""
    return patients.withColumn(DEMOGRAPHIC, scores.demographic())


def with_adherence(scored: DataFrame) -> DataFrame:
    """Add ``demographic_score`` and ``adherence_score`` to patient rows with behaviour scores."""
    adherence_score = scores.adherence(col(DEMOGRAPHIC))
    return with_demographic_score(scored).withColumn(ADHERENCE, adherence_score)


def patient_matrix(
    patients: DataFrame, events: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Build the score table: every patient row, unchanged, with its five scores."""
    return with_adherence(with_behaviour_scores(patients, events, as_of)).drop(
        DEMOGRAPHIC
    )


def patient_event_measures(
    patients: DataFrame, events: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Join patient rows to their events, adding metrics over each patient's full history."""
    metrics = aggregate_history(events, as_of).select(
        "id", *(column.alias(name) for name, column in history_metric_columns().items())
    )
    patient_attrs = patients.select(
        "id", "state", scores.grade_number().alias("grade_number")
    )
    joined = skew_join(patient_attrs, metrics, "id", "inner").withColumnRenamed(
        "id", "patient_id"
    )
    event_ids = events.select("patient_id", col("id").alias("event_id"))
    return many_to_many_join(event_ids, materialize(joined), "patient_id")


def score_history(
    patients: DataFrame, events: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute every patient row's five scores as of each date, using only earlier events.

    The event log is scanned once, regardless of the number of dates.
    """
    if not dates:
        raise ValueError("A score history needs at least one date")
    dates = sorted(set(dates))
    totals = _aggregate_history_by_date(events, dates)
    entry = struct("as_of", struct("events_seen", *SUMMED_FEATURES, "latest"))
    by_date = totals.groupBy("id").agg(
        map_from_entries(collect_list(entry)).alias("by_date")
    )
    scored = (
        skew_join(patients, by_date, "id")
        .withColumn("as_of", explode(lit(dates)))
        .withColumn("totals", try_element_at("by_date", "as_of"))
        .select("*", "totals.*")
        .withColumns(behaviour_score_columns(scores.grade_number()))
    )
    return with_adherence(scored).select("as_of", "id", *MATRIX_SCORES)


def _aggregate_history_by_date(events: DataFrame, dates: list[date]) -> DataFrame:
    """Compute cumulative totals per patient ``id`` and ``as_of`` date.

    Events are first aggregated into periods between consecutive dates, with ages relative to the
    last date. Each date then sums all preceding periods and reduces the ages by its offset in days
    from the last date. Undated events and events on or after the last date are excluded.
    """
    dates_after = sum(flag(col("event_time") < timestamp_literal(day)) for day in dates)
    period_totals = (
        build_event_features(filter_patient_events(events), dates[-1])
        .groupBy("patient_id", dates_after.alias("dates_after"))
        .agg(*history_aggregates())
        .repartition("patient_id")
    )
    later_dates = F.slice(lit(dates[::-1]), 1, "dates_after")
    totals = (
        period_totals.withColumn("as_of", explode(later_dates))
        .groupBy(col("patient_id").alias("id"), "as_of")
        .agg(
            *(F.sum(name).alias(name) for name in ("events_seen", *SUMMED_FEATURES)),
            F.max("latest").alias("latest"),
        )
    )
    offset_days = datediff(lit(dates[-1]), "as_of")
    latest_age = col("latest.days_since_last") - offset_days
    return totals.withColumns(
        {
            "age_days": col("age_days") - offset_days * col("events_seen"),
            "latest": col("latest").withField("days_since_last", latest_age),
        }
    )
