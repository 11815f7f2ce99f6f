"""Jobs that score patients from their events using the main and alternate models."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from steadydose.functions import scores
from steadydose.functions.temporal import TimestampLike
from steadydose.operators import (
    activity,
    barriers,
    frames,
    income,
    population,
    quality,
    scoring,
)
from steadydose.plans.common import AS_OF, output, table, tables
from steadydose.schemas import (
    BEHAVIOUR_SCORES,
    DEMOGRAPHIC,
    EVENTS,
    INCOME_BAND_COLUMNS,
    INCOME_BANDS,
    MATRIX,
    PATIENTS,
    PRIOR_MATRIX,
    UPDATE_NO,
)

log = logging.getLogger(__name__)

SCORE_HISTORY = "score_history"
HISTORY_DATES = tuple(f"2025-{month:02d}-01" for month in range(1, 7))


def patient_matrix(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    as_of: TimestampLike = AS_OF,
    strict_times: bool = False,
) -> DataFrame:
    """Compute and write four behaviour scores and an adherence score for every patient.

    Atomically overwrites ``patient_matrix`` and logs the non-null count of each column. Unparseable
    event timestamps are treated as null unless ``strict_times`` is set, in which case the job fails
    before scoring.
    """
    patients, events = tables(spark, data_dir, PATIENTS, EVENTS)
    if strict_times:
        quality.validate_event_times(events)
    warehouse = output(spark, destination)
    warehouse.write(
        MATRIX, scoring.patient_matrix(patients.drop(UPDATE_NO), events, as_of)
    )
    matrix = warehouse.read(MATRIX)
    non_null_counts = matrix.agg(
        *(count(name).alias(name) for name in matrix.columns)
    ).first()
    log.info(
        "Stored %s; non-null values by column: %s", MATRIX, non_null_counts.asDict()
    )
    return matrix


def behaviour_scores(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Aggregate each patient's events into the four behaviour scores."""
    scored = scoring.with_behaviour_scores(
        *tables(spark, data_dir, PATIENTS, EVENTS), as_of
    )
    return scored.select("id", *BEHAVIOUR_SCORES)


def demographic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's demographic score, the adherence component that needs no events."""
    return table(spark, data_dir, PATIENTS).select(
        "id",
        scores.gender_weight().alias("gender_weight"),
        scores.state_weight().alias("state_weight"),
        scores.demographic().alias(DEMOGRAPHIC),
    )


def matrix_column_counts(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Score all patients and count the non-null values in each column."""
    matrix = scoring.patient_matrix(*tables(spark, data_dir, PATIENTS, EVENTS), as_of)
    return frames.count_non_nulls(matrix)


def event_features(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Fill nulls and derive the event flags, adherence ratio and event age used by both models."""
    return activity.build_event_features(table(spark, data_dir, EVENTS), as_of)


def patient_event_measures(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return each registered patient's events with metrics aggregated over their full history."""
    return scoring.patient_event_measures(
        *tables(spark, data_dir, PATIENTS, EVENTS), as_of
    )


def latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest event, which determines their awareness score."""
    return activity.get_latest_events(table(spark, data_dir, EVENTS))


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the activity log, ordered by patient and event time."""
    return activity.build_event_timeline(table(spark, data_dir, EVENTS))


def patient_income_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each patient's income grade as a number and look up its income band."""
    banded_patients = income.with_income_band(
        *tables(spark, data_dir, PATIENTS, INCOME_BANDS)
    )
    return banded_patients.select(
        "id", "annual_income_grade", "grade_number", *INCOME_BAND_COLUMNS
    )


def activity_summary(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Summarise each patient's supplies, refills, channels, responses and recency."""
    return barriers.summarize_activity(table(spark, data_dir, EVENTS), as_of)


def barrier_profile(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compute the alternate model's four barrier scores for all patients, with or without events."""
    return barriers.barrier_profile(
        *tables(spark, data_dir, PATIENTS, EVENTS, INCOME_BANDS), as_of
    )


def barrier_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors used to compute each patient's barrier scores."""
    return barrier_profile(spark, data_dir).select("id", *barriers.factor_columns())


def leading_barrier(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return each patient's highest-scoring barrier, which indicates what support to offer."""
    return barriers.get_leading_barrier(barrier_profile(spark, data_dir, as_of))


def compare_scoring_models(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compute agreement metrics between the main and alternate models for each topic."""
    return barriers.compute_model_agreement(
        *tables(spark, data_dir, PATIENTS, EVENTS, INCOME_BANDS), as_of
    )


def score_changes(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compare each patient's current adherence score with the previous run's."""
    current_matrix = scoring.patient_matrix(
        *tables(spark, data_dir, PATIENTS, EVENTS), as_of
    )
    return population.score_changes(
        table(spark, data_dir, PRIOR_MATRIX), current_matrix
    )


def adherence_backfill(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    dates: Sequence[str] = HISTORY_DATES,
) -> DataFrame:
    """Backfill ``score_history`` with all scores as of the given dates.

    The table is partitioned by date, and only the partitions for ``dates`` are overwritten.
    """
    as_of_dates = [date.fromisoformat(str(day)) for day in dates]
    history = scoring.score_history(
        *tables(spark, data_dir, PATIENTS, EVENTS), as_of_dates
    )
    warehouse = output(spark, destination)
    warehouse.replace_partitions(SCORE_HISTORY, history, "as_of")
    return warehouse.read(SCORE_HISTORY)
