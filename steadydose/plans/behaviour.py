"""Patient behaviour reports: reminders, coverage checks, refills and overall activity."""

from pyspark.sql import DataFrame, SparkSession

from steadydose.functions.temporal import TimestampLike
from steadydose.operators import engagement, refills, scoring, sketches, supply
from steadydose.plans.common import AS_OF, table, tables
from steadydose.schemas import EVENTS, INCOME_BANDS, PATIENTS, REFILL_MEDICINES


def reminder_response_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reminder responses by channel and hour."""
    return engagement.reminder_response(table(spark, data_dir, EVENTS))


def coverage_outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coverage check outcomes per month and channel."""
    return engagement.coverage_outcomes(table(spark, data_dir, EVENTS))


def rolling_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new and daily, weekly and monthly active patients per active day."""
    return engagement.rolling_active_patients(table(spark, data_dir, EVENTS))


def short_supply_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the price sensitivity assumption that lower-income patients take shorter refills."""
    return refills.short_supply_by_income(
        *tables(spark, data_dir, PATIENTS, EVENTS, INCOME_BANDS)
    )


def lapsed_patients(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """List chronic patients without a fill in 90 days, with their most used channel."""
    return refills.lapsed_patients(*tables(spark, data_dir, PATIENTS, EVENTS), as_of)


def refill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many days early or late each fill was, given the previous fill's supply."""
    return refills.refill_gaps(table(spark, data_dir, EVENTS))


def days_covered(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Measure each patient's adherence as the proportion of days covered (PDC)."""
    return supply.days_covered(table(spark, data_dir, EVENTS), as_of)


def days_covered_by_medicine(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Measure days covered per patient and medicine, so one medicine cannot mask another's gaps."""
    events, medicines = tables(spark, data_dir, EVENTS, REFILL_MEDICINES)
    return supply.days_covered_by_medicine(events, medicines, as_of)


def adherence_by_medicine(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compute the mean proportion of days covered and share of adherent patients per medicine."""
    return supply.adherence_by_medicine(
        days_covered_by_medicine(spark, data_dir, as_of)
    )


def refills_due(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = AS_OF,
    within_days: int = 7,
) -> DataFrame:
    """List patients whose supply is about to run out, so they can be reminded in time."""
    return supply.refills_due(table(spark, data_dir, EVENTS), as_of, within_days)


def therapy_persistence(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = AS_OF,
    grace_days: int = 30,
) -> DataFrame:
    """Estimate the share of patients still on therapy by days since their first fill."""
    return supply.persistence_curve(table(spark, data_dir, EVENTS), as_of, grace_days)


def coverage_by_score(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compare adherence scores with days covered, to see whether high or low scores signal risk."""
    patients, events = tables(spark, data_dir, PATIENTS, EVENTS)
    matrix = scoring.patient_matrix(patients, events, as_of)
    return supply.coverage_by_score(matrix, supply.days_covered(events, as_of))


def reminder_to_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reminder to the patient's next refill, if one occurred within a week."""
    return refills.reminder_to_refill(table(spark, data_dir, EVENTS))


def refills_after_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether short refills are more frequent after a failed coverage check."""
    return refills.refills_after_coverage_check(table(spark, data_dir, EVENTS))


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active patients by month and channel, and in total."""
    return sketches.estimate_active_patients(table(spark, data_dir, EVENTS))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration percentiles, to evaluate the cap used by the awareness score."""
    return sketches.estimate_session_quantiles(table(spark, data_dir, EVENTS))


def approx_heavy_patients(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find shared or abnormally active accounts, with at least ``share`` of all patient events."""
    return sketches.find_heavy_hitters(table(spark, data_dir, EVENTS), share)
