"""Data quality jobs for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from steadydose.functions.temporal import TimestampLike
from steadydose.operators import linkage, quality
from steadydose.plans.common import AS_OF, table, tables
from steadydose.schemas import EVENT_DELIVERIES, EVENTS, INCOME_BANDS, PATIENTS


def validate_sources(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Count the patients and events failing key, referential integrity or allowed-value checks."""
    return quality.validate_sources(
        *tables(spark, data_dir, PATIENTS, EVENTS, INCOME_BANDS), as_of
    )


def strict_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event timestamps that would fail strict parsing."""
    return quality.find_invalid_timestamps(table(spark, data_dir, EVENTS))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events excluded from scoring because they match no registered patient."""
    return quality.find_orphan_events(*tables(spark, data_dir, PATIENTS, EVENTS))


def repeated_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate patient IDs and the columns in which their rows differ."""
    return quality.find_duplicate_patient_ids(table(spark, data_dir, PATIENTS))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of resent events and the arrival delays of new events per daily batch."""
    return quality.summarize_late_arrivals(
        *tables(spark, data_dir, EVENT_DELIVERIES, EVENTS)
    )


def link_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs linked by email or phone to find households and duplicate registrations."""
    return linkage.link_patient_records(table(spark, data_dir, PATIENTS))
