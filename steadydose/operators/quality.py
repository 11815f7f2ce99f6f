"""Data quality checks to run on the source tables before scoring."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from steadydose.functions import events as ev
from steadydose.functions.parsing import is_invalid_timestamp, strict_time
from steadydose.functions.temporal import (
    SECONDS_PER_DAY,
    TimestampLike,
    timestamp_literal,
    whole_seconds,
)
from steadydose.operators.activity import with_event_time
from steadydose.operators.income import with_income_band
from steadydose.operators.joins import skew_join
from steadydose.schemas import EVENTS, PATIENTS

KNOWN_CONDITIONS = ("acute", "chronic")


def with_strict_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, failing the job on any unparseable timestamp. Missing values are null."""
    return events.withColumn("event_time", strict_time(col("time_stamp")))


def validate_event_times(events: DataFrame) -> None:
    """Eagerly parse every event timestamp in strict mode, to fail fast on invalid values."""
    with_strict_event_time(events).agg(F.max("event_time")).collect()


def find_invalid_timestamps(events: DataFrame) -> DataFrame:
    """Return each ``time_stamp`` that fails strict parsing, with its row count and minimum id."""
    invalid_events = events.filter(is_invalid_timestamp(col("time_stamp")))
    return invalid_events.groupBy("time_stamp").agg(
        count("*").alias("row_count"), F.min("id").alias("first_event_id")
    )


def find_orphan_events(patients: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events excluded from scoring because their ``patient_id`` is null or unknown."""
    patient_ids = patients.select(col("id").alias("patient_id")).distinct()
    reason = when(col("patient_id").isNull(), "null_patient").otherwise(
        "unknown_patient"
    )
    return skew_join(events, patient_ids, "patient_id", "anti").withColumn(
        "reason", reason
    )


def find_duplicate_patient_ids(patients: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count, distinct row count and conflicting columns."""

    def name_if_differs(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return when(partly_null | (F.min(name) != F.max(name)), name)

    versions = patients.filter(col("id").isNotNull()).groupBy(*patients.columns).count()
    by_id = versions.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        concat_ws(",", *map(name_if_differs, patients.columns)).alias(
            "differing_columns"
        ),
    )
    return by_id.filter(col("row_count") > 1)


def validate_sources(
    patients: DataFrame, events: DataFrame, bands: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Count the rows that fail each key, referential integrity and accepted-value check.

    Both tables are aggregated to one row per patient id before the join.
    """
    is_known_condition = col("patient_condition").isin(*KNOWN_CONDITIONS)
    patient_counts = (
        with_income_band(patients, bands)
        .groupBy("id")
        .agg(
            count("*").alias("patients"),
            count("grade_number").alias("graded"),
            count("grade").alias("banded"),
            count_if(is_known_condition).alias("known_conditions"),
        )
    )
    event_counts = (
        with_event_time(events)
        .groupBy("patient_id")
        .agg(
            count("*").alias("events"),
            count("event_time").alias("dated"),
            count_if(col("event_time") > timestamp_literal(as_of)).alias("future"),
            count_if(ev.has_outcome(*ev.KNOWN_OUTCOMES)).alias("known_outcomes"),
        )
    )
    joined = patient_counts.join(event_counts, col("id") == col("patient_id"), "full")

    def total(name: str, condition: Column | None = None) -> Column:
        return zeroifnull(
            F.sum(name if condition is None else when(condition, col(name)))
        )

    id_is_null = col("id").isNull()
    patient_id_is_null = col("patient_id").isNull()
    patient_checks = {
        "null_id": total("patients", id_is_null),
        "repeated_id": total("patients", ~id_is_null) - count("id"),
        "no_grade_number": total("patients") - total("graded"),
        "no_band": total("graded") - total("banded"),
        "unknown_condition": total("patients") - total("known_conditions"),
        "no_events": total("patients", patient_id_is_null),
    }
    event_checks = {
        "null_patient": total("events", patient_id_is_null),
        "unknown_patient": total("events", id_is_null & ~patient_id_is_null),
        "undated": total("events") - total("dated"),
        "future": total("future"),
        "unknown_outcome": total("events") - total("known_outcomes"),
    }
    joined_results = concat(
        _build_check_results(PATIENTS, patient_checks, total("patients")),
        _build_check_results(EVENTS, event_checks, total("events")),
    )
    id_results = _build_check_results(
        EVENTS, {"repeated_id": total("count") - count("id")}, total("count")
    )
    event_id_counts = events.groupBy("id").count()
    results = joined.agg(joined_results.alias("results")).union(
        event_id_counts.agg(id_results)
    )
    return results.select(inline("results"))


def _build_check_results(
    table_name: str, checks: Mapping[str, Column], total_rows: Column
) -> Column:
    return array(
        *(
            struct(
                lit(table_name).alias("table_name"),
                lit(check_name).alias("check_name"),
                failing_rows.alias("failing_rows"),
                total_rows.alias("total_rows"),
            )
            for check_name, failing_rows in checks.items()
        )
    )


def summarize_late_arrivals(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Count redelivered events and summarize the arrival delay of new events per daily batch."""
    delay = whole_seconds(ev.event_time(), col("received_at")).alias("delay")
    first_deliveries = (
        deliveries.select("id", "delivery_no", "batch_no", delay)
        .groupBy("id")
        .agg(
            min_by("batch_no", "delivery_no").alias("batch_no"),
            min_by("delay", "delivery_no").alias("delay"),
        )
    )
    new_events = first_deliveries.join(events.select("id").distinct(), "id", "anti")

    # Every delivery appears once with a null delay. A new event's first delivery appears again
    # with its delay.
    combined = deliveries.select("batch_no", lit(False).alias("is_first")).unionByName(
        new_events.select("batch_no", lit(True).alias("is_first"), "delay"),
        allowMissingColumns=True,
    )
    delivery_count = count_if(~col("is_first"))
    new_event_count = count_if("is_first")
    return combined.groupBy("batch_no").agg(
        delivery_count.alias("deliveries"),
        (delivery_count - new_event_count).alias("resent"),
        (new_event_count - count("delay")).alias("undated"),
        count_if(col("delay") < 0).alias("ahead"),
        count_if(col("delay") > SECONDS_PER_DAY).alias("late_one_day"),
        count_if(col("delay") > 30 * SECONDS_PER_DAY).alias("late_thirty_days"),
        F.max("delay").alias("max_delay_seconds"),
    )
