"""Test both scoring models against precomputed scores for a few synthetic patients."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, upper

from steadydose.operators import barriers, quality, scoring
from steadydose.plans import scoring as jobs
from steadydose.schemas import (
    ADHERENCE,
    BEHAVIOUR_SCORES,
    DEMOGRAPHIC,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    INCOME_BAND_SCHEMA,
    MATRIX,
    MATRIX_SCORES,
    PATIENT_SCHEMA,
)
from steadydose.sources.warehouse import Warehouse
from tests.support import SimulatedStop, assert_same_rows, frame, stopping_at

AS_OF = "2025-06-01"

PATIENT_FIELDS = (
    "id age gender state annual_income_grade no_of_dependant occupation patient_condition"
    " email phone"
).split()
PATIENTS = [
    (1, 54, "Female", "CA", "2", 2, "Teacher", "chronic", "e", "p"),
    (2, 95, " NON-BINARY ", "WV", "5", 7, "Retired", "acute", None, "p"),
    (3, 18, "Male", "ms", "1", 0, "Part-Time Worker", "Chronic", "e", "p"),
    (4, None, None, None, None, None, None, None, None, None),
    (5, 40, "Male", "TX", "3", 1, "Unemployed", "acute", "e", "p"),
    (6, 30, "Female", "AK", "4", 3, "Nurse", "chronic", "e", "p"),
]
EVENTS = [
    ("E01", 1, "refill_request", 15, 30, "sms", "2025-04-02", "success", False, 100, 1),
    ("E02", 1, "Coverage_Check", 15, 15, "web", "2025-05-02", "FAILED", False, 200, 1),
    ("E03", 1, "reminder", 30, 45, "sms", "2025-05-22 12:00:00", "sent", True, 300, 1),
    ("E04", 2, "reminder", None, None, None, "junk", "ignored", None, None, 1),
    ("E05", 2, "coverage_check", 21, 30, "sms", "2025-05-31", "success", True, 900, 1),
    (
        "E06",
        3,
        "refill_request",
        90,
        30,
        "sms",
        "2025-06-01 01:00:00",
        "success",
        True,
        600,
        1,
    ),
    (
        "E07",
        3,
        "reminder",
        None,
        30,
        "app",
        "2025-06-01 01:00:00",
        "success",
        False,
        60,
        1,
    ),
    ("E08", 4, None, 30, 0, "sms", "2025-01-01", None, True, 900, 1),
    ("E09", 99, "reminder", 15, 30, "sms", "2025-05-01", "sent", False, 10, 1),
    (
        "E10",
        6,
        "coverage_check",
        60,
        60,
        "call",
        "2025-05-14",
        "abandoned",
        False,
        50,
        1,
    ),
]
INCOME_BANDS = [
    (1, 0, 29_999),
    (2, 30_000, 59_999),
    (3, 60_000, 99_999),
    (4, 100_000, 9_999_999),
]

# Expected price, awareness, coverage, refill, demographic and adherence scores by patient ID.
MAIN_SCORES = {
    1: (0.56, 0.49, 0.27, 0.23, 0.41, 0.57),
    2: (0.0, 0.4, 0.1, 0.57, 0.44, 0.65),
    3: (0.68, 0.03, 0.0, 0.25, 0.31, 0.66),
    4: (None, 1.0, 0.0, 0.5, 0.31, None),
    5: (None, None, None, None, 0.22, None),
    6: (0.0, 0.1, 0.6, 0.12, 0.16, 0.69),
}
BARRIER_SCORES = {
    1: (0.869556, 0.04, 0.40061, 0.69),
    2: (0.16, 0.604444, 0.97561, 0.94),
    3: (-0.18, 0.3, 0.225, 0.69),
    4: (0.02, 1.0, 0.6, 0.94),
    5: (0.288, 0.7, 0.407317, 0.8),
    6: (0.2, 0.08, 0.358537, 0.8),
}


@pytest.fixture(scope="module")
def patients(spark):
    return frame(
        spark, [dict(zip(PATIENT_FIELDS, row)) for row in PATIENTS], PATIENT_SCHEMA
    )


@pytest.fixture(scope="module")
def events(spark):
    return frame(spark, [dict(zip(EVENT_COLUMNS, row)) for row in EVENTS], EVENT_SCHEMA)


@pytest.fixture(scope="module")
def bands(spark):
    return spark.createDataFrame(INCOME_BANDS, INCOME_BAND_SCHEMA)


def collect_by_id(df, *columns) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.select("id", *columns).collect()}


def test_main_model(patients, events):
    scored = scoring.with_adherence(
        scoring.with_behaviour_scores(patients, events, AS_OF)
    )
    assert (
        collect_by_id(scored, *BEHAVIOUR_SCORES, DEMOGRAPHIC, ADHERENCE) == MAIN_SCORES
    )


def test_alternate_model(patients, events, bands):
    profile = barriers.barrier_profile(patients, events, bands, AS_OF)
    expected = {
        key: pytest.approx(scores, abs=1e-6) for key, scores in BARRIER_SCORES.items()
    }
    assert collect_by_id(profile, *barriers.barrier_columns()) == expected


def test_at_risk_occupations_are_configurable(patients, events, bands):
    profile = barriers.barrier_profile(
        patients, events, bands, AS_OF, ["part-time worker"]
    )
    assert [*collect_by_id(profile.filter("occupation_risk = 1"))] == [3]


def test_duplicate_patients_do_not_double_count_events(patients, events):
    baseline = scoring.patient_matrix(patients, events, AS_OF)
    duplicated = scoring.patient_matrix(patients.union(patients), events, AS_OF)
    assert_same_rows(duplicated, baseline.union(baseline))


def test_scores_ignore_case_and_row_order(patients, events):
    upper_df = events.withColumns(
        {name: upper(name) for name in ("event_type", "event_outcome")}
    )
    assert_same_rows(
        scoring.patient_matrix(patients, upper_df.repartition(5), AS_OF),
        scoring.patient_matrix(patients, events, AS_OF),
    )


def test_accepts_integer_grades_timestamps_and_extra_columns(patients, events):
    typed_patients = patients.withColumns(
        {
            "annual_income_grade": col("annual_income_grade").cast("int"),
            "clinic": lit("east"),
        }
    )
    typed_events = events.withColumn(
        "time_stamp", col("time_stamp").try_cast("timestamp_ntz")
    )
    matrix = scoring.patient_matrix(typed_patients, typed_events, AS_OF)
    assert matrix.columns == [*typed_patients.columns, *MATRIX_SCORES]
    assert collect_by_id(matrix, ADHERENCE) == {
        key: scores[-1:] for key, scores in MAIN_SCORES.items()
    }


def test_strict_parsing_raises_on_invalid_event_time(events):
    with pytest.raises(Exception, match="Unreadable event time: junk"):
        quality.with_strict_event_time(events).collect()


def test_interrupted_run_preserves_previous_matrix(
    spark, small_dir, tmp_path, monkeypatch, caplog
):
    with caplog.at_level("INFO", "steadydose"):
        initial = jobs.patient_matrix(spark, small_dir, str(tmp_path))
    assert (
        f"'adherence_score': {initial.dropna(subset=ADHERENCE).count()}" in caplog.text
    )

    with stopping_at(monkeypatch, MATRIX), pytest.raises(SimulatedStop):
        jobs.patient_matrix(spark, small_dir, str(tmp_path), as_of="2026-01-01")
    assert_same_rows(Warehouse(spark, str(tmp_path)).read(MATRIX), initial)
    assert_same_rows(jobs.patient_matrix(spark, small_dir, str(tmp_path)), initial)


def test_backfill_overwrites_only_requested_dates(
    spark, small_dir, sample_dir, tmp_path
):
    is_march = col("as_of") == date(2025, 3, 1)
    initial = jobs.adherence_backfill(spark, small_dir, str(tmp_path))
    updated = jobs.adherence_backfill(
        spark, sample_dir, str(tmp_path), dates=["2025-03-01"]
    )
    assert_same_rows(updated.filter(~is_march), initial.filter(~is_march))
    assert_same_rows(
        updated.filter(is_march),
        jobs.adherence_backfill(spark, sample_dir).filter(is_march),
    )
