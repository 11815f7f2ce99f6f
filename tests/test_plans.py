"""Check that the physical query plans scale to large tables."""

import re

import pytest

from steadydose.catalog import discover_jobs
from steadydose.operators import scoring
from steadydose.plans import behaviour, population, quality
from steadydose.plans import scoring as scoring_jobs
from steadydose.plans.common import tables
from steadydose.schemas import EVENTS, PATIENTS
from steadydose.session import session_settings

REPORTS = [
    name
    for name, job in discover_jobs().items()
    if job.__module__
    in {m.__name__ for m in (behaviour, population, quality, scoring_jobs)}
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def event_scans(plan: str) -> list[str]:
    """Return the read schema of each activity log scan in the plan."""
    return re.findall(rf"Location: .*{EVENTS}.*\n(?:Pushed.*\n)?ReadSchema: (.*)", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, small_dir, plan_of, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(discover_jobs()[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_scoring_scans_events_once_and_shuffles_each_table_once(
    spark, small_dir, plan_of
):
    with session_settings(spark, NO_BROADCAST_CONF):
        matrix = scoring.patient_matrix(
            *tables(spark, small_dir, PATIENTS, EVENTS), "2025-06-01"
        )
        plan = plan_of(matrix)
    (read_schema,) = event_scans(plan)
    assert "channel" not in read_schema and "attempt_count" not in read_schema
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert "partial_max" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "name", ["barrier_profile", "compare_scoring_models", "days_covered"]
)
def test_report_scans_events_once(spark, small_dir, plan_of, name):
    assert len(event_scans(plan_of(discover_jobs()[name](spark, small_dir)))) == 1


def test_barrier_factors_prunes_unused_columns(spark, small_dir, plan_of):
    assert event_scans(plan_of(scoring_jobs.barrier_factors(spark, small_dir))) == [
        "struct<patient_id:bigint,channel:string,refill_reminder_response:boolean>"
    ]
