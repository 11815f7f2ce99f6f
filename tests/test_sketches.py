"""Check that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from steadydose.operators import sketches
from steadydose.plans import behaviour
from steadydose.plans.common_sql import FLAGGED_EVENTS
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, records, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=3)
    return str(folder)


def test_active_patients(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        SELECT ['month_channel', 'month', 'channel', 'all'][grouping(month_start, channel) + 1],
               month_start, channel, count(*), count(DISTINCT patient_id)
        FROM (SELECT date_trunc('month', event_time)::DATE AS month_start,
                     lower(channel) AS channel, patient_id
              FROM {FLAGGED_EVENTS} WHERE patient_id IS NOT NULL AND event_time IS NOT NULL)
        GROUP BY CUBE (month_start, channel)""",
    )
    expected = {
        tuple(group): pytest.approx(patient_count, rel=0.05, abs=2)
        for *group, patient_count in map(dict.values, exact.to_pylist())
    }
    estimates = behaviour.approx_active_patients(spark, data_dir).collect()
    assert {
        tuple(group): patient_count for *group, patient_count in estimates
    } == expected


def test_high_cardinality_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    events = spark.range(200_000).select(
        col("id").alias("patient_id"),
        (col("id") % 2).cast("string").alias("channel"),
        lit("2025-05-01").alias("time_stamp"),
    )
    estimates = sketches.estimate_active_patients(events)
    for row in records(estimates):
        assert row["patients"] == pytest.approx(row["row_count"], rel=0.03)
    with_duplicates = sketches.estimate_active_patients(
        events.union(events).repartition(3)
    )
    assert_same_rows(with_duplicates.drop("row_count"), estimates.drop("row_count"))


def test_session_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT lower(event_type), list(session_duration ORDER BY session_duration)
           FROM activity_log WHERE session_duration IS NOT NULL GROUP BY 1""",
    )
    durations = dict(map(dict.values, exact.to_pylist()))
    estimates = records(behaviour.approx_session_quantiles(spark, data_dir))
    assert len(estimates) == len(durations)
    for row in estimates:
        values = durations[row["event_type"]]
        assert row["row_count"] == len(values)
        assert row["over_cap"] == sum(value > 600 for value in values)
        for name, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            assert row[name] in values
            assert bisect_left(values, row[name]) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, row[name]) >= (quantile - 0.005) * len(values)


def test_heavy_hitter_threshold_is_inclusive(spark):
    n = col("id")
    patient_id = when(n % 200 == 0, -1).when((n % 200 == 1) & (n > 1), -2).otherwise(n)
    events = spark.range(100_000).select(patient_id.alias("patient_id"))
    assert records(sketches.find_heavy_hitters(events)) == [
        {"patient_id": -1, "estimated_rows": 500, "total_rows": 100_000}
    ]
