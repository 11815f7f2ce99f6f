"""Check that streams match batch results regardless of micro-batch boundaries and restarts."""

import time
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from steadydose.plans import streams, streams_sql
from steadydose.schemas import EVENT_SCHEMA, PATIENT_SCHEMA
from steadydose.streaming import alerts, daily, ingest, scores, sessions
from steadydose.streaming.runner import STATE_DEFAULTS
from steadydose.streaming.sources import file_stream
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    column,
    frame,
    records,
    run_sql,
    stopping_at,
    unreadable,
    write_table,
)

JOBS = {
    streams.stream_ingest_activity: ingest.DATED_EVENTS,
    streams.stream_patient_scores: scores.PATIENT_SCORES,
    streams.stream_daily_activity: daily.DAILY_ACTIVITY,
    streams.stream_activity_sessions: sessions.ACTIVITY_SESSIONS,
    streams.stream_missed_refills: alerts.OPEN_REMINDERS,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=2)
    return str(folder)


class StreamHarness:
    """Write one patient's events to a landing folder and run a streaming job over it."""

    def __init__(self, warehouse, folder, job):
        self.warehouse = warehouse
        self.folder = folder
        self.job = job
        folder.mkdir()

    def land(self, *events: tuple[str, str, str]) -> None:
        rows = [
            {
                "id": event_id,
                "event_type": event_type,
                "time_stamp": ts,
                "event_outcome": "success",
            }
            | {"patient_id": 1}
            for event_id, event_type, ts in events
        ]
        write_table(self.folder, "_arriving", rows, EVENT_SCHEMA)
        (self.folder / "_arriving.parquet").rename(
            self.folder / f"{time.time_ns()}.parquet"
        )

    def start(self, **options):
        stream = file_stream(self.warehouse.spark, str(self.folder), EVENT_SCHEMA, 1)
        return self.job(stream, self.warehouse, **options)

    def deliver(self, *events: tuple[str, str, str]) -> None:
        self.land(*events)
        self.start().awaitTermination()


@pytest.fixture
def feed_into(warehouse, tmp_path):
    return lambda job: StreamHarness(warehouse, tmp_path / "landing", job)


@pytest.mark.parametrize("job", JOBS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    for batch_id, committed in [(0, False), (1, True)]:
        injected_failure = stopping_at(
            monkeypatch, f"/{JOBS[job]}/*batch-{batch_id}", committed
        )
        with injected_failure, pytest.raises(
            StreamingQueryException, match="SimulatedStop"
        ):
            job(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, getattr(streams_sql, job.__name__.upper()))
    for _ in range(2):
        assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)


def test_multi_file_table_is_streamed_in_place(spark, awkward_dir, warehouse, tmp_path):
    events = spark.read.parquet(f"{awkward_dir}/activity_log.parquet")
    events.repartition(6).write.parquet(str(tmp_path / "activity_log.parquet"))
    counts = streams.stream_daily_activity(spark, str(tmp_path), warehouse.folder.path)
    assert_same_rows(counts, run_sql(awkward_dir, streams_sql.STREAM_DAILY_ACTIVITY))
    assert len(warehouse.commits(daily.DAILY_ACTIVITY)) == 3
    assert "replayed" not in warehouse.folder.names()


def test_ingest_continues_from_landing_folder_after_replay(
    spark, small_dir, warehouse, tmp_path
):
    replayed = streams.stream_ingest_activity(spark, small_dir, warehouse.folder.path)
    incoming_rows = [records(replayed)[0], {"id": "new", "time_stamp": "2025-06-01"}]
    write_table(tmp_path / "landing", "first", incoming_rows, EVENT_SCHEMA)
    landing_dir = str(tmp_path / "landing")
    updated = streams.stream_ingest_activity(
        spark, small_dir, warehouse.folder.path, landing_dir
    )
    assert sorted(column(updated, "id")) == sorted([*column(replayed, "id"), "new"])


def test_ingest_deduplicates_valid_and_quarantined_events(warehouse, feed_into):
    harness = feed_into(ingest.ingest_events)
    first_batch = [("a", "reminder", "2025-05-01"), ("b", "reminder", "soon")]
    harness.deliver(*first_batch)
    harness.deliver(*first_batch, ("c", "leaflet", "1970-01-01"))
    assert sorted(column(warehouse.read(ingest.DATED_EVENTS), "id")) == ["a", "c"]
    assert column(warehouse.read(f"{ingest.DATED_EVENTS}_quarantine"), "id") == ["b"]


def test_late_event_merges_two_sessions(warehouse, feed_into):
    harness = feed_into(sessions.keep_sessions)
    harness.deliver(
        ("a", "refill", "2025-05-01 10:00:00"), ("b", "refill", "2025-05-01 11:00:00")
    )
    assert warehouse.read(sessions.ACTIVITY_SESSIONS).count() == 2
    harness.deliver(("c", "leaflet", "2025-05-01 10:30:00"))
    harness.deliver(
        ("d", "leaflet", "2025-05-01 10:45:00"), ("a", "refill", "2025-05-01 10:00:00")
    )
    assert records(warehouse.read(sessions.ACTIVITY_SESSIONS)) == [
        {
            "patient_id": 1,
            "session_start": datetime(2025, 5, 1, 10),
            "session_end": datetime(2025, 5, 1, 11),
            "event_count": 4,
            "failed_checks": 0,
            "refills": 2,
        }
    ]


def test_late_refill_permanently_clears_alert(warehouse, feed_into):
    def get_alert_ids(as_of: str = "2025-06-01") -> list[str]:
        return sorted(column(alerts.get_due_alerts(warehouse, as_of), "reminder_id"))

    harness = feed_into(alerts.keep_open_reminders)
    harness.deliver(("a", "reminder", "2025-05-01"), ("b", "reminder", "2025-05-08"))
    assert (get_alert_ids("2025-05-08"), get_alert_ids()) == (["a"], ["a", "b"])
    harness.deliver(("c", "refill", "2025-05-08"))
    assert get_alert_ids() == ["b"]
    harness.deliver(("a", "reminder", "2025-05-01"), ("b", "reminder", "2025-05-08"))
    assert get_alert_ids() == ["b"]


def test_session_can_span_day_and_week_boundaries(warehouse, feed_into):
    harness = feed_into(partial(sessions.keep_sessions, gap=timedelta(days=1)))
    for days in [(3, 4), range(5, 20), (20, 2)]:
        harness.deliver(*((str(day), "leaflet", f"2025-05-{day:02d}") for day in days))
    (session,) = warehouse.read(sessions.ACTIVITY_SESSIONS).collect()
    assert session[1:4] == (datetime(2025, 5, 2), datetime(2025, 5, 20), 19)


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (sessions.keep_sessions, [sessions.ACTIVITY_SESSIONS]),
        (alerts.keep_open_reminders, [alerts.OPEN_REMINDERS, alerts.REFILL_PERIODS]),
    ],
)
def test_micro_batch_reads_only_affected_weeks(warehouse, feed_into, job, names):
    harness = feed_into(job)
    harness.deliver(("a", "refill", "2025-01-01"), ("b", "reminder", "2025-01-01"))
    with unreadable(
        file for name in names for file in warehouse.read(name).inputFiles()
    ):
        harness.deliver(("c", "refill", "2025-05-01"), ("d", "reminder", "2025-05-01"))
    assert warehouse.read(names[0]).count() == 2


def test_rescoring_reads_only_affected_partitions(
    spark, warehouse, feed_into, monkeypatch
):
    monkeypatch.setattr(scores, "PATIENTS_PER_PART", 10)
    patients = frame(spark, [{"id": n} for n in range(40)], PATIENT_SCHEMA)
    as_of_dates = iter(["2025-05-11", "2030-01-01"])
    harness = feed_into(
        lambda df, wh: scores.start_patient_scores_stream(
            df, patients, wh, next(as_of_dates)
        )
    )
    harness.deliver(("a", "leaflet", "2025-05-01"))

    table_names = scores.ROSTER, scores.PATIENT_SCORES
    partitions = [
        warehouse.read(name, [index]) for name in table_names for index in range(4)
    ]
    with unreadable(
        f for df in partitions if 1 not in column(df, "id") for f in df.inputFiles()
    ):
        harness.deliver(("b", "leaflet", "2025-05-02"))
    # A restart reuses the original as-of date, so the latest event is 9 days old (the cap is 90).
    (row,) = warehouse.read(scores.PATIENT_SCORES).filter("events_seen > 0").collect()
    assert (row.events_seen, row.awareness_score) == (2, 0.04)


def test_stream_with_trigger_interval_keeps_running(spark, warehouse, feed_into):
    harness = feed_into(daily.keep_daily_activity)
    query = harness.start(every="1 second")
    try:
        for count, event_id in enumerate("ab", start=1):
            harness.land((event_id, "reminder", "2025-05-01"))
            query.processAllAvailable()
            assert column(warehouse.read(daily.DAILY_ACTIVITY), "reminders") == [count]
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
