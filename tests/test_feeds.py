"""Event and patient feeds produce the same tables regardless of batching, reruns or failures."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, expr, lit, when

from steadydose.plans import storage, storage_sql
from steadydose.schemas import (
    EVENT_COLUMNS,
    EVENT_DELIVERIES,
    EVENT_SCHEMA,
    EVENTS,
    MATRIX,
    PATIENT_UPDATES,
    PATIENTS,
)
from steadydose.session import session_settings
from steadydose.sources import feeds
from steadydose.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    SimulatedStop,
    assert_same_rows,
    run_sql,
    stopping_at,
    collect_job_metrics,
)

NUM_WIDE_EVENTS = 4_000
WIDE_LOG_BYTES = NUM_WIDE_EVENTS * 1_024


@pytest.fixture
def source(spark, small_dir) -> Warehouse:
    return Warehouse(spark, small_dir)


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory) -> Warehouse:
    """Poorly compressible synthetic events with duplicates, plus a resent, updated and new id."""
    payload = expr(
        "concat_ws('', transform(sequence(1, 8), n -> sha2(string(id * 8 + n), 512)))"
    )
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in EVENT_SCHEMA
    }
    columns = null_columns | {"id": col("id").cast("string"), "channel": payload}
    events = spark.range(NUM_WIDE_EVENTS).union(spark.range(5)).withColumns(columns)
    deliveries = spark.range(-1, 2).withColumns(
        {**columns, "delivery_no": col("id") + 2}
    )
    deliveries = deliveries.withColumn("supply_days", when(col("id") == "1", 30))
    source = Warehouse(spark, str(tmp_path_factory.mktemp("wide")))
    events.write.parquet(source.plain(EVENTS).path)
    deliveries.write.parquet(source.plain(EVENT_DELIVERIES).path)
    return source


@pytest.mark.parametrize(
    ("job", "stop"),
    [
        (storage.append_activity_batches, "delivery-6"),
        (storage.merge_activity, "-merge"),
        (storage.upsert_patients, "-merge"),
        (storage.refresh_patient_matrix, f"/{EVENTS}/*-merge"),
        (storage.refresh_patient_matrix, f"/{MATRIX}/"),
    ],
)
def test_jobs_are_idempotent_after_interruption(
    spark, small_dir, tmp_path, monkeypatch, job, stop
):
    expected = run_sql(small_dir, getattr(storage_sql, job.__name__.upper()))
    with stopping_at(monkeypatch, stop), pytest.raises(SimulatedStop):
        job(spark, small_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(job(spark, small_dir, str(tmp_path)), expected)


def test_deliveries_can_be_merged_in_any_order(source, warehouse, small_dir):
    deliveries = source.read(EVENT_DELIVERIES)
    feeds.deduplicate_event_table(warehouse, source.read(EVENTS))
    for first, last in [(8, 14), (1, 9), (3, 3)]:
        feeds.merge_deliveries(
            warehouse, deliveries.filter(col("batch_no").between(first, last))
        )
    expected = run_sql(small_dir, storage_sql.MERGE_ACTIVITY).drop_columns(
        "merge_result"
    )
    assert_same_rows(warehouse.read(EVENTS), expected)


def test_updates_can_be_applied_in_any_order(spark, warehouse, sample_dir):
    source = Warehouse(spark, sample_dir)
    updates = source.read(PATIENT_UPDATES)
    after_first_week = day("changed_at") > 7
    warehouse.write(PATIENTS, source.read(PATIENTS))
    for batch in (updates.filter(after_first_week), updates.filter(~after_first_week)):
        feeds.apply_patient_updates(warehouse, batch)
    assert_same_rows(
        warehouse.read(PATIENTS), run_sql(sample_dir, storage_sql.UPSERT_PATIENTS)
    )


def test_weekly_in_place_refreshes_match_single_refresh(
    spark, source, warehouse, small_dir
):
    location = warehouse.folder.path
    for name in (PATIENTS, EVENTS):
        warehouse.write(name, source.read(name))
    for is_first_week, as_of in [(True, "2025-06-08"), (False, "2025-06-15")]:
        for name, time_col in [
            (EVENT_DELIVERIES, "received_at"),
            (PATIENT_UPDATES, "changed_at"),
        ]:
            warehouse.write(
                name, source.read(name).filter((day(time_col) < 8) == is_first_week)
            )
        matrix = storage.refresh_patient_matrix(spark, location, location, as_of)
    assert_same_rows(matrix, run_sql(small_dir, storage_sql.REFRESH_PATIENT_MATRIX))


def test_appends_and_merges_can_alternate(spark, source, warehouse, small_dir):
    location = warehouse.folder.path
    delivery_count = source.read(EVENT_DELIVERIES).count()
    expected = run_sql(small_dir, storage_sql.MERGE_ACTIVITY)
    storage.merge_activity(spark, small_dir, location)
    report = storage.append_activity_batches(spark, small_dir, location)
    reported_counts = report.agg(F.max("table_rows"), F.max("table_ids")).first()
    assert reported_counts == (expected.num_rows + delivery_count, expected.num_rows)
    assert reported_counts[0] == warehouse.read(EVENTS).count()

    assert_same_rows(storage.merge_activity(spark, small_dir, location), expected)
    assert_same_rows(
        storage.append_activity_batches(spark, small_dir, location), report
    )
    assert warehouse.read(EVENTS).columns == list(EVENT_COLUMNS)


def test_repeated_refresh_merges_once_and_scan_has_no_shuffle(
    spark, warehouse, small_dir, capsys
):
    with session_settings(spark, LARGE_DATA_CONF):
        for _ in range(2):
            storage.refresh_patient_matrix(spark, small_dir, warehouse.folder.path)
        warehouse.read(EVENTS).explain()
    assert "Exchange" not in capsys.readouterr().out
    for name in (EVENTS, PATIENTS):
        assert [commit.kind for commit in warehouse.commits(name)] == [
            "replace",
            "merge",
        ]


def test_feed_is_read_once_regardless_of_batch_count(spark, source, warehouse):
    deliveries = source.read(EVENT_DELIVERIES)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feeds.append_deliveries(
        warehouse, deliveries.mapInArrow(count_rows, deliveries.schema)
    )
    assert len(warehouse.commits(EVENTS)) == 14
    assert rows_read.value == deliveries.count() == warehouse.read(EVENTS).count()


def test_merge_does_not_shuffle_unchanged_events(spark, wide, warehouse):
    def merge():
        merged = storage.merge_activity(spark, wide.folder.path, warehouse.folder.path)
        assert_same_rows(merged, run_sql(wide.folder.path, storage_sql.MERGE_ACTIVITY))

    feeds.deduplicate_event_table(warehouse, wide.read(EVENTS))
    with session_settings(spark, LARGE_DATA_CONF):
        assert collect_job_metrics(spark, merge).shuffled_bytes < WIDE_LOG_BYTES / 4


def test_deduplication_does_not_shuffle_unique_events(spark, wide, warehouse):
    with session_settings(spark, LARGE_DATA_CONF):
        metrics = collect_job_metrics(
            spark, lambda: feeds.deduplicate_event_table(warehouse, wide.read(EVENTS))
        )
    assert metrics.shuffled_bytes < WIDE_LOG_BYTES / 4
    assert_same_rows(warehouse.read(EVENTS), wide.read(EVENTS).distinct())
