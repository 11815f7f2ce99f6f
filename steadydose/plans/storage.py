"""Jobs that query and update the stored tables.

If a table is missing from ``destination``, update jobs initialise it from ``data_dir``. The two
may be the same directory.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from steadydose.functions.temporal import TimestampLike
from steadydose.operators import frames
from steadydose.plans import scoring
from steadydose.plans.common import output, table, tables
from steadydose.schemas import (
    EVENT_COLUMNS,
    EVENT_DELIVERIES,
    EVENTS,
    INCOME_BANDS,
    MATRIX,
    PATIENT_UPDATES,
    PATIENTS,
    PRIOR_MATRIX,
)
from steadydose.session import run_concurrently
from steadydose.sources import feeds
from steadydose.sources.warehouse import (
    APPEND,
    FAIL,
    REPLACE,
    TableExistsError,
    Warehouse,
)

# As-of date for the refresh that follows two weeks of daily batches.
REFRESH_AS_OF = "2025-06-15"

# Default Spark SQL query. Each table is reduced to one row per id before it is joined.
ADHERENCE_BY_INCOME_BAND = r"""
WITH scores AS (
    SELECT id,
           try_cast(regexp_extract(annual_income_grade, r'\A *([+-]?\d+(\.\d+)?) *\z') AS DOUBLE)
               AS grade_number,
           count(*) AS patients,
           count(adherence_score) AS scored,
           sum(adherence_score) AS adherence
    FROM patient_matrix
    WHERE patient_condition = :condition
    GROUP BY ALL
), registered AS (
    SELECT DISTINCT id FROM patient_dtl
), failed AS (
    SELECT DISTINCT patient_id
    FROM activity_log
    WHERE lower(event_type) = 'coverage_check' AND lower(event_outcome) IN ('failed', 'abandoned')
), by_grade AS (
    SELECT grade_number,
           sum(patients) AS patients,
           sum(scored) AS scored,
           sum(adherence) AS adherence,
           sum(if(failed.patient_id IS NULL, 0, patients)) AS with_failed_check
    FROM scores
    JOIN registered ON registered.id = scores.id
    LEFT JOIN failed ON failed.patient_id = scores.id
    GROUP BY grade_number
)
SELECT grade, income_range_low, income_range_high,
       sum(patients) AS patients,
       try_divide(sum(adherence), sum(scored)) AS mean_adherence,
       sum(with_failed_check) AS with_failed_check
FROM by_grade
LEFT JOIN income_range_grade ON grade = grade_number
GROUP BY ALL
"""


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = ADHERENCE_BY_INCOME_BAND,
    parameters: Mapping[str, object] = MappingProxyType({"condition": "chronic"}),
) -> DataFrame:
    """Run a Spark SQL query with named parameters. Defaults to adherence by income band.

    Registers ``patient_dtl``, ``activity_log``, ``income_range_grade`` and ``patient_matrix`` as
    temp views. If ``data_dir`` has no ``patient_matrix``, that view uses the previous run's scores.
    """
    source = Warehouse(spark, data_dir)
    views = {name: name for name in (PATIENTS, EVENTS, INCOME_BANDS)}
    views[MATRIX] = MATRIX if source.exists(MATRIX) else PRIOR_MATRIX
    for view, name in views.items():
        if source.exists(name):
            source.read(name).createOrReplaceTempView(view)
        else:
            spark.catalog.dropTempView(view)
    return spark.sql(statement, args=dict(parameters))


def table_preview(
    spark: SparkSession,
    data_dir: str,
    name: str = EVENTS,
    order_by: str = "id",
    rows: int = 5,
) -> DataFrame:
    """Return the first rows of a stored table in a deterministic order."""
    return frames.preview(table(spark, data_dir, name), order_by, rows)


def table_write_modes(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    name: str = "event_copy",
) -> DataFrame:
    """Write a table in fail, append, fail and replace modes, and report statistics after each.

    Run against a new ``destination`` to verify that its file system supports every write mode.
    """
    warehouse = output(spark, destination)
    base_events, deliveries = tables(spark, data_dir, EVENTS, EVENT_DELIVERIES)
    batch_events = deliveries.select(*EVENT_COLUMNS)

    def run_write_step(step_no: int, rows: DataFrame, mode: str) -> DataFrame:
        try:
            warehouse.write(name, rows, mode)
            written = True
        except TableExistsError:
            written = False
        return warehouse.read(name).agg(
            lit(step_no).alias("step_no"),
            lit(mode).alias("write_mode"),
            lit(written).alias("written"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            zeroifnull(F.sum("supply_days")).alias("supply_days_total"),
        )

    writes = [
        (base_events, FAIL),
        (batch_events, APPEND),
        (base_events, FAIL),
        (batch_events, REPLACE),
    ]
    return frames.union_all(
        run_write_step(step_no, *write) for step_no, write in enumerate(writes, start=1)
    )


def append_activity_batches(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Append each daily batch to the event table exactly once, and report table growth."""
    warehouse = output(spark, destination)
    if not warehouse.commits(EVENTS):
        warehouse.write(EVENTS, table(spark, data_dir, EVENTS))
    feeds.append_deliveries(warehouse, table(spark, data_dir, EVENT_DELIVERIES))
    return feeds.table_growth(warehouse)


def merge_activity(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert new, resent and corrected events into a table deduplicated by event id.

    ``merge_result`` indicates whether each event was kept, inserted, resent or updated.
    """
    warehouse = output(spark, destination)
    base_events, deliveries = tables(spark, data_dir, EVENTS, EVENT_DELIVERIES)
    feeds.deduplicate_event_table(warehouse, base_events)
    feeds.merge_deliveries(warehouse, deliveries)
    return feeds.with_merge_results(warehouse.read(EVENTS), deliveries, base_events)


def upsert_patients(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to the patient table, and return it."""
    warehouse = output(spark, destination)
    _update_patients(Warehouse(spark, data_dir), warehouse)
    return warehouse.read(PATIENTS)


def refresh_patient_matrix(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    as_of: TimestampLike = REFRESH_AS_OF,
) -> DataFrame:
    """Ingest patient changes and new events, then overwrite the score table.

    This recurring job rescores all patients, because event age changes even without new events.
    The previous score table stays readable until the new one is complete, and an interrupted run
    is safe to retry.
    """
    source = Warehouse(spark, data_dir)
    warehouse = output(spark, destination)
    run_concurrently(
        spark,
        lambda update: update(source, warehouse),
        [_update_patients, _update_events],
    )
    return scoring.patient_matrix(
        spark, warehouse.folder.path, warehouse.folder.path, as_of
    )


def _update_events(source: Warehouse, warehouse: Warehouse) -> None:
    feeds.deduplicate_event_table(warehouse, source.read(EVENTS))
    feeds.merge_deliveries(warehouse, source.read(EVENT_DELIVERIES))


def _update_patients(source: Warehouse, warehouse: Warehouse) -> None:
    if not warehouse.exists(PATIENTS):
        warehouse.write(PATIENTS, source.read(PATIENTS))
    feeds.apply_patient_updates(warehouse, source.read(PATIENT_UPDATES))
