"""Jobs that run a streaming query and return its output table.

The source is the Parquet files arriving in ``landing``, or a replay of the stored table if
``landing`` is unset. A job processes the available data and stops, unless ``every`` sets a trigger
interval. Rerunning with the same ``destination`` resumes the query, so a table can be bootstrapped
from a replay and then updated from a landing directory.
"""

from pyspark.sql import DataFrame, SparkSession

from steadydose.functions.temporal import TimestampLike
from steadydose.plans.common import AS_OF, output, table
from steadydose.plans.saved_models import resolve_model_store
from steadydose.schemas import (
    ADHERENCE,
    BEHAVIOUR_SCORES,
    DEMOGRAPHIC,
    EVENT_SCHEMA,
    EVENTS,
    NEW_PATIENT_SCHEMA,
    NEW_PATIENTS,
    PATIENTS,
)
from steadydose.sources.warehouse import Warehouse
from steadydose.streaming import alerts, daily, ingest, predictions, scores, sessions
from steadydose.streaming.sources import file_stream, replay_table

_SCHEMAS = {EVENTS: EVENT_SCHEMA, NEW_PATIENTS: NEW_PATIENT_SCHEMA}


def stream_ingest_activity(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and store streamed events, quarantining those without a valid timestamp."""
    warehouse = output(spark, destination)
    events = _replay_stream(EVENTS, data_dir, landing, warehouse)
    ingest.ingest_events(events, warehouse, every).awaitTermination()
    return warehouse.read(ingest.DATED_EVENTS)


def stream_patient_scores(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    landing: str | None = None,
    every: str | None = None,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Update each patient's five scores as their events arrive."""
    warehouse = output(spark, destination)
    events = _replay_stream(EVENTS, data_dir, landing, warehouse)
    patients = table(spark, data_dir, PATIENTS)
    scores.start_patient_scores_stream(
        events, patients, warehouse, as_of, every
    ).awaitTermination()
    return warehouse.read(scores.PATIENT_SCORES).drop(scores.ROW_KEY)


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of refills, reminders and coverage checks per day and channel."""
    warehouse = output(spark, destination)
    events = _replay_stream(EVENTS, data_dir, landing, warehouse)
    daily.keep_daily_activity(events, warehouse, every).awaitTermination()
    return warehouse.read(daily.DAILY_ACTIVITY)


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    landing: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize streamed events to identify failed coverage checks with no subsequent refill."""
    warehouse = output(spark, destination)
    events = _replay_stream(EVENTS, data_dir, landing, warehouse)
    sessions.keep_sessions(events, warehouse, every).awaitTermination()
    return warehouse.read(sessions.ACTIVITY_SESSIONS)


def stream_missed_refills(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    landing: str | None = None,
    every: str | None = None,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Emit an alert for each reminder not followed by a successful refill within a week."""
    warehouse = output(spark, destination)
    events = _replay_stream(EVENTS, data_dir, landing, warehouse)
    alerts.keep_open_reminders(events, warehouse, every).awaitTermination()
    return alerts.get_due_alerts(warehouse, as_of)


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    landing: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score new patients with the saved models as their records arrive."""
    warehouse = output(spark, destination)
    store = resolve_model_store(spark, data_dir, model_dir)
    patients = _replay_stream(NEW_PATIENTS, data_dir, landing, warehouse)
    predictions.start_predictions_stream(
        patients, store, warehouse, every
    ).awaitTermination()
    scored = warehouse.read(predictions.PREDICTED_SCORES)
    return scored.select("row_id", "id", *BEHAVIOUR_SCORES, DEMOGRAPHIC, ADHERENCE)


def _replay_stream(
    name: str, data_dir: str, landing: str | None, warehouse: Warehouse
) -> DataFrame:
    if landing:
        return file_stream(warehouse.spark, landing, _SCHEMAS[name])
    staging_dir = warehouse.folder / "replayed" / name
    return replay_table(
        Warehouse(warehouse.spark, data_dir), name, _SCHEMAS[name], staging_dir
    )
