"""Patient scores, updated incrementally from the activity stream."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from steadydose.functions import scores
from steadydose.functions.temporal import TimestampLike
from steadydose.operators import scoring
from steadydose.operators.frames import create_report_df
from steadydose.operators.joins import skew_join
from steadydose.schemas import ADHERENCE, DEMOGRAPHIC, MATRIX_SCORES
from steadydose.sources.scratch import materialize
from steadydose.sources.warehouse import Warehouse, get_partition_ids
from steadydose.streaming.runner import batch_label, rereads_batch, start

log = logging.getLogger(__name__)

PATIENT_SCORES = "patient_scores"
ROSTER = "patient_scores_roster"
SETTINGS = "patient_scores_settings"

# The tables are hash-partitioned by ID so that a small batch touches few files.
PATIENTS_PER_PART = 100_000

# IDs in the patient register may be duplicated or null, so each row gets a surrogate key.
ROW_KEY = "register_row"


def start_patient_scores_stream(
    events: DataFrame,
    patients: DataFrame,
    warehouse: Warehouse,
    as_of: TimestampLike,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``patient_scores`` equal to a batch run over all events so far.

    The state is one row of aggregates per patient, and each micro-batch rescores only its own
    patients. The aggregates depend on ``as_of``, so a resumed job reuses its original ``as_of`` and
    patient register.
    """
    if not warehouse.exists(SETTINGS):
        num_partitions = max(1, math.ceil(patients.count() / PATIENTS_PER_PART))
        settings_df = create_report_df(
            warehouse.spark, [(str(as_of), num_partitions)], "as_of string, parts long"
        )
        warehouse.write(SETTINGS, settings_df)
    as_of, num_partitions = warehouse.read(SETTINGS).first()
    log.info("Keeping %s as of %s", PATIENT_SCORES, as_of)
    partition_id = pmod(xxhash64("id"), lit(num_partitions))
    _initialize_tables(warehouse, patients, partition_id)

    @rereads_batch
    def write_batch(totals_df: DataFrame, batch_id: int) -> None:
        updated_scores = (
            skew_join(
                warehouse.read(ROSTER, get_partition_ids(totals_df, partition_id)),
                totals_df,
                "id",
                "inner",
            )
            .withColumns(scoring.behaviour_score_columns(col("grade_number")))
            .withColumn(ADHERENCE, scores.adherence(col(DEMOGRAPHIC)))
            .select(ROW_KEY, "id", "events_seen", *MATRIX_SCORES)
        )
        _merge_scores(warehouse, updated_scores, partition_id, batch_label(batch_id))

    return start(
        scoring.aggregate_history(events, as_of),
        warehouse,
        PATIENT_SCORES,
        write_batch,
        every,
    )


def _initialize_tables(warehouse: Warehouse, patients: DataFrame, part: Column) -> None:
    """Create the roster of per-patient scoring inputs and a table of null scores, if missing."""
    if not warehouse.exists(ROSTER):
        roster_df = patients.select(
            monotonically_increasing_id().alias(ROW_KEY),
            "id",
            scores.grade_number().alias("grade_number"),
            scores.demographic().alias(DEMOGRAPHIC),
        )
        warehouse.merge(ROSTER, materialize(roster_df), [ROW_KEY], lit(0), part=part)
    if not warehouse.exists(PATIENT_SCORES):
        unscored_df = warehouse.read(ROSTER).select(
            ROW_KEY,
            "id",
            lit(0).cast("bigint").alias("events_seen"),
            *(lit(None).cast("double").alias(name) for name in MATRIX_SCORES),
        )
        _merge_scores(warehouse, unscored_df, part)


def _merge_scores(
    warehouse: Warehouse, scores_df: DataFrame, part: Column, label: str | None = None
) -> None:
    warehouse.merge(
        PATIENT_SCORES, scores_df, [ROW_KEY], col("events_seen"), label=label, part=part
    )
