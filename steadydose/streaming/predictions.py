"""Streaming score predictions for new patients."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from steadydose.ml.prediction import predict_all_scores
from steadydose.ml.store import ModelStore
from steadydose.sources.warehouse import APPEND, Warehouse
from steadydose.streaming.runner import batch_label, start

PREDICTED_SCORES = "predicted_scores"

# Only repartition a batch if each task would get at least this many records.
MIN_RECORDS_PER_TASK = 10_000


def start_predictions_stream(
    patients: DataFrame,
    model_store: ModelStore,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that scores incoming records and appends them to ``predicted_scores``.

    The saved models are loaded once at startup. The query is stateless.
    """
    models = model_store.load_all()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = predict_all_scores(_repartition_batch(batch_df), models)
        warehouse.write(PREDICTED_SCORES, scored_df, APPEND, batch_label(batch_id))

    return start(patients, warehouse, PREDICTED_SCORES, write_batch, every)


def _repartition_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a batch to use more cores if it has enough records.

    Spark sizes partitions by bytes, which leaves most cores idle when a batch has few files.
    """
    num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = batch_df.rdd.getNumPartitions()
    if num_partitions >= num_cores:
        return batch_df
    target_partitions = min(num_cores, batch_df.count() // MIN_RECORDS_PER_TASK)
    return (
        batch_df.repartition(target_partitions)
        if target_partitions > num_partitions
        else batch_df
    )
