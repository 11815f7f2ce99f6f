"""Ingest daily event deliveries and patient updates into warehouse tables.

Writes are incremental and each commit is atomic, so an interrupted run is safe to retry.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    count,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from steadydose.operators.joins import skew_join, split_by_bloom_filter
from steadydose.schemas import (
    EVENT_COLUMNS,
    EVENTS,
    PATIENT_COLUMNS,
    PATIENTS,
    UPDATE_NO,
)
from steadydose.sources.folder import Folder
from steadydose.sources.scratch import new_scratch_path
from steadydose.sources.warehouse import APPEND, Warehouse

BATCH_LABEL = "delivery-"
DEDUPLICATED_LABEL = "one-row-per-id"
MERGE_RESULT = "merge_result"


def append_deliveries(warehouse: Warehouse, deliveries_df: DataFrame) -> None:
    """Append daily batches to the event table, oldest first, skipping those already loaded.

    Loaded batches are tracked by commit label, so the load state always matches the data. The feed
    is read once and staged in one scratch partition per pending batch.
    """
    spark = warehouse.spark
    staging_path = new_scratch_path(warehouse.spark, "deliveries")
    loaded_labels = [
        commit.label for commit in warehouse.commits(EVENTS) if commit.label
    ]
    pending_df = deliveries_df.filter(
        ~concat(lit(BATCH_LABEL), "batch_no").isin(loaded_labels)
    )
    pending_df.select("batch_no", *EVENT_COLUMNS).write.parquet(
        staging_path, partitionBy="batch_no"
    )

    schema = deliveries_df.select(*EVENT_COLUMNS).schema
    partitions = (name.partition("=") for name in Folder(spark, staging_path).names())
    for batch_no in sorted(int(value) for _, _, value in partitions if value):
        batch_df = spark.read.schema(schema).parquet(
            f"{staging_path}/batch_no={batch_no}"
        )
        warehouse.write(EVENTS, batch_df, APPEND, label=f"{BATCH_LABEL}{batch_no}")


def table_growth(warehouse: Warehouse) -> DataFrame:
    """Return each appended batch's row count and the table's cumulative row and distinct id counts.

    Each id is attributed to the first load that contains it, so one aggregation by id covers all
    batches. Running totals are computed over one row per load.
    """
    events_df = warehouse.read_loads(EVENTS)
    load_keys = ["run_no", "load_no"]
    row_counts_df = events_df.groupBy(*load_keys, "label").agg(
        count("*").alias("appended_rows")
    )
    events_by_id = events_df.dropna(subset="id").groupBy("run_no", "id")
    new_id_counts_df = (
        events_by_id.agg(F.min("load_no").alias("load_no")).groupBy(*load_keys).count()
    )

    cumulative_window = Window.partitionBy("run_no").orderBy("load_no")
    growth_df = row_counts_df.join(
        new_id_counts_df.withColumnRenamed("count", "new_ids"), load_keys, "left"
    ).select(
        regexp_extract("label", rf"\A{BATCH_LABEL}(.+)", 1)
        .try_cast("int")
        .alias("batch_no"),
        "appended_rows",
        F.sum("appended_rows").over(cumulative_window).alias("table_rows"),
        F.sum(zeroifnull("new_ids")).over(cumulative_window).alias("table_ids"),
    )
    return growth_df.filter(col("batch_no").isNotNull())


def deduplicate_event_table(warehouse: Warehouse, initial_df: DataFrame) -> None:
    """Deduplicate the event table once, seeding it from ``initial_df`` if it does not exist.

    Rows that share an id are exact duplicates, so they are detected by id alone. All other rows
    keep their log order, so corrections to recent events touch few files.
    """
    if not warehouse.holds(EVENTS, DEDUPLICATED_LABEL):
        events_df = warehouse.read(EVENTS) if warehouse.exists(EVENTS) else initial_df
        duplicate_ids_df = events_df.groupBy("id").count().filter("count > 1")
        candidates_df, unique_df = split_by_bloom_filter(
            events_df, duplicate_ids_df, ["id"]
        )
        warehouse.write(
            EVENTS, unique_df.union(candidates_df.distinct()), label=DEDUPLICATED_LABEL
        )


def merge_deliveries(warehouse: Warehouse, deliveries_df: DataFrame) -> None:
    """Upsert deliveries into the event table, keeping the highest ``delivery_no`` for each id."""
    warehouse.merge(
        EVENTS, deliveries_df, ["id"], col("delivery_no"), columns=EVENT_COLUMNS
    )


def classify_deliveries(deliveries_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compare the latest delivery for each ``id`` with existing events to get its ``merge_result``.

    The result is ``inserted`` for a new id, ``resent`` for an unchanged event, else ``updated``.
    """
    latest_df = deliveries_df.groupBy("id").agg(
        max_by(struct(*EVENT_COLUMNS), "delivery_no").alias("winner")
    )
    # Existing rows that share an id are duplicates, so compare each row and aggregate the results.
    all_match = bool_and(struct(*EVENT_COLUMNS) == col("winner")).alias("is_same")
    candidates_df, _ = split_by_bloom_filter(existing_df, deliveries_df, ["id"])
    matched_df = (
        skew_join(candidates_df, latest_df, "id", "inner").groupBy("id").agg(all_match)
    )
    is_same = col("is_same")
    merge_result = (
        when(is_same, "resent").when(~is_same, "updated").otherwise("inserted")
    )
    return latest_df.join(matched_df, "id", "left").select(
        "id", merge_result.alias(MERGE_RESULT)
    )


def with_merge_results(
    events_df: DataFrame, deliveries_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Add ``merge_result`` to each merged event, defaulting to ``kept`` for ids with no delivery."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        events_df, deliveries_df, ["id"]
    )
    classified_df = candidates_df.join(
        classify_deliveries(deliveries_df, existing_df), "id", "left"
    )
    return classified_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
        "kept", MERGE_RESULT
    )


def apply_patient_updates(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Apply inserts, updates and deletes to the patient table.

    The latest update per id is selected by ``changed_at``, with ties broken by highest ``update_no``.
    It replaces all rows for that id, and its ``update_no`` is stored on the row. Deletes leave
    tombstones, so a late-arriving older change cannot restore a deleted patient.
    """
    warehouse.merge(
        PATIENTS,
        updates_df,
        ["id"],
        version=struct("changed_at", UPDATE_NO),
        removed=col("is_deleted"),
        columns=[*PATIENT_COLUMNS, UPDATE_NO],
    )
