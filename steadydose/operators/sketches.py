"""Approximate event log aggregations. Only fixed-size sketches are shuffled, never the events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    grouping_id,
    inline,
    lit,
    lower,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from steadydose.functions import events as ev
from steadydose.functions.temporal import month_start
from steadydose.operators.activity import dated, filter_patient_events
from steadydose.session import shuffle_partitions

# Keeping 2**14 hashes is exact for small groups and has a standard error of 0.8% for large ones.
DISTINCT_SKETCH_BITS = 14

# Grouping set labels, indexed by Spark's grouping id.
GROUPINGS = ["month_channel", "month", "channel", "all"]

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# The awareness score caps session duration at this value.
SESSION_CAP_SECONDS = 600


def estimate_active_patients(events: DataFrame) -> DataFrame:
    """Estimate distinct patients by month and channel, with subtotals and a grand total.

    Totals merge the sketches of the month-channel groups. Theta sketches are used because their
    estimates, unlike those of HLL sketches, do not depend on row order.
    """
    keys = [
        month_start(col("event_time")).alias("month_start"),
        ev.channel().alias("channel"),
    ]
    dated_events = dated(filter_patient_events(_coalesce_partitions(events)))
    base_sketches = dated_events.groupBy(*keys).agg(
        count("*").alias("rows"),
        theta_sketch_agg("patient_id", DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    grouping_label = get(lit(GROUPINGS), grouping_id().cast("int"))
    merged_sketch = theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    estimates = base_sketches.cube("month_start", "channel").agg(
        grouping_label.alias("grouped_by"),
        F.sum("rows").alias("row_count"),
        theta_sketch_estimate(merged_sketch).alias("patients"),
    )
    return estimates.select(
        "grouped_by", "month_start", "channel", "row_count", "patients"
    )


def estimate_session_quantiles(events: DataFrame) -> DataFrame:
    """Estimate session duration percentiles per event type, with an exact count over the cap."""
    duration = col("session_duration")
    sessions = _coalesce_partitions(events).filter(duration.isNotNull())
    by_event_type = sessions.groupBy(lower("event_type").alias("event_type"))
    quantiles = percentile_approx(duration, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return by_event_type.agg(
        count("*").alias("row_count"),
        count_if(duration > SESSION_CAP_SECONDS).alias("over_cap"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the accounts with at least ``min_share`` of the events that have a ``patient_id``.

    The first pass finds candidates using a fixed number of counters, with no false negatives. The
    second pass counts only those candidates, so the reported counts are exact.
    """
    ids = filter_patient_events(_coalesce_partitions(events)).select("patient_id")
    candidates = ids.freqItems(["patient_id"], min_share / 2).first()[0]
    candidate_id = when(col("patient_id").isin(candidates), col("patient_id"))
    counts = ids.groupBy(candidate_id.alias("patient_id")).agg(
        count("*").alias("estimated_rows")
    )
    with_total = counts.agg(
        collect_list(struct("patient_id", "estimated_rows")).alias("accounts"),
        F.sum("estimated_rows").alias("total_rows"),
    ).select(inline("accounts"), "total_rows")
    return filter_patient_events(with_total).filter(
        col("estimated_rows") / col("total_rows") >= min_share
    )


def _coalesce_partitions(events: DataFrame) -> DataFrame:
    """Coalesce partitions so that each task reads many file blocks, without a shuffle.

    Each task emits one sketch per group, and a single reducer merges a group's sketches, so the
    task count must scale with cluster size rather than data size.
    """
    spark = events.sparkSession
    return events.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
