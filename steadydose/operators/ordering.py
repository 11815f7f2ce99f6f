"""Ordered window operations for groups that may be too large for one task.

A window partitioned by patient would send a shared account's entire history to one task. Instead,
rows are range partitioned into slices of roughly equal size, regardless of group boundaries.
Windows run within each slice, and a summary with one row per slice carries state across slice
boundaries. There is at most one slice per shuffle partition, so the summary is always safe to
broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from steadydose.session import shuffle_partitions
from steadydose.sources.scratch import materialize


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a global ``row_no`` and a per-group ``group_row_no``, both starting at 1.

    Rows are sorted by ``group_cols`` and then ``order_cols``, nulls first.
    """
    # Use the input partition id as the final sort key so identical rows can span slices.
    order_cols = [*order_cols, "_origin"]
    sliced = _slice(
        df.withColumn("_origin", spark_partition_id()), [*group_cols, *order_cols]
    )

    def count_preceding(*partition_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy("_slice")
        ) - col("count")

    # Only the first group of a slice can have rows in earlier slices.
    group_counts = (
        sliced.groupBy("_slice", *group_cols)
        .count()
        .withColumn("carried", count_preceding(*group_cols))
    )
    slice_counts = group_counts.groupBy("_slice").agg(
        F.sum("count").alias("count"), F.max("carried").alias("_carried")
    )
    offsets = slice_counts.select(
        "_slice", "_carried", count_preceding().alias("_offset")
    )

    slice_window = Window.partitionBy("_slice").orderBy(*group_cols, *order_cols)
    group_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    slice_position = col("_place")
    group_position = col("_group_place")
    group_offset = when(slice_position == group_position, col("_carried")).otherwise(0)
    return (
        _repartition_by_slice(sliced)
        .withColumn("_place", row_number().over(slice_window))
        .withColumn("_group_place", row_number().over(group_window))
        .join(broadcast(offsets), "_slice", "left")
        .select(
            *df.columns,
            (col("_offset") + slice_position).alias("row_no"),
            (group_offset + group_position).alias("group_row_no"),
        )
    )


def with_nearest_non_null(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    after: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the nearest non-null ``value`` among the group's preceding rows.

    If ``after`` is true, search the following rows instead. This can act as ``lag``, ``lead`` or an
    as-of join without generating row pairs. ``order_cols`` must be unique within each group.
    """
    sliced = _slice(df, [group_col, *order_cols])
    sort_fn, boundary_agg = (desc, F.min) if after else (asc, F.max)

    def find_nearest(
        column: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*map(sort_fn, order_by))
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    candidate = when(
        value.isNotNull(), struct(group_col, *order_cols, value.alias("_value"))
    )
    boundaries = sliced.groupBy("_slice").agg(boundary_agg(candidate).alias("edge"))
    carryover = boundaries.select(
        "_slice", find_nearest(col("edge"), [], ["_slice"]).alias("_carried")
    )

    in_same_group = col("_carried")[group_col].eqNullSafe(col(group_col))
    carryover_value = when(in_same_group, col("_carried._value"))
    return (
        _repartition_by_slice(sliced)
        .withColumn("_inside", find_nearest(value, [group_col, "_slice"], order_cols))
        .join(broadcast(carryover), "_slice", "left")
        .select(*df.columns, coalesce("_inside", carryover_value).alias(output_col))
    )


def _slice(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Range partition by ``sort_keys`` and add the partition id as ``_slice``.

    Spark picks the range boundaries by sampling, so the result is materialized to keep them stable
    across later passes and retries.
    """
    return materialize(
        df.repartitionByRange(*sort_keys).withColumn("_slice", spark_partition_id())
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), "_slice")
