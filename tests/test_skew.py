"""Check that skew-aware operators match Spark's built-ins and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    last,
    least,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from steadydose.operators import joins
from steadydose.operators.joins import many_to_many_join, skew_join
from steadydose.operators.ordering import with_row_numbers, with_nearest_non_null
from steadydose.session import session_settings
from tests.support import LARGE_DATA_CONF, assert_same_rows, column

NUM_ROWS = 20_000
NO_AQE_CONF = LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed rows: 50% have key 7, 10% have a null key, and many tie on time."""
    n = col("id")
    key = when(n % 2 == 0, 7).when(n % 10 != 1, n % 997)
    return spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {"key": key, "time": F.hash(n) % 3}
    )


@pytest.fixture
def many_slices(spark):
    """Prevent AQE from coalescing the small shuffle partitions of a test table into one."""
    with session_settings(spark, NO_AQE_CONF | {"spark.sql.shuffle.partitions": "37"}):
        yield


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    row_hashes = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    row_count = count_if(col("content") != 0).alias("size")
    partition_sizes = column(row_hashes.groupBy("task").agg(row_count), "size")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    right_df = spark.range(600).select(
        (col("id") % 500).cast("int").alias("key"), lit(1)
    )
    with session_settings(spark, LARGE_DATA_CONF):
        salted = skew_join(rows, right_df, "key", how)
        assert_same_rows(
            salted, rows.join(right_df, "key", how).select(*salted.columns)
        )


def test_salted_join_distributes_duplicate_rows(spark, rows):
    keys_df = rows.select("key")
    key_counts = rows.groupBy("key").count()
    with session_settings(spark, NO_AQE_CONF):
        assert max_partition_share(keys_df.join(key_counts, "key", "left")) > 0.5
        assert max_partition_share(skew_join(keys_df, key_counts, "key")) < 0.3


def test_many_to_many_join_handles_skew_on_both_sides(spark, rows):
    left_df = spark.range(600, numPartitions=8).select(
        least("id", lit(100)).alias("key")
    )
    with session_settings(spark, NO_AQE_CONF):
        joined = many_to_many_join(left_df, rows, "key")
        assert_same_rows(joined, left_df.join(rows, "key"))
        assert max_partition_share(joined) < 0.3


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="cannot be salted"):
        skew_join(rows, rows, "key", "full")


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, rows, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys_df = spark.range(21).selectExpr("int(nullif(id, 20)) AS key")
    candidates, unmatched = joins.split_by_bloom_filter(rows, keys_df, ["key"])
    assert_same_rows(candidates.union(unmatched), rows)
    assert (
        unmatched.filter("key < 20 OR key IS NULL").isEmpty()
        and not unmatched.isEmpty()
    )


def test_row_numbers_match_window_functions(rows, many_slices):
    df = rows.drop("id")
    row_no = row_number().over(Window.orderBy("key", "time")).cast("bigint")
    group_row_no = (
        row_number().over(Window.partitionBy("key").orderBy("row_no")).cast("bigint")
    )
    expected = df.withColumn("row_no", row_no).withColumn("group_row_no", group_row_no)
    assert_same_rows(with_row_numbers(df, ["key"], ["time"]), expected)


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("one_in", [1, 3, 4001])
def test_nearest_non_null_matches_window_function(rows, many_slices, after, one_in):
    value = when(col("id") % one_in == 0, col("id"))
    window = Window.partitionBy("key").orderBy(
        *map(desc if after else asc, ["time", "id"])
    )
    expected = last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    assert_same_rows(
        with_nearest_non_null(rows, "key", ["time", "id"], value, "near", after),
        rows.withColumn("near", expected),
    )


def test_ordering_operators_split_hot_key_across_partitions(spark, rows):
    with session_settings(spark, NO_AQE_CONF):
        assert (
            max_partition_share(with_row_numbers(rows.select("key"), ["key"], [])) < 0.3
        )
        assert (
            max_partition_share(
                with_nearest_non_null(rows, "key", ["id"], col("time"), "near")
            )
            < 0.3
        )
