"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from steadydose.session import shuffle_partitions
from steadydose.sources.scratch import materialize

# A key is hot, and is salted across tasks, if its estimated row count reaches both HOT_KEY_ROWS
# and HOT_TASK_SHARE of an average task. HOT_KEY_SETTING overrides the row threshold; the share
# bounds the number of hot keys.
HOT_KEY_SETTING = "spark.steadydose.hotKeyRows"
HOT_KEY_ROWS = 100_000
HOT_TASK_SHARE = 0.25

SAMPLED_ROWS_PER_HOT_KEY = 50

# Maximum Bloom filter size in 64-bit words, so it is always safe to broadcast.
FILTER_WORDS = 1 << 20


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a skew-aware ``df.join(other, on, how)``, keeping ``df``'s columns first and in order.

    Spark broadcasts ``other`` if it is small enough. Otherwise the hot keys of ``df``, including
    null, are salted, and their rows in ``other`` are replicated once per salt. AQE skew handling
    is not sufficient here, as it skips joins whose other side is an aggregate.

    ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join cannot be salted")
    keys = [on] if isinstance(on, str) else list(on)
    left, right, salt_cols = _salt_if_skewed(df, other, keys, "_salt")
    joined = left.join(right, keys + salt_cols, how).drop(*salt_cols)
    return joined.select(*dict.fromkeys(df.columns + joined.columns))


def many_to_many_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join like :func:`skew_join`, but handle hot keys on both sides."""
    left, right, salt_cols = _salt_if_skewed(df, other, [key], "_salt")
    right, left, other_salt_cols = _salt_if_skewed(right, left, [key], "_other_salt")
    joined = left.join(right, [key, *salt_cols, *other_salt_cols]).drop(
        *salt_cols, *other_salt_cols
    )
    return joined.select(*dict.fromkeys(df.columns + joined.columns))


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`skew_join` against a derived ``table`` that is expected to be small.

    Unless already broadcastable, the table is materialized first so that the broadcast decision
    uses its actual size.
    """
    return skew_join(df, table if can_broadcast(table) else materialize(table), on, how)


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may occur in ``other`` and the rest. Matching is null-safe.

    The Bloom filter is applied map-side, so only the candidate rows need to be shuffled for a join.
    The false positive rate grows with the number of keys in ``other``.
    """
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 18), FILTER_WORDS)
    bit_positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", expr("1L"), pos) for pos in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    bloom_filter = broadcast(materialize(bloom_filter))
    may_match = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return df.join(bloom_filter, may_match, "semi"), df.join(
        bloom_filter, may_match, "anti"
    )


def _find_hot_key_hashes(df: DataFrame, keys: list[str]) -> list[int]:
    """Return hashes of the hot keys in a sample. Sampling affects the join plan, not its result."""
    hot_key_rows = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / hot_key_rows)
    sample = df.select(*keys).sample(fraction, seed=0)
    counts = sample.groupBy(xxhash64(*keys).alias("key_hash")).count()
    rows_per_task = counts.agg(F.sum("count")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    threshold = greatest(lit(hot_key_rows * fraction), rows_per_task * HOT_TASK_SHARE)
    return [row.key_hash for row in counts.filter(col("count") >= threshold).collect()]


def _salt_if_skewed(
    df: DataFrame, other: DataFrame, keys: list[str], name: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides, with salt column ``name`` if ``df`` needs it, and the added column names."""
    hot_hashes = [] if can_broadcast(other) else _find_hot_key_hashes(df, keys)
    if not hot_hashes:
        return df, other, []
    num_salts = shuffle_partitions(df.sparkSession)
    is_hot = xxhash64(*(col(k).try_cast(df.schema[k].dataType) for k in keys)).isin(
        hot_hashes
    )
    # Salting by input partition id spreads even identical rows and is stable across task retries.
    salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return df.withColumn(name, salt), other.withColumn(name, all_salts), [name]
