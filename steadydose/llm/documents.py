"""Helpers for selecting, sampling, joining and filtering document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from steadydose.sources.scratch import materialize

# Maximum number of 64-bit words in the bitmap filter, which keeps it safe to broadcast.
FILTER_WORDS = 1 << 20
# Above this many keys the false positive rate is too high, so the filter is skipped.
FILTER_KEYS = 32 * FILTER_WORDS


def whole_text(column: str = "text") -> Column:
    """Return the text, mapping null to an empty string and invalid UTF-8 bytes to U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_id() -> Column:
    """Return ``doc_id`` cast to ``bigint``."""
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Build a composite join key from the id and text hash, allowing for null or duplicate ids.

    The key is never null, and rows share a key only if both their id and text match.
    """
    return struct(document_id(), xxhash64("text").alias("text_hash")).alias("key")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``."""
    return docs.select(document_id(), whole_text().alias("text"))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text``."""
    return docs.select(row_key(), whole_text().alias("text"))


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows with the smallest ``hash_col``, a 64-bit hash.

    A prefilter limits the sort to about ``2 * max_rows`` rows in total, not ``max_rows`` per task.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def join_with_bitmap_filter(
    df: DataFrame, small_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``anti`` join on ``key``, shuffling only candidate matches.

    A broadcast bitmap of the hashed keys in ``small_df`` prefilters ``df`` on the map side. If there
    are too many keys for the bitmap, all rows are shuffled. The result is the same either way.
    """
    small_df = materialize(small_df)
    if small_df.count() > FILTER_KEYS:
        return df.join(small_df, "key", how)

    word_index = pmod(shiftright(xxhash64("key"), 6), FILTER_WORDS)
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bitmap_df = broadcast(
        small_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    joined_df = df.join(bitmap_df, is_bit_set, "semi").join(
        small_df.hint("merge"), "key", how
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        df.join(bitmap_df, is_bit_set, "anti"), allowMissingColumns=True
    )


def drop_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in ``keys_df``."""
    return join_with_bitmap_filter(
        _wrap_in_struct(docs), keys_df.select("key"), "anti"
    ).select("row.*")


def filter_kept_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to rows marked ``kept`` in ``decisions_df``, which has one row per input row.

    Rows sharing a ``key`` are indistinguishable, so if only one is kept, the choice is arbitrary.
    """
    key_decisions_df = decisions_df.groupBy("key").agg(
        F.max("kept").alias("one"), F.min("kept").alias("each")
    )
    keys_with_drops_df = materialize(key_decisions_df.filter(~col("each")))
    deduplicated_df = join_with_bitmap_filter(
        _wrap_in_struct(docs), keys_with_drops_df.filter("one")
    ).dropDuplicates(["key"])
    return drop_rows_by_key(docs, keys_with_drops_df).union(
        deduplicated_df.select("row.*")
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Add the join key and nest the input columns in a struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))
