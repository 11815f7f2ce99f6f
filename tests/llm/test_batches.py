"""Tests for passing texts to NumPy code in batches."""

from steadydose.llm.batches import (
    DEFAULT_MAX_BATCH_BYTES,
    MAX_BATCH_BYTES_KEY,
    map_batches,
)
from steadydose.session import session_settings
from tests.support import column

NUM_TEXTS = 200
TEXT_BYTES = 100_000


def rows_per_batch(spark) -> list[int]:
    texts_df = spark.range(NUM_TEXTS, numPartitions=1).selectExpr(
        f"lpad(id, {TEXT_BYTES}) AS text"
    )
    sizes_df = map_batches(
        texts_df, lambda batches: ([[len(batch)]] for batch in batches), "rows long"
    )
    return column(sizes_df, "rows")


def test_long_texts_are_batched_by_default_byte_limit(spark):
    batch_sizes = rows_per_batch(spark)
    assert sum(batch_sizes) == NUM_TEXTS
    assert max(batch_sizes) <= DEFAULT_MAX_BATCH_BYTES / TEXT_BYTES + 1


def test_session_config_overrides_default_byte_limit(spark):
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: "32m"}):
        assert rows_per_batch(spark) == [NUM_TEXTS]
