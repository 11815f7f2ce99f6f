"""Deterministic train/test splits and cross-validation folds for patients.

Rows are assigned by a seeded hash of ``id``, so rows with the same ID (including null) stay
together. The result is independent of row order, partitioning and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, pmod, when, xxhash64

TRAIN_FRACTION = 0.8
SPLIT_SEED = 123
FOLD_SEED = 7

_HASH_BUCKETS = 2**32


def _uniform_hash(seed: int) -> Column:
    """Hash ``id`` to a uniformly distributed value in [0, 1)."""
    return pmod(xxhash64(lit(seed), "id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def is_train(seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return true for rows in the training split. Different seeds give independent splits."""
    return _uniform_hash(seed) < train_fraction


def with_train_test_split(df: DataFrame) -> DataFrame:
    """Add a ``side`` column that marks each row as ``train`` or ``test``."""
    return df.withColumn("side", when(is_train(), "train").otherwise("test"))


def fold_number(fold_count: int, seed: int = FOLD_SEED) -> Column:
    """Return each row's cross-validation fold, from 1 to ``fold_count``."""
    return (floor(_uniform_hash(seed) * fold_count) + 1).cast("int")
