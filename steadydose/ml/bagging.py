"""Random forest sampling: bootstrap samples per tree and feature subsets per node.

A given seed produces the same samples as in MLlib, so both fit the same forest.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Oversize samples by this factor so that they can be reused for slightly larger blocks.
SPARE = 1.1


class BootstrapSamples:
    """A cache of bootstrap samples (drawn with replacement), shared across forests.

    A sample depends only on the seed, the sampling rate and the block index, not on the block's
    contents. Drawing a sample is more expensive than fitting a forest on it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._drawn: dict[tuple[float, int], tuple[int, RDD[Row]]] = {}
        self._lock = Lock()

    def of(self, blocks: int, places: int, rate: float, seed: int) -> RDD[Row]:
        """Return samples for blocks of ``places`` rows, with one partition and row per block.

        ``times`` holds a one-byte draw count per row position. The result may cover more blocks
        and positions than requested.
        """
        with self._lock:
            capacity, samples = self._drawn.get((rate, seed), (0, None))
            if capacity < places:
                capacity = math.ceil(places * SPARE)
                samples = _draw(self.spark, range(blocks), capacity, rate, seed)
            elif missing_blocks := range(samples.getNumPartitions(), blocks):
                samples = samples.union(
                    _draw(self.spark, missing_blocks, capacity, rate, seed)
                )
            self._drawn[rate, seed] = capacity, samples
            return samples


def _draw(
    spark: SparkSession, blocks: range, places: int, rate: float, seed: int
) -> RDD[Row]:
    """Sample through the Java API, because PySpark's sampler selects different rows from MLlib's."""
    jvm, position = spark._jvm, col("id") % places
    range_df = spark.range(len(blocks) * places, numPartitions=len(blocks))
    encoders = jvm.org.apache.spark.sql.Encoders
    pair_encoder = encoders.tuple(encoders.BOOLEAN(), encoders.LONG())
    pairs = getattr(range_df.select(lit(True), position)._jdf, "as")(
        pair_encoder
    ).javaRDD()
    pair_rdd = jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(pairs)
    sampled_rdd = (
        pair_rdd.sampleByKey(True, {True: rate}, seed + blocks.start + 1).values().rdd()
    )
    sampled_df = DataFrame(
        spark._jsparkSession.createDataset(sampled_rdd, encoders.LONG()).toDF(), spark
    )
    return (
        sampled_df.mapInArrow(partial(_count_draws, places), "times binary")
        .checkpoint()
        .rdd
    )


def _count_draws(
    places: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(places, np.uint8)
    for batch in batches:
        np.add.at(counts, batch[0].to_numpy(), np.uint8(1))
    yield pa.record_batch({"times": [counts.tobytes()]})


def get_tree_order(spark: SparkSession, numbers: Iterable[int]) -> list[int]:
    """Return the order in which trees enqueue new nodes for feature sampling (Scala map order)."""
    collections = spark._jvm.scala.collection
    scala_map = collections.mutable.HashMap()
    for tree_idx in numbers:
        scala_map.update(tree_idx, tree_idx)
    keys = getattr(collections.immutable.Map, "from")(scala_map).keysIterator()
    return [int(key) for key in keys.mkString(" ").split()]


def generate_node_seeds(seed: int) -> Iterator[int]:
    """Yield one seed per node: the ``java.util.Random.nextLong`` sequence as unsigned integers."""
    multiplier = 0x5DEECE66D
    state = seed ^ multiplier
    while True:
        high = (state * multiplier + 11) % 2**48
        state = (high * multiplier + 11) % 2**48
        yield (((high >> 16) - (state >> 47)) * 2**32 + (state >> 16)) % 2**64


def sample_feature_subsets(
    seeds: Iterator[int], num_nodes: int, num_features: int, size: int
) -> np.ndarray:
    """Draw a reservoir sample of ``size`` features for each of the next ``num_nodes`` seeds."""
    words = (
        np.array(list(islice(seeds, num_nodes)), ">u8")
        .view("<u4")
        .reshape(num_nodes, 2)
        .T
    )
    low = _murmur3_hash(words, np.full(num_nodes, 0x3C074A61, np.uint32))
    states = _murmur3_hash(words, low).astype(np.uint64) << 32 | low

    def next_bits(num_bits: int) -> np.ndarray:
        states[:] ^= states << 21
        states[:] ^= states >> 35
        states[:] ^= states << 4
        return states % 2**num_bits

    subsets = np.tile(np.arange(size), (num_nodes, 1))
    for feature in range(size, num_features):
        slots = (
            (next_bits(26) * 2**27 + next_bits(27)) / 2**53 * (feature + 1)
        ).astype(int)
        nodes_to_update = np.flatnonzero(slots < size)
        subsets[nodes_to_update, slots[nodes_to_update]] = feature
    return subsets


def _murmur3_hash(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Compute the MurmurHash3 of each column of 32-bit words, seeded with ``hashes``."""
    for word in words * 0xCC9E2D51:
        hashes = hashes ^ (word << 15 | word >> 17) * 0x1B873593
        hashes = (hashes << 13 | hashes >> 19) * 5 + 0xE6546B64
    hashes ^= 4 * len(words)
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return hashes ^ hashes >> 16
