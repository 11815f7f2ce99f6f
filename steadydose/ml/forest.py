"""Distributed, histogram-based random forest regression on binned features.

MLlib traverses every tree for every row at each level, one object at a time. This implementation
caches blocks of arrays, and each tree processes only the rows in its bootstrap sample. One job
trains a level of all trees and collects only the best splits. The resulting model matches MLlib's.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from steadydose.ml.bagging import (
    BootstrapSamples,
    sample_feature_subsets,
    generate_node_seeds,
    get_tree_order,
)
from steadydose.ml.encoding import MAX_BINS
from steadydose.ml.trees import Splits, Tree, to_mllib_model

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task holds one level's histograms for all trees in memory, which limits the level width.
MAX_NODES_PER_LEVEL = 4_096
# Nodes with label variance below this threshold become leaves.
MIN_VARIANCE = sys.float_info.epsilon

# (block ID, bins by row and feature, labels, bootstrap counts by tree and row)
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray]
# ((tree ID, block ID), sums of weights, labels and squared labels by node position, feature, bin)
Histogram = tuple[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class _TreeLevel:
    """A tree's candidate nodes for splitting, with their feature subsets and variances."""

    depth: int
    splits: Splits
    nodes: np.ndarray
    features: np.ndarray
    variances: np.ndarray

    @property
    def places(self) -> np.ndarray:
        """Zero-based, left-to-right positions of the nodes within a full level."""
        return self.nodes - 2**self.depth


def is_supported_forest(estimator: Estimator) -> bool:
    """Return whether the estimator is an unweighted, bootstrapped forest within the size limits."""
    return (
        isinstance(estimator, RandomForestRegressor)
        and estimator.getBootstrap()
        and estimator.getMaxBins() >= MAX_BINS
        and estimator.getMaxDepth() > 0
        and estimator.getNumTrees() * 2 ** (estimator.getMaxDepth() - 1)
        <= MAX_NODES_PER_LEVEL
        and estimator.getMinWeightFractionPerNode() == 0
        and not estimator.isSet("weightCol")
    )


def fit_forest(
    estimator: RandomForestRegressor,
    df: DataFrame,
    feature_count: int,
    bootstraps: BootstrapSamples,
) -> RandomForestRegressionModel:
    """Fit a supported random forest on arrays of bin indices, using one block per partition."""
    spark = df.sparkSession
    trees = [Tree(1.0) for _ in range(estimator.getNumTrees())]
    seeds = generate_node_seeds(estimator.getSeed())
    subset_size = _features_per_node(estimator, feature_count)
    split_limits = estimator.getMinInstancesPerNode(), estimator.getMinInfoGain()
    pending_nodes = [(tree_id, 1, math.nan) for tree_id in range(len(trees))]
    blocks = _build_blocks(estimator, df, bootstraps).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        for depth in range(estimator.getMaxDepth()):
            subsets = sample_feature_subsets(
                seeds, len(pending_nodes), feature_count, subset_size
            )
            levels = _group_nodes_by_tree(trees, depth, pending_nodes, subsets)
            histograms = _aggregate_histograms(blocks, levels)
            best_splits = histograms.map(
                partial(_find_best_splits, levels, *split_limits)
            ).collectAsMap()
            pending_nodes = [
                (tree_id, *child)
                for tree_id in get_tree_order(spark, levels)
                for child in _apply_splits(trees[tree_id], best_splits[tree_id])
            ]
            if not pending_nodes:
                break
    finally:
        blocks.unpersist()
    return to_mllib_model(
        spark, RandomForestRegressionModel, estimator, trees, feature_count
    )


def _features_per_node(estimator: RandomForestRegressor, count: int) -> int:
    strategy = estimator.getFeatureSubsetStrategy().lower()
    sizes = {
        "all": count,
        "onethird": count / 3,
        "sqrt": count**0.5,
        "log2": math.log2(count),
    }
    sizes["auto"] = sizes["all" if estimator.getNumTrees() == 1 else "onethird"]
    if strategy in sizes:
        return max(math.ceil(sizes[strategy]), 1)
    return (
        min(int(strategy), count)
        if strategy.isdigit()
        else math.ceil(float(strategy) * count)
    )


def _build_blocks(
    estimator: RandomForestRegressor, df: DataFrame, bootstraps: BootstrapSamples
) -> RDD[Block]:
    bins = df[estimator.getFeaturesCol()].cast("array<tinyint>")
    projected_df = df.select(
        bins.alias("bins"), df[estimator.getLabelCol()].cast("double").alias("y")
    )
    partition_id = spark_partition_id()
    tree_count = estimator.getNumTrees()
    packed = (
        projected_df.mapInArrow(_pack_block, "bins binary, y binary")
        .withColumn("number", partition_id)
        .rdd
    )
    (max_block_rows,) = df.groupBy(partition_id).count().agg(F.max("count")).first()
    sc = packed.context
    partition_count = packed.getNumPartitions()
    samples = bootstraps.of(
        partition_count,
        max_block_rows * tree_count,
        estimator.getSubsamplingRate(),
        estimator.getSeed(),
    )
    if padding := samples.getNumPartitions() - partition_count:
        packed = packed.union(sc.parallelize([Row(bins=b"", y=b"")] * padding, padding))
    # Use at most one task per core so task launch overhead does not grow with the row count.
    return (
        packed.zip(samples)
        .coalesce(sc.defaultParallelism)
        .flatMap(partial(_unpack_block, tree_count))
    )


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bins, labels = bytearray(), bytearray()
    for batch in batches:
        bins += batch["bins"].flatten().to_numpy().tobytes()
        labels += batch["y"].to_numpy().tobytes()
    yield pa.record_batch({"bins": [bytes(bins)], "y": [bytes(labels)]})


def _unpack_block(trees: int, pair: tuple[Row, Row]) -> Iterator[Block]:
    packed, sample = pair
    labels = np.frombuffer(packed.y)
    if not np.isfinite(labels).all():
        raise ValueError("Labels must not be NaN or infinite")
    if len(labels):
        bins = np.frombuffer(packed.bins, np.uint8).reshape(len(labels), -1)
        sample_counts = np.frombuffer(sample.times, np.uint8, len(labels) * trees)
        yield packed.number, bins, labels, sample_counts.reshape(-1, trees).T.copy()


def _group_nodes_by_tree(
    trees: list[Tree],
    depth: int,
    pending_nodes: list[tuple[int, int, float]],
    subsets: np.ndarray,
) -> dict[int, _TreeLevel]:
    """Group pending nodes by tree, assigning feature subsets to the nodes in reverse order."""
    nodes_by_tree = defaultdict(list)
    for (tree_id, node, variance), subset in zip(
        reversed(pending_nodes), subsets, strict=True
    ):
        nodes_by_tree[tree_id].append((node, subset, variance))
    return {
        tree_id: _TreeLevel(
            depth, trees[tree_id].splits, *map(np.array, zip(*nodes, strict=True))
        )
        for tree_id, nodes in nodes_by_tree.items()
    }


def _route_rows_to_nodes(
    level: _TreeLevel, bins: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    """Return each row's node position. Rows that reach a leaf continue left to unused positions."""
    features = np.zeros(2**level.depth, int)
    split_bins = np.full(2**level.depth, MAX_BINS, "u1")
    for node, split in level.splits.items():
        features[node], split_bins[node] = split
    nodes = np.ones(len(row_offsets), int)
    for _ in range(level.depth):
        goes_right = bins.take(row_offsets + features.take(nodes)) > split_bins.take(
            nodes
        )
        nodes += nodes + goes_right
    return nodes - 2**level.depth


def _compute_histograms(
    levels: Mapping[int, _TreeLevel], block: Block
) -> Iterator[Histogram]:
    block_id, bins, labels, sample_counts = block
    for tree_id, level in levels.items():
        sampled_rows = np.flatnonzero(sample_counts[tree_id] > 0)
        weights = sample_counts[tree_id].take(sampled_rows).astype(float)
        y = labels.take(sampled_rows)
        row_stats = weights, weights * y, weights * y * y
        row_offsets = sampled_rows * bins.shape[1]
        positions = _route_rows_to_nodes(level, bins, row_offsets)
        features = np.zeros((2**level.depth, level.features.shape[1]), int)
        features[level.places] = level.features

        sums = np.empty((3, *features.shape, MAX_BINS))
        node_offsets = positions * MAX_BINS
        for subset_index, node_features in enumerate(features.T):
            flat_indices = node_offsets + bins.take(
                row_offsets + node_features.take(positions)
            )
            for histogram, stat in zip(
                sums[:, :, subset_index], row_stats, strict=True
            ):
                histogram[:] = np.bincount(flat_indices, stat, histogram.size).reshape(
                    histogram.shape
                )
        yield (tree_id, block_id), sums


def _aggregate_histograms(
    blocks: RDD[Block], levels: Mapping[int, _TreeLevel]
) -> RDD[tuple[int, np.ndarray]]:
    """Sum each tree's histograms in block order, since float rounding can break split ties."""

    def sum_by_tree(
        sorted_histograms: Iterable[Histogram],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for tree_id, group in groupby(
            sorted_histograms, key=lambda histogram: histogram[0][0]
        ):
            yield tree_id, sum(sums for _, sums in group)

    partition_count = min(len(levels), blocks.getNumPartitions())
    histograms = blocks.flatMap(partial(_compute_histograms, levels))
    return histograms.repartitionAndSortWithinPartitions(
        partition_count, itemgetter(0)
    ).mapPartitions(sum_by_tree)


def _variance(sums: np.ndarray) -> np.ndarray:
    row_counts = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / row_counts) / row_counts


def _find_best_splits(
    levels: Mapping[int, _TreeLevel],
    least_rows: int,
    least_gain: float,
    summed: tuple[int, np.ndarray],
) -> tuple[int, tuple[np.ndarray, ...]]:
    """Find the best split per node of a tree: gain, feature, threshold bin and child statistics."""
    tree_id, sums = summed
    level = levels[tree_id]
    node_indices = np.arange(len(level.nodes))
    left = sums[:, level.places].cumsum(axis=-1)
    right = left[..., -1:] - left
    parent_variances = level.variances
    if level.depth == 0:
        splittable_index = np.argmax(right[0, 0, :, 0] > 0)
        parent_variances = _variance((left + right)[:, :, splittable_index, 0])

    gains = parent_variances[:, None, None]
    row_counts = np.maximum(left[0] + right[0], 1)
    for child in (left, right):
        gains = gains - child[0] / row_counts * _variance(child)
    gains[(np.minimum(left[0], right[0]) < least_rows) | (gains < least_gain)] = 0
    subset_indices, split_bins = np.divmod(
        gains.reshape(len(node_indices), -1).argmax(axis=1), MAX_BINS
    )
    child_stats = np.stack(
        [
            child[:, node_indices, subset_indices, split_bins].T
            for child in (left, right)
        ],
        axis=1,
    )
    best_splits = (
        gains[node_indices, subset_indices, split_bins],
        level.features[node_indices, subset_indices],
        split_bins,
        child_stats,
    )
    return tree_id, (level.nodes, *best_splits)


def _apply_splits(
    tree: Tree, best_splits: tuple[np.ndarray, ...]
) -> list[tuple[int, float]]:
    """Apply splits with positive gain and return the impure child nodes with their variances."""
    children = []
    for node, gain, *split, child_stats in zip(
        *(column.tolist() for column in best_splits), strict=True
    ):
        child_stats = np.array(child_stats)
        tree.totals.setdefault(node, child_stats.sum(axis=0)[:2])
        if gain > 0:
            tree.splits[node], tree.gains[node] = tuple(split), gain
            tree.totals |= dict(enumerate(child_stats[:, :2], start=2 * node))
            children += enumerate(_variance(child_stats.T), start=2 * node)
    return [
        (node, variance) for node, variance in children if abs(variance) >= MIN_VARIANCE
    ]
