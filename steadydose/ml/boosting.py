"""Distributed histogram-based gradient boosting of regression trees on binned features.

MLlib stores several objects per row and scans them all for every level of every tree. This module
caches blocks of arrays instead, and runs one job per level that aggregates only the smaller child
of each split. The bins of several features are bit-packed into one code, so a single pass over the
codes yields all of their histograms. The resulting model matches the one MLlib would fit.

Nodes are numbered from 1, and the children of node n are 2n and 2n + 1.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row

from steadydose.ml.encoding import MAX_BINS
from steadydose.ml.leaves import TreeRules
from steadydose.ml.trees import Splits, Tree, to_mllib_model

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum number of blocks per task, to amortize task startup overhead.
BLOCKS_PER_TASK = 5
# Blocks are cached and aggregated in chunks of at most this many rows, to fit in the CPU cache.
PIECE_ROWS = 50_000
# Bits per packed code, chosen so that a code's histogram also fits in the CPU cache.
CODE_BITS = 12
# Depth is capped because a task holds one row mask per leaf for the current chunk.
MOST_DEPTH = 8
# Gains, and relative differences between gains, below these tolerances are rounding errors.
LEAST_GAIN = 1e-24
TIE = 1e-10

# The packed codes and residuals (label minus current prediction) of a chunk of rows.
TrainingBlock = tuple[np.ndarray, np.ndarray]
# Where each feature's bin is packed: (code index, bit offset, bit width).
PackingLayout = list[tuple[int, int, int]]


def is_supported_boosting(estimator: Estimator) -> bool:
    """Return whether the estimator is a shallow, squared-loss GBT with no row or feature sampling."""
    return (
        isinstance(estimator, GBTRegressor)
        and estimator.getLossType() == "squared"
        and estimator.getSubsamplingRate() == 1
        and estimator.getFeatureSubsetStrategy() == "all"
        and estimator.getMaxBins() >= MAX_BINS
        and estimator.getMaxDepth() <= MOST_DEPTH
        and not any(map(estimator.isSet, ["weightCol", "validationIndicatorCol"]))
    )


def fit_boosted_trees(
    estimator: GBTRegressor, df: DataFrame, bin_counts: Sequence[int]
) -> tuple[GBTRegressionModel, list[TreeRules]]:
    """Fit gradient-boosted trees on a DataFrame whose features column is an array of bin indices.

    ``bin_counts`` gives the number of bins per feature. Each partition becomes one block.
    """
    layout = _layout(bin_counts)
    blocks = _build_blocks(estimator, df, layout)
    trees = []
    checkpoint_interval = estimator.getCheckpointInterval()
    cached_rdds = []
    try:
        for iteration in range(max(estimator.getMaxIter(), 1)):
            if trees:
                blocks = blocks.map(
                    partial(
                        _update_residuals, layout, trees[-1].splits, trees[-1].steps()
                    )
                )
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if checkpoint_interval > 0 and iteration % checkpoint_interval == 0:
                blocks.checkpoint()
            (root_histogram,) = _aggregate_histograms(blocks, layout, {}, [1])
            if trees:
                cached_rdds.pop(0).unpersist()
            trees.append(
                _grow_tree(
                    estimator, blocks, layout, root_histogram, is_first=not trees
                )
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    model = to_mllib_model(
        df.sparkSession,
        GBTRegressionModel,
        estimator,
        trees,
        feature_count=len(root_histogram),
    )
    return model, [tree.rules() for tree in trees]


def _layout(bin_counts: Sequence[int]) -> PackingLayout:
    """Assign each feature to the first code with enough free bits (first-fit packing)."""
    layout, used_bits = [], [0] * len(bin_counts)
    for num_bins in bin_counts:
        bits = (num_bins - 1).bit_length()
        code_idx = next(
            code_idx
            for code_idx, used in enumerate(used_bits)
            if used + bits <= CODE_BITS
        )
        layout.append((code_idx, used_bits[code_idx], bits))
        used_bits[code_idx] += bits
    return layout


def _count_codes(layout: PackingLayout) -> int:
    return 1 + max(code_idx for code_idx, _, _ in layout)


def _build_blocks(
    estimator: GBTRegressor, df: DataFrame, layout: PackingLayout
) -> RDD[TrainingBlock]:
    bins = df[estimator.getFeaturesCol()].cast("array<tinyint>")
    train_df = df.select(
        bins.alias("bins"), df[estimator.getLabelCol()].cast("double").alias("y")
    )
    # Each task returns one partial aggregate per level. Capping tasks at one per core bounds
    # what the driver collects, regardless of row count.
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(math.ceil(df.rdd.getNumPartitions() / BLOCKS_PER_TASK), num_cores)
    packed_df = train_df.mapInArrow(
        partial(_pack_block, layout), "codes binary, y binary"
    )
    return packed_df.coalesce(num_tasks).rdd.map(_unpack_block)


def _pack_block(
    layout: PackingLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if non_empty_batches := list(filter(len, batches)):
        labels = np.concatenate([batch["y"].to_numpy() for batch in non_empty_batches])
        bins = np.concatenate(
            [batch["bins"].flatten().to_numpy() for batch in non_empty_batches]
        )
        codes = np.zeros((_count_codes(layout), len(labels)), np.uint16)
        for (code_idx, shift, _), column in zip(
            layout, bins.reshape(len(labels), -1).T, strict=True
        ):
            codes[code_idx] |= column.astype(np.uint16) << shift
        for row_indices in np.array_split(
            np.arange(len(labels)), math.ceil(len(labels) / PIECE_ROWS)
        ):
            chunk = {
                "codes": [codes[:, row_indices].tobytes()],
                "y": [labels[row_indices].tobytes()],
            }
            yield pa.record_batch(chunk)


def _unpack_block(packed: Row) -> TrainingBlock:
    labels = np.frombuffer(packed.y)
    return np.frombuffer(packed.codes, np.uint16).reshape(-1, len(labels)), labels


def _compute_leaf_masks(
    layout: PackingLayout, splits: Splits, codes: np.ndarray
) -> dict[int, np.ndarray]:
    masks = {1: np.ones(codes.shape[1], bool)}
    for node, (feature, threshold_bin) in splits.items():
        code_idx, shift, bits = layout[feature]
        parent_mask = masks.pop(node)
        left_mask = parent_mask & (
            (codes[code_idx] & ((2**bits - 1) << shift)) <= (threshold_bin << shift)
        )
        masks[2 * node], masks[2 * node + 1] = left_mask, parent_mask ^ left_mask
    return masks


def _update_residuals(
    layout: PackingLayout, splits: Splits, steps: dict[int, float], piece: TrainingBlock
) -> TrainingBlock:
    codes, residuals = piece
    masks = _compute_leaf_masks(layout, splits, codes)
    leaf_indices = np.zeros(len(residuals), np.uint8)
    for leaf_idx, mask in enumerate(masks.values()):
        leaf_indices += mask.view(np.uint8) * leaf_idx
    return codes, residuals - np.take([steps[leaf] for leaf in masks], leaf_indices)


def _compute_histograms(
    layout: PackingLayout,
    splits: Splits,
    leaves: list[int],
    pieces: Iterable[TrainingBlock],
) -> Iterator[np.ndarray]:
    """Yield a partition's row count and residual sum per leaf, feature and bin.

    They are accumulated as the real and imaginary parts of a complex number, so one pass gets both.
    """
    code_histograms = np.zeros(
        (len(leaves), _count_codes(layout), 2**CODE_BITS), complex
    )
    for codes, residuals in pieces:
        masks = _compute_leaf_masks(layout, splits, codes)
        for leaf, leaf_histograms in zip(leaves, code_histograms, strict=True):
            leaf_codes, leaf_residuals = codes, residuals
            if splits:
                row_indices = np.flatnonzero(masks[leaf])
                leaf_codes = codes.take(row_indices, axis=1)
                leaf_residuals = residuals.take(row_indices)
            increments = np.ones(len(leaf_residuals), complex)
            increments.imag = leaf_residuals
            for histogram, code_values in zip(leaf_histograms, leaf_codes, strict=True):
                np.add.at(histogram, code_values.astype(np.intp), increments)

    bin_histograms = np.zeros((len(leaves), len(layout), MAX_BINS), complex)
    for feature, (code_idx, shift, bits) in enumerate(layout):
        buckets = code_histograms[:, code_idx].reshape(
            len(leaves), -1, 2**bits, 2**shift
        )
        bin_histograms[:, feature, : 2**bits] = buckets.sum(axis=(1, 3))
    yield np.stack([bin_histograms.real, bin_histograms.imag], axis=-1)


def _aggregate_histograms(
    blocks: RDD[TrainingBlock], layout: PackingLayout, splits: Splits, leaves: list[int]
) -> np.ndarray:
    return sum(
        blocks.mapPartitions(
            partial(_compute_histograms, layout, splits, leaves)
        ).collect()
    )


def _grow_tree(
    estimator: GBTRegressor,
    blocks: RDD[TrainingBlock],
    layout: PackingLayout,
    root_histogram: np.ndarray,
    is_first: bool,
) -> Tree:
    """Grow a single tree level by level.

    As in MLlib, the first tree fits the labels at full weight, and later trees fit the negative
    gradient of the squared error, which is twice the residual.
    """
    tree = Tree(1.0 if is_first else estimator.getStepSize())
    scale = [1, 1 if is_first else 2]
    tree.totals[1] = root_histogram[0].sum(axis=0) * scale
    min_weight = estimator.getMinWeightFractionPerNode() * tree.totals[1][0]
    min_rows = max(estimator.getMinInstancesPerNode(), min_weight)

    frontier = {1: root_histogram}
    for remaining_depth in reversed(range(estimator.getMaxDepth())):
        smaller_children = []
        for node, histogram in frontier.items():
            gain, split, left, right = _find_best_split(histogram * scale, min_rows)
            if gain >= max(estimator.getMinInfoGain(), LEAST_GAIN):
                tree.splits[node], tree.gains[node] = split, gain
                tree.totals |= {2 * node: left, 2 * node + 1: right}
                if remaining_depth and max(left[0], right[0]) >= 2 * min_rows:
                    smaller_children.append(
                        2 * node if left[0] <= right[0] else 2 * node + 1
                    )
        if not smaller_children:
            break
        histograms = _aggregate_histograms(
            blocks, layout, tree.splits, smaller_children
        )
        by_node = dict(zip(smaller_children, histograms, strict=True))
        frontier = by_node | {
            node ^ 1: frontier[node // 2] - hist for node, hist in by_node.items()
        }
    return tree


def _find_best_split(
    histogram: np.ndarray, min_rows: float
) -> tuple[float, tuple[int, int], np.ndarray, np.ndarray]:
    """Return the best variance reduction, the first split achieving it, and both child totals."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    counts, totals = np.moveaxis(np.stack([left, right]), -1, 0)
    means = totals / np.maximum(counts, 1)
    gains = counts.prod(axis=0) * ((means[0] - means[1]) / counts.sum(axis=0)) ** 2
    gains[counts.min(axis=0) < min_rows] = 0
    split = divmod(int(np.argmax(gains >= gains.max() * (1 - TIE))), MAX_BINS)
    return float(gains[split]), split, left[split], right[split]
