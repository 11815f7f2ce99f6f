"""Boosted tree inference using bitmask lookups instead of tree traversal.

A lookup table stores a bitmask of reachable leaves for each feature and bin. ANDing the masks for
a row's features leaves one bit set per tree, which identifies the row's leaf. Each row therefore
needs just one lookup per feature for the whole ensemble.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from steadydose.ml.encoding import MAX_BINS

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree's leaf bitmask must fit in a single integer.
MAX_LEAVES = 64
# Sized so that a chunk's leaf bitmasks fit in the CPU cache.
ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class TreeRules:
    """A tree whose nodes are numbered from 1, with 2n and 2n + 1 as the children of n.

    ``splits`` lists each internal node, parents first, with its feature and the highest bin routed
    left. ``steps`` lists each leaf with its contribution to the prediction.
    """

    splits: list[tuple[int, int, int]]
    steps: list[tuple[int, float]]


def supports_leaf_lookup(trees: Sequence[TreeRules]) -> bool:
    """Return whether ``trees`` is non-empty and small enough for :func:`predict_by_leaf_lookup`."""
    return bool(trees) and all(len(tree.steps) <= MAX_LEAVES for tree in trees)


def predict_by_leaf_lookup(
    trees: Sequence[TreeRules], bins: Column, feature_count: int
) -> Column:
    """Return the ensemble prediction for an array of ``feature_count`` bin indices."""
    leaf_masks, leaf_values = _build_lookup_tables(trees, feature_count)
    tree_offsets = np.arange(len(trees)) * MAX_LEAVES

    def predict(batch: pa.Array) -> pa.Array:
        bins_by_feature = batch.flatten().to_numpy().reshape(-1, feature_count).T
        predictions = np.empty(len(batch))
        for start in range(0, len(predictions), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            row_masks = leaf_masks[0].take(bins_by_feature[0, chunk], axis=0)
            for feature_masks, feature_bins in zip(
                leaf_masks[1:], bins_by_feature[1:, chunk], strict=True
            ):
                row_masks &= feature_masks.take(feature_bins, axis=0)
            predictions[chunk] = leaf_values.take(
                tree_offsets + np.bitwise_count(row_masks - 1)
            ).sum(axis=1)
        return pa.array(predictions)

    return arrow_udf(predict, "double")(bins)


def _build_lookup_tables(
    trees: Sequence[TreeRules], feature_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build leaf bitmasks indexed by (feature, bin, tree) and leaf values by (tree, leaf)."""
    mask_dtype = np.min_scalar_type(2 ** max(len(tree.steps) for tree in trees) - 1)
    leaf_masks = np.zeros((feature_count, MAX_BINS, len(trees)), mask_dtype)
    leaf_values = np.zeros((len(trees), MAX_LEAVES))
    for tree_id, tree in enumerate(trees):
        allowed_bins = {1: np.ones((feature_count, MAX_BINS), mask_dtype)}
        for node, feature, split_bin in tree.splits:
            left = allowed_bins[node].copy()
            right = allowed_bins[node].copy()
            left[feature, split_bin + 1 :] = right[feature, : split_bin + 1] = 0
            allowed_bins |= {2 * node: left, 2 * node + 1: right}
        for leaf_index, (leaf, value) in enumerate(tree.steps):
            leaf_masks[..., tree_id] |= allowed_bins[leaf] << leaf_index
            leaf_values[tree_id, leaf_index] = value
    return leaf_masks, leaf_values
