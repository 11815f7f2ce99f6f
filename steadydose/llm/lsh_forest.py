"""MinHash signatures and LSH prefix trees for the task-local part of a similarity join.

Each tree is a sorted list of labels, where a label is a few MinHash values of one set (Bawa, Condie
and Ganesan, "LSH forest", 2005). Two sets with Jaccard similarity s share a prefix of length n with
probability s ** n. The search starts with full labels and shortens the prefix, one tree at a time,
until all pairs are found or the target recall is reached.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from steadydose.llm.words import (
    Words,
    counts_to_offsets,
    hash_runs,
    counts_to_group_indices,
    mix64,
)

# Shingles in more than this fraction of the sets are counted by matrix product instead of pairwise.
_COMMON_SHINGLE_FRACTION = 1 / 32
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class LshForest:
    """MinHash LSH forest with a Jaccard similarity threshold and a target recall.

    A pair at exactly ``threshold`` is found with probability ``recall``, and more similar pairs
    with higher probability. More ``trees`` reach the same recall with longer prefixes, which
    produces fewer false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 1 - 1e-7
    trees: int = 48
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.trees <= 63:
            raise ValueError("A forest has from 1 to 63 trees")
        if self.recall_with([1] * self.trees) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def recall_with(self, prefix_lengths: Sequence[int]) -> float:
        """Return the probability that a pair at the threshold collides in at least one tree."""
        return 1 - math.prod(1 - self.threshold**length for length in prefix_lengths)

    @cached_property
    def ascent(self) -> list[tuple[int, int]]:
        """The bottom-up search steps ``(tree, prefix length)`` that reach the target recall."""
        steps = []
        for prefix_length, tree in product(range(self.depth, 0, -1), range(self.trees)):
            steps.append((tree, prefix_length))
            if self.recall_with(list(dict(steps).values())) >= self.recall:
                break
        return steps

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text.

        Texts are lowercased and split on whitespace. A text with too few words for a full shingle
        yields a single shorter one.
        """
        words = Words.of(pc.utf8_lower(texts))
        word_counts = np.diff(words.bounds)
        counts = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        rows, positions = counts_to_group_indices(counts)
        starts = words.bounds[rows] + positions
        widths = np.minimum(word_counts, self.shingle_words)
        shingles = hash_runs(words.hashes(), starts, starts + widths[rows])
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        is_first = (positions == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_first], np.bincount(rows[is_first], minlength=len(texts))

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return MinHash values indexed by set, tree and level. Empty sets get all zeros."""
        num_hashes = self.trees * self.depth
        factors = mix64(
            np.arange(1, num_hashes + 1, dtype=np.uint64) + (self.seed << 32)
        )
        values = shingles.astype(np.uint32)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        min_hashes = np.zeros((len(sizes), num_hashes), np.uint32)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(values * factor, starts)
                for factor in factors.astype(np.uint32) | 1
            ]
        )
        return min_hashes.reshape(len(sizes), self.trees, self.depth)

    def subtrees(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket key per set and tree by hashing the shortest prefix searched.

        Two sets can only collide in a tree if they have the same key for it.
        """
        keys = []
        for tree, prefix_length in dict(self.ascent).items():
            key = np.full(len(signatures), tree << 32, np.uint64)
            for level in range(prefix_length):
                key = mix64(key + signatures[:, tree, level])
            keys.append(key.view(np.int64))
        return np.column_stack(keys)

    def meeting_trees(
        self, signatures: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return the tree where each pair in the square ``pair_mask`` first collides, or -1."""
        first_tree = np.full(pair_mask.shape, -1, np.int8)
        unmatched = pair_mask.copy()
        tries = {}
        for tree, prefix_length in self.ascent:
            if not unmatched.any():
                break
            if tree not in tries:
                tries[tree] = _Trie(signatures[:, tree])
            node_ids = tries[tree].nodes(prefix_length)
            collisions = unmatched & (node_ids[:, None] == node_ids)
            first_tree[collisions] = tree
            unmatched ^= collisions
        return first_tree


class _Trie:
    """Prefix tree stored as the labels' sort order and a longest common prefix (LCP) array."""

    def __init__(self, labels: np.ndarray):
        self._order = np.lexsort(labels.T[::-1])
        matches_previous = labels[self._order[1:]] == labels[self._order[:-1]]
        self._shared = matches_previous.cumprod(axis=1).sum(axis=1)

    def nodes(self, prefix_length: int) -> np.ndarray:
        """Return a node id per label, shared by labels with the same prefix of this length."""
        node_ids = np.zeros(len(self._order), np.int32)
        node_ids[self._order[1:]] = np.cumsum(self._shared < prefix_length)
        return node_ids


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix with the intersection size of shingle sets ``i < j`` at ``[i, j]``."""
    set_ids, _ = counts_to_group_indices(list(map(len, sets)))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = set_ids[order]
    shingles = shingles[order]
    group_starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    doc_freqs = np.diff(group_starts, append=len(shingles))
    is_common = doc_freqs > max(2, _COMMON_SHINGLE_FRACTION * len(sets))
    common_mask = np.repeat(is_common, doc_freqs)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    rows, (columns, _) = set_ids[common_mask], counts_to_group_indices(
        doc_freqs[is_common]
    )
    num_common = np.count_nonzero(is_common)
    chunk_width = max(1, min(num_common, _MAX_MATRIX_CELLS // len(sets)))
    for start in range(0, num_common, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), chunk_width), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    rows, (groups, ranks) = set_ids[~common_mask], counts_to_group_indices(
        doc_freqs[~is_common]
    )
    num_following = doc_freqs[~is_common][groups] - ranks - 1
    active = np.flatnonzero(num_following)
    distance = 1
    while len(active):
        np.add.at(
            overlaps.ravel(),
            rows[active] * len(sets) + rows[active + distance],
            np.int32(1),
        )
        distance += 1
        active = active[num_following[active] >= distance]
    return overlaps
