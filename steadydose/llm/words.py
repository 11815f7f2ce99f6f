"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(_GOLDEN_GAMMA), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_WHITE_SPACE = ~build_byte_lookup(WHITE_SPACE)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with each word stored as a byte range of ``data``.

    ``data`` holds the concatenated texts, each followed by a newline. Text ``i`` starts at byte
    ``offsets[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> "Words":
        """Tokenize ``texts`` into maximal runs of the bytes flagged in ``word_bytes``."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        edges = np.flatnonzero(np.diff(word_bytes[data], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow array's data buffer and zero-based offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets, including the end offset: [2, 3] gives [0, 2, 5]."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and its position within that group.

    For example, [2, 3] gives [0, 0, 1, 1, 1] and [0, 1, 0, 1, 2].
    """
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lane_counts = (ends - starts + 7) // 8
    range_idx, lane_idx = counts_to_group_indices(lane_counts)
    offsets = starts[range_idx] + 8 * lane_idx
    remaining = ends[range_idx] - offsets
    values = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return np.add.reduceat(
        mix64(values + remaining.view(np.uint64) * _GOLDEN_GAMMA),
        counts_to_offsets(lane_counts)[:-1],
    )


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit rolling hash of each range of ``hashes``, in constant time per range."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _GOLDEN_GAMMA)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(prefix_sums), _GOLDEN_GAMMA_INVERSE))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
