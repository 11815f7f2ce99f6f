"""Encode texts as token ids using a ``tokenizers`` file."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from steadydose.llm.words import (
    counts_to_offsets,
    build_byte_lookup,
    get_bytes_and_offsets,
    hash_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# An encoder clears its cache of words and ids once it exceeds this size (about 700,000 words).
REMEMBERED_BYTES = 24 << 20
HASH_SLOTS = 1 << 22
WORDS_PER_CALL = 64

_SPACE, _LINE_FEED = b" \n"
_LETTER = build_byte_lookup(ascii_letters.encode())
_NO_LETTER = build_byte_lookup(bytes(range(0x80))) & ~_LETTER
_VISIBLE = build_byte_lookup(bytes(range(0x21, 0x7F)))
# In UTF-8, every Unicode whitespace character starts with one of these bytes.
_MAYBE_SPACE = build_byte_lookup(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@dataclass(frozen=True)
class _Vocabulary:
    tokenizer: Tokenizer
    token_bytes: np.ndarray
    added_tokens: list[str]
    is_word_by_word: bool


def _load_vocabulary(definition: str) -> _Vocabulary:
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab = tokenizer.get_vocab()
    added_tokens = config["added_tokens"]
    token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
    token_bytes[list(vocab.values())] = list(map(len, vocab))
    for token in added_tokens:
        token_bytes[token["id"]] = len(token["content"].encode())

    byte_level_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    is_word_by_word = (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
        )
    )
    return _Vocabulary(
        tokenizer, token_bytes, [t["content"] for t in added_tokens], is_word_by_word
    )


class TextEncoder:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``, then appends ``end_id``.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and each
    distinct word is tokenized once and cached. Any other tokenizer receives the full texts.
    """

    def __init__(self, definition: str, end_id: int):
        self._vocabulary = _load_vocabulary(definition)
        self._end_id = end_id
        max_id = max(end_id, len(self._vocabulary.token_bytes) - 1)
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets delimiting the texts."""
        data, offsets = get_bytes_and_offsets(texts)
        split_offsets = self._cuts(texts, data, offsets)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        id_bytes, piece_offsets = get_bytes_and_offsets(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        id_offsets = (
            piece_offsets[np.searchsorted(split_offsets, offsets)]
            // self.id_type.itemsize
        )
        ids = np.insert(id_bytes.view(self.id_type), id_offsets[1:], self._end_id)
        return ids, id_offsets + np.arange(len(id_offsets))

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets that are token boundaries regardless of the surrounding context."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._vocabulary.is_word_by_word:
            current_byte, next_byte = data[:-1], data[1:]
            is_boundary[:-2] = (current_byte == _SPACE) & ~_MAYBE_SPACE[next_byte]
            is_boundary[1:-1] |= _LETTER[current_byte] & _NO_LETTER[next_byte]
            is_boundary[1:-1] |= _VISIBLE[current_byte] & (next_byte == _LINE_FEED)
            for token in self._vocabulary.added_tokens:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._pieces = self._ids = pa.array([b""], pa.large_binary())
        self._row_by_hash = np.zeros(HASH_SLOTS, np.int32)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, tokenizing and caching any cache misses.

        Hash slots can collide, so each hit is verified against the cached piece.
        """
        if self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, offsets = get_bytes_and_offsets(pieces)
        slots = hash_bytes(data, offsets[:-1], offsets[1:]) % HASH_SLOTS
        cache_rows = self._row_by_hash[slots]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(cache_rows), pieces))
        if len(misses):
            new_pieces = pieces.take(misses)
            cache_rows[misses] = len(self._pieces) + np.arange(len(new_pieces))
            self._ids = pa.concat_arrays([self._ids, self._tokenize(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._row_by_hash[slots[misses]] = cache_rows[misses]
        return self._ids.take(cache_rows)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pieces)
        if not self._vocabulary.is_word_by_word:
            ids = self._call_tokenizer(data, offsets)
            return to_binary_array(
                np.concatenate(ids), counts_to_offsets(list(map(len, ids)))
            )

        # Tokenize several words per call, then use byte lengths to map the tokens back to words.
        starts = offsets[:-1]
        second_positions = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
        can_concatenate = (data[starts] == _SPACE) & ~_MAYBE_SPACE[
            data[second_positions]
        ]
        can_concatenate[::WORDS_PER_CALL] = False
        ids = np.concatenate(
            self._call_tokenizer(data, np.r_[starts[~can_concatenate], len(data)])
        )
        token_ends = counts_to_offsets(self._vocabulary.token_bytes[ids])
        return to_binary_array(ids, np.searchsorted(token_ends, offsets))

    def _call_tokenizer(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        encode = partial(
            self._vocabulary.tokenizer.encode_batch_fast, add_special_tokens=False
        )
        texts = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets.tolist())
        )
        return [np.array(encode([text])[0].ids, self.id_type) for text in texts]


@lru_cache(maxsize=1)
def worker_encoder(definition: str, end_id: int) -> TextEncoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition, end_id)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` as an Arrow binary array, split at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
