"""Deduplicate repeated sentence spans and long passages across a corpus.

Each span of consecutive sentences is hashed, and the hashes are joined across the corpus. The first
occurrence of a span is kept and the sentences of all later occurrences are removed. A sentence ends
at a line break, or with a word that ends in ``.``, ``!`` or ``?``. Spans are compared by a 64-bit
hash of their words, so whitespace differences are ignored. Texts that duplicate nothing from other
documents are cleaned without being shuffled.

Long passages are deduplicated at word level, regardless of sentence boundaries. A passage starts at
nearly every word, so the first join uses an anchor as its key: the minimum hash of the passage's
half-length n-grams (a minimizer). Identical passages share an anchor, as do most adjacent ones. If
an anchor covers the same passages everywhere it occurs, they are deduplicated as a group. Otherwise
they are joined on their individual hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    shiftrightunsigned,
    struct,
)

from steadydose.llm.batches import Batches, Columns, map_batches, slice_text_batches
from steadydose.llm.documents import join_with_bitmap_filter, select_key_and_text
from steadydose.llm.words import (
    WHITE_SPACE,
    Words,
    counts_to_offsets,
    build_byte_lookup,
    hash_runs,
    counts_to_group_indices,
    mix64,
)
from steadydose.sources.scratch import materialize

_SENTENCE_TERMINATORS = build_byte_lookup(b".!?")
_CLOSING_PUNCTUATION = build_byte_lookup(b"\"')]")
_WHITE_SPACE_CHARS = WHITE_SPACE.decode()

_SPAN_HASH_SCHEMA = (
    "doc_id bigint, text_hash bigint, spans array<bigint>, contents array<bigint>"
)
_CLEANED_SCHEMA = """
    doc_id bigint, text string, n_sentences bigint, n_removed bigint,
    removed array<struct<start int, end int>>
"""


@dataclass(frozen=True)
class SpanRule:
    """Minimum lengths for a span to be eligible for deduplication.

    A span qualifies if it has ``sentences`` sentences and ``words`` words, or ``long_words`` words.
    The word minimum keeps spans like "Yes. No. Maybe." from matching by chance, and ``long_words``
    catches spans of only one or two long sentences. Any ``passage_words`` consecutive words also
    qualify, even if they start or end mid-sentence.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30
    passage_words: int = 51


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from each row's ``text``, keeping the first occurrence.

    ``n_sentences`` counts the original sentences and ``n_removed`` those that lost any words.
    ``removed`` lists the deleted ranges as character offsets into the original text.

    The first occurrence of a span is the earliest one in the document with the smallest id. Null
    ids rank last, and rows that share an id are not deduplicated against each other. Every row is
    returned: null texts become empty, and texts too short to contain a span are unchanged.
    """
    texts = select_key_and_text(docs)
    shared_spans = materialize(
        _shared(map_batches(texts, partial(_hash_spans, rule), _SPAN_HASH_SCHEMA))
    )
    ambiguous_texts = join_with_bitmap_filter(
        texts, _collect_spans_per_text(shared_spans.filter("varies"), "anchors")
    )
    shared_passages = _shared(
        map_batches(ambiguous_texts, partial(_hash_passages, rule), _SPAN_HASH_SCHEMA)
    )

    duplicates = (
        shared_spans.filter(~col("varies")).union(shared_passages).filter("is_later")
    )
    annotated_texts = join_with_bitmap_filter(
        texts, _collect_spans_per_text(duplicates, "said_before"), "left"
    )
    return map_batches(annotated_texts, partial(_clean_batches, rule), _CLEANED_SCHEMA)


def _shared(span_hashes: DataFrame) -> DataFrame:
    """Return each ``span`` found in multiple documents, with the ``key`` of each text containing it.

    ``is_later`` flags all but the first-ranked document. ``varies`` flags spans whose content hash
    differs between occurrences.
    """
    spans = materialize(span_hashes).select(
        "doc_id",
        "text_hash",
        inline(arrays_zip("spans", "contents")).alias("key", "content"),
    )
    null_id_rank = shiftrightunsigned("text_hash", 8).bitwiseXOR(lit((1 << 63) - 1))
    rank = coalesce("doc_id", null_id_rank)
    span_stats = spans.groupBy("key").agg(
        F.min(rank).alias("first"),
        F.max(rank).alias("last"),
        (F.min("content") != F.max("content")).alias("varies"),
    )
    return join_with_bitmap_filter(
        spans, span_stats.filter(col("first") < col("last")).drop("last")
    ).select(
        struct("doc_id", "text_hash").alias("key"),
        col("key").alias("span"),
        (rank > col("first")).alias("is_later"),
        "varies",
    )


def _collect_spans_per_text(spans: DataFrame, output_col: str) -> DataFrame:
    """Collect spans by text key, so each set covers one text even if many rows share an id."""
    return spans.groupBy("key").agg(collect_set("span").alias(output_col))


class _Spans:
    """The sentences in a batch of texts, and the shortest qualifying spans starting or ending at each.

    Together these spans cover every sentence of any longer span that qualifies under the rule.
    """

    def __init__(self, words: Words, word_hashes: np.ndarray, rule: SpanRule):
        self.first_word = boundaries = _find_sentence_boundaries(words)
        self.first_sentence = np.searchsorted(boundaries, words.bounds)
        sentence_rows, _ = counts_to_group_indices(np.diff(self.first_sentence))

        ends = _find_run_ends(boundaries, rule)
        starts = len(sentence_rows) - _find_run_ends(-boundaries[::-1], rule)[::-1]
        forward = np.flatnonzero(ends <= self.first_sentence[sentence_rows + 1])
        backward = np.flatnonzero(starts >= self.first_sentence[sentence_rows])
        backward = backward[ends[starts[backward]] != backward + 1]

        starts = np.r_[forward, starts[backward]]
        ends = np.r_[ends[forward], backward + 1]
        sort_order = np.argsort(starts, kind="stable")
        self.starts = starts[sort_order]
        self.ends = ends[sort_order]
        self.rows = sentence_rows[self.starts]
        self.hashes = hash_runs(
            word_hashes, boundaries[self.starts], boundaries[self.ends]
        )

    def covered(self, selected: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by the selected spans."""
        boundaries = self.first_word
        return _build_range_mask(
            boundaries[self.starts[selected]],
            boundaries[self.ends[selected]],
            boundaries[-1],
        )


class _Passages:
    """All sliding windows of ``passage_words`` words in a batch of texts, with their anchors."""

    def __init__(self, words: Words, word_hashes: np.ndarray, rule: SpanRule):
        self.length = rule.passage_words
        self.n_words = len(word_hashes)
        self.rows, positions = counts_to_group_indices(
            np.maximum(np.diff(words.bounds) - self.length + 1, 0)
        )
        self.starts = words.bounds[self.rows] + positions
        self.hashes = hash_runs(word_hashes, self.starts, self.starts + self.length)

        ngram_size = (self.length + 1) // 2
        ngram_starts = np.arange(self.n_words - ngram_size + 1)
        min_hashes = _sliding_min(
            hash_runs(word_hashes, ngram_starts, ngram_starts + ngram_size),
            self.length - ngram_size + 1,
        )
        # Rehash so that an anchor does not collide with a sentence span of the same words.
        self.anchors = mix64(min_hashes[self.starts])

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group consecutive passages by anchor; return each group's row, anchor and combined hash."""
        is_start = np.ones(len(self.rows), bool)
        is_start[1:] = (np.diff(self.rows) != 0) | (np.diff(self.anchors) != 0)
        starts = np.flatnonzero(is_start)
        return (
            self.rows[starts],
            self.anchors[starts],
            np.add.reduceat(self.hashes, starts),
        )

    def covered(self, selected: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by the selected passages."""
        return _build_range_mask(
            self.starts[selected], self.starts[selected] + self.length, self.n_words
        )


def _parse_texts(texts: pa.Array, rule: SpanRule) -> tuple[Words, _Spans, _Passages]:
    words = Words.of(texts)
    hashes = words.hashes()
    return words, _Spans(words, hashes, rule), _Passages(words, hashes, rule)


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _build_range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open ranges."""
    start_counts = np.bincount(starts, minlength=size + 1)
    return np.cumsum(start_counts - np.bincount(ends, minlength=size + 1))[:-1] > 0


def _find_sentence_boundaries(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[words.ends - 2]
    is_boundary = np.r_[
        True,
        _SENTENCE_TERMINATORS[last_byte]
        | _CLOSING_PUNCTUATION[last_byte] & _SENTENCE_TERMINATORS[prev_byte],
    ]
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    return np.flatnonzero(is_boundary)


def _find_run_ends(boundaries: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the exclusive end of the shortest qualifying span that starts at each sentence."""
    min_word_ends = np.searchsorted(boundaries, boundaries[:-1] + rule.words)
    regular_ends = np.maximum(
        np.arange(len(boundaries) - 1) + rule.sentences, min_word_ends
    )
    return np.minimum(
        regular_ends, np.searchsorted(boundaries, boundaries[:-1] + rule.long_words)
    )


def _salt_hashes_by_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they match only within the same text."""
    return mix64(rows.astype(np.uint64)) ^ hashes.view(np.uint64)


def _is_first_in_text(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(rows), bool)
    is_first[np.unique(_salt_hashes_by_row(rows, hashes), return_index=True)[1]] = True
    return is_first


def _is_in_row_list(
    rows: np.ndarray, hashes: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes that appear in their own row's list."""
    list_rows, _ = counts_to_group_indices(
        hash_lists.value_lengths().fill_null(0).to_numpy()
    )
    lookup_hashes = _salt_hashes_by_row(list_rows, hash_lists.flatten().to_numpy())
    return pc.is_in(
        _salt_hashes_by_row(rows, hashes), pa.array(lookup_hashes)
    ).to_numpy(zero_copy_only=False)


def _listed(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    hashes: np.ndarray,
    content_hashes: np.ndarray,
) -> Columns:
    """Build list columns of each text's distinct hashes and content hashes (zero for non-anchors)."""
    indices = np.flatnonzero(_is_first_in_text(rows, hashes + content_hashes))
    indices = indices[np.argsort(rows[indices], kind="stable")]
    offsets = np.searchsorted(rows[indices], np.arange(len(batch) + 1))
    list_columns = (
        pa.ListArray.from_arrays(offsets, v[indices].view(np.int64))
        for v in (hashes, content_hashes)
    )
    return *batch["key"].flatten(), *list_columns


def _hash_spans(rule: SpanRule, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        _, spans, passages = _parse_texts(batch["text"], rule)
        span_arrays = spans.rows, spans.hashes, np.zeros_like(spans.hashes)
        yield _listed(batch, *map(np.concatenate, zip(span_arrays, passages.groups())))


def _hash_passages(rule: SpanRule, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        passages = _Passages(words, words.hashes(), rule)
        is_ambiguous = _is_in_row_list(
            passages.rows, passages.anchors, batch["anchors"]
        )
        hashes = passages.hashes[is_ambiguous]
        yield _listed(batch, passages.rows[is_ambiguous], hashes, np.zeros_like(hashes))


def _clean_batches(rule: SpanRule, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words, spans, passages = _parse_texts(batch["text"], rule)
        duplicate_hashes = batch["said_before"]
        is_removed = passages.covered(
            _is_in_row_list(passages.rows, passages.anchors, duplicate_hashes)
        )
        for candidates in spans, passages:
            is_duplicate = _is_in_row_list(
                candidates.rows, candidates.hashes, duplicate_hashes
            )
            is_removed |= candidates.covered(
                is_duplicate | ~_is_first_in_text(candidates.rows, candidates.hashes)
            )

        is_sentence_affected = np.logical_or.reduceat(is_removed, spans.first_word[:-1])
        n_removed = np.diff(
            counts_to_offsets(is_sentence_affected)[spans.first_sentence]
        )
        texts, removed_ranges = zip(
            *(_remove_words(words, row, is_removed) for row in range(len(batch)))
        )
        yield batch["key"].field("doc_id"), texts, np.diff(
            spans.first_sentence
        ), n_removed, removed_ranges


def _remove_words(
    words: Words, row: int, is_removed: np.ndarray
) -> tuple[str, list[tuple]]:
    start, end = words.bounds[row : row + 2]
    removed_bounds = start + np.flatnonzero(
        np.diff(is_removed[start:end], prepend=0, append=0)
    )
    split_offsets = np.column_stack(
        [words.starts[removed_bounds[::2]], words.ends[removed_bounds[1::2] - 1]]
    ).ravel()

    # Even-indexed parts are kept and odd-indexed parts are removed.
    text = words.data[words.offsets[row] : words.offsets[row + 1] - 1]
    parts = [
        part.tobytes().decode()
        for part in np.split(text, split_offsets - words.offsets[row])
    ]
    char_offsets = np.cumsum(list(map(len, parts))).tolist()
    return _join_remaining_parts(parts[::2]), list(
        zip(char_offsets[:-1:2], char_offsets[1::2])
    )


def _join_remaining_parts(parts: list[str]) -> str:
    """Join the parts, keeping the whitespace on whichever side of a removal has more line breaks.

    If anything was removed, leading and trailing whitespace is stripped.
    """
    if len(parts) == 1:
        return parts[0]
    joined, gap_before = [], None
    for part in parts:
        if body := part.strip(_WHITE_SPACE_CHARS):
            gap_after = part[: len(part) - len(part.lstrip(_WHITE_SPACE_CHARS))]
            if gap_before is not None:
                joined.append(
                    max(gap_before, gap_after, key=lambda gap: gap.count("\n"))
                )
            joined.append(body)
            gap_before = part[len(gap_after) + len(body) :]
    return "".join(joined)
