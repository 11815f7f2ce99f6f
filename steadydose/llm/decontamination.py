"""Detect benchmark contamination in a corpus by n-gram matching.

Texts are normalised and split into words: A-Z is lowercased, and non-alphanumeric ASCII characters
are delimiters. All benchmark word n-grams go into one Aho-Corasick automaton, so each document is
scanned once, with no shuffle, regardless of the number of benchmark items.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from steadydose.llm.batches import Batches, Columns, map_batches, slice_text_batches
from steadydose.llm.documents import drop_rows_by_key, select_key_and_text, whole_text
from steadydose.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# An automaton uses about 3 kB of memory per n-gram in each task.
NGRAMS_PER_AUTOMATON = 100_000

_NORMALISATION_TABLE = bytes(
    b if re.match(WORD_PATTERN, chr(b)) else ord(" ") for b in range(256)
).lower()
_MATCH_SCHEMA = """
    key struct<doc_id bigint, text_hash bigint>, n_words bigint, n_hit bigint,
    item_ids array<string>, spans array<struct<start int, end int, first_word int, n_words int>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    ngrams_per_automaton: int = NGRAMS_PER_AUTOMATON,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each row.

    ``benchmark`` has ``item_id`` and the text columns ``fields``, such as a question and an answer.
    ``n_hit`` counts words covered by a matching n-gram. ``spans`` are the runs of matched words,
    with character offsets into the original text. ``item_ids`` lists the items with a matching
    n-gram, sorted lexicographically. Items with a null id still match but are not listed.

    Null or empty text has no words in either input. Every document row gets its own result,
    including duplicates and rows with a null id. A benchmark too large for one automaton is sharded
    across several, which costs one scan per shard and gives the same result.
    """
    ngrams_df = materialize(extract_benchmark_ngrams(benchmark, fields, ngram_size))
    num_shards = max(1, math.ceil(ngrams_df.count() / ngrams_per_automaton))
    matches_df = None
    for shard_index in range(num_shards):
        shard_df = ngrams_df.filter(
            pmod(xxhash64("window", "item_id"), num_shards) == shard_index
        )
        patterns = docs.sparkSession.sparkContext.broadcast(
            list(map(tuple, shard_df.collect()))
        )
        input_df = select_key_and_text(docs)
        if matches_df is not None:
            prev_matches_df = matches_df.filter(col("n_hit") > 0).select(
                "key", "item_ids", "spans"
            )
            input_df = input_df.join(
                materialize(prev_matches_df.distinct()), "key", "left"
            )
        matches_df = map_batches(input_df, partial(_scan, patterns), _MATCH_SCHEMA)
    return matches_df.select(
        "key.doc_id", "*", (col("n_hit") > 0).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, forwarding ``kwargs`` to it."""
    return drop_rows_by_key(
        docs, find_contamination(docs, benchmark, **kwargs).filter("contaminated")
    )


def extract_benchmark_ngrams(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return the distinct word n-grams of each benchmark item.

    A field with at least one word but fewer than ``ngram_size`` yields a single, shorter n-gram.
    """
    texts_df = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(whole_text, fields))).alias("text"),
    )
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    words_df = texts_df.select(
        "item_id", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, ngram_size), " ")
    )
    non_empty_df = words_df.filter(size("words") > 0)
    return non_empty_df.select(explode(ngrams).alias("window"), "item_id").distinct()


def _scan(patterns: Broadcast, batches: Batches) -> Iterator[Columns]:
    automaton = _build_automaton(patterns.value)
    for batch in slice_text_batches(batches):
        rows = batch.drop_columns("key").to_pylist()
        yield batch["key"], *zip(*(_scan_text(automaton, **row) for row in rows))


def _build_automaton(patterns: list[tuple[str, str | None]]) -> ahocorasick.Automaton:
    item_ids_by_ngram = defaultdict(set)
    for ngram, item_id in patterns:
        item_ids_by_ngram[ngram].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(
            _normalise_and_pad(ngram),
            (ngram.count(" ") + 1, frozenset(item_ids - {None})),
        )
    automaton.make_automaton()
    return automaton


def _normalise_and_pad(text: str) -> str:
    """Normalise text and pad it with spaces so that matches align with word boundaries."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALISATION_TABLE).split(), b""]
    ).decode()


def _scan_text(
    automaton: ahocorasick.Automaton,
    text: str,
    item_ids: list[str] | None = None,
    spans: list[dict] | None = None,
) -> tuple[int, int, list[str], list[tuple]]:
    """Scan one text and merge its matches with those from previous shards."""
    padded_text = _normalise_and_pad(text)
    is_hit = np.zeros(padded_text.count(" ") - 1, bool)
    for span in spans or ():
        is_hit[span["first_word"] : span["first_word"] + span["n_words"]] = True

    item_id_sets = {frozenset(item_ids or ())}
    word_offset = char_offset = 0
    for match_end, (ngram_size, matched_ids) in (
        automaton.iter(padded_text) if len(automaton) else ()
    ):
        word_offset += padded_text.count(" ", char_offset, match_end)
        char_offset = match_end
        is_hit[word_offset - ngram_size : word_offset] = True
        item_id_sets.add(matched_ids)

    n_hit = np.count_nonzero(is_hit)
    all_item_ids = sorted(frozenset.union(*item_id_sets))
    return (
        len(is_hit),
        n_hit,
        all_item_ids,
        _get_original_spans(text, is_hit) if n_hit else [],
    )


def _get_original_spans(text: str, is_hit: np.ndarray) -> list[tuple]:
    word_spans = np.fromiter(
        (match.span() for match in re.finditer(WORD_PATTERN, text)), (np.int32, 2)
    )
    runs = np.flatnonzero(np.diff(is_hit, prepend=False, append=False)).reshape(-1, 2)
    return [
        (word_spans[start, 0], word_spans[end - 1, 1], start, end - start)
        for start, end in runs
    ]
