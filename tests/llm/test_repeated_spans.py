"""Tests for span-level deduplication."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from steadydose.llm.documents import FILTER_KEYS
from steadydose.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, count_tuples

PASSAGE = generate_text(100, 70)


def sentences(text: str) -> list[tuple[str, ...]]:
    return [
        tuple(part.split())
        for part in re.split(r"(?<=[.!?])\s|\n", text)
        if part.strip()
    ]


def brute_force_span_dedup(rows: list[tuple], rule: SpanRule) -> dict[int, list[tuple]]:
    """Return each document's sentences after deduplicating qualifying spans of any length."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        doc_sentences, removed = sentences(text), set()
        for start, end in combinations(range(len(doc_sentences) + 1), 2):
            span = sum(doc_sentences[start:end], ())
            if len(span) >= (
                rule.words if end - start >= rule.sentences else rule.long_words
            ):
                if span in seen:
                    removed.update(range(start, end))
                seen.add(span)
        deduplicated[doc_id] = [
            s for n, s in enumerate(doc_sentences) if n not in removed
        ]
    return deduplicated


def test_sentence_dedup_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    rule = SpanRule(sentences=3, words=8, long_words=16)
    pool = [
        " ".join(f"w{n}é{k}" for k in range(rng.randint(1, 9))) + "." for n in range(11)
    ]
    rows = [
        (
            n,
            "".join(
                s + rng.choice([" ", "\n", "  "]) for s in rng.choices(pool, k=n % 17)
            ),
        )
        for n in rng.sample(range(1000), 150)
    ]
    expected = brute_force_span_dedup(rows, rule)
    texts = dict(rows)
    cleaned = remove_repeated_spans(documents(spark, rows), rule).collect()
    assert {row.doc_id: sentences(row.text) for row in cleaned} == expected
    assert (
        0
        < sum(row.n_removed for row in cleaned)
        < sum(row.n_sentences for row in cleaned)
    )
    for row in cleaned:
        removed = [
            s
            for start, end in row.removed
            for s in sentences(texts[row.doc_id][start:end])
        ]
        assert (
            len(removed) == row.n_removed == row.n_sentences - len(expected[row.doc_id])
        )


@pytest.mark.parametrize("sentence_words", [28, 45, 1000])
def test_removes_mid_sentence_duplicates_over_fifty_words(spark, sentence_words):
    rows, expected = [], {}
    for length in range(51, 101):
        words = [
            f"p{length}é{k}" + "." * (k % sentence_words == 0) for k in range(1, 141)
        ]
        source = " ".join(words)
        passage = " ".join(words[length % 30 :][:length])
        rows += [(length, source), (1000 + length, f"It says {passage} and goes on.")]
        expected |= {
            length: (source, []),
            1000 + length: ("It says and goes on.", [passage]),
        }
    texts = dict(rows)
    cleaned = remove_repeated_spans(documents(spark, rows)).collect()
    actual = {
        r.doc_id: (r.text, [texts[r.doc_id][a:b] for a, b in r.removed])
        for r in cleaned
    }
    assert actual == expected
    assert all(bool(row.n_removed) == bool(row.removed) for row in cleaned)


def test_word_dedup_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    size = SpanRule().passage_words
    pool = [f"w{k}" for k in range(15_000)]

    def excerpt() -> str:
        start = rng.randrange(len(pool))
        return " ".join(
            pool[start : start + rng.choice([5, 30, size - 1, size, size + 1, 200])]
        )

    texts = [
        " ".join(rng.choices([excerpt(), excerpt(), excerpt()], k=n % 5))
        for n in range(150)
    ]
    texts += [*texts[:20], "la " * 80, "la " * 60]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = text.split(), set()
        # Each text is a single sentence, which qualifies as a span if it is long enough.
        if text in seen and len(words) >= SpanRule().long_words:
            removed.update(range(len(words)))
        seen.add(text)
        for start in range(len(words) - size + 1):
            if (passage := tuple(words[start : start + size])) in seen:
                removed.update(range(start, start + size))
            seen.add(passage)
        expected[doc_id] = [word for n, word in enumerate(words) if n not in removed]
    cleaned = remove_repeated_spans(documents(spark, rows)).collect()
    assert {row.doc_id: row.text.split() for row in cleaned} == expected


def test_preserves_first_occurrence_and_line_breaks(spark):
    long_text = generate_text(5, 200_000)
    rows = [
        (1, f"First. {PASSAGE}"),
        (2, f"Before. {PASSAGE}\n\nAfter."),
        (3, PASSAGE.replace(" ", "  ")),
        (4, f"{long_text}\n{PASSAGE}"),
        (None, f"{PASSAGE} Last."),
    ]
    cleaned_df = remove_repeated_spans(documents(spark, rows + EDGE_CASE_ROWS))
    expected = [
        rows[0],
        (2, "Before.\n\nAfter."),
        (3, ""),
        (4, long_text),
        (None, "Last."),
    ]
    expected += [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert count_tuples(cleaned_df, "doc_id", "text") == count_tuples(
        documents(spark, expected), "doc_id", "text"
    )


@pytest.mark.parametrize("filter_keys", [FILTER_KEYS, 0])
def test_removals_apply_per_text_when_doc_id_is_shared(spark, monkeypatch, filter_keys):
    monkeypatch.setattr("steadydose.llm.documents.FILTER_KEYS", filter_keys)
    texts = [generate_text(n, 40) for n in range(60)] + [generate_text(1, 40)] * 30
    rows = [
        (2, f"{text}\n{PASSAGE}" if n % 2 else text) for n, text in enumerate(texts)
    ]
    cleaned_df = remove_repeated_spans(documents(spark, [(1, PASSAGE), *rows]))
    expected = Counter([(1, PASSAGE), *((2, text) for text in texts)])
    assert count_tuples(cleaned_df, "doc_id", "text") == expected


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
    assert remove_repeated_spans(documents(spark, [(1, None)])).first() == (
        1,
        "",
        0,
        0,
        [],
    )
