"""Tests for exact deduplication."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from steadydose.llm.exact_dedup import (
    FingerprintSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, count_tuples

LONG = generate_text(0, 30_000)
ROWS = [
    *((n, generate_text(n % 5, 30)) for n in range(40)),
    *(
        (50 + n, text)
        for n, text in enumerate(["ab", "ba", "a b", "b a", "cd", "Ab", "a\xa0b"])
    ),
    (60, LONG),
    (61, LONG.replace(" ", "\x0b ")),
    (62, LONG[:-1] + "?"),
    (None, "cd"),
    *EDGE_CASE_ROWS,
]


def normalise_text(text: str | None) -> bytes:
    return re.sub("[ \t-\r]", "", text or "").encode()


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise_text(text)].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (
            row[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for rank, row in enumerate(sorted(group))
    )


@pytest.mark.parametrize(
    "fingerprint",
    [FingerprintSettings(), FingerprintSettings(base=1, modulus=2, chunk_bytes=999)],
    ids=str,
)
def test_groups_are_exact_even_if_fingerprints_collide(spark, as_if_large, fingerprint):
    actual_df = find_exact_duplicates(documents(spark, ROWS), fingerprint)
    columns = "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    assert count_tuples(actual_df, *columns) == brute_force_dedup(ROWS)


def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark):
    rows = [(1, generate_text(1, 200)), *EDGE_CASE_ROWS]
    settings = FingerprintSettings(chunk_bytes=7)

    def compute_polynomial_hash(content: bytes) -> int:
        terms = (
            byte * pow(settings.base, n, settings.modulus)
            for n, byte in enumerate(content)
        )
        return sum(terms) % settings.modulus

    actual = count_tuples(
        compute_fingerprints(documents(spark, rows), settings),
        "key.doc_id",
        "fingerprint",
    )
    assert actual == Counter(
        (doc_id, compute_polynomial_hash(normalise_text(text))) for doc_id, text in rows
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert count_tuples(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in brute_force_dedup(ROWS) if row[3]
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
