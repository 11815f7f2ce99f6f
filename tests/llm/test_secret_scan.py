"""Tests for secret scanning and randomness detection. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from steadydose.llm import queries
from steadydose.llm.randomness import ENCODINGS, with_randomness_p_value, with_is_random
from steadydose.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", "()(AKIA[A-Z0-9]+)", 20),
    ("hex", "()([0-9a-f]+)", 24),
]
NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "getElementsByClassNameFromDocument2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "XXXXXXXXXXXXXXXXXXXXXXXX0000",
    "/usr/share/doc/python3/examples/readme",
    "state-of-the-art-results-in-2020",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "123456789012345678901234",
]


def find_pattern_spans(text: str | None, whole_matches: bool = False) -> tuple:
    matches = [
        (match.start(0 if whole_matches else 2), pattern_index, match.end(2), kind)
        for pattern_index, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[2]) >= min_length
    ]
    return tuple((start, end, kind) for start, _, end, kind in sorted(matches))


def test_pattern_spans_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    parts = "Token PASSWD api_key apikey ſecret = : ' \" AKIA ABCD1234EFGH 0123abcdef99 🙂 é".split()
    parts += [" ", "\n", "token=", "secret: "]
    rows = [(n, "".join(rng.choices(parts, k=n % 40))) for n in range(600)]
    rows += [
        (700, "token=abcdef " * 20_000),
        (701, generate_text(0, 100_000) + " AKIA" + "Z9" * 8),
    ]
    rows += [(702, "Ab-" * 50_000), *[(703, "password=hunter22")] * 2, *EDGE_CASE_ROWS]
    results = scan_secrets(documents(spark, rows)).collect()
    spans = [
        (r.doc_id, tuple(tuple(s) for s in r.spans if s.kind != "random"))
        for r in results
    ]
    assert Counter(spans) == Counter(
        (doc_id, find_pattern_spans(text)) for doc_id, text in rows
    )


def test_reported_assignment_spans_start_at_keyword(spark, tmp_path):
    text = f"🙂 Token = '{'0a' * 12}' passwd=short secret:AKIA{'Z9' * 8}"
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_scan(spark, str(tmp_path)).collect()
    expected_spans = "assign:2:35,hex:11:35,assign:50:77,access:57:77"
    assert row == (
        1,
        2,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )


def test_detects_standalone_keys_and_ignores_non_random_tokens(spark):
    rng = random.Random(1)
    alphabets = [alphabet for name, alphabet in ENCODINGS.items() if name != "hex"]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(28, 64)))
        for _ in range(300)
    ]
    rows = [
        (n, f"Sé {token}, {generate_text(n, 30)}")
        for n, token in enumerate(keys + NON_SECRETS)
    ]
    rows.append((-1, f"token = {keys[0]}"))
    spans = {
        row.doc_id: row.spans for row in scan_secrets(documents(spark, rows)).collect()
    }

    detected = [(3, 3 + len(key), "random") in spans[n] for n, key in enumerate(keys)]
    assert sum(detected) >= 0.98 * len(keys)
    false_positives = {
        token
        for n, token in enumerate(NON_SECRETS, 300)
        for s in spans[n]
        if s.kind == "random"
    }
    assert false_positives == set()
    assert [span.kind for span in spans[-1]] == ["assign"]


@pytest.mark.parametrize("length", [20, 200])
def test_random_tokens_rarely_get_small_p_values(spark, length):
    rng = random.Random(2)
    tokens = [
        ("".join(rng.choices(a, k=length)),)
        for a in ENCODINGS.values()
        for _ in range(500)
    ]
    scored_df = with_randomness_p_value(spark.createDataFrame(tokens, "token string"))
    assert scored_df.filter(col("p_value") < 0.02).count() < 0.03 * len(tokens)


def test_p_value_threshold_is_computed_per_length_class(spark):
    rows = (
        [("hex", 9, 1e-9)] * 95
        + [("hex", 10, 0.9)] * 95
        + [("hex", 9, 0.01), ("hex", 10, 0.01)]
    )
    scored_df = spark.createDataFrame(
        rows, "encoding string, length_class long, p_value double"
    )
    borderline_df = with_is_random(scored_df, 0.05).filter("p_value = 0.01")
    assert dict(borderline_df.select("length_class", "is_random").collect()) == {
        9: False,
        10: True,
    }


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
