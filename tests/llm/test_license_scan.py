"""Tests for license detection."""

import random
import re

import pytest

from steadydose.llm import license_scan
from steadydose.llm.license_scan import MatchSettings, scan_licenses
from steadydose.llm.license_templates import LicenseTemplate, standard_templates
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"\w+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_detects_correct_license_for_every_standard_template(spark):
    templates = standard_templates()
    rows = [
        (
            n,
            f"{generate_text(n, n + 1)}\n# {template.text.upper()}\n{generate_text(n + 500, 40)}",
        )
        for n, template in enumerate(templates)
    ]
    two_notice_text = f"All rights reserved. {generate_text(0, 100_000)} Released under the MIT License."
    results = scan_licenses(
        documents(
            spark,
            [*rows, (-1, two_notice_text), (-1, two_notice_text), *EDGE_CASE_ROWS],
        )
    ).collect()

    assert len(results) == len(rows) + 2 + len(EDGE_CASE_ROWS)
    expected = {n: [template.license] for n, template in enumerate(templates)}
    expected[-1] = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert [
        row for row in results if row.licenses != expected.get(row.doc_id, [])
    ] == []
    matches = next(row.matches for row in results if row.doc_id == -1)
    assert [(m.first_word, m.end_word) for m in matches] == [(0, 3), (100_004, 100_008)]


def test_detects_notice_alongside_its_superset(spark):
    bsd2, bsd3 = (
        t.text for t in standard_templates() if t.text.startswith("Redistributions")
    )
    # The edited and reordered notices are synthetic test data.
    edited = bsd3.replace("binary", "object")
    reordered = f"{bsd3.removeprefix(bsd2)} {bsd2}"
    mixed_texts = [
        f"{generate_text(1, prefix_words)} {first} {generate_text(2, gap_words)} {second}"
        for first, second in [
            (bsd3, bsd2),
            (bsd2, bsd3),
            (edited, bsd2),
            (bsd2, edited),
        ]
        for prefix_words in range(0, 64, 9)
        for gap_words in (0, 5, 40, 100, 500)
    ]
    bsd3_texts = [f"{bsd3} {bsd3}", reordered, f"{bsd3} " * 500]
    results = sorted(
        scan_licenses(documents(spark, enumerate(mixed_texts + bsd3_texts))).collect()
    )
    expected = [["BSD-2-Clause", "BSD-3-Clause"]] * len(mixed_texts) + [
        ["BSD-3-Clause"]
    ] * len(bsd3_texts)
    assert [row.licenses for row in results] == expected
    boundary, end = (len(re.findall(r"\w+", text)) for text in (bsd3, mixed_texts[0]))
    assert results[0].matches == [
        (0, boundary, "BSD-3-Clause", 1.0),
        (boundary, end, "BSD-2-Clause", 1.0),
    ]


@pytest.mark.parametrize("broadcast_characters", [10**6, 0])
def test_scan_of_edited_notices_matches_brute_force(
    spark, monkeypatch, broadcast_characters
):
    monkeypatch.setattr(license_scan, "BROADCAST_CHARACTERS", broadcast_characters)
    rng = random.Random(0)
    sizes = range(3, 150, 7)
    templates = [
        LicenseTemplate(f"L{n}", " ".join(f"t{n}w{k}" for k in range(n))) for n in sizes
    ]
    rows, expected = [], {}
    for doc_id in range(200):
        template = rng.choice(templates)
        words = template.text.split()
        for _ in range(rng.randint(0, len(words) // 12)):
            words[rng.randrange(len(words))] += rng.choice(["x", " inserted"])
        text = f"{generate_text(doc_id, doc_id + 1)} {' '.join(words)} {generate_text(doc_id, 9)}"
        containment = len(shingles(text) & shingles(template.text)) / len(
            shingles(template.text)
        )
        rows.append((doc_id, text))
        expected[doc_id] = [(template.license, containment)] * (containment >= 0.85)

    results = scan_licenses(documents(spark, rows), templates).collect()
    assert {
        r.doc_id: [(m.license, m.containment) for m in r.matches] for r in results
    } == expected
    assert 20 < sum(map(len, expected.values())) < 180


@pytest.mark.parametrize("length", [1, 2, 7, 52, 1000])
def test_lsh_bands_meet_target_recall_for_worst_case_window(length):
    settings = MatchSettings()
    stride = settings.stride(length)
    min_overlap = settings.containment * length
    assert 2 * stride >= settings.stretch * length
    similarity = min_overlap / (3 * stride + length - min_overlap)
    assert 1 - (1 - similarity**2) ** settings.bands(length, stride) >= settings.recall


def test_handles_empty_input_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("MIT", "MIT License")])
