"""Tests for benchmark decontamination."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_join

from steadydose.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, count_tuples

QUESTION = generate_text(100, 25)
BENCHMARK_ITEMS = [
    (2, QUESTION, "Forty-two Éclairs"),
    (2, QUESTION, "Forty-two Éclairs"),
    (10, QUESTION[:90], None),
    (11, "", "?!"),
    (12, "la " * 10, None),
    (None, "text without", None),
]
ROWS = [
    (1, f"{generate_text(1, 30)} {QUESTION} {generate_text(2, 30)}"),
    (2, "🙂 So: FORTY  two\nÉCLAIRS! And forty two éclairs, or forty twos Éclairs."),
    (3, " ".join(QUESTION.split()[:9])),
    (4, " -- ".join(QUESTION.split()[12:22])),
    (5, "la " * 30),
    (6, f"{generate_text(3, 200_000)} {QUESTION}"),
    *EDGE_CASE_ROWS,
]


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, *fields in BENCHMARK_ITEMS:
        for item_words in filter(None, map(words, fields)):
            ngram_size = min(10, len(item_words))
            ngrams = {
                tuple(item_words[n : n + ngram_size])
                for n in range(len(item_words) - ngram_size + 1)
            }
            for start in range(len(doc_words)):
                if tuple(doc_words[start : start + ngram_size]) in ngrams:
                    hit_positions.update(range(start, start + ngram_size))
                    item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        ",".join(sorted(map(str, item_ids - {None}))),
        bool(hit_positions),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, question string, answer string"
    )


@pytest.mark.parametrize("windows_per_automaton", [1000, 8])
def test_find_contamination_matches_brute_force(
    spark, benchmark, windows_per_automaton
):
    contamination_df = find_contamination(
        documents(spark, ROWS),
        benchmark,
        ["question", "answer"],
        10,
        windows_per_automaton,
    )
    actual_df = contamination_df.withColumn("items", array_join("item_ids", ","))
    columns = "doc_id", "n_words", "n_hit", "items", "contaminated"
    assert count_tuples(actual_df, *columns) == Counter(
        brute_force_contamination(*row) for row in ROWS
    )

    (span,) = contamination_df.filter("doc_id = 2").first().spans
    assert ROWS[1][1][span.start : span.end] == "FORTY  two\nÉCLAIRS"


def test_drops_only_contaminated_rows(spark, benchmark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, benchmark, fields=["question", "answer"])
    assert clean_df.dtypes == docs_df.dtypes
    assert count_tuples(clean_df, "doc_id", "text") == Counter(
        r for r in ROWS if not brute_force_contamination(*r)[-1]
    )


def test_handles_empty_inputs(spark, benchmark):
    items_df = benchmark.withColumnRenamed("question", "text")
    assert drop_contaminated(documents(spark, []), items_df).collect() == []
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), items_df.limit(0)
    ).count() == len(EDGE_CASE_ROWS)
