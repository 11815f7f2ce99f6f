"""Tests for dropping document rows by key."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from steadydose.llm import documents as module
from tests.llm.corpus import EDGE_CASE_ROWS, documents, count_tuples


@pytest.mark.parametrize("limit, value", [("FILTER_WORDS", 1), ("FILTER_KEYS", 0)])
def test_saturated_or_disabled_key_filter_does_not_affect_results(
    spark, monkeypatch, limit, value
):
    monkeypatch.setattr(module, limit, value)
    rows = [(n, f"text {n % 2}") for n in range(200)] + EDGE_CASE_ROWS
    docs_df = documents(spark, rows)
    drop_keys_df = module.select_key_and_text(docs_df).filter(
        col("text").isin("text 1", "")
    )
    expected = Counter(row for row in rows if row[1] and row[1] != "text 1")
    assert (
        count_tuples(module.drop_rows_by_key(docs_df, drop_keys_df), "doc_id", "text")
        == expected
    )
