"""Tests that run the corpus jobs on the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from steadydose.llm import queries, queries_sql
from tests.llm.corpus import token_ids
from tests.llm.test_secret_scan import find_pattern_spans
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] for row in rows}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    "name", ["exact_dedup", "ngram_jaccard_join", "benchmark_decontamination"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_token_file_index_covers_every_document(spark, sample_dir, texts):
    ids = [token_ids(text, 0) for text in texts.values()]
    offsets = accumulate(map(len, ids), initial=0)
    index_df = queries.token_files(spark, sample_dir)
    assert index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(index_df.collect()) == list(
        zip(texts, offsets, map(len, ids), map(checksum, ids))
    )


def test_packing_output_includes_every_piece(spark, sample_dir, texts):
    token_ids_by_doc = {doc_id: token_ids(text, 2) for doc_id, text in texts.items()}
    pieces = queries.best_fit_packing(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for doc_id, _, start, length, ids_crc32, _, offset in pieces:
        assert ids_crc32 == checksum(token_ids_by_doc[doc_id][start : start + length])
        assert offset + length <= 1024


def test_secret_scan_reports_counts_and_spans(spark, sample_dir, texts):
    rows = queries.secret_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id], whole_matches=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = map(serialized_spans.count, ["assign", "access", "hex"])
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_license_scan_flags_exactly_the_documents_with_notices(
    spark, sample_dir, texts
):
    expected_ids = {
        n for n, text in texts.items() if "icense" in text or "rights reserved" in text
    }
    rows = queries.license_scan(spark, sample_dir).collect()
    assert {row.doc_id for row in rows if row.licenses} == expected_ids
