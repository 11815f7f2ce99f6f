"""Tests for text tokenization and the Parquet token store."""

from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from steadydose.llm import tokens
from steadydose.llm.token_store import FileLayout, TokenStore
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    token_ids,
    tokenizer_file,
)

TEXT_FRAGMENTS = [
    *"aZ7.,'\n\t\r\x1c\x85\xa0 　é世🙂",
    " ",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
)


def encode_texts(encoder: tokens.TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder():
    return tokens.TextEncoder(Path(tokenizer_file()).read_text(), 2)


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == [token_ids(text, 2) for text in texts]


@pytest.mark.parametrize("limit", ["REMEMBERED_BYTES", "HASH_SLOTS"])
def test_cache_eviction_and_hash_collisions_do_not_affect_encoding(monkeypatch, limit):
    monkeypatch.setattr(tokens, limit, 10)
    encoder = tokens.TextEncoder(Path(tokenizer_file()).read_text(), 2)
    for seed in range(3):
        assert encode_texts(encoder, [generate_text(seed, 300)]) == [
            token_ids(generate_text(seed, 300), 2)
        ]


def test_supports_other_tokenizers_and_large_token_ids():
    name = "word_bpe_49k.json"
    texts = [" Hello, World's end", "", generate_text(1, 50)]
    encoder = tokens.TextEncoder(Path(tokenizer_file(name)).read_text(), 70_000)
    assert encode_texts(encoder, texts) == [
        token_ids(text, 70_000, name) for text in texts
    ]


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_writes_all_tokens_sorted_by_doc_id(
    spark, as_if_large, tmp_path, encoding, stored_as
):
    rows = [(7 * n % 200, generate_text(n, 300)) for n in range(200)] + [
        (500, generate_text(0, 60_000)),
        *EDGE_CASE_ROWS,
    ]
    store = TokenStore(spark, str(tmp_path))
    layout = FileLayout(encoding, row_group_bytes=16_000, page_bytes=8_000, page_rows=4)
    store.write(documents(spark, rows), 0, ["lang", "start"], layout)

    stored = store.read().orderBy("start").collect()
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(r.n_tokens for r in stored[:-1]),
    ]
    expected = [(str(doc_id), token_ids(text, 0)) for doc_id, text in rows]
    assert sorted((str(row.doc_id), row.token_ids) for row in stored) == sorted(
        expected
    )
    assert {tuple(row.metadata) for row in stored} == {("en", "extra")}

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        i for file in files for i in file.read(["doc_id"])[0].to_pylist()
    ] == doc_ids
    assert len(files) > 2 and files[1].num_row_groups > 1
    column_chunk = files[1].metadata.row_group(0).column(3)
    assert stored_as in column_chunk.encodings
    assert (
        column_chunk.has_offset_index
        and files[1].metadata.row_group(0).column(0).has_column_index
    )


def test_read_uses_predicate_pushdown_and_column_pruning(spark, tmp_path, capsys):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, [(n, generate_text(n, 20)) for n in range(20)]), 0)
    token_counts_df = store.read().filter("doc_id = 7").select("n_tokens")
    assert token_counts_df.first().n_tokens == len(token_ids(generate_text(7, 20), 0))
    token_counts_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), 0)
    assert store.read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, EDGE_CASE_ROWS), 0)
