"""Helpers for building small synthetic corpora."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row row_no rank count size score kept toxic length start tokens span spans words content"
    " chunk digest threshold shard"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "word"),
    (9005, "Grüße, 世界! 🙂 İstanbul ſ \x00 end"),
    (9006, "This row is there twice. It really is."),
    (9006, "This row is there twice. It really is."),
    (9007, "One id, the first text"),
    (9007, "One id, but a second text"),
    (None, "A text without an id"),
    (None, None),
    (-5, "a" * 5000),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long phrases."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo el an or ü é".split()
    parts = []
    for remaining in range(num_words, 0, -1):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        parts.append(
            word
            + ("." if remaining == 1 else rng.choice([" "] * 20 + [", ", ". ", ".\n"]))
        )
    return "".join(parts)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a partitioned ``(doc_id, text)`` DataFrame with extra columns to test name conflicts."""
    rows = list(rows)
    doc_ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    docs_df = spark.createDataFrame(pa.table({"doc_id": doc_ids, "text": texts}))
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return docs_df.repartition(partitions).withColumns(
        {"lang": lit("en"), **extra_columns}
    )


def count_tuples(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(
    text: str | None, end_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
