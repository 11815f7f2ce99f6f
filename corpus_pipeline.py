"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Filter stages preserve all input columns. Null
text is treated as empty, rows with a null id are processed normally, duplicate rows are removed in
the second stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from steadydose.llm.decontamination import drop_contaminated
from steadydose.llm.exact_dedup import drop_exact_duplicates
from steadydose.llm.jaccard_join import drop_near_duplicates
from steadydose.llm.packing import pack_documents
from steadydose.llm.toxicity import drop_toxic, is_held_out
from steadydose.plans.common import table
from steadydose.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, table(spark, sf_dir, "labels").filter(~is_held_out()))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return each chunk's tokens and position in a packed sequence."""
    return pack_documents(docs, EOS_TOKEN_ID, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
