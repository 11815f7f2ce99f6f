"""Jobs that run each operator on the tables in a data directory and return row-level results."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from steadydose.llm.batches import Batches, Columns, map_batches
from steadydose.llm.decontamination import find_contamination
from steadydose.llm.exact_dedup import find_exact_duplicates
from steadydose.llm.extraction import extract_main_text
from steadydose.llm.jaccard_join import JaccardJoin
from steadydose.llm.license_scan import scan_licenses
from steadydose.llm.packing import pack_documents
from steadydose.llm.repeated_spans import remove_repeated_spans
from steadydose.llm.secret_scan import SECRET_RULES, RANDOM_KIND, scan_secrets
from steadydose.llm.token_store import TokenStore
from steadydose.llm.toxicity import is_held_out, classify_toxicity
from steadydose.llm.words import counts_to_offsets, get_bytes_and_offsets
from steadydose.plans.common import table, tables
from steadydose.sources.scratch import new_scratch_path


def best_fit_packing(
    spark: SparkSession, data_dir: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's sequence and offset."""
    pieces = pack_documents(table(spark, data_dir, "documents"), end_id, capacity)
    return _with_checksum(pieces, "tokens", "length")


def token_files(
    spark: SparkSession, data_dir: str, destination: str | None = None, end_id: int = 0
) -> DataFrame:
    """Write all documents as token ids, then read them back and checksum each document."""
    store = TokenStore(spark, destination or new_scratch_path(spark, "tokens"))
    docs = table(spark, data_dir, "documents")
    metadata_cols = [name for name in docs.columns if name in ("lang", "source")]
    store.write(docs, end_id, metadata_cols)
    return _with_checksum(store.read().drop("metadata"), "token_ids", "n_tokens")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace, and select one to keep per group."""
    return find_exact_duplicates(table(spark, data_dir, "documents")).drop("key")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin(table(spark, data_dir, "documents")).classes().drop("key")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans from each document that already occur earlier in the corpus."""
    return remove_repeated_spans(table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark items."""
    return find_contamination(
        *tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation.

    ``predicted`` uses a fixed threshold of 0.5, and ``rejected`` uses the per-language threshold.
    """
    docs, labels = tables(spark, data_dir, "documents", "labels")
    return classify_toxicity(docs, labels.filter(~is_held_out())).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose notices each document contains."""
    return scan_licenses(table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credential spans in each document and count the pattern matches by kind."""

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM_KIND)
    return scan_secrets(table(spark, data_dir, "documents"), whole_matches=True).select(
        "doc_id",
        *(
            count_spans(rule.name).alias(f"n_{rule.name}")
            for rule in SECRET_RULES
            if rule.name != RANDOM_KIND
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _with_checksum(df: DataFrame, tokens_col: str, count_col: str) -> DataFrame:
    """Replace the token ids with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
    is_binary = dict(df.dtypes)[tokens_col] == "binary"

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in filter(len, batches):
            offsets = counts_to_offsets(batch[count_col].to_numpy()).tolist()
            if is_binary:
                data, _ = get_bytes_and_offsets(batch[tokens_col])
                ids = data.view(f"<u{len(data) // offsets[-1]}")
            else:
                ids = batch[tokens_col].flatten().to_numpy()
            crcs = [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ]
            yield [
                crcs if name == tokens_col else batch[name]
                for name in batch.column_names
            ]

    schema = df.withColumn(tokens_col, lit(0).cast("bigint")).schema.toNullable()
    return map_batches(df, compute_checksums, schema).withColumnRenamed(
        tokens_col, "ids_crc32"
    )
