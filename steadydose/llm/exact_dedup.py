"""Exact deduplication of documents, ignoring whitespace.

The fingerprint of bytes b is the polynomial hash sum(b[i] * BASE ** i) modulo a prime. A chunk's
hash, multiplied by BASE ** (byte offset of the chunk), is a partial sum of that polynomial. Chunks
of a large document can therefore be hashed by separate tasks and summed by Spark. Matching
fingerprints only identify candidates, whose texts are then verified chunk by chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    zeroifnull,
)

from steadydose.llm.batches import Batches, Columns, map_batches, slice_text_batches
from steadydose.llm.documents import (
    join_with_bitmap_filter,
    filter_kept_rows,
    select_key_and_text,
)
from steadydose.operators.joins import lookup_join
from steadydose.sources.scratch import materialize

IGNORED_CHARACTERS = r"[\x20\x09-\x0D]+"

_LIMB_BITS = 21


@dataclass(frozen=True)
class FingerprintSettings:
    """Polynomial hash parameters (modulus below 2 ** 63) and chunk size (at most 16 MB)."""

    base: int = 1_181_783_497_276_652_981
    modulus: int = (1 << 61) - 1
    chunk_bytes: int = 1 << 16

    def share(self, chunk: bytes, chunk_no: int = 0) -> int:
        """Return the partial hash that a chunk contributes to its document's fingerprint."""
        limb_sums = self._power_limbs[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        chunk_hash = sum(
            int(total) << _LIMB_BITS * limb for limb, total in enumerate(limb_sums)
        )
        return (
            chunk_hash
            * pow(self.base, chunk_no * self.chunk_bytes, self.modulus)
            % self.modulus
        )

    @cached_property
    def _power_limbs(self) -> np.ndarray:
        """Powers of the base, split into three limbs small enough to sum exactly as doubles."""
        factors = repeat(self.base, self.chunk_bytes)
        powers = np.array(
            list(accumulate(factors, lambda acc, x: acc * x % self.modulus, initial=1))
        )
        shifts = _LIMB_BITS * np.arange(3)[:, None]
        return (powers >> shifts & (1 << _LIMB_BITS) - 1).astype(np.float64)


def find_exact_duplicates(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing spaces, tabs and line breaks; null,
    empty and blank texts are all equal. The canonical row of a group is the one with the most
    characters, with ties broken by smallest id, nulls last. Exactly one row per group is ``kept``,
    even if input rows are repeated. ``text_sha256`` identifies the normalised text for downstream
    systems and is not used for deduplication.
    """
    pending = materialize(compute_fingerprints(docs, settings))
    resolved = []
    while True:
        candidates = materialize(_with_canonical_rows(pending))
        collisions = materialize(
            _find_hash_collisions(docs, candidates, settings.chunk_bytes)
        )
        if collisions.isEmpty():
            break
        # Hash collision: rows that differ from their canonical row may still duplicate each other.
        resolved.append(candidates.join(collisions, "key", "anti"))
        pending = materialize(candidates.join(collisions, "key", "semi").drop("keeper"))

    df = reduce(DataFrame.unionByName, resolved, candidates)
    df = df.withColumn("keep_row", coalesce("keeper.row_no", "row_no"))
    duplicate_counts = (
        df.filter(col("keep_row") != col("row_no")).groupBy("keep_row").count()
    )
    return lookup_join(df, duplicate_counts, "keep_row").select(
        "key",
        "key.doc_id",
        coalesce("keeper.key", "key")["doc_id"].alias("keep_id"),
        (zeroifnull("count") + 1).alias("group_size"),
        (col("keep_row") == col("row_no")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, settings))


def compute_fingerprints(
    docs: DataFrame, settings: FingerprintSettings = FingerprintSettings()
) -> DataFrame:
    """Compute each row's text lengths and ``fingerprint``, which is independent of chunk size."""
    texts = select_key_and_text(docs).withColumn("n_chars", length("text"))
    exceeds_chunk_size = octet_length("text") > settings.chunk_bytes

    def normalise_and_chunk(df: DataFrame) -> DataFrame:
        metadata_cols = {
            "n_bytes": length("content"),
            "text_sha256": sha2("content", 256),
        }
        return _split_into_chunks(
            _normalise_text(df).withColumns(metadata_cols), settings.chunk_bytes
        )

    def hash_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, "chunk"):
            chunk_numbers = batch["chunk_no"].to_pylist()
            chunks = batch["chunk"].to_pylist()
            yield *batch.columns[:-1], list(map(settings.share, chunks, chunk_numbers))

    large_doc_chunks = normalise_and_chunk(
        texts.filter(exceeds_chunk_size)
    ).repartition("key", "chunk_no")
    all_chunks = normalise_and_chunk(texts.filter(~exceeds_chunk_size)).unionByName(
        large_doc_chunks
    )
    schema = (
        all_chunks.withColumn("share", lit(0).cast("bigint"))
        .drop("chunk")
        .schema.toNullable()
    )
    partial_hashes = map_batches(all_chunks, hash_chunks, schema)
    partial_hashes = materialize(
        partial_hashes.withColumn("row_no", monotonically_increasing_id())
    )

    # Each row is represented by its first chunk. Repeated rows share one sum of the other chunks.
    tail_hashes = (
        partial_hashes.filter(col("chunk_no") > 0)
        .select("key", "chunk_no", "share")
        .distinct()
    )
    tail_sums = tail_hashes.groupBy("key").agg(
        F.sum(col("share").cast("decimal(20)")).alias("rest")
    )
    fingerprint = (col("share") + zeroifnull("rest")) % settings.modulus
    return (
        partial_hashes.filter(col("chunk_no") == 0)
        .join(tail_sums, "key", "left")
        .withColumn("fingerprint", fingerprint.cast("bigint"))
        .drop("chunk_no", "share", "rest")
    )


def _normalise_text(df: DataFrame) -> DataFrame:
    content = regexp_replace("text", IGNORED_CHARACTERS, "").cast("binary")
    return df.withColumn("content", content).drop("text")


def _split_into_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``content`` into ``chunk_no`` and ``chunk``. Empty content yields one empty chunk."""

    def split_content(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substr(content, start, lit(chunk_bytes)))

    # Bind the content to a lambda argument to read it once. A column reference copies it per chunk.
    chunks = transform(array("content"), split_content)[0]
    return df.select("*", posexplode(chunks).alias("chunk_no", "chunk")).drop("content")


def _with_canonical_rows(df: DataFrame) -> DataFrame:
    """Add ``keeper``, the canonical row of each fingerprint group, or null for singleton groups."""
    group_keys = ["fingerprint", "n_bytes"]
    negated_length = -col("n_chars")
    is_id_null = isnull("key.doc_id")
    sort_key = struct(
        negated_length.alias("shortness"), is_id_null.alias("lacks_id"), "key", "row_no"
    )
    groups = df.groupBy(*group_keys).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("rows")
    )
    return lookup_join(df, groups.filter(col("rows") > 1).drop("rows"), group_keys)


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of candidates that differ from their canonical row in any chunk."""
    members = candidates.dropna(subset="keeper").select(
        "key", col("keeper.key").alias("keep_key")
    )
    texts = join_with_bitmap_filter(select_key_and_text(docs), members.distinct())
    chunks = materialize(_split_into_chunks(_normalise_text(texts), chunk_bytes))

    join_keys = ["keep_key", "chunk_no"]
    is_canonical = col("key") == col("keep_key")
    expected = (
        chunks.filter(is_canonical)
        .select(*join_keys, col("chunk").alias("expected"))
        .distinct()
    )
    chunk_pairs = lookup_join(
        chunks.filter(~is_canonical), expected, join_keys, "inner"
    )
    return chunk_pairs.filter(col("chunk") != col("expected")).select("key")
