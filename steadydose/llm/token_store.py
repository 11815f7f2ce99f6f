"""Parquet storage for token ids, laid out for predicate pushdown and column pruning.

A store is a directory with two tables. ``tokens`` has one row per document, sorted by ``doc_id``
within and across files, with the ids in a list column. A filter on ``doc_id`` can therefore skip
row groups using their statistics and pages using the page index, and size or metadata queries read
no token data. ``shards`` holds each file's global token offset. It is written last, so a partially
written store cannot be read.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, xxhash64
from pyspark.sql.types import StructType

from steadydose.llm.batches import Batches, Columns, map_batches, slice_text_batches
from steadydose.llm.documents import document_id, whole_text
from steadydose.llm.tokens import broadcast_tokenizer, worker_encoder
from steadydose.sources.folder import Folder

_ENCODED_SCHEMA = (
    "doc_id bigint, shard_offset bigint, n_tokens bigint, token_ids array<int>"
)

# The Parquet v2 writer delta-encodes integers when dictionary encoding is disabled.
_PARQUET_ENCODING_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {
        "parquet.enable.dictionary": "false",
        "parquet.writer.version": "PARQUET_2_0",
    },
}


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding and size settings. Smaller row groups and pages make small reads cheaper."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in _PARQUET_ENCODING_OPTIONS:
            raise ValueError(
                f"The encoding must be one of {list(_PARQUET_ENCODING_OPTIONS)}"
            )
        return {
            **_PARQUET_ENCODING_OPTIONS[self.encoding],
            "compression": self.compression,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary too much for the default size check interval of 100 or more rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes tokenized documents in the directory ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        metadata: Sequence[str] = (),
        layout: FileLayout = FileLayout(),
        tokenizer_file: str | None = None,
    ) -> None:
        """Tokenize and write every row, followed by ``end_id``. Never overwrites an existing store.

        A null or empty text yields only ``end_id``. Null ids sort first, and rows that share an id
        are ordered by text hash. The ``metadata`` columns are stored in a struct of that name.
        """
        metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
        df = docs.select(document_id(), whole_text().alias("text"), *metadata_cols)
        schema = StructType([*StructType.fromDDL(_ENCODED_SCHEMA), *df.schema[2:]])

        sort_cols = "doc_id", "text_hash"
        df = df.withColumn("text_hash", xxhash64("text"))
        df = (
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .drop("text_hash")
        )
        encode = partial(
            _tokenize_batches, broadcast_tokenizer(self.spark, tokenizer_file), end_id
        )
        encoded = map_batches(df, encode, schema).withColumn(
            "shard", spark_partition_id()
        )
        encoded.write.options(**layout.options()).parquet(self._table("tokens"))

        shard_sizes = (
            self._scan("tokens")
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )
        shard_sizes.withColumn("shard_start", shard_start).write.parquet(
            self._table("shards")
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens``, ``token_ids`` and any ``metadata`` per document.

        ``start`` is the document's global token offset. Filters and projections are pushed down.
        """
        tokens = self._scan("tokens")
        start = (col("shard_start") + col("shard_offset")).alias("start")
        metadata_cols = [name for name in tokens.columns if name == "metadata"]
        # There is one shard per write task, so the table is always small enough to broadcast.
        tokens_with_offsets = tokens.join(broadcast(self._scan("shards")), "shard")
        return tokens_with_offsets.select(
            "doc_id", start, "n_tokens", "token_ids", *metadata_cols
        )

    def _table(self, name: str) -> str:
        return (Folder(self.spark, self.path) / name).path

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._table(name))


def _tokenize_batches(
    tokenizer: Broadcast, end_id: int, batches: Batches
) -> Iterator[Columns]:
    encoder = worker_encoder(tokenizer.value, end_id)
    shard_offset = 0
    for batch in slice_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        token_lists = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
        yield batch["doc_id"], shard_offset + offsets[:-1], np.diff(
            offsets
        ), token_lists, *batch.columns[2:]
        shard_offset += len(ids)
