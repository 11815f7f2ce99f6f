"""Best-fit packing of documents into training sequences.

Pieces of equal length are interchangeable, so packing is planned on the length histogram (Krell et
al., "Efficient sequence packing without cross-contamination", 2021). The plan is a short list of
slot allocations regardless of corpus size. Each piece is assigned to a slot by its rank among
pieces of the same length.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from steadydose.llm.batches import Batches, Columns, map_batches, slice_text_batches
from steadydose.llm.documents import select_id_and_text
from steadydose.llm.tokens import to_binary_array, broadcast_tokenizer, worker_encoder
from steadydose.llm.words import counts_to_offsets, counts_to_group_indices
from steadydose.sources.scratch import materialize

# Maximum pieces per join key in the ranking join, which prevents skew on common lengths.
PIECES_PER_KEY = 64
# Broadcast up to this many join keys to avoid shuffling the tokens.
BROADCAST_KEYS = 250_000

_CUT = "doc_id bigint, piece int, start bigint, length bigint, tokens binary, task_rank bigint"


class SlotAllocation(NamedTuple):
    """Slots for ``pieces`` pieces of the same ``length``, with ranks starting at ``first_rank``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` of these pieces,
    starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text has one
    token. Only documents longer than ``capacity`` tokens are split: the first piece holds the
    remainder and the others are full. ``piece`` is zero-based, ``start`` is the piece's token
    offset in the document, and ``tokens`` holds its ``length`` ids, little-endian, using 2 bytes
    each if the vocabulary allows and 4 otherwise. Sequences are numbered from 0 and have no gaps.

    Every row is packed, even if its id is null or duplicated. Pieces of equal length are assigned
    to slots in input partition order. An empty table produces no pieces.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = docs.sparkSession
    split_docs = partial(
        _tokenize_and_split,
        broadcast_tokenizer(spark, tokenizer_file),
        end_id,
        capacity,
    )
    pieces = map_batches(select_id_and_text(docs), split_docs, _CUT)
    # Materialize so that the packing plan and all retries see the same ranks.
    pieces = materialize(
        pieces.withColumn("task", spark_partition_id()), compression="zstd"
    )
    counts = materialize(pieces.groupBy("task", "length").count())

    # Safe to collect: at most one row per length, and the plan is a small multiple of that.
    histogram = dict(counts.groupBy("length").sum("count").collect())
    schema = ", ".join(f"{name} bigint" for name in SlotAllocation._fields)
    slots = spark.createDataFrame(plan_best_fit(histogram, capacity), schema)

    slot_index = col("rank") - col("first_rank")
    joined = (
        _with_rank(pieces, counts)
        .join(broadcast(slots), "length")
        .withColumn("place", slot_index)
    )
    return joined.filter(expr("place >= 0 AND place < pieces")).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "tokens",
        "first_sequence + place DIV per_sequence AS sequence_id",
        "first_offset + place % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``tokens``, listing ``doc_ids`` and ``lengths`` in piece order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "tokens"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.tokens", lit(b""), lambda a, b: concat(a, b)).alias(
                "tokens"
            ),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Plan a best-fit decreasing packing of ``histogram[n]`` pieces of each length ``n``.

    Identically filled sequences form a run and are allocated in one step. Each length creates at
    most two new runs, and every other step at least halves a run's free space, so the plan has
    O(capacity * log capacity) entries.
    """
    # Each run is (free space, first sequence, sequence count). The last holds the empty sequences.
    runs = [(capacity, 0, math.inf)]
    plan = []
    for length, total in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < total:
            free, first_seq, available = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free // length, total - placed)
            used = min(available, (total - placed) // per_seq)
            plan.append(
                SlotAllocation(
                    length, placed, used * per_seq, first_seq, per_seq, capacity - free
                )
            )
            placed += used * per_seq
            insort(runs, (free - per_seq * length, first_seq, used))
            if used < available:
                insort(runs, (free, first_seq + used, available - used))
    return plan


def _with_rank(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a global ``rank`` per length: the task-local rank plus the count in earlier tasks."""
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - col(
        "count"
    )
    blocks = explode(expr(f"sequence(0, (count - 1) DIV {PIECES_PER_KEY})"))
    offsets = (
        counts.withColumn("earlier", offset).withColumn("block", blocks).drop("count")
    )
    offsets = materialize(offsets)
    offsets = offsets.hint(
        "broadcast" if offsets.count() <= BROADCAST_KEYS else "merge"
    )
    return (
        pieces.withColumn("block", expr(f"task_rank DIV {PIECES_PER_KEY}"))
        .join(offsets, ["task", "length", "block"])
        .withColumn("rank", col("earlier") + col("task_rank"))
    )


def _tokenize_and_split(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Batches
) -> Iterator[Columns]:
    encoder = worker_encoder(tokenizer.value, end_id)
    length_counts = Counter()
    for batch in slice_text_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        rows, piece_indices = counts_to_group_indices(-(-doc_lengths // capacity))
        ends = ((doc_lengths - 1) % capacity + 1)[rows] + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        task_ranks = []
        for length in lengths.tolist():
            task_ranks.append(length_counts[length])
            length_counts[length] += 1
        tokens = to_binary_array(token_ids, counts_to_offsets(lengths))
        yield batch["doc_id"].take(
            rows
        ), piece_indices, ends - lengths, lengths, tokens, task_ranks
