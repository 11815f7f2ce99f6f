"""Jaccard similarity self-join of documents on their sets of word shingles.

1. Deduplicate identical shingle sets, so duplicate documents add no further cost.
2. Bucket the sets by LSH forest subtree in Spark, and discard subtrees with a single set.
3. Group overlapping subtrees into cells, so each text is shuffled about once, not once per tree.
4. Split large cells into blocks. Each pair of blocks forms a tile of bounded size.
5. Search each tile's part of the forest in one task, and verify candidates by exact similarity.
   A pair is assigned to the tree in which it first collides, so it is counted exactly once.

Candidate pairs are never materialised as rows, and every subtree and cell is searched in full,
regardless of its size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from steadydose.llm.batches import Batches, Columns, map_batches, slice_text_batches
from steadydose.llm.documents import (
    join_with_bitmap_filter,
    filter_kept_rows,
    select_key_and_text,
)
from steadydose.llm.lsh_forest import LshForest, compute_intersection_sizes
from steadydose.llm.words import counts_to_offsets, mix64
from steadydose.operators.joins import lookup_join
from steadydose.operators.linkage import connected_components
from steadydose.sources.scratch import materialize

# Approximate maximum sets per block. Blocks hold fewer if sets average over SHINGLES_PER_SET.
SETS_PER_BLOCK = 512
SHINGLES_PER_SET = 1_000

_ROWS_PER_BATCH = 10_000
_SIGNATURE_SCHEMA = """
    key struct<doc_id bigint, text_hash bigint>, size bigint, digest binary, subtrees array<bigint>
"""


class _TileMember(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    set_id: int
    doc_id: int | None
    copies: int
    trees: int
    shingles: np.ndarray
    signature: np.ndarray


class JaccardJoin:
    """Find the edges between documents whose Jaccard similarity meets the forest's threshold.

    Similarity is computed exactly over 64-bit shingle hashes. Every input row counts as a document,
    including duplicates and rows with a null id. Null or blank text has no shingles and matches
    nothing.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: LshForest = LshForest(),
        block_sets: int = SETS_PER_BLOCK,
    ):
        self._texts = select_key_and_text(docs)
        self._forest = forest
        self._block_sets = block_sets
        signatures = map_batches(
            self._texts, partial(_compute_signatures, forest), _SIGNATURE_SCHEMA
        )
        self._rows = materialize(
            signatures.withColumn("row_no", monotonically_increasing_id())
        )
        distinct_sets = (
            self._rows.filter(col("size") > 0)
            .groupBy("digest", "size")
            .agg(
                F.min(_canonical_sort_key()).alias("first"),
                count("*").alias("copies"),
                any_value("subtrees").alias("subtrees"),
            )
        )
        self._sets = materialize(
            distinct_sets.withColumn("set_id", col("first.row_no"))
        )

    def classes(self) -> DataFrame:
        """Return each row's cluster (connected component) and edge count, ``n_links``.

        ``class_id`` is the smallest id in the cluster, nulls last, and ``class_size`` is its row
        count. Exactly one row per cluster, a row with that id, is marked as ``kept``.
        """
        summarise_edges = partial(_summarise_edges, self._forest)
        edge_summary = materialize(
            map_batches(self._tiles(), summarise_edges, "a long, b long, links long")
        )
        degrees = edge_summary.groupBy(col("a").alias("set_id")).agg(
            F.sum("links").alias("links")
        )
        components = connected_components(
            edge_summary.filter(col("a") != col("b")).select("a", "b")
        )
        connected_sets = degrees.join(
            components.withColumnRenamed("node", "set_id"), "set_id"
        )

        sets = self._sets.join(connected_sets, "set_id", "left").select(
            "digest",
            "first",
            "copies",
            coalesce("component", "set_id").alias("component"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        sets = materialize(sets.filter(col("n_links") > 0))
        clusters = sets.groupBy("component").agg(
            F.min("first").alias("head"), F.sum("copies").alias("class_size")
        )
        clustered_sets = lookup_join(
            sets.drop("first", "copies"), clusters, "component"
        )
        canonical_row = coalesce("head", _canonical_sort_key())
        return lookup_join(self._rows, clustered_sets, "digest").select(
            "key",
            "key.doc_id",
            canonical_row["key"]["doc_id"].alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
            zeroifnull("n_links").alias("n_links"),
            (canonical_row["row_no"] == col("row_no")).alias("kept"),
        )

    def pairs(self) -> DataFrame:
        """Return the edges ``(doc_id, other_id, similarity)`` between :meth:`representatives`."""
        list_edges = partial(_list_edges, self._forest)
        edges = map_batches(
            self._tiles(), list_edges, "a long, b long, similarity double"
        )
        ids = sort_array(array("a", "b"))
        return edges.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )

    def representatives(self) -> DataFrame:
        """Map each ``doc_id`` to ``representative_id``, the smallest id with the same shingles."""
        df = lookup_join(self._rows, self._sets.select("digest", "first"), "digest")
        representative_id = coalesce("first.key", "key")["doc_id"]
        return df.select("key.doc_id", representative_id.alias("representative_id"))

    def _cells(self) -> DataFrame:
        """Return the sets in each ``cell``, with a bitmask of the trees to search for each set."""
        entries = self._sets.select(
            "set_id", posexplode("subtrees").alias("tree", "subtree")
        )
        subtree_stats = entries.groupBy("subtree").agg(
            F.min("set_id").alias("leader"), count("*").alias("count")
        )
        shared_subtrees = subtree_stats.filter(col("count") > 1).drop("count")
        set_leaders = lookup_join(entries, shared_subtrees, "subtree", "inner").groupBy(
            "set_id", "leader"
        )
        set_leaders = materialize(
            set_leaders.agg(expr("bit_or(shiftleft(1L, tree)) AS trees"))
        )

        # A subtree's cell is the smallest set id that shares any subtree with its leader.
        leader_cells = (
            set_leaders.groupBy("set_id")
            .agg(F.min("leader").alias("cell"))
            .toDF("leader", "cell")
        )
        cells = lookup_join(set_leaders, leader_cells, "leader", "inner").groupBy(
            "cell", "set_id"
        )
        return cells.agg(bit_or("trees").alias("trees"))

    def _tiles(self) -> DataFrame:
        """Return the tile members with their texts, partitioned and sorted by tile."""
        set_metadata = self._sets.select("set_id", "first.key", "copies", "size")
        members = materialize(self._cells().join(set_metadata, "set_id"))
        weight = greatest(col("size") / SHINGLES_PER_SET, lit(1))
        n_blocks = least(ceil(F.sum(weight) / self._block_sets), count("*"))
        members = lookup_join(
            members, members.groupBy("cell").agg(n_blocks.alias("blocks")), "cell"
        )

        tile_keys = "cell", "low", "high"
        return (
            join_with_bitmap_filter(self._texts, members)
            .withColumn("block", pmod(xxhash64("key"), "blocks"))
            .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
            .withColumns(
                {"low": least("block", "other"), "high": greatest("block", "other")}
            )
            .select(
                *tile_keys, "block", "set_id", "key.doc_id", "copies", "trees", "text"
            )
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys, "set_id")
        )


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep only the row with the smallest id in each :class:`JaccardJoin` cluster."""
    return filter_kept_rows(docs, JaccardJoin(docs, forest).classes())


def _canonical_sort_key() -> Column:
    return struct(isnull("key.doc_id").alias("lacks_id"), "key", "row_no")


def _compute_signatures(forest: LshForest, batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        shingles, sizes = forest.shingle_sets(batch["text"])
        subtrees = forest.subtrees(forest.signatures(shingles, sizes))
        # Two 64-bit sums over each set form its 128-bit digest.
        prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingles), np.cumsum(
            mix64(shingles)
        )
        digests = [
            digest.tobytes()
            for digest in np.diff(prefix_sums[counts_to_offsets(sizes)], axis=0)
        ]
        subtree_lists = pa.FixedSizeListArray.from_arrays(
            subtrees.ravel(), subtrees.shape[1]
        )
        yield batch["key"], sizes, digests, subtree_lists


def _iter_tile_members(forest: LshForest, batches: Batches) -> Iterator[_TileMember]:
    for batch in slice_text_batches(batches):
        shingles, sizes = forest.shingle_sets(batch["text"])
        columns = [column.to_pylist() for column in batch.drop_columns("text").columns]
        sets = np.split(shingles, np.cumsum(sizes))
        signatures = forest.signatures(shingles, sizes)
        yield from map(_TileMember, zip(*columns[:3]), *columns[3:], sets, signatures)


def _find_verified_edges(
    forest: LshForest, batches: Batches
) -> Iterator[tuple[list[_TileMember], np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's members, and the endpoints and similarities of the edges assigned to it."""
    for (_, low, high), rows in groupby(
        _iter_tile_members(forest, batches), lambda member: member.tile
    ):
        # Deduplicate by set id: a set appears more than once if its input row is repeated.
        members = [
            next(group) for _, group in groupby(rows, lambda member: member.set_id)
        ]
        blocks = np.array([member.block for member in members])
        pair_mask = np.triu((blocks[:, None] != blocks) | (low == high), 1)
        collision_trees = forest.meeting_trees(
            np.stack([member.signature for member in members]), pair_mask
        )

        src, dst = np.nonzero(collision_trees >= 0)
        in_tile = (
            np.array([member.trees for member in members])[src]
            >> collision_trees[src, dst]
            & 1
            == 1
        )
        src, dst = src[in_tile], dst[in_tile]
        if len(src):
            sizes = np.array([len(member.shingles) for member in members])
            intersection_sizes = compute_intersection_sizes(
                [member.shingles for member in members]
            )[src, dst]
            similarity = intersection_sizes / (
                sizes[src] + sizes[dst] - intersection_sizes
            )
            is_edge = similarity >= forest.threshold
            yield members, src[is_edge], dst[is_edge], similarity[is_edge]


def _summarise_edges(forest: LshForest, batches: Batches) -> Iterator[Columns]:
    """Yield each connected set's component root and number of adjacent rows, per tile."""
    buffer, n_buffered = [], 0
    for members, src, dst, _ in _find_verified_edges(forest, batches):
        set_ids, row_counts = np.transpose(
            [(member.set_id, member.copies) for member in members]
        )
        nodes = np.r_[src, dst]
        neighbours = np.r_[dst, src]
        degrees = np.zeros(len(members), np.int64)
        roots = np.arange(len(members))
        np.add.at(degrees, nodes, row_counts[neighbours])
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, nodes, roots[neighbours])
            roots = roots[roots]

        buffer.append(np.stack([set_ids, set_ids[roots], degrees])[:, degrees > 0])
        n_buffered += len(members)
        if n_buffered >= _ROWS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)


def _list_edges(forest: LshForest, batches: Batches) -> Iterator[Columns]:
    for members, src, dst, similarity in _find_verified_edges(forest, batches):
        doc_ids = pa.array([member.doc_id for member in members], pa.int64())
        yield doc_ids.take(src), doc_ids.take(dst), similarity
