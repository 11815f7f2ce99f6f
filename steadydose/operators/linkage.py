"""Record linkage: find households and duplicate registrations by shared email or phone.

Groups are the connected components of the graph of linked ids, computed by randomized contraction
(after Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each iteration
merges nodes with nearby ones, chosen by a reseeded hash, so the graph shrinks by a constant factor
per iteration regardless of its diameter.
"""

from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    lower,
    min_by,
    regexp_replace,
    trim,
    when,
    xxhash64,
)

from steadydose.operators.joins import skew_join
from steadydose.sources.scratch import materialize

# Number of Arrow batches a task contracts at a time, about two million edges by default.
BATCHES_PER_CONTRACTION = 200


def link_patient_records(patients: DataFrame) -> DataFrame:
    """Return each id with its ``group_id`` (the minimum id in its component) and ``group_size``."""
    registered = patients.filter(col("id").isNotNull())
    members = connected_components(contact_links(registered)).withColumnRenamed(
        "node", "id"
    )
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    linked = skew_join(members, groups, "component")
    return (
        registered.select("id")
        .distinct()
        .join(linked, "id", "left")
        .select(
            "id",
            coalesce("group_id", "id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def contact_links(patients: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each id to the minimum id with the same email or phone.

    This connects all ids that share a contact with one edge per id instead of one per pair.
    """
    email = lower(trim("email"))
    digits = regexp_replace(col("phone").cast("string"), "[^0-9]", "")
    contact_keys = array(
        when(email != "", concat(lit("email:"), email)),
        when(digits.rlike("[1-9]"), concat(lit("phone:"), digits)),
    )
    contacts = patients.select(
        col("id").alias("a"), explode(contact_keys).alias("contact")
    ).dropna()
    id_ranges = contacts.groupBy("contact").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    shared_contacts = id_ranges.filter(col("b") < col("last")).drop("last")
    edges = skew_join(contacts, shared_contacts, "contact", "inner")
    return edges.filter(col("a") != col("b")).select("a", "b")


def connected_components(
    edges: DataFrame, batches_at_once: int = BATCHES_PER_CONTRACTION
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its connected ``component``."""
    edges = materialize(edges.distinct())
    mappings = []
    for seed in count():
        mapping = materialize(_contract_graph(edges, seed, batches_at_once))
        mappings.append(mapping)
        relabelled = _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        remaining = relabelled.filter(col("a") != col("b")).select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(remaining.distinct())
        if edges.isEmpty():
            break

    # Later iterations produce smaller mappings, so resolve the labels in reverse order.
    components = mappings.pop()
    while mappings:
        components = materialize(
            _relabel_nodes(mappings.pop(), "component", components)
        )
    return components


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component in ``mapping``, if it has one."""
    labels = mapping.select(
        col("node").alias(column), col("component").alias("_merged")
    )
    relabelled = skew_join(df, labels, column).withColumn(
        column, coalesce("_merged", column)
    )
    return relabelled.drop("_merged")


def _contract_graph(edges: DataFrame, seed: int, batches_at_once: int) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within any one chunk of edges."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def find_local_roots(batches):
        while chunk := list(islice(batches, batches_at_once)):
            a, b, rank_a, rank_b = (
                c.to_numpy() for c in pa.Table.from_batches(chunk).columns
            )

            # Index the nodes by rank and encode both endpoints of each edge as those indices.
            nodes, first_index, endpoints = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            rank_order = np.argsort(np.r_[rank_a, rank_b][first_index], kind="stable")
            nodes = nodes[rank_order]
            endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

            # Union-find: attach each edge's higher root to the lower until no edge spans two trees.
            parent = np.arange(len(nodes))
            while endpoints.size:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch([nodes, nodes[parent]], names=["node", "root"])

    def rank(node: str) -> Column:
        return xxhash64(node, lit(seed))

    ranked = edges.select(
        "a", "b", rank("a").alias("rank_a"), rank("b").alias("rank_b")
    )
    roots = ranked.mapInArrow(find_local_roots, "node bigint, root bigint")
    return roots.groupBy("node").agg(min_by("root", rank("root")).alias("component"))
