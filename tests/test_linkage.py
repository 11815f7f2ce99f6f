"""Connected components match a breadth-first search reference implementation."""

import random
from collections import defaultdict

from pyspark.sql.functions import collect_list, lit

from steadydose.operators.linkage import connected_components, contact_links
from steadydose.session import session_settings


def brute_force_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = set(), set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - component
            component = component | frontier
        components.add(frozenset(component))
        unvisited -= component
    return components


def test_components_match_bfs_with_small_batches(spark):
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(400)]
    star = [(-1, n) for n in range(1_000, 1_300)]
    random_edges = [
        (rng.randrange(2_000, 2_500), rng.randrange(2_500, 3_000)) for _ in range(450)
    ]
    edges = chain + star + random_edges

    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
        components = connected_components(edges_df, batches_at_once=1)
    groups = (
        components.groupBy("component")
        .agg(collect_list("node").alias("nodes"))
        .collect()
    )
    assert {frozenset(row.nodes) for row in groups} == brute_force_components(edges)
    assert all(len(row.nodes) == len(set(row.nodes)) for row in groups)


def test_shared_contact_produces_linear_number_of_links(spark):
    # Placeholder contact details that a front desk might enter for every patient.
    shared_contact = {"email": lit("desk@clinic.example"), "phone": lit("0000")}
    assert contact_links(spark.range(500).withColumns(shared_contact)).count() == 499
