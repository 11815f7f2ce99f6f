"""Tests for the Jaccard similarity join."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from steadydose.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from steadydose.llm.lsh_forest import LshForest, compute_intersection_sizes
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, count_tuples


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def build_corpus() -> list[tuple]:
    """Build a corpus with a large near-threshold cluster, duplicates, a transitive chain of
    near-duplicates, a pair of long texts and unrelated texts.
    """
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(0, 150), rng.randint(0, 3), rng)
        for _ in range(90)
    ]
    texts += [
        generate_text(0, 150).upper(),
        generate_text(1, 40_000),
        apply_random_edits(generate_text(1, 40_000), 300, rng),
    ]
    texts += [generate_text(2, 200)]
    for _ in range(20):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [generate_text(n, n) for n in range(3, 40)]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, generate_text(2, 200)), *EDGE_CASE_ROWS]


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(rows: list[tuple]) -> list[tuple[int, int, float]]:
    sets = [shingles(text) for _, text in rows]
    overlaps = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(rows)), 2)
    )
    scored_pairs = (
        (i, j, n / (len(sets[i]) + len(sets[j]) - n)) for i, j, n in overlaps if n
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def brute_force_clusters(rows: list[tuple]) -> Counter:
    clusters = [{n} for n in range(len(rows))]
    degrees = Counter()
    for i, j, _ in find_similar_pairs(rows):
        degrees.update([i, j])
        merged = clusters[i] | clusters[j]
        for n in merged:
            clusters[n] = merged
    roots = [
        min(c, key=lambda n: (rows[n][0] is None, rows[n][0] or 0, n)) for c in clusters
    ]
    return Counter(
        (doc_id, rows[roots[n]][0], len(clusters[n]), degrees[n], roots[n] == n)
        for n, (doc_id, _) in enumerate(rows)
    )


def test_clusters_and_pairs_match_brute_force_when_buckets_are_split(
    spark, as_if_large
):
    rows = build_corpus()
    join = JaccardJoin(documents(spark, rows), block_sets=16)
    columns = "doc_id", "class_id", "class_size", "n_links", "kept"
    assert count_tuples(join.classes(), *columns) == brute_force_clusters(rows)

    representatives = {
        shingles(text): (doc_id, text) for doc_id, text in reversed(rows)
    }
    distinct_rows = list(representatives.values())
    expected_pairs = [
        (*sorted([distinct_rows[i][0], distinct_rows[j][0]]), s)
        for i, j, s in find_similar_pairs(distinct_rows)
    ]
    assert count_tuples(join.pairs(), "doc_id", "other_id", "similarity") == Counter(
        expected_pairs
    )
    expected_mapping = [
        (i, representatives[shingles(text)][0] if shingles(text) else i)
        for i, text in rows
    ]
    assert count_tuples(
        join.representatives(), "doc_id", "representative_id"
    ) == Counter(expected_mapping)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs_df = documents(spark, build_corpus())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = brute_force_clusters(build_corpus()).elements()
    assert count_tuples(deduplicated_df, "doc_id") == Counter(
        row[:1] for row in expected if row[4]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.6, 0.9, 0.99999])
def test_empirical_recall_at_threshold_matches_expected_recall(recall):
    forest = LshForest(shingle_words=1, recall=recall)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 45))
        for pair in range(3000)
        for start in (0, 5)
    ]
    subtrees = forest.subtrees(forest.signatures(*forest.shingle_sets(pa.array(texts))))
    expected_recall = forest.recall_with(list(dict(forest.ascent).values()))
    assert expected_recall >= recall
    assert (subtrees[::2] == subtrees[1::2]).any(axis=1).mean() == pytest.approx(
        expected_recall, abs=0.03
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)


def test_intersection_sizes_with_rare_and_common_shingles():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.3, 80)) for _ in range(200)]
    intersection_sizes = compute_intersection_sizes(sets)
    for i, j in combinations(range(len(sets)), 2):
        assert intersection_sizes[i, j] == len(np.intersect1d(sets[i], sets[j]))
