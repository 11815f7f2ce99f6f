"""License notice detection in documents, using only Spark's built-in functions.

Each document is split into sliding windows, with one window size per template size. A window's
MinHash bands retrieve candidate templates, and a template matches if the window contains enough of
its shingles. Shingles that appear in no template are filtered out first. This can only increase a
window's similarity to its template, and avoids nearly all of the hashing.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_sort,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    lower,
    map_from_arrays,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from steadydose.llm.documents import select_key_and_text, row_key
from steadydose.llm.license_templates import LicenseTemplate, standard_templates
from steadydose.operators.joins import lookup_join
from steadydose.sources.scratch import materialize

WORD = r"[\p{L}\p{N}]+"

# Broadcast threshold on the total characters of all templates. Above it, a shuffle join is used.
BROADCAST_CHARACTERS = 2_000_000


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and the LSH recall target.

    A notice matches if it contains at least the ``containment`` fraction of the template's
    shingles, and insertions make it at most ``stretch`` times as long. Such a notice collides with
    the template in at least one band with probability ``recall`` or higher.
    """

    shingle_words: int = 3
    containment: float = 0.85
    stretch: float = 1.25
    recall: float = 0.9999
    rows_per_band: int = 2

    def stride(self, length: int) -> int:
        """Return the window stride, a power of two, for a template of ``length`` shingles.

        A window is three strides long, so any span of two strides fits entirely within one window.
        """
        return 1 << max(0, math.ceil(math.log2(self.stretch * length / 2)))

    def bands(self, n_distinct: int, stride: int) -> int:
        """Return the band count a template needs if unrelated shingles fill the rest of a window."""
        min_overlap = self.containment * n_distinct
        min_similarity = min_overlap / (3 * stride + n_distinct - min_overlap)
        return math.ceil(
            math.log(1 - self.recall, 1 - min_similarity**self.rows_per_band)
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    matching: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` with its sorted ``licenses`` and the supporting ``matches``.

    A match holds the ``license``, the template's ``containment``, and the word span from
    ``first_word`` to ``end_word`` (exclusive). Case, punctuation and whitespace are ignored. A
    match is dropped if it overlaps a better one, such as another version of the license. Of the
    remaining matches for a template, the best is reported, with ties broken by earliest position.

    Null or empty text has no licenses. Duplicate rows and rows with a null id are scanned like any
    other. At least one template is required, and each must be at least one shingle long.
    """
    templates = standard_templates() if templates is None else templates
    template_df, bands_by_stride = _build_template_table(
        docs.sparkSession, templates, matching
    )
    should_broadcast = (
        sum(len(template.text) for template in templates) <= BROADCAST_CHARACTERS
    )

    def join_table(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
        if should_broadcast:
            return df.join(broadcast(lookup_df), on)
        return lookup_join(df, lookup_df, on, "inner")

    min_overlap = ceil(F.size("wanted") * matching.containment - 1e-9).alias("needed")
    vocabulary = template_df.select(
        "stride", explode("wanted").alias("shingle"), min_overlap
    )
    vocabulary = vocabulary.groupBy("stride", "shingle").agg(
        F.min("needed").alias("needed")
    )
    windows = _build_windows(
        join_table(
            _explode_shingles(select_key_and_text(docs), matching),
            vocabulary,
            "shingle",
        )
    )
    windows = materialize(
        windows.withColumn("window_id", monotonically_increasing_id())
    )

    index = _explode_lsh_bands(
        template_df.withColumnRenamed("wanted", "shingles"), bands_by_stride, matching
    )
    probes = _explode_lsh_bands(windows, bands_by_stride, matching)
    collisions = join_table(probes, index.select("band", "template"), "band")
    candidates = (
        collisions.select("window_id", "template").distinct().join(windows, "window_id")
    )
    matches = _verify_candidates(
        join_table(candidates, template_df.drop("stride"), "template"), matching
    )
    matches = _resolve_overlaps(
        materialize(matches.distinct()),
        3 * max(bands_by_stride) + matching.shingle_words,
    )

    doc_matches = docs.select(row_key()).join(
        materialize(_collect_best_matches(matches)), "key", "left"
    )
    doc_matches = doc_matches.withColumn("matches", coalesce("matches", array()))
    licenses = array_sort(array_distinct("matches.license"))
    return doc_matches.select("key.doc_id", licenses.alias("licenses"), "matches")


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], matching: MatchSettings
) -> tuple[DataFrame, dict[int, int]]:
    """Return the template table and the number of LSH bands per stride.

    Each row holds a template's distinct shingles (``wanted``), its full shingle sequence
    (``wording``) and its ``stride``.
    """
    if not templates:
        raise ValueError("There is no template to look for")
    template_array = arrays_zip(*(lit(list(values)) for values in zip(*templates)))
    df = (
        spark.range(0, 1, 1, 1)
        .select(posexplode(template_array))
        .select("pos", "col.*")
    )
    shingles = _explode_shingles(df.toDF("template", "license", "text"), matching)
    template_df = materialize(
        shingles.groupBy("template", "license").agg(
            collect_set("shingle").alias("wanted"),
            sort_array(collect_list(struct("place", "shingle")))["shingle"].alias(
                "wording"
            ),
            count("*").alias("length"),
        )
    )

    sizes = sorted(template_df.select("template", "length", F.size("wanted")).collect())
    if len(sizes) < len(templates):
        raise ValueError(
            f"Every template needs at least {matching.shingle_words} words"
        )
    strides = [matching.stride(length) for _, length, _ in sizes]
    bands_by_stride = {}
    for stride, (_, _, n_distinct) in zip(strides, sizes):
        bands_by_stride[stride] = max(
            bands_by_stride.get(stride, 0), matching.bands(n_distinct, stride)
        )
    return (
        template_df.withColumn("stride", lit(strides)[col("template")]),
        bands_by_stride,
    )


def _explode_shingles(texts: DataFrame, matching: MatchSettings) -> DataFrame:
    """Explode ``text`` into one row per hashed ``shingle``, with its word offset in ``place``."""
    size = matching.shingle_words
    df = texts.withColumn("words", regexp_extract_all(lower("text"), lit(WORD), 0))
    offsets = when(F.size("words") >= size, sequence(lit(0), F.size("words") - size))
    shingle = xxhash64(*(col("words")[col("place") + i] for i in range(size)))
    df = df.withColumn("place", explode(offsets)).withColumn("shingle", shingle)
    return df.drop("text", "words")


def _build_windows(shingles: DataFrame) -> DataFrame:
    """Return windows with enough ``shingles`` for some template, with the offsets in ``occur``."""
    last_window = floor(col("place") / col("stride"))
    windows = (
        shingles.withColumn(
            "window", explode(sequence(greatest(last_window - 2, lit(0)), last_window))
        )
        .groupBy("key", "stride", "window")
        .agg(
            collect_set(struct("place", "shingle")).alias("occur"),
            F.min("needed").alias("needed"),
        )
        .withColumn("shingles", array_distinct("occur.shingle"))
    )
    return windows.filter(F.size("shingles") >= col("needed")).drop("window", "needed")


def _explode_lsh_bands(
    df: DataFrame, bands_by_stride: dict[int, int], matching: MatchSettings
) -> DataFrame:
    """Return one row per ``band`` of the MinHash signature of ``shingles``."""
    n_bands = map_from_arrays(
        lit(list(bands_by_stride)), lit(list(bands_by_stride.values()))
    )[col("stride")]

    def min_hash(row: int) -> Column:
        return array_min(
            transform("shingles", lambda s: xxhash64("band_no", lit(row), s))
        )

    band_hash = xxhash64("stride", *map(min_hash, range(matching.rows_per_band)))
    exploded_df = df.withColumn("band_no", explode(sequence(lit(1), n_bands)))
    return exploded_df.withColumn("band", band_hash)


def _verify_candidates(candidates: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return the verified matches, scored by ``merit``: matched shingles minus missing shingles.

    A window may contain several notices, so each segment that follows the template ``in_order``
    and meets the containment threshold is a separate match. If no segment qualifies, the whole
    window is treated as one match.
    """

    def count_overlap(hits: Column) -> Column:
        return F.size(array_intersect(hits["shingle"], "wanted"))

    def meets_threshold(hits: Column) -> Column:
        return count_overlap(hits) / F.size("wanted") >= matching.containment

    hits = sort_array(
        F.filter("occur", lambda hit: array_contains("wanted", hit.shingle))
    )
    windows = candidates.filter(meets_threshold(col("occur"))).withColumn("hits", hits)
    windows = _split_ordered_hits(windows).withColumn(
        "parts", F.filter("parts", meets_threshold)
    )
    in_order = F.size("parts") > 0
    segment = col("part")
    segments = when(in_order, col("parts")).otherwise(array("hits"))
    return windows.withColumn("part", explode(segments)).select(
        "key",
        "template",
        "license",
        in_order.alias("in_order"),
        (count_overlap(segment) / F.size("wanted")).alias("containment"),
        (2 * count_overlap(segment) - F.size("wanted")).alias("merit"),
        array_min(segment["place"]).alias("first_word"),
        (array_max(segment["place"]) + matching.shingle_words).alias("end_word"),
    )


def _split_ordered_hits(windows: DataFrame) -> DataFrame:
    """Split ``hits`` into ``parts`` wherever consecutive hits are out of template order."""
    hits = col("hits")

    def is_out_of_order(i: Column) -> Column:
        prev_position = array_position("wording", hits[i - 1]["shingle"])
        position_from_end = array_position(reverse("wording"), hits[i]["shingle"])
        return prev_position + position_from_end > col("length")

    def is_boundary(i: Column) -> Column:
        return when(i.between(1, F.size(hits) - 1), is_out_of_order(i)).otherwise(True)

    def slice_segment(start: Column, i: Column) -> Column:
        return F.slice(hits, start + 1, col("edges")[i + 1] - start)

    windows = windows.withColumn(
        "edges", F.filter(sequence(lit(0), F.size(hits)), is_boundary)
    )
    return windows.withColumn(
        "parts", transform(F.slice("edges", 1, F.size("edges") - 1), slice_segment)
    )


def _resolve_overlaps(matches: DataFrame, max_words: int) -> DataFrame:
    """Drop matches that overlap a better one. No match may span more than ``max_words`` words."""
    other = col("other")
    bucket = floor(col("first_word") / max_words)

    def drop_superseded(df: DataFrame, supersedes: Column) -> DataFrame:
        # Compare only the same and adjacent buckets, as a text may contain any number of notices.
        nearby_bucket = explode(sequence(bucket - 1, bucket + 1)).alias("near")
        others = df.select(struct("*").alias("other"), nearby_bucket)
        is_nearby = (other.key == col("key")) & (col("near") == bucket)
        overlaps = (other.first_word < col("end_word")) & (
            col("first_word") < other.end_word
        )
        return df.join(others, is_nearby & overlaps & supersedes, "anti")

    # Prefer in-order matches: the end of one notice and the start of the next can form a false one.
    has_ordered_match = (
        (other.template == col("template")) & other.in_order & ~col("in_order")
    )
    return drop_superseded(
        drop_superseded(matches, has_ordered_match), other.merit > col("merit")
    )


def _collect_best_matches(matches: DataFrame) -> DataFrame:
    """Aggregate each document's ``matches``, keeping only the best match per template."""
    match = struct("first_word", "end_word", "license", "containment")
    sort_key = struct("merit", -col("first_word"), -col("end_word"))
    best_matches = matches.groupBy("key", "template").agg(
        max_by(match, sort_key).alias("match")
    )
    return best_matches.groupBy("key").agg(
        sort_array(collect_list("match")).alias("matches")
    )
