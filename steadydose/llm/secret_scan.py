"""Detect credentials in documents using only Spark built-in functions.

Regular expressions match secrets with a recognisable format. Any other long token made of key
characters is reported if it passes the tests in :mod:`steadydose.llm.randomness`. Only match
metadata leaves the task that reads a text, so no secret is written to a shuffle or a scratch table.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    inline_outer,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from steadydose.llm.documents import select_id_and_text
from steadydose.llm.randomness import with_randomness_p_value, with_is_random
from steadydose.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A regex rule for one kind of secret.

    Capture group ``group`` holds the secret and must extend to the end of the match. Secrets
    shorter than ``least_length`` are ignored.
    """

    name: str
    pattern: str
    group: int
    least_length: int


RANDOM_KIND = "random"

# Credential assignments, cloud access key ids, long hex values, and randomness test candidates.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", group=0, least_length=20),
    SecretRule("hex", "[0-9a-f]{24,}", group=0, least_length=24),
    SecretRule(RANDOM_KIND, r"(?<![\w+/-])[\w+/-]{20,}", group=0, least_length=20),
)

# Plain numbers and words joined by separators are excluded from the randomness tests.
_NON_SECRET_PATTERN = (
    r"^(?:[0-9_+/-]*+|(?:[A-Z]?[a-z]++(?![A-Z])|[A-Z]++(?![a-z])|[_+/-])*+)$"
)


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.02, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: the ``kind``, ``start`` and ``end`` of each secret.

    Offsets are in characters, and the end is exclusive. Spans are sorted by start, then rule order.
    Matches of the same kind never overlap, but different kinds may. A random token contained in
    another rule's match is not reported again. ``false_discovery_rate`` is the expected fraction
    of real keys among the tokens that the tests reject as non-random.

    The span of an assignment covers only its value, which is the part to redact. With
    ``whole_matches`` it covers the full match, starting at the keyword.

    A null or empty text has no spans. There is one output row per input row, including duplicate
    rows and rows with a null id.
    """
    df = select_id_and_text(docs).withColumn("row_no", monotonically_increasing_id())
    for rule_index, rule in enumerate(SECRET_RULES):
        df = _with_matches(df, rule_index, rule, whole_matches)
    matches = inline_outer(concat(*(rule.name for rule in SECRET_RULES)))
    scored_matches = materialize(
        with_randomness_p_value(df.select("row_no", "doc_id", matches)).drop("token")
    )

    def cumulative_window(*partition_cols: str, order_cols: list[str]) -> Window:
        window = Window.partitionBy("row_no", *partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, 0)

    is_pattern_match = col("is_long") & (col("kind") != RANDOM_KIND)
    max_pattern_end = F.max(when(is_pattern_match, col("end"))).over(
        cumulative_window(order_cols=["start", "kind_no"])
    )
    matches_with_offsets = (
        with_is_random(scored_matches, false_discovery_rate)
        .repartition("row_no")
        .withColumn(
            "end",
            F.sum("advance").over(
                cumulative_window("kind_no", order_cols=["match_no"])
            ),
        )
        .withColumn("start", col("end") - col("length"))
        .withColumn(
            "is_added", col("is_random") & (col("end") > zeroifnull(max_pattern_end))
        )
    )
    span = when(
        is_pattern_match | col("is_added"), struct("start", "kind_no", "end", "kind")
    )
    spans = transform(sort_array(collect_list(span)), lambda s: s.dropFields("kind_no"))
    return (
        matches_with_offsets.groupBy("row_no", "doc_id")
        .agg(spans.alias("spans"))
        .drop("row_no")
    )


def _with_matches(
    df: DataFrame, rule_index: int, rule: SecretRule, whole_matches: bool
) -> DataFrame:
    """Add an array column with one struct per match of ``rule``.

    ``advance`` is the distance from the end of the previous match to the end of this one. Spark's
    regex extraction returns no offsets, so they are derived by splitting on the same pattern.
    """
    pattern = lit(rule.pattern)
    matches = col(rule.name)
    parts = arrays_zip(
        matches.alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
        F.slice(split("text", pattern), 1, size(matches)).alias("gap"),
    )

    def build_match_struct(part: Column, match_index: Column) -> Column:
        is_candidate = lit(rule.name == RANDOM_KIND) & ~part.secret.rlike(
            _NON_SECRET_PATTERN
        )
        return struct(
            lit(rule.name).alias("kind"),
            lit(rule_index).alias("kind_no"),
            match_index.alias("match_no"),
            (length(part.gap) + length(part.match)).alias("advance"),
            length(part.match if whole_matches else part.secret).alias("length"),
            (length(part.secret) >= rule.least_length).alias("is_long"),
            when(is_candidate, part.secret).alias("token"),
        )

    match_structs = when(
        size(matches) > 0, transform(parts, build_match_struct)
    ).otherwise(array())
    df = df.withColumn(rule.name, regexp_extract_all("text", pattern, 0))
    return df.withColumn(rule.name, match_structs)
