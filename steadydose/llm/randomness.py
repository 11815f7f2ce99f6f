"""Statistical randomness tests for strings, implemented as Spark expressions.

A string's encoding is the smallest standard alphabet that contains all its characters. The
characters of a generated key are independent and uniformly distributed over that alphabet. Those of
words, names, paths and placeholders are not, so these strings fail at least one of four tests.
"""

import math
from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    btrim,
    cbrt,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    instr,
    isnotnull,
    isnull,
    least,
    lit,
    log10,
    log2,
    map_from_arrays,
    regexp_count,
    replace,
    sequence,
    signum,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

# Alphabets used to encode keys, smallest first, each in ASCII order.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-" + digits + ascii_uppercase + "_" + ascii_lowercase,
}

# P-values are binned on a log scale with this many bins per decade, down to MIN_P_VALUE.
STEPS_PER_DECADE = 20
MIN_P_VALUE = 1e-30


def detect_encoding(token: Column) -> Column:
    """Return the name of the token's encoding, or null if none contains all its characters."""
    matches = (when(btrim(token, lit(a)) == "", name) for name, a in ENCODINGS.items())
    return coalesce(*matches)


def with_randomness_p_value(df: DataFrame) -> DataFrame:
    """Add ``encoding``, ``length_class`` and ``p_value`` columns for each ``token``.

    A small p-value is evidence that the token is not random. It combines four tests with a
    Bonferroni correction: chi-squared uniformity tests on characters and on character classes, a
    runs test on the lower and upper halves of the alphabet, and a serial correlation test.
    Tokens must have at least two characters. Null tokens and unknown encodings produce nulls.
    """
    alphabets = map_from_arrays(lit(list(ENCODINGS)), lit(list(ENCODINGS.values())))
    p_value = _evaluate_once(
        try_element_at(alphabets, "encoding"), partial(_combined_p_value, col("token"))
    )
    return (
        df.withColumn("encoding", detect_encoding(col("token")))
        .withColumn("p_value", when(isnotnull("encoding"), p_value))
        .withColumn("length_class", floor(2 * log2(F.length("token"))))
    )


def with_is_random(df: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add ``is_random``: true if the Benjamini-Hochberg procedure does not reject randomness.

    A discovery is a token found to be non-random. The expected fraction of real keys among the
    discoveries is controlled at ``false_discovery_rate``. The tests have far more power on long
    tokens than on short ones, so each encoding and length class gets its own cutoff, computed from
    a histogram of all its p-values.
    """
    group_cols = ["encoding", "length_class"]
    p_bin = ceil(log10(greatest("p_value", lit(MIN_P_VALUE))) * STEPS_PER_DECADE)
    histogram = (
        df.dropna(subset="p_value").groupBy(*group_cols, p_bin.alias("step")).count()
    )

    window = Window.partitionBy(*group_cols)
    ecdf = F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window)
    is_significant = (
        F.pow(10, col("step") / STEPS_PER_DECADE) <= false_discovery_rate * ecdf
    )
    grouped_bins = (
        histogram.withColumn("holds", is_significant)
        .filter("holds")
        .groupBy(*group_cols)
    )
    # Safe to broadcast: a few hundred rows at most (two per encoding per doubling of the length).
    joined = df.join(
        broadcast(grouped_bins.agg(F.max("step").alias("cut"))), group_cols, "left"
    )
    is_random = isnotnull("p_value") & (isnull("cut") | (p_bin > col("cut")))
    return joined.withColumn("is_random", is_random).drop("cut")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of at every reference."""
    return transform(array(value), lambda x: func(x))[0]


def _combined_p_value(token: Column, alphabet: Column) -> Column:
    def combine_tests(symbols: Column) -> Column:
        p_values = [
            _character_uniformity_p_value(token, alphabet),
            _class_uniformity_p_value(token, alphabet),
            _runs_p_value(symbols, F.length(alphabet)),
            _serial_correlation_p_value(symbols, F.length(alphabet)),
        ]
        return least(least(*p_values) * len(p_values), lit(1.0))

    return _evaluate_once(
        transform(split(token, ""), lambda c: instr(alphabet, c) - 1), combine_tests
    )


def _character_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet)

    def add_squared_count(acc: Column, character: Column) -> Column:
        return acc + F.pow(length - F.length(replace(token, character)), 2)

    sum_sq = aggregate(split(alphabet, ""), lit(0.0), add_squared_count)
    # With low expected counts the statistic is more skewed than chi-squared with alphabet_size - 1
    # degrees of freedom, so use a chi-squared distribution matched to its first three moments.
    variance = 2 * (alphabet_size - 1) * (1 - 1 / length)
    third_moment = variance * (4 + 2 * (alphabet_size - 6) / length)
    dof = 8 * F.pow(variance, 3) / F.pow(third_moment, 2)
    z_score = (sum_sq * alphabet_size / length - length - (alphabet_size - 1)) / sqrt(
        variance
    )
    return _chi_squared_tail(greatest(dof + z_score * sqrt(2 * dof), lit(0)), dof)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for the counts of digits, uppercase and other characters.

    Pooling characters into classes keeps the test useful for short tokens.
    """
    statistic, num_classes = lit(0.0), lit(0)
    for pattern in "[0-9]", "[A-Z]", "[^0-9A-Z]":
        class_prob = regexp_count(alphabet, lit(pattern)) / F.length(alphabet)
        expected = class_prob * F.length(token)
        residual = regexp_count(token, lit(pattern)) - expected
        statistic += zeroifnull(try_divide(F.pow(residual, 2), expected))
        num_classes += signum(class_prob)
    return _chi_squared_tail(statistic, num_classes - 1)


def _runs_p_value(symbols: Column, alphabet_size: Column) -> Column:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet.

    In a random token, adjacent symbols fall in different halves with probability 0.5.
    """
    half = alphabet_size / 2
    return _adjacent_pairs_p_value(
        symbols, lambda a, b: when((a < half) != (b < half), 1).otherwise(-1)
    )


def _serial_correlation_p_value(symbols: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _adjacent_pairs_p_value(
        symbols, lambda a, b: (a - mean) * (b - mean) / variance
    )


def _adjacent_pairs_p_value(
    symbols: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """Return the two-sided z-test p-value for the sum of ``term`` over adjacent symbol pairs.

    ``term`` must have mean 0 and variance 1 under the null hypothesis.
    """
    num_pairs = size(symbols) - 1
    indices = sequence(lit(1), num_pairs)
    total = aggregate(
        indices, lit(0.0), lambda acc, i: acc + term(symbols[i - 1], symbols[i])
    )
    return 2 * _normal_tail(F.abs(total) / sqrt(num_pairs))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function.

    Uses the Borjesson-Sundberg formula, whose relative error is within 0.3% over the entire tail.
    """

    def survival_function(value: Column) -> Column:
        density = exp(-value * value / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (
            0.661 * F.abs(value) + 0.339 * sqrt(value * value + 5.51)
        )
        return when(value >= 0, tail_prob).otherwise(1 - tail_prob)

    return _evaluate_once(z, survival_function)
