"""Column expressions match their plain Python equivalents."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from steadydose.functions import numeric, parsing, temporal

few_examples = settings(max_examples=8, deadline=None, database=None)


def apply_column_function(spark, function, *columns: list) -> list:
    df = spark.createDataFrame(
        pa.table({f"c{n}": values for n, values in enumerate(columns)})
    )
    return df.select(function(*map(F.col, df.columns))).toArrow()[0].to_pylist()


@pytest.fixture(scope="module")
def near_ties() -> list[float]:
    half_steps = np.arange(-400, 401) / 200
    neighbours = [np.nextafter(half_steps, -9), half_steps, np.nextafter(half_steps, 9)]
    return [*np.concatenate(neighbours).tolist(), 1234.565]


def test_round_scaled_matches_numpy(spark, near_ties):
    assert (
        apply_column_function(spark, numeric.round_scaled, near_ties)
        == np.round(near_ties, 2).tolist()
    )


def test_round_exact_matches_python(spark, near_ties):
    assert apply_column_function(spark, numeric.round_exact, near_ties) == [
        round(x, 2) for x in near_ties
    ]


@pytest.mark.parametrize("rounding", [numeric.round_scaled, numeric.round_exact])
def test_rounding_preserves_null_and_avoids_negative_zero(spark, rounding):
    assert list(map(str, apply_column_function(spark, rounding, [-0.001, None]))) == [
        "0.0",
        "None",
    ]


def test_min_max_scalers_differ_only_on_null(spark):
    values = [None, -(2**31), 1, 4, 9]
    scaled_max = 3 / (3 + 1e-9)
    assert apply_column_function(
        spark, lambda x: numeric.min_max_scale(x, 1, 4), values
    ) == [None, 0, 0, scaled_max, 1]
    assert apply_column_function(
        spark, lambda x: numeric.min_max_scale_or_zero(x, 1, 4), values
    ) == [0, 0, 0, scaled_max, 1]


@pytest.mark.parametrize(
    ("rows", "slope", "expected"), [(9, -2, -1), (9, 0, None), (1, 2, None)]
)
def test_correlation_with_constant_is_null(spark, rows, slope, expected):
    correlation = numeric.correlation(F.col("id"), F.col("id") * slope + 0.57)
    assert spark.range(rows, numPartitions=3).agg(correlation).first()[
        0
    ] == pytest.approx(expected)


VALID_TIMESTAMPS = {
    "2025-03-09": datetime(2025, 3, 9),
    " 2025-03-09T02:30:00 ": datetime(2025, 3, 9, 2, 30),
    "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
    "": None,
    "  ": None,
    None: None,
}
INVALID_TIMESTAMPS = [
    "2025",
    "2025-02-29",
    "2025-03-09 24:00:00",
    "2025-03-09 01:00:00Z",
    "now",
]


def test_lenient_time(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert apply_column_function(spark, parsing.lenient_time, [*expected]) == [
        *expected.values()
    ]


def test_lenient_time_accepts_timestamp_column(spark):
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 1), None]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "t timestamp_ntz")
    assert [
        row[0] for row in df.select(parsing.lenient_time(F.col("t"))).collect()
    ] == timestamps


def test_strict_time_allows_missing_timestamps(spark):
    assert apply_column_function(spark, parsing.strict_time, [*VALID_TIMESTAMPS]) == [
        *VALID_TIMESTAMPS.values()
    ]


@pytest.mark.parametrize("text", INVALID_TIMESTAMPS)
def test_strict_time_raises_on_invalid_timestamp(spark, text):
    with pytest.raises(Exception, match=f"Unreadable event time: {text}"):
        spark.range(1).select(parsing.strict_time(lit(text))).collect()


def test_decimals_parse_to_numbers_and_canonical_strings(spark):
    canonical = {
        "2": "2",
        " +02.50 ": "2.5",
        "10.0": "10",
        "100": "100",
        "-0.0": "0",
        "-.5": None,
    }
    canonical |= {
        "0.050": "0.05",
        "1e3": None,
        "NaN": None,
        "2.": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, parsing.decimal_text, [*canonical]) == [
        *canonical.values()
    ]
    numbers = [text and float(text) for text in canonical.values()]
    assert apply_column_function(spark, parsing.decimal_number, [*canonical]) == numbers


def test_parse_integer_preserves_precision(spark):
    inputs = ["12345678901234567.0", " -30 ", "30.5", "9223372036854775808", "", None]
    expected = [12345678901234567, -30, None, None, None, None]
    assert (
        apply_column_function(
            spark, lambda col: parsing.parse_integer(col, "bigint"), inputs
        )
        == expected
    )


@few_examples
@given(st.lists(st.tuples(st.datetimes(), st.datetimes()), min_size=30))
def test_time_differences_are_floored(spark, pairs):
    starts, ends = map(list, zip(*pairs, strict=True))

    def compute_diffs(function):
        iso_strings = (
            [ts.isoformat() for ts in timestamps] for timestamps in (starts, ends)
        )
        return apply_column_function(
            spark,
            lambda *cols: function(*map(parsing.lenient_time, cols)),
            *iso_strings,
        )

    assert compute_diffs(temporal.whole_days) == [
        (end - start).days for start, end in pairs
    ]
    seconds = [(end - start) // timedelta(seconds=1) for start, end in pairs]
    assert compute_diffs(temporal.whole_seconds) == seconds


def test_timestamp_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="no zone"):
        temporal.timestamp_literal(datetime(2025, 6, 1, tzinfo=UTC))
