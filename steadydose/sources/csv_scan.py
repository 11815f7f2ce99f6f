"""Read CSV files with schema inference, without losing records or numeric precision."""

from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    length,
    lit,
    posexplode,
    regexp_extract,
    rtrim,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from steadydose.functions.parsing import DECIMAL_PATTERN, parse_boolean, parse_integer
from steadydose.sources.csv_files import CsvFiles, has_extra_fields, cast_field

MAX_COLUMNS = 10_000
FILE_NAME = "_file_name"
LINE_NO = "_line_no"
CORRUPT_RECORD = "_corrupt_record"

# Guaranteed precision of a double and maximum precision of a Spark decimal, in digits.
DOUBLE_DIGITS = 15
DECIMAL_DIGITS = 38


def scan(files: CsvFiles) -> DataFrame:
    """Return one row per record, with its file name, line number and the columns of all headers.

    Each column gets the first type that represents its values losslessly across all files: bigint,
    double, decimal, boolean, string. Numbers with leading zeros stay strings. Unnamed columns become
    ``_c<position>``, and names that are ambiguous to Spark get a numeric suffix. A record with more
    fields than its header is returned intact in ``_corrupt_record``, with null data columns.
    """
    profiles = _profile_columns(files).orderBy("first_seen").take(MAX_COLUMNS + 1)
    if len(profiles) > MAX_COLUMNS:
        raise ValueError(
            f"The files name over {MAX_COLUMNS} columns; do they have headers?"
        )
    names = [profile.name for profile in profiles]
    typed_cols = [
        when(
            ~has_extra_fields(),
            cast_field(position, DataType.fromDDL(_infer_lossless_type(profile))),
        ).alias(name)
        for position, (profile, name) in enumerate(
            zip(profiles, _disambiguate_names(names))
        )
    ]
    return files.bound(names, _header_names()).select(
        *typed_cols,
        col("file_name").alias(FILE_NAME),
        col("line_no").alias(LINE_NO),
        when(has_extra_fields(), col("line_text")).alias(CORRUPT_RECORD),
    )


def _header_names() -> Column:
    """Return the header names, appending ``_c<position>`` to empty or duplicate ones."""

    def make_unique(name: Column, position: Column) -> Column:
        is_first = (name != "") & (array_position("names", name) == position + 1)
        return when(is_first, name).otherwise(concat(name, lit("_c"), position))

    return transform("names", make_unique)


def _profile_columns(files: CsvFiles) -> DataFrame:
    """Return the maximum of each metric per column ``name``, or null if the column has no values."""
    value = col("value")
    metrics = {
        "no_number": ~value.rlike(DECIMAL_PATTERN) | value.rlike(r"\A[+-]?0\d"),
        "no_bigint": parse_integer(value, "bigint").isNull(),
        "no_boolean": parse_boolean(value).isNull(),
        "whole_digits": length(regexp_extract(value, r"\A[+-]?0*(\d*)", 1)),
        "decimals": length(rtrim(regexp_extract(value, r"\.(\d+)", 1), lit("0"))),
    }
    file_metrics_df = (
        files.values()
        .dropna()
        .groupBy("file_name", "position")
        .agg(*(F.max(metric).alias(name) for name, metric in metrics.items()))
    )
    names = posexplode(_header_names()).alias("position", "name")
    columns_df = files.headers.select("file_name", names)
    return (
        columns_df.join(file_metrics_df, ["file_name", "position"], "left")
        .groupBy("name")
        .agg(
            F.min(struct("file_name", "position")).alias("first_seen"),
            *(F.max(name).alias(name) for name in metrics),
        )
    )


def _infer_lossless_type(profile: Row) -> str:
    if profile.no_number is None:
        return "string"
    if profile.no_number:
        return "string" if profile.no_boolean else "boolean"
    if not profile.no_bigint:
        return "bigint"
    precision = profile.whole_digits + profile.decimals
    if precision <= DOUBLE_DIGITS:
        return "double"
    return (
        f"decimal({precision}, {profile.decimals})"
        if precision <= DECIMAL_DIGITS
        else "string"
    )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to names that collide case-insensitively with earlier or reserved ones."""
    used_names = {FILE_NAME, LINE_NO, CORRUPT_RECORD}
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
        used_names.add(unique_names[-1].lower())
    return unique_names
