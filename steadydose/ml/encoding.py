"""Target encoding of patient rows into feature vectors with one value per feature.

Cities and zip codes are too high-cardinality for a tree to split on directly, and categories have
no natural order. Each category is therefore encoded as the mean label of its training rows,
smoothed towards the global mean. Categories too rare for a reliable mean share one pooled value,
which is also used for categories unseen in training. Null is treated as its own category; missing
numeric values are imputed with the mean.

MLlib's indexers would collect every distinct value of a column on one node. Here the categories are
aggregated on the cluster and kept in a lookup table of any size, which is joined to the input.
"""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    from_json,
    inline,
    lit,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from steadydose.ml.features import category, is_category, number, value_counts
from steadydose.operators.frames import union_all
from steadydose.operators.joins import can_broadcast, lookup_join
from steadydose.session import run_concurrently
from steadydose.sources.scratch import materialize

FEATURES_COL = "_features"
BINS_COL = "_bins"

# Minimum rows for a category to get its own encoding, to guard against target leakage.
MIN_CATEGORY_ROWS = 20
# Smoothing weight: the global mean counts as this many extra rows in every category.
PRIOR_ROWS = 10
# Every bin holds at least 1 / MAX_BINS of the rows. The value is MLlib's default for trees.
MAX_BINS = 32

# Sum as exact decimals so that results do not depend on summation order.
_EXACT_DECIMAL_TYPE = "decimal(28, 9)"
_LOW_BITS = 30


@dataclass(frozen=True)
class FeatureEncoding:
    """The fitted encoding parameters of one column.

    ``default`` is the fallback for rare or unseen categories and missing numeric values. ``spread``
    is the values' standard deviation, and ``cuts`` are the lower bounds of all bins but the first.
    """

    name: str
    is_category: bool
    default: float
    spread: float
    cuts: list[float]


@dataclass(frozen=True)
class TargetEncoder:
    """A model's ``inputs`` and a lookup table from each frequent ``level`` to its ``value``."""

    inputs: list[FeatureEncoding]
    levels: DataFrame
    row_count: int

    @property
    def features(self) -> list[str]:
        """The input column names, in feature vector order."""
        return [feature.name for feature in self.inputs]

    @cached_property
    def binned_levels(self) -> DataFrame:
        """The lookup table with each level's ``bin`` precomputed to avoid a per-row search."""
        cuts_json = json.dumps({feature.name: feature.cuts for feature in self.inputs})
        feature_cuts = from_json(lit(cuts_json), "map<string, array<double>>")[
            col("feature")
        ]
        return self.levels.withColumn("bin", _bin_index(col("value"), feature_cuts))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the :meth:`vectors` columns without dropping any rows."""
        encoded_df = with_target_encodings(df, [self]).withColumns(self.vectors())
        return encoded_df.select(*df.columns, FEATURES_COL, BINS_COL)

    def vectors(self, encoder_idx: int = 0) -> dict[str, Column]:
        """Return expressions for the feature vector and, for tree models, the bin vector.

        They read the columns added by :func:`with_target_encodings`; ``encoder_idx`` is this
        encoder's position in that call.

        MLlib picks split points from a sample that depends on the partitioning. These bins come
        from exact counts and are large enough that every sample contains all of them.
        """
        values = array(*(_value(feature, encoder_idx) for feature in self.inputs))
        bins = self.bins(encoder_idx).cast("array<double>")
        return {FEATURES_COL: array_to_vector(values), BINS_COL: array_to_vector(bins)}

    def bins(self, encoder_idx: int = 0) -> Column:
        """Return the bin indices of :meth:`vectors` as an array with one byte per feature."""

        def get_bin(feature: FeatureEncoding) -> Column:
            if feature.is_category:
                default_bin = bisect_right(feature.cuts, feature.default)
                return coalesce(
                    col(f"_bins_{feature.name}")[encoder_idx], lit(default_bin)
                )
            cuts = from_json(lit(json.dumps(feature.cuts)), "array<double>")
            return _bin_index(_value(feature, encoder_idx), cuts)

        return array(*map(get_bin, self.inputs)).cast("array<tinyint>")


def with_target_encodings(
    df: DataFrame, encoders: Sequence[TargetEncoder]
) -> DataFrame:
    """Add every encoder's value and bin for each categorical feature.

    This takes one join per feature, regardless of the number of encoders.
    """
    categorical_cols = dict.fromkeys(
        f.name for encoder in encoders for f in encoder.inputs if f.is_category
    )
    merged_df = _merge_level_tables(*(encoder.binned_levels for encoder in encoders))
    joined_df = df
    is_broadcastable = can_broadcast(merged_df)
    for name in categorical_cols:
        key_expr = _level_key(lit(name), category(df, name))
        join_key = f"_level_{name}"
        lookup_df = (
            merged_df if is_broadcastable else merged_df.filter(col("feature") == name)
        )
        lookup_df = lookup_df.selectExpr(
            f"level AS `{join_key}`",
            f"value AS `_values_{name}`",
            f"bin AS `_bins_{name}`",
        )
        if is_broadcastable:
            joined_df = joined_df.join(lookup_df, key_expr == col(join_key), "left")
        else:
            joined_df = lookup_join(
                joined_df.withColumn(join_key, key_expr), lookup_df, join_key
            )
    return joined_df


def fit_encoders(
    df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> dict[str, TargetEncoder]:
    """Fit one encoder per label in a single pass, each on the rows where its label is not null."""
    categorical_cols = [name for name in features if is_category(df, name)]
    encodings_df = materialize(
        _compute_target_encodings(
            _aggregate_label_stats(df, features, labels), categorical_cols
        )
    )

    # Round to three significant digits to bound the histogram size, regardless of cardinality.
    value, weight = col("value"), col("rows")
    buckets_df = encodings_df.groupBy(
        "label", "feature", "default", format_string("%.2e", value)
    ).agg(F.min(value).alias("least"), F.sum(weight).alias("rows"))
    histograms = defaultdict(list)
    for bucket in sorted(buckets_df.collect(), key=lambda bucket: bucket.least):
        histograms[bucket.label, bucket.feature].append(bucket)

    def build_encoder(label: str) -> TargetEncoder:
        row_count = sum(bucket.rows for bucket in histograms[label, features[0]])
        if not row_count:
            raise ValueError(f"There are no rows with {label} to learn from")
        inputs = [
            _feature(name, name in categorical_cols, histograms[label, name])
            for name in features
        ]
        frequent_df = encodings_df.filter((col("label") == label) & col("is_common"))
        level = _level_key(col("feature"), col("category")).alias("level")
        return TargetEncoder(
            inputs,
            materialize(frequent_df.select("feature", level, "value")),
            row_count,
        )

    return dict(
        zip(
            labels,
            run_concurrently(df.sparkSession, build_encoder, labels),
            strict=True,
        )
    )


def fit_encoder(df: DataFrame, features: Sequence[str], label: str) -> TargetEncoder:
    """Fit an encoder on the rows where ``label`` is not null."""
    return fit_encoders(df, features, [label])[label]


@lru_cache(maxsize=1)
def _merge_level_tables(*tables: DataFrame) -> DataFrame:
    """Merge lookup tables into per-level value and bin arrays, null where a table lacks the level.

    The result is cached for reuse across streaming micro-batches.
    """
    if len(tables) == 1:
        return tables[0].withColumns({"value": array("value"), "bin": array("bin")})

    def pivot_to_array(name: str) -> Column:
        elements = (
            F.max(when(col("place") == n, col(name))) for n in range(len(tables))
        )
        return array(*elements).alias(name)

    indexed_df = union_all(
        table.withColumn("place", lit(idx)) for idx, table in enumerate(tables)
    )
    return materialize(
        indexed_df.groupBy("feature", "level").agg(
            pivot_to_array("value"), pivot_to_array("bin")
        )
    )


def _value(feature: FeatureEncoding, encoder_idx: int) -> Column:
    name = feature.name
    value = col(f"_values_{name}")[encoder_idx] if feature.is_category else number(name)
    return coalesce(value, lit(feature.default))


def _bin_index(value: Column, cuts: Column) -> Column:
    return size(F.filter(cuts, lambda cut: cut <= value))


def _level_key(feature: Column, value: Column) -> Column:
    """Build a join key such as ``city=Alder``, or just ``city`` when the value is null."""
    return concat_ws("=", feature, value)


def _aggregate_label_stats(
    df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Compute each label's non-null count (``rows``) and sum (``total``) by feature and category."""
    part_exprs, agg_exprs = {}, []
    for label_idx, label in enumerate(labels):
        part_cols = [f"_{part}_{label_idx}" for part in ("high", "low", "billionths")]
        part_exprs.update(zip(part_cols, _to_integer_parts(col(label)), strict=True))
        count = F.count(label).alias("rows")
        total = _from_integer_parts(*map(F.sum, part_cols)).alias("total")
        agg_exprs.append(struct(lit(label).alias("label"), count, total))
    stats_df = value_counts(
        df.withColumns(part_exprs), features, array(*agg_exprs).alias("sums")
    )
    return materialize(
        stats_df.select("feature", "category", inline("sums")).filter("rows > 0")
    )


def _to_integer_parts(label: Column) -> tuple[Column, Column, Column]:
    """Split a label into the high and low bits of its integer part and its fraction in billionths.

    Integer sums are as exact as high-precision decimal sums and many times faster.
    """
    decimal_value = label.cast(_EXACT_DECIMAL_TYPE)
    integer_part = decimal_value.cast("bigint")
    billionths = ((decimal_value - integer_part).cast("decimal(9, 9)") * 10**9).cast(
        "bigint"
    )
    return (
        shiftright(integer_part, _LOW_BITS),
        integer_part.bitwiseAND(2**_LOW_BITS - 1),
        billionths,
    )


def _from_integer_parts(high: Column, low: Column, billionths: Column) -> Column:
    integer_part = (high.cast("decimal(19, 0)") * 2**_LOW_BITS + low).cast(
        "decimal(28, 0)"
    )
    return integer_part + billionths.cast("decimal(19, 0)") * expr("0.000000001")


def _compute_target_encodings(
    stats_df: DataFrame, categorical_cols: list[str]
) -> DataFrame:
    """Add each category's encoded ``value``, its feature's ``default`` and an ``is_common`` flag."""
    row_count = col("rows")
    total = col("total")
    numeric_value = col("category").try_cast("double")
    is_categorical = col("feature").isin(categorical_cols)
    is_common = is_categorical & (row_count >= MIN_CATEGORY_ROWS)

    def smooth_mean(count: Column, label_sum: Column, prior_mean: Column) -> Column:
        return (zeroifnull(label_sum) + PRIOR_ROWS * prior_mean) / (
            zeroifnull(count) + PRIOR_ROWS
        )

    global_mean = F.sum(total).cast("double") / F.sum(row_count)
    pooled_mean = smooth_mean(
        F.sum(when(~is_common, row_count)), F.sum(when(~is_common, total)), global_mean
    )
    weighted_value = (numeric_value * row_count).try_cast(_EXACT_DECIMAL_TYPE)
    numeric_mean = F.sum(weighted_value).cast("double") / F.sum(
        when(weighted_value.isNotNull(), row_count)
    )
    default = when(is_categorical, pooled_mean).otherwise(zeroifnull(numeric_mean))
    # One row per label and feature, so this is small enough to broadcast.
    defaults_df = stats_df.groupBy("label", "feature").agg(
        global_mean.alias("mean"), default.alias("default")
    )

    value = when(is_common, smooth_mean(row_count, total, col("mean"))).when(
        ~is_categorical, numeric_value
    )
    encoding_exprs = {"value": coalesce(value, "default"), "is_common": is_common}
    return stats_df.join(broadcast(defaults_df), ["label", "feature"]).withColumns(
        encoding_exprs
    )


def _feature(name: str, is_categorical: bool, histogram: list[Row]) -> FeatureEncoding:
    total_rows = sum(bucket.rows for bucket in histogram)
    mean = sum(bucket.rows * bucket.least for bucket in histogram) / total_rows
    stddev = math.sqrt(
        sum(bucket.rows * (bucket.least - mean) ** 2 for bucket in histogram)
        / total_rows
    )

    cuts, bin_rows, remaining_rows = [], 0, total_rows
    for bucket in histogram:
        if min(bin_rows, remaining_rows) * MAX_BINS >= total_rows:
            cuts.append(bucket.least)
            bin_rows = 0
        bin_rows = bin_rows + bucket.rows
        remaining_rows = remaining_rows - bucket.rows
    return FeatureEncoding(name, is_categorical, histogram[0].default, stddev, cuts)
