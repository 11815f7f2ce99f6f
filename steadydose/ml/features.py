"""Feature selection and normalization of categorical values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    least,
    lit,
    nanvl,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, NumericType

from steadydose.functions.parsing import decimal_text
from steadydose.operators.frames import unpivot_values
from steadydose.operators.ordering import with_row_numbers
from steadydose.schemas import IDENTITY_COLUMNS

# Treated as unordered categories, even when stored as numbers.
CATEGORICAL_FEATURES = (
    "annual_income_grade",
    "city",
    "county",
    "gender",
    "maritial_status",
    "no_of_dependant",
    "occupation",
    "patient_condition",
    "state",
    "zip_code",
)
DEMOGRAPHIC_FEATURES = ("age", *CATEGORICAL_FEATURES)

# Prediction requests do not include a county, so it defaults to null.
OPTIONAL_FEATURES = ("county",)

ZIP_CODE_DIGITS = 5


def select_features(
    df: DataFrame, target: str, excluded: Sequence[str] = IDENTITY_COLUMNS
) -> list[str]:
    """Return the sorted column names, omitting the target and excluded columns."""
    return sorted(set(df.columns) - {target, *excluded})


def is_category(df: DataFrame, name: str) -> bool:
    """Return whether the column is treated as categorical rather than numeric."""
    return name in CATEGORICAL_FEATURES or not _is_numeric(df, name)


def category(df: DataFrame, name: str) -> Column:
    """Normalize a categorical column to the same strings whether it is stored as text or numbers.

    Income grades use their shortest decimal form, and numeric zip codes are zero-padded.
    """
    if name not in df.columns:
        if name not in OPTIONAL_FEATURES:
            raise ValueError(
                f"Column {name} is missing; pass it as null if it is unknown"
            )
        return lit(None).cast("string")
    if name == "zip_code" and _is_numeric(df, name):
        zip_code = col(name).try_cast("bigint")
        return when(
            zip_code.isNotNull(), format_string(f"%0{ZIP_CODE_DIGITS}d", zip_code)
        )
    if name == "annual_income_grade" or isinstance(
        df.schema[name].dataType, FractionalType
    ):
        return decimal_text(col(name))
    return col(name).cast("string")


def unpivot_categories(
    df: DataFrame, features: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Unpivot features into ``feature`` and ``category`` columns, retaining ``extra_cols``."""
    values = {name: category(df, name) for name in features}
    return df.select(unpivot_values(values, "feature", "category"), *extra_cols)


def number(name: str) -> Column:
    """Cast a feature to double, mapping NaN and non-numeric values to null."""
    return nanvl(col(name).try_cast("double"), lit(None))


def value_counts(
    df: DataFrame, features: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``row_count`` and any extra aggregates per ``feature`` and ``category``.

    For numeric features, the category is the value cast to a string.
    """
    values = {
        name: (
            category(df, name) if is_category(df, name) else number(name).cast("string")
        )
        for name in features
    }
    long_df = df.select("*", unpivot_values(values, "_feature", "_category"))
    grouped = long_df.groupBy(
        col("_feature").alias("feature"), col("_category").alias("category")
    )
    return grouped.agg(F.count("*").alias("row_count"), *aggregates)


def build_category_dictionary(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return each feature's categories with row counts and zero-based codes, most frequent first.

    Models are trained on the same counts and pool categories that have too few labelled rows.
    """
    counts_df = value_counts(df, features).withColumn("rarity", -col("row_count"))
    ranked_df = with_row_numbers(counts_df, ["feature"], ["rarity", "category"])
    code = (col("group_row_no") - 1).cast("int").alias("code")
    return ranked_df.select("feature", "category", "row_count", code)


def feature_drift(training_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Measure distribution drift between training data and requests for each required feature.

    ``distance`` is the total variation distance: 0 for identical distributions, 1 if disjoint.
    """
    features = [name for name in DEMOGRAPHIC_FEATURES if name not in OPTIONAL_FEATURES]
    values_df = unpivot_categories(
        training_df, features, lit(False).alias("is_request")
    ).union(unpivot_categories(requests_df, features, lit(True)))
    counts_df = values_df.groupBy("feature", "category").agg(
        count_if(~col("is_request")).alias("trained"),
        count_if("is_request").alias("asked"),
    )

    def row_fraction(count: Column, df: DataFrame) -> Column:
        return zeroifnull(try_divide(count, df.agg(F.count("*")).scalar()))

    train_count = col("trained")
    request_count = col("asked")
    drift_df = counts_df.withColumn(
        "shift",
        F.abs(
            row_fraction(train_count, training_df)
            - row_fraction(request_count, requests_df)
        ),
    )
    return drift_df.groupBy("feature").agg(
        count_if(train_count > 0).alias("training_categories"),
        count_if(request_count > 0).alias("request_categories"),
        F.sum(when(train_count == 0, request_count).otherwise(0)).alias("unseen_rows"),
        least(F.sum("shift") / 2, lit(1.0)).alias("distance"),
    )


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)
