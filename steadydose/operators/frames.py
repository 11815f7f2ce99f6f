"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    inline,
    lit,
    row_number,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_values(
    values: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Return a generator expression with one ``(name_col, value_col)`` row per ``values`` entry."""
    entries = (
        F.struct(lit(k).alias(name_col), column.alias(value_col))
        for k, column in values.items()
    )
    return inline(array(*entries))


def create_report_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records, such as model error metrics."""
    struct = StructType.fromDDL(schema)
    rows = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return each column's non-null count alongside the total row count."""
    counts = df.agg(
        F.struct(*(count(name).alias(name) for name in df.columns)).alias("filled"),
        count("*").alias("total_rows"),
    )
    non_null_counts = {name: col("filled")[name] for name in df.columns}
    return counts.select(
        unpivot_values(non_null_counts, "column_name", "non_null_rows"), "total_rows"
    )


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, numbered from 1. The other columns break ties."""
    sort_keys = [
        asc_nulls_last(name) for name in dict.fromkeys([order_by, *df.columns])
    ]
    top_rows = df.orderBy(*sort_keys).limit(num_rows)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )
