"""Join patients to the manually maintained income band lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from steadydose.functions.scores import grade_number
from steadydose.operators.joins import skew_join
from steadydose.schemas import INCOME_BAND_COLUMNS


def with_income_band(patients: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``grade_number`` and left join the income band columns on an exact grade match.

    ``2.0`` matches grade 2 and ``2.5`` has no match. The income bounds are not used in the join.
    """
    lookup = bands.select(
        col("grade").cast("double").alias("grade_number"), *INCOME_BAND_COLUMNS
    )
    return skew_join(
        patients.withColumn("grade_number", grade_number()), lookup, "grade_number"
    )
