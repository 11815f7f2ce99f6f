"""Population reports on the score table named by ``matrix`` (by default, the previous run's)."""

from pyspark.sql import DataFrame, SparkSession

from steadydose.operators import population
from steadydose.plans.common import table
from steadydose.schemas import PRIOR_MATRIX


def adherence_by_region(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Roll up mean scores by city, county and state, including the overall mean."""
    return population.aggregate_by_region(table(spark, data_dir, matrix))


def adherence_by_demographics(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Compare adherence across all combinations of age, gender, condition and income grade."""
    return population.aggregate_by_demographics(table(spark, data_dir, matrix))


def adherence_extremes_by_state(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX, places: int = 10
) -> DataFrame:
    """List each state's lowest and highest scoring patients, as candidates for outreach."""
    return population.extremes_by_state(table(spark, data_dir, matrix), places)


def score_distribution(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Compute the exact distribution of each score, for choosing outreach thresholds."""
    return population.score_distribution(table(spark, data_dir, matrix))


def score_correlations(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Correlate the five scores with each other and with age, income grade and dependants."""
    return population.score_correlations(table(spark, data_dir, matrix))


def adherence_peer_rank(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Rank each scored patient among all patients and among those with the same condition."""
    return population.peer_ranks(table(spark, data_dir, matrix))
