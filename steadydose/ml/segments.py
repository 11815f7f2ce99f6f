"""Clustering of patients by behaviour score for targeted outreach."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from steadydose.ml.model import repartition_for_training
from steadydose.schemas import BEHAVIOUR_SCORES
from steadydose.session import run_concurrently
from steadydose.sources.scratch import materialize

# K-means converges to a local optimum, so keep the best of several initializations.
INIT_SEEDS = (1, 2, 3)
MAX_ITERATIONS = 300
# Converged once no centroid moves further than this (a hundredth of a score point).
CONVERGENCE_TOLERANCE = 1e-4


def patient_segments(scores_df: DataFrame, segment_count: int = 5) -> DataFrame:
    """Return the rows that have all four behaviour scores, with a zero-based ``segment`` ID.

    Scores have two decimals, so the number of distinct combinations is bounded. K-means trains on
    these combinations, weighted by patient count, and only the final assignment runs on every row.
    """
    assembler = VectorAssembler(inputCols=list(BEHAVIOUR_SCORES), outputCol="features")
    complete_df = scores_df.dropna(subset=BEHAVIOUR_SCORES)
    counts_df = materialize(complete_df.groupBy(*BEHAVIOUR_SCORES).count())
    distinct_count = counts_df.count()
    if distinct_count < 2:
        return complete_df.withColumn("segment", lit(0))
    points_df = assembler.transform(
        repartition_for_training(counts_df, distinct_count)
    ).persist()

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segment_count,
            # Initializing from distinct points avoids empty clusters when there are few points.
            initMode="random",
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            weightCol="count",
            predictionCol="segment",
            seed=seed,
        ).fit(points_df)

    def get_ranking_key(model: KMeansModel) -> tuple[int, float]:
        return list(model.summary.clusterSizes).count(0), model.summary.trainingCost

    try:
        best_model = min(
            run_concurrently(scores_df.sparkSession, fit, INIT_SEEDS),
            key=get_ranking_key,
        )
    finally:
        points_df.unpersist()
    return best_model.transform(assembler.transform(complete_df)).drop("features")
