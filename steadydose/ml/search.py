"""Model selection across regression algorithms using a shared validation set."""

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, stddev_pop, when

from steadydose.ml.bagging import BootstrapSamples
from steadydose.ml.features import DEMOGRAPHIC_FEATURES
from steadydose.ml.model import (
    PREDICTION_COL,
    ScoreModel,
    TrainingSet,
    build_training_set,
    build_training_sets,
)
from steadydose.ml.splits import is_train
from steadydose.ml.store import ModelStore, model_name
from steadydose.ml.training import BoostingSettings
from steadydose.operators.frames import create_report_df, union_all
from steadydose.schemas import BEHAVIOUR_SCORES
from steadydose.session import run_concurrently

MAX_CONCURRENT_CANDIDATES = 4


@dataclass(frozen=True)
class Trial:
    """A fitted candidate and its validation metrics."""

    model_id: str
    learner: Estimator
    model: ScoreModel
    rmse: float
    mae: float

    @property
    def algorithm(self) -> str:
        """The estimator's class name."""
        return type(self.learner).__name__


def build_default_candidates(seed: int) -> dict[str, Estimator]:
    """Return ten regressors by ID, interleaved so a time-limited search tries each algorithm."""
    tree_params = {"minInstancesPerNode": 10, "seed": seed}
    forest_params = {**tree_params, "featureSubsetStrategy": "0.6"}
    return {
        "linear": LinearRegression(regParam=1e-6),
        "boosted_30x4": BoostingSettings(
            trees=30, depth=4, learning_rate=0.2, seed=seed
        ).regressor(),
        "forest_30x8": RandomForestRegressor(numTrees=30, maxDepth=8, **forest_params),
        "tree_4": DecisionTreeRegressor(maxDepth=4, **tree_params),
        "linear_ridge": LinearRegression(regParam=0.02),
        "boosted_30x2": BoostingSettings(
            trees=30, depth=2, learning_rate=0.3, seed=seed
        ).regressor(),
        "forest_30x5": RandomForestRegressor(numTrees=30, maxDepth=5, **forest_params),
        "tree_7": DecisionTreeRegressor(maxDepth=7, **tree_params),
        "linear_lasso": LinearRegression(regParam=0.002, elasticNetParam=1.0),
        "boosted_15x3": BoostingSettings(
            trees=15, depth=3, learning_rate=0.3, seed=seed
        ).regressor(),
    }


def search(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    seed: int,
    budget_seconds: float = math.inf,
    candidates: Mapping[str, Estimator] | None = None,
    training_set: TrainingSet | None = None,
) -> list[Trial]:
    """Fit candidates on 80% of the labelled IDs and rank them by RMSE on the rest, best first.

    The first candidate always runs; no others start once the time budget is exhausted. Pass
    ``training_set`` to reuse an already prepared training split.
    """
    deadline = time.monotonic() + budget_seconds
    labelled_df = df.filter(col(target).isNotNull())
    if labelled_df.filter(~is_train(seed)).isEmpty():
        raise ValueError(f"There are too few rows with {target} to hold some out")
    training_set = training_set or build_training_set(
        labelled_df.filter(is_train(seed)), features, target
    )
    candidates = candidates or build_default_candidates(seed)
    validation_df = training_set.encoder.encode(labelled_df.filter(~is_train(seed)))
    validation_df = validation_df.select(*training_set.vectors.columns)

    def run_trial(model_id: str) -> Trial | None:
        if time.monotonic() > deadline and model_id != next(iter(candidates)):
            return None
        model = training_set.fit(candidates[model_id])
        error = col(PREDICTION_COL) - col(target)
        metrics_df = model.learner.transform(validation_df).agg(
            sqrt(avg(error**2)), avg(F.abs(error))
        )
        return Trial(model_id, candidates[model_id], model, *metrics_df.first())

    cached_dfs = (training_set.vectors.persist(), validation_df.persist())
    try:
        trials = run_concurrently(
            df.sparkSession, run_trial, candidates, MAX_CONCURRENT_CANDIDATES
        )
    finally:
        for cached_df in cached_dfs:
            cached_df.unpersist()
    return sorted(filter(None, trials), key=lambda trial: (trial.rmse, trial.model_id))


def build_leaderboard(
    trials: Sequence[Trial], df: DataFrame, target: str, top_n: int = 10
) -> DataFrame:
    """Return the top trials with the count and standard deviation of the labels in ``df``."""
    label_stats = df.agg(count(target), stddev_pop(target)).first()
    return create_report_df(
        df.sparkSession,
        [
            (rank, trial.model_id, trial.algorithm, trial.rmse, trial.mae, *label_stats)
            for rank, trial in enumerate(trials[:top_n], start=1)
        ],
        "model_rank int, model_id string, algorithm string, rmse double, mae double,"
        " labelled_rows bigint, label_stddev double",
    )


def search_behaviour_models(
    scores_df: DataFrame,
    store: ModelStore,
    targets: Sequence[str] = BEHAVIOUR_SCORES,
    seed: int = 42,
    candidates: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Select the best model for each target, refit it on all labelled rows and save it.

    Returns the combined leaderboards.
    """
    features = DEMOGRAPHIC_FEATURES
    bootstraps = BootstrapSamples(scores_df.sparkSession)
    full_sets = build_training_sets(scores_df, features, targets, bootstraps)
    training_sets = build_training_sets(
        scores_df.filter(is_train(seed)), features, targets, bootstraps
    )

    def search_target(target: str) -> DataFrame:
        trials = search(
            scores_df,
            features,
            target,
            seed,
            math.inf,
            candidates,
            training_sets[target],
        )
        store.save(target, full_sets[target].fit(trials[0].learner))
        return build_leaderboard(trials, scores_df, target).select(
            lit(target).alias("target"),
            "model_rank",
            "model_id",
            "algorithm",
            "rmse",
            when(col("model_rank") == 1, model_name(target)).alias("saved_as"),
            "labelled_rows",
            "label_stddev",
        )

    return union_all(run_concurrently(scores_df.sparkSession, search_target, targets))
