"""Gradient-boosted tree models that predict behaviour scores from demographic features only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from steadydose.ml.features import DEMOGRAPHIC_FEATURES
from steadydose.ml.model import ScoreModel, with_model_predictions, build_training_sets
from steadydose.ml.store import ModelStore, model_name
from steadydose.schemas import BEHAVIOUR_SCORES
from steadydose.session import run_concurrently


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for a behaviour model.

    Demographics are weak predictors of most scores, so deep trees with small leaves overfit and
    underperform the mean baseline. ``leaf_share`` sets the minimum fraction of rows per leaf.
    """

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.1
    leaf_share: float = 0.04
    seed: int = 42

    def regressor(self) -> GBTRegressor:
        """Return an unfitted regressor with these hyperparameters."""
        return GBTRegressor(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minWeightFractionPerNode=self.leaf_share,
            seed=self.seed,
        )


DEFAULT_BOOSTING = BoostingSettings()


def fit_behaviour_model(
    scores_df: DataFrame, target: str, boosting: BoostingSettings = DEFAULT_BOOSTING
) -> ScoreModel:
    """Fit a model for one score on all rows where that score is not null."""
    return fit_behaviour_models(scores_df, [target], boosting)[target]


def fit_behaviour_models(
    scores_df: DataFrame,
    targets: Sequence[str] = BEHAVIOUR_SCORES,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
    store: ModelStore | None = None,
) -> dict[str, ScoreModel]:
    """Fit one model per target concurrently, and save each to ``store`` if one is given."""
    training_sets = build_training_sets(scores_df, DEMOGRAPHIC_FEATURES, targets)

    def fit(target: str) -> ScoreModel:
        model = training_sets[target].fit(boosting.regressor())
        if store:
            store.save(target, model)
        return model

    return dict(
        zip(
            targets, run_concurrently(scores_df.sparkSession, fit, targets), strict=True
        )
    )


def build_training_report(
    scores_df: DataFrame, models: Mapping[str, ScoreModel]
) -> DataFrame:
    """Report each model's features, training row count, training RMSE and mean-baseline RMSE."""
    predictions = with_model_predictions(
        scores_df, {f"predicted_{name}": models[name] for name in models}
    )

    def build_metrics(target: str, model: ScoreModel) -> Column:
        error = col(f"predicted_{target}") - col(target)
        return struct(
            lit(target).alias("target"),
            lit(model_name(target)).alias("model_name"),
            lit(",".join(sorted(model.encoder.features))).alias("features"),
            count(target).alias("train_rows"),
            stddev_pop(target).alias("baseline_rmse"),
            sqrt(avg(error * error)).alias("train_rmse"),
        )

    model_metrics = array(
        *(build_metrics(target, model) for target, model in models.items())
    )
    return predictions.agg(model_metrics.alias("models")).select(inline("models"))
