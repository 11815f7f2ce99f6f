"""Fitted models and training sets, each bundled with its feature encoder."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    xxhash64,
)

from steadydose.ml.bagging import BootstrapSamples
from steadydose.ml.boosting import fit_boosted_trees, is_supported_boosting
from steadydose.ml.encoding import (
    BINS_COL,
    FEATURES_COL,
    TargetEncoder,
    fit_encoders,
    with_target_encodings,
)
from steadydose.ml.forest import fit_forest, is_supported_forest
from steadydose.ml.leaves import TreeRules, supports_leaf_lookup, predict_by_leaf_lookup
from steadydose.sources.scratch import materialize, get_checkpoint_folder

PREDICTION_COL = "_prediction"

# Target rows per task for training, which scans the cached input hundreds of times. Set the
# config key to override the default.
ROWS_PER_TASK_KEY = "spark.steadydose.learnerTaskRows"
DEFAULT_ROWS_PER_TASK = 100_000
# Duplicate rows are spread across partitions in blocks of this size to avoid skew.
COPIES_PER_BLOCK = 1_000


@dataclass(frozen=True)
class ScoreModel:
    """Predicts one column from unencoded patient records or prediction requests.

    For supported boosting models, ``trees`` holds rules that give the same predictions much faster.
    """

    encoder: TargetEncoder
    learner: Model
    trees: Sequence[TreeRules] = ()

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unrounded prediction as ``output_col``. It is never null."""
        return with_model_predictions(df, {output_col: self})

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances, or all zeros if the model uses no features.

        Tree models use the error reduction from each feature's splits. Linear models use the
        absolute coefficient multiplied by the feature's standard deviation.
        """
        if "featureImportances" in dir(self.learner._java_obj):
            weights = self.learner._call_java("featureImportances").toArray()
        else:
            stddevs = [feature.spread for feature in self.encoder.inputs]
            weights = abs(self.learner._call_java("coefficients").toArray()) * stddevs
        normalized_weights = (weights / (weights.sum() or 1)).tolist()
        return dict(zip(self.encoder.features, normalized_weights, strict=True))


def with_model_predictions(
    df: DataFrame, models: Mapping[str, ScoreModel]
) -> DataFrame:
    """Add an unrounded prediction column per key in ``models``, looking up categories only once."""
    predictions_df = with_target_encodings(
        df, [model.encoder for model in models.values()]
    )
    prediction_cols = []
    for index, (name, model) in enumerate(models.items()):
        encoder = model.encoder
        temp_col = f"{PREDICTION_COL}_{index}"
        if supports_leaf_lookup(model.trees):
            prediction = predict_by_leaf_lookup(
                model.trees, encoder.bins(index), len(encoder.inputs)
            )
        else:
            encoded_df = predictions_df.withColumns(encoder.vectors(index))
            prediction = col(temp_col)
            predictions_df = model.learner.transform(encoded_df).withColumnRenamed(
                PREDICTION_COL, temp_col
            )
        prediction_cols.append(prediction.alias(name))
    return predictions_df.select(
        *(name for name in df.columns if name not in models), *prediction_cols
    )


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition evenly and deterministically, regardless of input order and partitioning.

    The result is checkpointed so that the many training jobs do not each carry the upstream plan.
    Boosting truncates its own lineage using the same checkpoint directory.
    """
    get_checkpoint_folder(df.sparkSession)
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK))
    )
    row_hash = xxhash64(*df.columns)
    block_start = col("_first")
    copy_count = col("_copies")
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(1), copy_count, lit(COPIES_PER_BLOCK)))
        )
        .repartition(math.ceil(row_count / rows_per_task), row_hash, block_start)
        .sortWithinPartitions(row_hash, block_start)
        .select(
            "*",
            explode(
                sequence(
                    block_start, least(block_start + COPIES_PER_BLOCK - 1, copy_count)
                )
            ),
        )
        .select(*df.columns)
        .checkpoint()
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows for one ``target``, reusable across estimators.

    Training sets that share ``bootstraps`` generate their random forest samples only once.
    """

    rows: DataFrame
    target: str
    encoder: TargetEncoder
    bootstraps: BootstrapSamples | None = None

    @cached_property
    def vectors(self) -> DataFrame:
        """The target column and encoded feature vectors."""
        encoded_df = self.encoder.encode(self.rows).select(
            self.target, FEATURES_COL, BINS_COL
        )
        return repartition_for_training(encoded_df, self.encoder.row_count)

    def binned(self) -> DataFrame:
        """Return the target and an array of bins, which is much cheaper to shuffle than vectors.

        If ``vectors`` has already been computed, the bins are read from it.
        """
        if "vectors" in vars(self):
            return self._bins_of_vectors()
        encoded_df = with_target_encodings(self.rows, [self.encoder])
        binned_df = encoded_df.select(self.target, self.encoder.bins().alias(BINS_COL))
        return repartition_for_training(binned_df, self.encoder.row_count)

    def fit(self, estimator: Estimator) -> ScoreModel:
        """Fit an MLlib regressor, using binned features for trees and encoded values otherwise."""
        features_col = BINS_COL if estimator.hasParam("maxBins") else FEATURES_COL
        params = {
            "labelCol": self.target,
            "featuresCol": features_col,
            "predictionCol": PREDICTION_COL,
        }
        estimator = estimator.copy().setParams(**params)
        if is_supported_boosting(estimator):
            bin_counts = [len(feature.cuts) + 1 for feature in self.encoder.inputs]
            return ScoreModel(
                self.encoder, *fit_boosted_trees(estimator, self.binned(), bin_counts)
            )
        if is_supported_forest(estimator):
            # Bootstrap sampling is positional, so the row order must always match ``vectors``.
            binned_df = self._bins_of_vectors()
            feature_count = len(self.encoder.inputs)
            bootstraps = self.bootstraps or BootstrapSamples(self.rows.sparkSession)
            return ScoreModel(
                self.encoder,
                fit_forest(estimator, binned_df, feature_count, bootstraps),
            )
        return ScoreModel(self.encoder, estimator.fit(self.vectors))

    def _bins_of_vectors(self) -> DataFrame:
        return self.vectors.select(
            self.target, vector_to_array(col(BINS_COL)).alias(BINS_COL)
        )


def build_training_sets(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    bootstraps: BootstrapSamples | None = None,
) -> dict[str, TrainingSet]:
    """Build one training set per target with a single scan of ``df`` and a single aggregation."""
    required_cols = [name for name in df.columns if name in {*features, *targets}]
    labelled_df = materialize(
        df.select(*required_cols).dropna("all", subset=list(targets))
    )
    bootstraps = bootstraps or BootstrapSamples(df.sparkSession)
    return {
        target: TrainingSet(
            labelled_df.filter(isnotnull(target)), target, encoder, bootstraps
        )
        for target, encoder in fit_encoders(labelled_df, features, targets).items()
    }


def build_training_set(
    df: DataFrame, features: Sequence[str], target: str
) -> TrainingSet:
    """Build the training set for a single target."""
    return build_training_sets(df, features, [target])[target]
