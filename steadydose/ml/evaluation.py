"""Model evaluation: holdout metrics, cross-validation and feature importance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from steadydose.ml.model import ScoreModel
from steadydose.ml.prediction import predict_all_scores
from steadydose.ml.splits import fold_number, is_train, with_train_test_split
from steadydose.ml.training import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    fit_behaviour_models,
)
from steadydose.operators.frames import unpivot_values, create_report_df, union_all
from steadydose.schemas import ADHERENCE, BEHAVIOUR_SCORES
from steadydose.session import run_concurrently

SEGMENT_ATTRIBUTES = ("gender", "patient_condition", "occupation", "state")


def compute_holdout_metrics(df: DataFrame, target: str, model: ScoreModel) -> DataFrame:
    """Return one row with the labelled train and test row counts and the test set metrics."""
    labelled_df = df.filter(col(target).isNotNull())
    error = col("prediction") - col(target)
    mse = avg(error * error)
    variance = when(F.min(target) == F.max(target), 0.0).otherwise(var_pop(target))
    metrics_df = model.predict(labelled_df.filter(~is_train())).agg(
        count("*").alias("test_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        variance.alias("label_variance"),
        (1 - try_divide(mse, variance)).alias("r2"),
    )
    row_count = labelled_df.agg(count("*")).scalar()
    return metrics_df.select(
        row_count.alias("labelled_rows"),
        (row_count - col("test_rows")).alias("train_rows"),
        "*",
    )


def boosting_error_curve(
    matrix_df: DataFrame,
    targets: Sequence[str] = BEHAVIOUR_SCORES,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Fit each target on the training set and report train and test RMSE per boosting iteration."""
    for target in targets:
        if matrix_df.filter(isnotnull(target) & ~is_train()).isEmpty():
            raise ValueError(f"There are too few rows with {target} to hold some out")
    models = fit_behaviour_models(matrix_df.filter(is_train()), targets, boosting)

    def compute_curve(target: str) -> list[tuple]:
        labelled_df = matrix_df.filter(col(target).isNotNull())
        splits = labelled_df.filter(is_train()), labelled_df.filter(~is_train())
        train_rmse, test_rmse = (
            _rmse_by_tree(models[target], split_df) for split_df in splits
        )
        best_idx = test_rmse.index(min(test_rmse))
        row_count = labelled_df.count()
        return [
            (target, idx + 1, row_count, *errors, idx == best_idx)
            for idx, errors in enumerate(zip(train_rmse, test_rmse, strict=True))
        ]

    curves = run_concurrently(matrix_df.sparkSession, compute_curve, targets)
    return create_report_df(
        matrix_df.sparkSession,
        [point for points in curves for point in points],
        "target string, trees int, labelled_rows bigint, train_rmse double, test_rmse double,"
        " is_best boolean",
    )


def backtest_adherence(
    matrix_df: DataFrame, boosting: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Return observed and predicted adherence, scoring test patients as if they had no history."""
    models = fit_behaviour_models(matrix_df.filter(is_train()), boosting=boosting)
    labelled_df = with_train_test_split(matrix_df.filter(col(ADHERENCE).isNotNull()))
    observed_df = labelled_df.withColumnRenamed(ADHERENCE, "observed_adherence").drop(
        *BEHAVIOUR_SCORES
    )
    predictions_df = predict_all_scores(observed_df.filter(~is_train()), models)
    return predictions_df.unionByName(
        observed_df.filter(is_train()), allowMissingColumns=True
    ).select(
        "id", "observed_adherence", "side", col(ADHERENCE).alias("predicted_adherence")
    )


def cross_validate(
    matrix_df: DataFrame,
    target: str,
    folds: int = 5,
    boosting: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Return each labelled row with its ``label``, ``fold`` and out-of-fold ``prediction``."""
    labelled_df = matrix_df.filter(col(target).isNotNull()).withColumns(
        {"label": col(target), "fold": fold_number(folds)}
    )
    # Train each fold's model on a copy of the label that is null for the held-out fold.
    label_cols = {fold: f"{target}_without_fold_{fold}" for fold in range(1, folds + 1)}
    masked_labels = {
        name: when(col("fold") != fold, col(target))
        for fold, name in label_cols.items()
    }
    models = fit_behaviour_models(
        labelled_df.withColumns(masked_labels), list(masked_labels), boosting
    )
    return union_all(
        models[name].predict(labelled_df.filter(col("fold") == fold))
        for fold, name in label_cols.items()
    )


def error_by_segment(
    predictions_df: DataFrame, attributes: Sequence[str] = SEGMENT_ATTRIBUTES
) -> DataFrame:
    """Compute the row count, mean label, mean prediction, MAE and RMSE per attribute value."""
    segment_exprs = {name: col(name).cast("string") for name in attributes}
    unpivoted_df = predictions_df.select(
        unpivot_values(segment_exprs, "attribute", "segment"), "label", "prediction"
    )
    error = col("prediction") - col("label")
    return unpivoted_df.groupBy("attribute", "segment").agg(
        count("*").alias("row_count"),
        avg("label").alias("mean_label"),
        avg("prediction").alias("mean_prediction"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def feature_importance(
    spark: SparkSession, models: Mapping[str, ScoreModel]
) -> DataFrame:
    """Return each feature's relative importance and rank per target, for any model family."""
    records = []
    for target, model in models.items():
        ranked = sorted(
            model.importances().items(), key=lambda entry: (-entry[1], entry[0])
        )
        records += [
            (target, *entry, rank) for rank, entry in enumerate(ranked, start=1)
        ]
    schema = "target string, feature string, importance double, importance_rank int"
    return create_report_df(spark, records, schema)


def _rmse_by_tree(model: ScoreModel, df: DataFrame) -> list[float]:
    """Compute the RMSE after each boosting iteration in a single pass over the data."""
    mse_by_iteration = model.learner.evaluateEachIteration(
        model.encoder.encode(df), "squared"
    )
    return [mse**0.5 for mse in mse_by_iteration]
