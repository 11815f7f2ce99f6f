"""Jobs that train and evaluate models on a stored score table.

``matrix`` is the table name. It defaults to the previous run's, falling back to the current one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from steadydose.functions.temporal import TimestampLike
from steadydose.ml import (
    evaluation,
    features,
    reminders,
    search,
    segments,
    splits,
    training,
)
from steadydose.ml.store import ModelStore
from steadydose.plans.common import (
    MODELS,
    get_output_folder,
    read_score_table,
    table,
    tables,
)
from steadydose.plans.saved_models import get_run_model_store
from steadydose.schemas import (
    ADHERENCE,
    BEHAVIOUR_SCORES,
    EVENTS,
    IDENTITY_COLUMNS,
    NEW_PATIENTS,
    PATIENTS,
    PRICE_SENSITIVITY,
    PRIOR_MATRIX,
)

# Random seed and time budget for the adherence model search.
SEARCH_SEED = 1
SEARCH_SECONDS = 300.0

# Train/test cutoff for the response model: reminders before this date form the training set.
REMINDER_TEST_START = "2025-05-01"


def train_test_split(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Assign patients to a deterministic 80/20 train/test split."""
    return splits.with_train_test_split(
        read_score_table(spark, data_dir, matrix)
    ).select("id", ADHERENCE, "side")


def encode_categoricals(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Return the integer code and frequency of each categorical feature value."""
    return features.build_category_dictionary(read_score_table(spark, data_dir, matrix))


def feature_drift(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Measure feature drift between the training data and patients submitted for prediction."""
    new_patients = table(spark, data_dir, NEW_PATIENTS)
    return features.feature_drift(
        read_score_table(spark, data_dir, matrix), new_patients
    )


def train_behaviour_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    matrix: str = PRIOR_MATRIX,
    targets: Sequence[str] = BEHAVIOUR_SCORES,
) -> DataFrame:
    """Fit and save a boosted tree model for each behaviour score, using demographic features."""
    scored = read_score_table(spark, data_dir, matrix)
    store = ModelStore(spark, model_dir) if model_dir else get_run_model_store(scored)
    models = training.fit_behaviour_models(scored, targets, store=store)
    return training.build_training_report(scored, models)


def search_behaviour_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    matrix: str = PRIOR_MATRIX,
    targets: Sequence[str] = BEHAVIOUR_SCORES,
) -> DataFrame:
    """Compare ten candidate models for each behaviour score, and save the best for each."""
    store = ModelStore(
        spark, model_dir or (get_output_folder(spark, data_dir) / MODELS).path
    )
    return search.search_behaviour_models(
        read_score_table(spark, data_dir, matrix), store, targets
    )


def search_adherence_model(
    spark: SparkSession,
    data_dir: str,
    matrix: str = PRIOR_MATRIX,
    target: str = ADHERENCE,
    excluded: Sequence[str] = IDENTITY_COLUMNS,
    budget_seconds: float = SEARCH_SECONDS,
) -> DataFrame:
    """Run the adherence model search on the training set and return the top ten candidates.

    The behaviour scores are features unless listed in ``excluded``. Adherence is derived from them,
    so including them leaks the target: the model relearns the formula and its error is very small.
    """
    scored = read_score_table(spark, data_dir, matrix)
    return search.build_leaderboard(
        _run_model_search(scored, target, excluded, budget_seconds), scored, target
    )


def evaluate_adherence_model(
    spark: SparkSession,
    data_dir: str,
    matrix: str = PRIOR_MATRIX,
    target: str = ADHERENCE,
    excluded: Sequence[str] = IDENTITY_COLUMNS,
    budget_seconds: float = SEARCH_SECONDS,
) -> DataFrame:
    """Run the adherence model search and evaluate the best model on the held-out test set."""
    scored = read_score_table(spark, data_dir, matrix)
    best_trial = _run_model_search(scored, target, excluded, budget_seconds)[0]
    metrics = evaluation.compute_holdout_metrics(scored, target, best_trial.model)
    return metrics.select(lit(best_trial.model_id).alias("model_id"), "*")


def boosting_error_curve(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Compute each behaviour model's train and test error per iteration to guide early stopping."""
    return evaluation.boosting_error_curve(read_score_table(spark, data_dir, matrix))


def backtest_predicted_adherence(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Score held-out patients without their event history and compare with observed adherence."""
    return evaluation.backtest_adherence(read_score_table(spark, data_dir, matrix))


def cross_validate_score_model(
    spark: SparkSession,
    data_dir: str,
    matrix: str = PRIOR_MATRIX,
    target: str = PRICE_SENSITIVITY,
) -> DataFrame:
    """Return out-of-fold predictions of ``target`` for every labelled patient."""
    predictions = evaluation.cross_validate(
        read_score_table(spark, data_dir, matrix), target
    )
    return predictions.select("id", "label", "fold", "prediction")


def prediction_error_by_segment(
    spark: SparkSession,
    data_dir: str,
    matrix: str = PRIOR_MATRIX,
    target: str = PRICE_SENSITIVITY,
) -> DataFrame:
    """Aggregate cross-validation errors by gender, condition, occupation and state."""
    predictions = evaluation.cross_validate(
        read_score_table(spark, data_dir, matrix), target
    )
    return evaluation.error_by_segment(predictions)


def patient_segments(
    spark: SparkSession, data_dir: str, matrix: str = PRIOR_MATRIX
) -> DataFrame:
    """Cluster patients by their behaviour scores into five segments for outreach."""
    segmented = segments.patient_segments(read_score_table(spark, data_dir, matrix))
    return segmented.select("id", *BEHAVIOUR_SCORES, "segment")


def reminder_response_model(
    spark: SparkSession, data_dir: str, since: TimestampLike = REMINDER_TEST_START
) -> DataFrame:
    """Train on reminders before ``since`` and predict response probabilities for the later ones."""
    return reminders.predict_response_probabilities(
        *tables(spark, data_dir, PATIENTS, EVENTS), since
    )


def _run_model_search(
    scored: DataFrame, target: str, excluded: Sequence[str], budget_seconds: float
) -> list[search.Trial]:
    feature_names = features.select_features(scored, target, excluded)
    train_df = scored.filter(splits.is_train())
    return search.search(train_df, feature_names, target, SEARCH_SEED, budget_seconds)
