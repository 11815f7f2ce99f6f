"""Jobs that score patients without history. ``model_dir`` holds the saved behaviour models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from steadydose.functions.temporal import TimestampLike
from steadydose.ml import evaluation, explanation, prediction, training
from steadydose.ml.store import ModelStore
from steadydose.plans import loading, scoring
from steadydose.plans.common import (
    AS_OF,
    MODELS,
    get_output_folder,
    output,
    read_score_table,
    table,
)
from steadydose.plans.saved_models import resolve_model_store
from steadydose.schemas import (
    ADHERENCE,
    BEHAVIOUR_SCORES,
    DEMOGRAPHIC,
    EXPLAIN_REQUESTS,
    MATRIX_SCORES,
    NEW_PATIENTS,
    PRICE_SENSITIVITY,
    PRIOR_MATRIX,
)

COMPLETED_MATRIX = "completed_matrix"
PREDICTIONS = "new_patient_scores"


def predict_all_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    patients: str = NEW_PATIENTS,
) -> DataFrame:
    """Predict new patients' four behaviour scores and combine them into an adherence score."""
    models = resolve_model_store(spark, data_dir, model_dir).load_all()
    return prediction.predict_all_scores(table(spark, data_dir, patients), models)


def predict_one_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    patients: str = NEW_PATIENTS,
    target: str = PRICE_SENSITIVITY,
) -> DataFrame:
    """Predict one behaviour score for new patients, loading only that score's model."""
    if target not in BEHAVIOUR_SCORES:
        raise ValueError(
            f"The target must be one of {BEHAVIOUR_SCORES}, not {target!r}"
        )
    model = resolve_model_store(spark, data_dir, model_dir, [target]).load(target)
    return prediction.predict_score(table(spark, data_dir, patients), target, model)


def explain_adherence(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    requests: str = EXPLAIN_REQUESTS,
) -> DataFrame:
    """Return the five predicted scores and a text summary of them for each request."""
    models = resolve_model_store(spark, data_dir, model_dir).load_all()
    explanations_df = explanation.explain_adherence(
        table(spark, data_dir, requests), models
    )
    return explanations_df.select(
        "request_id", *MATRIX_SCORES, "profile_text", "explanation"
    )


def prediction_factors(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    requests: str = EXPLAIN_REQUESTS,
    matrix: str = PRIOR_MATRIX,
) -> DataFrame:
    """Compute each request's feature contributions to adherence, relative to a baseline patient."""
    models = resolve_model_store(spark, data_dir, model_dir).load_all()
    baseline = explanation.build_baseline_patient(
        read_score_table(spark, data_dir, matrix)
    )
    return explanation.compute_feature_contributions(
        table(spark, data_dir, requests), models, baseline
    )


def feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by importance for each saved behaviour model."""
    return evaluation.feature_importance(
        spark, resolve_model_store(spark, data_dir, model_dir).load_all()
    )


def cold_start_matrix(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    model_dir: str | None = None,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Compute observed scores, train models and impute missing scores for all registered patients.

    Saves the observed scores as ``patient_matrix``, the models fitted on them, and the imputed
    table as ``completed_matrix``. Separate tables keep predictions out of later training data.
    """
    warehouse = output(spark, destination)
    observed_df = scoring.patient_matrix(spark, data_dir, warehouse.folder.path, as_of)
    store = ModelStore(spark, model_dir or (warehouse.folder / MODELS).path)
    models = training.fit_behaviour_models(observed_df, store=store)
    warehouse.write(
        COMPLETED_MATRIX, prediction.impute_missing_scores(observed_df, models)
    )
    imputed_df = warehouse.read(COMPLETED_MATRIX)
    return imputed_df.select("id", "score_source", "observed_adherence", *MATRIX_SCORES)


def csv_to_predictions(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    model_dir: str | None = None,
    as_of: TimestampLike = AS_OF,
    patient_files: str = loading.PATIENT_FILES,
    activity_files: str = loading.ACTIVITY_FILES,
    income_files: str = loading.INCOME_FILES,
    strict_times: bool = False,
    patients: str = NEW_PATIENTS,
) -> DataFrame:
    """Run the end-to-end pipeline: load CSVs, score, train models and predict for new patients.

    Tables and models default to a persistent output folder, whose path is logged. Each step
    replaces its previous output atomically, so an interrupted run is safe to retry. Predictions are
    written to ``new_patient_scores``. ``matrix_rows`` and ``scored_rows`` give the total and scored
    row counts of the training table.
    """
    warehouse = output(spark, destination or get_output_folder(spark, data_dir).path)
    files = patient_files, activity_files, income_files
    warehouse_path = warehouse.folder.path
    matrix_df = loading.csv_to_patient_matrix(
        spark, data_dir, warehouse_path, as_of, *files, strict_times
    )

    store = ModelStore(spark, model_dir or (warehouse.folder / MODELS).path)
    training.fit_behaviour_models(matrix_df, store=store)
    warehouse.write(
        PREDICTIONS, predict_all_scores(spark, data_dir, store.folder.path, patients)
    )

    counts_df = matrix_df.agg(
        count("*").alias("matrix_rows"), count(ADHERENCE).alias("scored_rows")
    )
    count_columns = [
        lit(n).cast("bigint").alias(name)
        for name, n in counts_df.first().asDict().items()
    ]
    score_columns = *BEHAVIOUR_SCORES, DEMOGRAPHIC, ADHERENCE
    return warehouse.read(PREDICTIONS).select(
        "row_id", "id", *score_columns, *count_columns
    )
