"""Score prediction for patients with no history. Predictions are added as columns to the input."""

from collections.abc import Mapping

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from steadydose.functions.numeric import round_scaled
from steadydose.ml.model import ScoreModel, with_model_predictions
from steadydose.operators.scoring import with_adherence
from steadydose.schemas import ADHERENCE, BEHAVIOUR_SCORES

PatientInput = DataFrame | pd.DataFrame | pd.Series | Row | Mapping


def to_spark_dataframe(patients: PatientInput) -> DataFrame:
    """Convert a DataFrame or single record to a Spark DataFrame; raise ``TypeError`` otherwise."""
    if isinstance(patients, DataFrame):
        return patients
    spark = SparkSession.active()
    if isinstance(patients, pd.DataFrame):
        return spark.createDataFrame(
            pa.Table.from_pandas(patients, preserve_index=False)
        )
    record = patients.asDict() if isinstance(patients, Row) else patients
    if not isinstance(record, Mapping | pd.Series):
        raise TypeError(
            f"Expected a table of patients or one record, not {type(record).__name__}"
        )
    columns = [
        lit(None if pd.isna(value) else value).alias(key)
        for key, value in record.items()
    ]
    return spark.range(1, numPartitions=1).select(*columns)


def predict_score(patients: PatientInput, target: str, model: ScoreModel) -> DataFrame:
    """Add one predicted score, rounded to two decimals and not clamped."""
    predictions_df = model.predict(to_spark_dataframe(patients), target)
    return predictions_df.withColumn(target, round_scaled(col(target)))


def predict_behaviour(
    patients: DataFrame, models: Mapping[str, ScoreModel], prefix: str = ""
) -> DataFrame:
    """Add the four unrounded behaviour scores, prepending ``prefix`` to each column name."""
    return with_model_predictions(
        patients, {prefix + name: models[name] for name in BEHAVIOUR_SCORES}
    )


def predict_all_scores(
    patients: PatientInput, models: Mapping[str, ScoreModel]
) -> DataFrame:
    """Add the four predicted behaviour scores, the demographic score and the adherence score.

    Adherence is not predicted directly; it is derived with the same formula as for observed scores.
    """
    predictions_df = predict_behaviour(to_spark_dataframe(patients), models)
    rounded_scores = {target: round_scaled(col(target)) for target in BEHAVIOUR_SCORES}
    return with_adherence(predictions_df.withColumns(rounded_scores))


def impute_missing_scores(
    scores_df: DataFrame, models: Mapping[str, ScoreModel]
) -> DataFrame:
    """Impute missing scores with model predictions, preserving observed scores.

    Adds ``score_source`` (``observed`` or ``predicted``) and ``observed_adherence``.
    """
    scores_df = scores_df.withColumn("observed_adherence", col(ADHERENCE))
    observed_df = scores_df.where(col(ADHERENCE).isNotNull())
    predictions_df = predict_behaviour(
        scores_df.where(col(ADHERENCE).isNull()), models, "_"
    )
    imputed_scores = {
        name: coalesce(name, round_scaled(col(f"_{name}"))) for name in BEHAVIOUR_SCORES
    }
    imputed_df = with_adherence(predictions_df.withColumns(imputed_scores)).select(
        *scores_df.columns
    )
    return observed_df.withColumn("score_source", lit("observed")).unionByName(
        imputed_df.withColumn("score_source", lit("predicted"))
    )
