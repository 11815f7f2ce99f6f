"""Reminder response probabilities by patient and channel, modelled from historical reminders."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, explode, lit, struct, when

from steadydose.functions import events as ev
from steadydose.functions.numeric import weighted_sum
from steadydose.functions.temporal import TimestampLike, timestamp_literal
from steadydose.ml.encoding import FEATURES_COL, fit_encoder
from steadydose.ml.features import DEMOGRAPHIC_FEATURES
from steadydose.operators.activity import (
    dated,
    filter_patient_events,
    deduplicate_events,
)
from steadydose.operators.joins import skew_join
from steadydose.sources.scratch import materialize

FEATURES = ("channel", *DEMOGRAPHIC_FEATURES)


def predict_response_probabilities(
    patients: DataFrame, events: DataFrame, cutoff: TimestampLike
) -> DataFrame:
    """Train on reminders before ``cutoff`` and predict the response probability for the rest.

    Only timestamped reminders for registered patients are used, after deduplication.
    """
    reminders_df = deduplicate_events(
        dated(filter_patient_events(events).filter(ev.is_reminder())),
        "patient_id",
        ev.channel().alias("channel"),
        ev.is_answered().alias("answered"),
        (col("event_time") < timestamp_literal(cutoff)).alias("is_past"),
    )
    unique_patients_df = patients.groupBy(col("id").alias("patient_id")).agg(
        F.max(struct(*DEMOGRAPHIC_FEATURES)).alias("attributes")
    )
    profiles_df = unique_patients_df.select("patient_id", "attributes.*")

    # Reminders for the same patient and channel have identical features, so aggregate them into
    # two weighted rows, one per label.
    rates_df = (
        reminders_df.filter("is_past")
        .groupBy("patient_id", "channel")
        .agg(
            count("*").alias("sent"),
            avg(col("answered").cast("int")).alias("answer_rate"),
        )
    )
    history_df = materialize(rates_df.join(profiles_df, "patient_id"))
    encoder = fit_encoder(history_df, FEATURES, "answer_rate")
    label_fraction = when(col("label") == 1, col("answer_rate")).otherwise(
        1 - col("answer_rate")
    )
    training_df = (
        encoder.encode(history_df)
        .withColumn("label", explode(lit([0.0, 1.0])))
        .withColumn("weight", col("sent") * label_fraction)
    )
    model = LogisticRegression(
        featuresCol=FEATURES_COL, weightCol="weight", regParam=0.01
    ).fit(training_df)

    upcoming_df = skew_join(
        reminders_df.filter(~col("is_past")), profiles_df, "patient_id", "inner"
    )
    return encoder.encode(upcoming_df).select(
        col("id").alias("reminder_id"),
        "patient_id",
        "answered",
        _build_probability_expr(model).alias("probability"),
    )


def _build_probability_expr(model: LogisticRegressionModel) -> Column:
    """Build a column expression for the model's predicted probability.

    ``model.transform`` serializes the training summary, including the Spark session, to every task.
    That fails in any session in which an ``Observation`` has been used.
    """
    features = vector_to_array(FEATURES_COL)
    terms = [
        (weight, features[index])
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-(weighted_sum(*terms) + model.intercept)))
