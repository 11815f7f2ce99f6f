"""Text explanations and per-feature contributions for predictions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    format_string,
    inline,
    lit,
    min_by,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    when,
)

from steadydose.functions import scores
from steadydose.functions.numeric import round_scaled
from steadydose.ml.features import category, unpivot_categories
from steadydose.ml.model import ScoreModel
from steadydose.ml.prediction import (
    PatientInput,
    to_spark_dataframe,
    predict_all_scores,
    predict_behaviour,
)
from steadydose.operators.scoring import with_adherence
from steadydose.schemas import (
    ADHERENCE,
    AWARENESS,
    BEHAVIOUR_SCORES,
    COVERAGE_CONFUSION,
    PRICE_SENSITIVITY,
    REFILL_REMINDER,
)

# Maps each of the ten request attributes to its patient column.
REQUEST_ATTRIBUTES = {
    "age": "age",
    "gender": "gender",
    "state": "state",
    "city": "city",
    "zip_code": "zip_code",
    "income_grade": "annual_income_grade",
    "condition": "patient_condition",
    "no_of_dependents": "no_of_dependant",
    "occupation": "occupation",
    "marital_status": "maritial_status",
}

# Approximate cap on requests per task. Each request needs 20 predictions from every model.
REQUESTS_PER_TASK = 10_000

# Explanation templates: one line per score, followed by the patient profile.
SCORE_LABELS = {
    ADHERENCE: "Adherence",
    REFILL_REMINDER: "Refill reminder",
    PRICE_SENSITIVITY: "Price sensitivity",
    AWARENESS: "Awareness",
    COVERAGE_CONFUSION: "Coverage confusion",
}
SCORE_LINE = "%s score: %s"
PROFILE_TEXT = (
    "This score reflects a %s-year-old %s from %s, with income grade %s,\n"
    "a %s condition, working as a %s, %s, with %s dependents."
)
PROFILE_FIELDS = (
    "age",
    "gender",
    "state",
    "income_grade",
    "condition",
    "occupation",
    "marital_status",
    "no_of_dependents",
)


def explain_adherence(
    requests: PatientInput, models: Mapping[str, ScoreModel]
) -> DataFrame:
    """Return each request with its predicted scores, ``profile_text`` and ``explanation`` text."""
    profile = format_string(PROFILE_TEXT, *PROFILE_FIELDS)
    requests_df = to_spark_dataframe(requests).withColumn("profile_text", profile)
    scored_df = predict_all_scores(
        requests_df.withColumnsRenamed(REQUEST_ATTRIBUTES), models
    )
    lines = [
        format_string(SCORE_LINE, lit(label), name)
        for name, label in SCORE_LABELS.items()
    ]
    return scored_df.withColumn("explanation", concat_ws("\n", *lines, "profile_text"))


def build_baseline_patient(population_df: DataFrame) -> dict[str, str | None]:
    """Return the median age and the mode of every other attribute, as category strings."""
    feature_cols = [name for name in REQUEST_ATTRIBUTES.values() if name != "age"]
    counts_df = (
        unpivot_categories(population_df, feature_cols)
        .dropna()
        .groupBy("feature", "category")
        .count()
    )
    modes_df = counts_df.groupBy("feature").agg(
        min_by("category", struct(-col("count"), "category"))
    )
    median_age_df = population_df.agg(
        lit("age"), percentile_approx("age", 0.5).cast("string")
    )
    baseline = dict(modes_df.union(median_age_df).collect())
    return {name: baseline.get(name) for name in REQUEST_ATTRIBUTES.values()}


def compute_feature_contributions(
    requests_df: DataFrame,
    models: Mapping[str, ScoreModel],
    baseline: Mapping[str, str | None],
) -> DataFrame:
    """Return adherence contributions relative to ``baseline``, one row per request and attribute.

    Attributes are switched from their baseline to their requested values one at a time, once in
    forward and once in reverse order. An attribute's ``contribution`` is the mean of its two
    marginal effects. This equals its Shapley value when interactions are at most pairwise, and
    takes 20 predictions per request instead of 1,024. A request's contributions sum to
    ``unrounded_adherence`` minus ``typical_adherence``; rank 1 has the largest absolute value.
    """
    patients_df = requests_df.withColumnsRenamed(REQUEST_ATTRIBUTES)
    feature_cols = list(REQUEST_ATTRIBUTES.values())
    num_features = len(feature_cols)
    features_df = patients_df.select(
        "request_id", *(category(patients_df, c).alias(c) for c in feature_cols)
    )
    # Spark would size partitions by bytes, which understates the work per request. Repartitioning
    # by request before the explode also avoids further shuffles for the aggregation and ranking.
    num_cores = requests_df.sparkSession.sparkContext.defaultParallelism
    features_df = features_df.repartition(
        max(num_cores, requests_df.count() // REQUESTS_PER_TASK), "request_id"
    )

    # The two orderings form a cycle: step 0 is the baseline and step ``num_features`` the request.
    # Attribute i takes its requested value after step i and reverts after step i + num_features.
    step = col("step")
    steps_df = features_df.withColumn(
        "step", explode(lit(list(range(2 * num_features))))
    ).withColumns(
        {
            name: when(step.between(i + 1, i + num_features), col(name)).otherwise(
                baseline[name]
            )
            for i, name in enumerate(feature_cols)
        }
    )
    requested = when(step == num_features, struct(*feature_cols, ADHERENCE))
    step_scores_df = (
        _score_steps(steps_df, models)
        .groupBy("request_id")
        .agg(
            sort_array(collect_list(struct("step", "level")))["level"].alias("levels"),
            F.max(requested).alias("requested"),
        )
    )

    def get_delta(from_step: int) -> Column:
        return (
            col("levels")[(from_step + 1) % (2 * num_features)]
            - col("levels")[from_step]
        )

    contributions = [
        struct(
            lit(attribute).alias("attribute"),
            col("requested")[name].alias("value"),
            lit(baseline[name]).cast("string").alias("typical_value"),
            ((get_delta(i) - get_delta(i + num_features)) / 2).alias("contribution"),
        )
        for i, (attribute, name) in enumerate(REQUEST_ATTRIBUTES.items())
    ]
    rank_window = Window.partitionBy("request_id").orderBy(
        F.abs("contribution").desc(), "attribute"
    )
    return step_scores_df.select(
        "request_id",
        col("requested")[ADHERENCE].alias(ADHERENCE),
        col("levels")[num_features].alias("unrounded_adherence"),
        col("levels")[0].alias("typical_adherence"),
        inline(array(*contributions)),
    ).withColumn("contribution_rank", row_number().over(rank_window))


def _score_steps(steps_df: DataFrame, models: Mapping[str, ScoreModel]) -> DataFrame:
    """Add the adherence score and its unrounded ``level``, since rounding hides small effects."""
    steps_df = predict_behaviour(steps_df, models)
    raw_adherence = scores.unrounded_adherence(scores.unrounded_demographic())
    rounded_scores = {target: round_scaled(col(target)) for target in BEHAVIOUR_SCORES}
    return with_adherence(
        steps_df.withColumn("level", raw_adherence).withColumns(rounded_scores)
    )
