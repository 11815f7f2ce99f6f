"""The alternate scoring model: four barriers to medication adherence.

Unlike the main model, it also scores patients without events, and it neither rounds nor clamps its
results. Weights and ranges are defined inline in the formulas below.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from steadydose.functions.numeric import (
    correlation,
    flag,
    min_max_scale,
    min_max_scale_or_zero,
    weighted_sum,
)
from steadydose.functions.temporal import TimestampLike, timestamp_literal, whole_days
from steadydose.operators import scoring
from steadydose.operators.activity import build_event_features, filter_patient_events
from steadydose.operators.income import with_income_band
from steadydose.operators.joins import skew_join
from steadydose.schemas import (
    AWARENESS,
    COVERAGE_CONFUSION,
    INCOME_BAND_COLUMNS,
    PRICE_SENSITIVITY,
    REFILL_REMINDER,
)

# Lowercase occupations that suggest an unstable income.
AT_RISK_OCCUPATIONS = ("unemployed", "retired", "part-time")

# Barrier scores within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-7

# Maps each topic to its (main model, alternate model) score columns.
TOPIC_SCORE_COLUMNS = {
    "price": (PRICE_SENSITIVITY, "score_price_sensitivity"),
    "awareness": (AWARENESS, "score_awareness_gap"),
    "coverage": (COVERAGE_CONFUSION, "score_coverage_confusion"),
    "reminder": (REFILL_REMINDER, "score_notification_response"),
}


def summarize_activity(
    events: DataFrame, as_of: TimestampLike, *extra_aggs: Column
) -> DataFrame:
    """Aggregate supply, refill, channel, response and recency metrics per ``patient_id``.

    Duplicate rows are counted. ``extra_aggs`` run over the event features in the same pass.
    """
    recorded_supply = col("supply_days").alias("recorded_supply")
    features = build_event_features(
        filter_patient_events(events), as_of, "channel", recorded_supply
    )
    short_count = F.sum("supply_short")
    refill_count = F.sum("is_refill")
    first_time = F.min("event_time")
    last_time = F.max("event_time")
    return features.groupBy("patient_id").agg(
        short_count.alias("num_short_refills"),
        refill_count.alias("num_refill_events"),
        (short_count / count("*")).alias("short_supply_rate"),
        avg("adherence_ratio").alias("mean_adherence_ratio"),
        avg("recorded_supply").alias("avg_supply_days"),
        count("event_time").alias("event_count"),
        last_time.alias("last_activity"),
        first_time.alias("first_activity"),
        count_distinct("channel").alias("unique_channels"),
        F.sum("refill_reminder_response").alias("reminder_response_count"),
        when(refill_count > 0, short_count / refill_count)
        .otherwise(0.0)
        .alias("multiple_short_refills_rate"),
        whole_days(last_time, timestamp_literal(as_of)).alias("days_since_last"),
        whole_days(first_time, last_time).alias("active_days_span"),
        *extra_aggs,
    )


def factor_columns(
    at_risk_occupations: Sequence[str] = AT_RISK_OCCUPATIONS,
) -> dict[str, Column]:
    """Build the barrier factor columns from patient, income band and activity summary fields."""
    condition = col("patient_condition")
    chronic_flag = when(condition == "acute", 0).when(condition == "chronic", 1)
    income_shortfall = 1_000_000 - col("income_range_low").cast("double")
    return {
        "income_score": min_max_scale_or_zero(income_shortfall, 0, 1_000_000),
        "occupation_risk": when(
            lower("occupation").isin(*at_risk_occupations), 1.0
        ).otherwise(0.2),
        "condition_numeric": chronic_flag,
        "condition_score": min_max_scale_or_zero(chronic_flag, 0, 1),
        "age_score": min_max_scale_or_zero(col("age"), 18, 100),
        "digital_access_score": flag(
            col("email").isNotNull() & col("phone").isNotNull()
        ),
        "channel_mismatch_score": 1
        - min_max_scale_or_zero(col("unique_channels"), 1, 5),
        "notification_gap_score": 1
        - min_max_scale_or_zero(col("reminder_response_count"), 0, 10),
    }


def barrier_columns() -> dict[str, Column]:
    """Build the four barrier scores from the factors and activity summary. They are never null."""
    no_digital_access = 1 - col("digital_access_score")
    return {
        "score_price_sensitivity": weighted_sum(
            (0.3, zeroifnull("short_supply_rate")),
            (0.2, zeroifnull("multiple_short_refills_rate")),
            (0.2, 1 - coalesce("mean_adherence_ratio", lit(1.0))),
            (0.2, col("income_score")),
            (0.1, col("occupation_risk")),
        ),
        "score_awareness_gap": weighted_sum(
            (0.4, min_max_scale(coalesce("days_since_last", lit(90)), 0, 90)),
            (0.3, 1 - col("condition_score")),
            (0.3, no_digital_access),
        ),
        "score_coverage_confusion": weighted_sum(
            (0.4, col("age_score")),
            (0.3, no_digital_access),
            (0.3, col("channel_mismatch_score")),
        ),
        "score_notification_response": weighted_sum(
            (0.6, col("notification_gap_score")),
            (0.2, no_digital_access),
            (0.2, col("channel_mismatch_score")),
        ),
    }


def barrier_profile(
    patients: DataFrame,
    events: DataFrame,
    bands: DataFrame,
    as_of: TimestampLike,
    at_risk_occupations: Sequence[str] = AT_RISK_OCCUPATIONS,
) -> DataFrame:
    """Enrich each patient with their income band, activity summary, factors and barrier scores."""
    return _build_profile(
        patients, summarize_activity(events, as_of), bands, at_risk_occupations
    ).drop("grade_number")


def get_leading_barrier(profile: DataFrame) -> DataFrame:
    """Return the highest-scoring barrier for each profile row. Ties go to the first listed."""
    score_cols = list(barrier_columns())
    max_score = col("barrier_score")
    top_barrier = coalesce(
        *(when(max_score - col(name) <= TIE_TOLERANCE, name) for name in score_cols)
    )
    scored = profile.withColumn("barrier_score", greatest(*score_cols))
    return scored.select("id", top_barrier.alias("barrier"), max_score)


def compute_model_agreement(
    patients: DataFrame, events: DataFrame, bands: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Compute per-topic agreement between the two models for patients scored by the main model.

    Both models are computed from a single pass over the activity log.
    """
    summary = summarize_activity(events, as_of, *scoring.history_aggregates())
    combined_scores = _build_profile(
        patients, summary, bands, AT_RISK_OCCUPATIONS
    ).withColumns(scoring.behaviour_score_columns(col("grade_number")))

    def build_metrics(topic: str, main_name: str, alternate_name: str) -> Column:
        main = col(main_name)
        alternate = when(main.isNotNull(), col(alternate_name))
        return struct(
            lit(topic).alias("topic"),
            count(main).alias("patients"),
            avg(main).alias("mean_main"),
            avg(alternate).alias("mean_alternate"),
            avg(F.abs(main - alternate)).alias("mean_abs_difference"),
            correlation(main, alternate).alias("correlation"),
        )

    topic_metrics = array(
        *(build_metrics(topic, *names) for topic, names in TOPIC_SCORE_COLUMNS.items())
    )
    return combined_scores.agg(topic_metrics.alias("topics")).select(inline("topics"))


def _build_profile(
    patients: DataFrame,
    summary: DataFrame,
    bands: DataFrame,
    at_risk_occupations: Sequence[str],
) -> DataFrame:
    summary_by_id = summary.withColumnRenamed("patient_id", "id")
    joined = with_income_band(skew_join(patients, summary_by_id, "id"), bands).select(
        *patients.columns,
        "grade_number",
        *INCOME_BAND_COLUMNS,
        *summary_by_id.drop("id").columns,
    )
    return joined.withColumns(factor_columns(at_risk_occupations)).withColumns(
        barrier_columns()
    )
