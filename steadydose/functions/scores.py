"""Formulas, weights and scaling ranges for the main scoring model.

The components have mixed polarity: higher price sensitivity lowers the adherence score, while greater
demographic disadvantage raises it. Neither end of the scale is therefore labelled high risk.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from steadydose.functions.numeric import (
    round_exact,
    round_scaled,
    min_max_scale,
    min_max_scale_or_zero,
    weighted_sum,
)
from steadydose.functions.parsing import decimal_number, normalize_text
from steadydose.schemas import (
    AWARENESS,
    COVERAGE_CONFUSION,
    PRICE_SENSITIVITY,
    REFILL_REMINDER,
)

# Demographic score weights for gender and for residence in a rural or underserved state.
GENDER_WEIGHTS = {"female": 0.1, "non-binary": 0.15}
OTHER_GENDER_WEIGHT = 0.05
RURAL_STATES = ("AK", "AL", "AR", "KY", "MS", "MT", "NM", "WV", "WY")
RURAL_STATE_WEIGHT = 0.1


def grade_number() -> Column:
    """Parse the patient's income grade as a double from a numeric or string column."""
    return decimal_number(col("annual_income_grade"))


def price_sensitivity(income_grade: Column, short_refill_count: Column) -> Column:
    """Score higher for a lower income grade and more short refills. Null if the grade is null."""
    return round_scaled(
        weighted_sum(
            (0.6, 1 - min_max_scale(income_grade, 1, 4)),
            (0.4, min_max_scale(short_refill_count, 0, 5)),
        )
    )


def awareness(age_days: Column, session_seconds: Column, responded: Column) -> Column:
    """Score a single event, increasing with its age, duration and response flag (0 or 1)."""
    return round_scaled(
        weighted_sum(
            (0.4, min_max_scale(age_days, 0, 90)),
            (0.3, min_max_scale(session_seconds, 0, 600)),
            (0.3, responded),
        )
    )


def coverage_confusion(check_count: Column, fail_rate: Column) -> Column:
    """Score higher for more coverage checks and a higher failure rate."""
    return round_scaled(
        weighted_sum((0.5, min_max_scale(check_count, 0, 5)), (0.5, fail_rate))
    )


def refill_reminder(ignore_rate: Column, mean_age_days: Column) -> Column:
    """Score higher for a higher rate of ignored reminders and a greater mean event age."""
    return round_scaled(
        weighted_sum((0.5, ignore_rate), (0.5, min_max_scale(mean_age_days, 0, 72)))
    )


def gender_weight() -> Column:
    """Look up the weight for the patient's gender, ignoring case and surrounding whitespace."""
    weight_map = map_from_arrays(
        lit([*GENDER_WEIGHTS]), lit([*GENDER_WEIGHTS.values()])
    )
    matched_weight = try_element_at(weight_map, normalize_text(col("gender")))
    return coalesce(matched_weight, lit(OTHER_GENDER_WEIGHT))


def state_weight() -> Column:
    """Return the weight for the patient's state. The two-letter code must match exactly."""
    return when(col("state").isin(*RURAL_STATES), RURAL_STATE_WEIGHT).otherwise(0.0)


def unrounded_demographic() -> Column:
    """Score demographic disadvantage. Never null: a missing income grade counts as the lowest."""
    return weighted_sum(
        (0.25, min_max_scale_or_zero(col("age"), 18, 90)),
        (0.3, 1 - min_max_scale_or_zero(grade_number(), 1, 4)),
        (0.15, min_max_scale_or_zero(col("no_of_dependant"), 0, 5)),
        (0.2, gender_weight()),
        (0.1, state_weight()),
    )


def demographic() -> Column:
    """Return the patient's demographic score, rounded to two decimals."""
    return round_exact(unrounded_demographic())


def unrounded_adherence(demographic_score: Column) -> Column:
    """Combine the four behaviour scores and the demographic score. Null if any input is null."""
    return weighted_sum(
        (0.25, 1 - col(REFILL_REMINDER)),
        (0.2, 1 - col(PRICE_SENSITIVITY)),
        (0.2, 1 - col(AWARENESS)),
        (0.15, 1 - col(COVERAGE_CONFUSION)),
        (0.2, demographic_score),
    )


def adherence(demographic_score: Column) -> Column:
    """Return the rounded adherence score. The five component scores must already be rounded."""
    return round_exact(unrounded_adherence(demographic_score))
