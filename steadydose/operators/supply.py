"""Days covered by medicine supply, from each patient's first fill to the day before ``as_of``.

Each day consumes one day of supply. Early refills carry over, but never cover past days. No daily
balance is needed: cumulative uncovered days equal the running maximum, over fills, of days elapsed
minus days supplied. Fills are aggregated by day first, so every window partition has at most one
row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    lit,
    pmod,
    product,
    when,
)

from steadydose.functions.numeric import flag, points
from steadydose.functions.temporal import TimestampLike, timestamp_literal
from steadydose.operators.refills import get_fills
from steadydose.schemas import ADHERENCE

# The conventional adherence threshold for the proportion of days covered (PDC).
ADHERENT_PROPORTION = 0.8


def days_covered(events: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Compute days supplied, days covered and the longest gap for each patient with a fill."""
    return _compute_coverage(get_fills(events), as_of, ["patient_id"])


def days_covered_by_medicine(
    events: DataFrame, medicines: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Compute :func:`days_covered` per patient and medicine, so one cannot mask another's gaps.

    A fill supplies every distinct code that ``medicines`` lists for its ``event_id``. Fills without
    a code are grouped under a null ``medicine_code``.
    """
    codes = (
        medicines.select(col("event_id").alias("id"), "medicine_code")
        .dropna()
        .distinct()
    )
    medicine_fills = get_fills(events).join(codes, "id", "left")
    return _compute_coverage(medicine_fills, as_of, ["patient_id", "medicine_code"])


def adherence_by_medicine(coverage: DataFrame) -> DataFrame:
    """Average the output of :func:`days_covered_by_medicine` over each medicine's patients."""
    return coverage.groupBy("medicine_code").agg(*_adherence_aggregates())


def refills_due(events: DataFrame, as_of: TimestampLike, within_days: int) -> DataFrame:
    """Return the patients with 1 to ``within_days`` days of supply remaining at ``as_of``."""
    remaining = F.sum("supply") - F.max("elapsed") + F.max("uncovered")
    by_patient = _build_fill_intervals(get_fills(events), as_of).groupBy("patient_id")
    balances = by_patient.agg(
        F.max("day").alias("last_fill_date"), remaining.alias("stock")
    )
    days_in_hand = col("stock").cast("int")
    return balances.filter(col("stock").between(1, within_days)).select(
        "patient_id",
        "last_fill_date",
        days_in_hand.alias("days_in_hand"),
        date_add(timestamp_literal(as_of).cast("date"), days_in_hand - 1).alias(
            "last_covered_date"
        ),
    )


def persistence_curve(
    events: DataFrame, as_of: TimestampLike, grace_days: int
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of patients who stay on therapy.

    A patient discontinues on the first day of their first gap longer than ``grace_days``. Others
    are censored at the last day on which such a gap could have begun and been seen by ``as_of``.
    The result has one row per therapy duration with at least one discontinuation.
    """
    stop_day = F.min(when(col("gap") > grace_days, col("elapsed") - col("gap")))
    duration = coalesce(stop_day, F.max("elapsed") - grace_days - 1).alias(
        "days_on_therapy"
    )
    by_patient = _build_fill_intervals(get_fills(events), as_of).groupBy("patient_id")
    patient_durations = by_patient.agg(
        duration, stop_day.isNotNull().alias("has_stopped")
    )
    histogram = patient_durations.groupBy("days_on_therapy").agg(
        count("*").alias("patients"), count_if("has_stopped").alias("stopped")
    )
    at_risk = (
        F.sum("patients").over(Window.orderBy(desc("days_on_therapy"))).alias("at_risk")
    )
    steps = histogram.select("days_on_therapy", at_risk, "stopped").filter(
        col("stopped") > 0
    )
    survival = product(1 - col("stopped") / col("at_risk"))
    return steps.withColumn(
        "share_persisting", survival.over(Window.orderBy("days_on_therapy"))
    )


def coverage_by_score(
    matrix: DataFrame, coverage: DataFrame, band_width: int = 5
) -> DataFrame:
    """Average the output of :func:`days_covered` by adherence band of ``band_width`` points.

    Duplicate ids use their maximum score.
    """
    valid = matrix.filter(col("id").isNotNull())
    per_id = valid.groupBy(col("id").alias("patient_id")).agg(
        F.max(ADHERENCE).alias("score")
    )
    score = points(col("score"))
    band = (score - pmod(score, lit(band_width))).alias("from_points")
    return (
        per_id.dropna()
        .join(coverage, "patient_id")
        .groupBy(band)
        .agg(*_adherence_aggregates())
    )


def _adherence_aggregates() -> list[Column]:
    proportion_covered = col("proportion_covered")
    return [
        count("*").alias("patients"),
        avg(proportion_covered).alias("mean_proportion_covered"),
        avg(flag(proportion_covered >= ADHERENT_PROPORTION)).alias("adherent_share"),
    ]


def _compute_coverage(
    fills: DataFrame, as_of: TimestampLike, keys: Sequence[str]
) -> DataFrame:
    period_days = F.max("elapsed")
    covered_days = period_days - F.max("uncovered")
    return (
        _build_fill_intervals(fills, as_of, keys)
        .groupBy(*keys)
        .agg(
            F.min("day").alias("first_fill_date"),
            period_days.alias("period_days"),
            F.sum("supply").alias("supplied_days"),
            covered_days.alias("covered_days"),
            (covered_days / period_days).alias("proportion_covered"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def _build_fill_intervals(
    fills: DataFrame, as_of: TimestampLike, keys: Sequence[str] = ("patient_id",)
) -> DataFrame:
    """Build one interval per ``keys`` group and fill ``day``, ending at the next fill or ``as_of``.

    ``elapsed`` and ``uncovered`` count days from the first fill to the end of the interval, and
    ``gap`` is the number of consecutive uncovered days at the end of the interval.
    """
    end = timestamp_literal(as_of).cast("date")
    daily_supply = (
        fills.groupBy(*keys, col("event_time").cast("date").alias("day"))
        .agg(F.sum("supply_days").alias("supply"))
        .filter(col("day") < end)
    )
    window = Window.partitionBy(*keys).orderBy("day")
    elapsed = datediff(
        coalesce(lead("day").over(window), end), F.min("day").over(window)
    )
    return (
        daily_supply.withColumn("elapsed", elapsed.cast("bigint"))
        .withColumn("shortfall", col("elapsed") - F.sum("supply").over(window))
        .withColumn("uncovered", greatest(F.max("shortfall").over(window), lit(0)))
        .withColumn("gap", col("uncovered") - lag("uncovered", default=0).over(window))
    )
