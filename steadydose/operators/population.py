"""Population-level reports on a stored score table.

Scores range from 0 to 1 in steps of 0.01, so exact medians, ranks and distributions are computed
from histograms of at most 101 values per group, without sorting the patient rows.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat_ws,
    explode,
    floor,
    get,
    grouping,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from steadydose.functions.numeric import correlation, points
from steadydose.functions.parsing import normalize_text
from steadydose.functions.scores import grade_number
from steadydose.operators.frames import unpivot_values, union_all
from steadydose.operators.joins import lookup_join
from steadydose.schemas import ADHERENCE, MATRIX_SCORES

# Grouping columns for each level of the regional report.
AREA_LEVELS = {
    "city": ["state", "county", "city"],
    "county": ["state", "county"],
    "state": ["state"],
    "all": [],
}


def aggregate_by_region(matrix: DataFrame) -> DataFrame:
    """Compute mean scores by city, county, state and overall, labelled by ``area_level``.

    The table is aggregated by city once, and those totals are rolled up to the higher levels.
    """
    region_cols = AREA_LEVELS["city"]
    city_totals = matrix.groupBy(*region_cols).agg(
        F.count("*").alias("rows"),
        *(F.sum(name).alias(f"sum_{name}") for name in MATRIX_SCORES),
        *(F.count(name).alias(f"count_{name}") for name in MATRIX_SCORES),
    )
    metrics = {
        "patients": zeroifnull(F.sum("rows")),
        "scored": zeroifnull(F.sum(f"count_{ADHERENCE}")),
    }
    for name in MATRIX_SCORES:
        mean = try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}"))
        metrics["mean_" + name.removesuffix("_score")] = mean

    def aggregate_level(level: str, keys: list[str]) -> DataFrame:
        totals = city_totals.groupBy(*keys).agg(
            *(expr.alias(n) for n, expr in metrics.items())
        )
        key_cols = [
            n if n in keys else lit(None).cast("string").alias(n) for n in region_cols
        ]
        return totals.select(lit(level).alias("area_level"), *key_cols, *metrics)

    return union_all(
        aggregate_level(level, keys) for level, keys in AREA_LEVELS.items()
    )


def aggregate_by_demographics(matrix: DataFrame) -> DataFrame:
    """Compute mean and exact median adherence, cubed by age decade, gender, condition and grade."""
    dimensions = {
        "age_decade": floor(col("age") / 10) * 10,
        "gender": normalize_text(col("gender")),
        "patient_condition": col("patient_condition"),
        "grade_number": grade_number(),
    }
    score = col(ADHERENCE)
    scored = matrix.filter(score.isNotNull()).withColumns(dimensions)
    base_counts = scored.groupBy(*dimensions, ADHERENCE).count()

    grouping_sets = [
        [*dims, ADHERENCE] for n in range(5) for dims in combinations(dimensions, n)
    ]
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    histograms = base_counts.groupingSets(grouping_sets, *dimensions, ADHERENCE).agg(
        grouped_by.alias("grouped_by"), F.sum("count").alias("rows")
    )

    window = Window.partitionBy("grouped_by", *dimensions)
    # Rows at or below a score minus rows above it; this turns positive at the median.
    surplus = 2 * F.sum("rows").over(window.orderBy(score)) - F.sum("rows").over(window)
    lower_median = F.min(when(col("surplus") >= 0, score))
    upper_median = F.min(when(col("surplus") > 0, score))
    return (
        histograms.withColumn("surplus", surplus)
        .groupBy("grouped_by", *dimensions)
        .agg(
            F.sum("rows").alias("patients"),
            (F.sum(score * col("rows")) / F.sum("rows")).alias("mean_adherence"),
            ((lower_median + upper_median) / 2).alias("median_adherence"),
        )
    )


def extremes_by_state(matrix: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` lowest and highest scoring ids per state. Ties go to the smaller id."""
    per_id = (
        matrix.dropna(subset=["id", ADHERENCE])
        .groupBy("state", "id")
        .agg(F.min(ADHERENCE).alias("lowest"), F.max(ADHERENCE).alias("highest"))
    )
    score_cols = {name: col(name) for name in ("lowest", "highest")}
    unpivoted = per_id.select(
        "state", "id", unpivot_values(score_cols, "list_name", ADHERENCE)
    )

    sign = when(col("list_name") == "lowest", 1).otherwise(-1)
    window = Window.partitionBy("state", "list_name").orderBy(
        sign * col(ADHERENCE), "id"
    )
    # Spark applies this limit in every task before the shuffle, so no task sorts a whole state.
    top = unpivoted.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )
    return top.select("state", "list_name", "place", "id", ADHERENCE)


def score_distribution(matrix: DataFrame) -> DataFrame:
    """Return a histogram of each score, with the cumulative share of scored rows."""
    unpivoted = unpivot_values(
        {n: points(col(n)) for n in MATRIX_SCORES}, "score_name", "points"
    )
    histogram = matrix.select(unpivoted).groupBy("score_name", "points").count()

    has_score = col("points").isNotNull()
    scored_rows = F.sum(when(has_score, col("count")))
    window = Window.partitionBy("score_name")
    cumulative_share = scored_rows.over(window.orderBy("points")) / scored_rows.over(
        window
    )
    return histogram.select(
        "score_name",
        "points",
        col("count").alias("patients"),
        when(has_score, cumulative_share).alias("share_at_or_below"),
    )


def score_correlations(matrix: DataFrame) -> DataFrame:
    """Correlate each pair of the scores, age, dependants and grade, excluding nulls pairwise."""
    measures = sorted([*MATRIX_SCORES, "age", "no_of_dependant", "grade_number"])
    measure_arrays = matrix.withColumn("grade_number", grade_number()).select(
        array(*(col(name).cast("double") for name in measures)).alias("values")
    )
    # Add a null row so that every pair appears in the report, even with no observations.
    null_row = matrix.sparkSession.range(1).select(lit(None))
    index_pairs = lit([list(pair) for pair in combinations(range(len(measures)), 2)])
    index_a = col("pair")[0]
    index_b = col("pair")[1]
    a = get("values", index_a)
    b = get("values", index_b)
    value_pairs = (
        measure_arrays.union(null_row)
        .withColumn("pair", explode(index_pairs))
        .select(
            index_a.alias("first"),
            index_b.alias("second"),
            when(b.isNotNull(), a).alias("a"),
            when(a.isNotNull(), b).alias("b"),
        )
    )
    correlations = value_pairs.groupBy("first", "second").agg(
        F.count("a").alias("row_count"),
        correlation(col("a"), col("b")).alias("correlation"),
    )
    return correlations.select(
        get(lit(measures), "first").alias("measure_a"),
        get(lit(measures), "second").alias("measure_b"),
        "row_count",
        "correlation",
    )


def peer_ranks(matrix: DataFrame) -> DataFrame:
    """Rank each scored row overall and among rows with the same condition."""
    score, count = col(ADHERENCE), col("count")
    # Wrap the condition in a struct to make the join key null-safe.
    scored = matrix.filter(score.isNotNull()).select(
        "id", "patient_condition", ADHERENCE, struct("patient_condition").alias("peers")
    )
    histogram = scored.groupBy("peers", ADHERENCE).count()

    global_window = Window.partitionBy()
    peer_window = Window.partitionBy("peers")
    overall_rows_below = F.sum(count).over(global_window.orderBy(score)) - count
    peer_rows_below = F.sum(count).over(peer_window.orderBy(score)) - count
    overall_stats = (
        histogram.groupBy(ADHERENCE)
        .agg(F.sum(count).alias("count"))
        .select(
            ADHERENCE,
            (overall_rows_below + 1).alias("overall_rank"),
            (overall_rows_below / F.sum(count).over(global_window)).alias(
                "overall_share_below"
            ),
        )
    )
    peer_stats = histogram.select(
        "peers",
        ADHERENCE,
        (peer_rows_below / F.sum(count).over(peer_window)).alias("peer_share_below"),
        (F.sum(score * count).over(peer_window) / F.sum(count).over(peer_window)).alias(
            "peer_mean"
        ),
    )
    rank_lookup = overall_stats.join(peer_stats, ADHERENCE)
    return lookup_join(scored, rank_lookup, ["peers", ADHERENCE]).drop("peers")


def score_changes(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Compare adherence per id across two score tables, using the maximum for duplicate ids."""
    snapshots = [
        df.select("id", ADHERENCE, lit(current_flag).alias("is_current"))
        for df, current_flag in ((prior, False), (current, True))
    ]
    is_current = col("is_current")
    score = col(ADHERENCE)
    presence = (
        when(bool_and(is_current), "new")
        .when(bool_or(is_current), "both")
        .otherwise("gone")
    )
    compared = (
        snapshots[0]
        .union(snapshots[1])
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            presence.alias("presence"),
            F.max(when(~is_current, score)).alias("prior_score"),
            F.max(when(is_current, score)).alias("current_score"),
        )
    )
    change = points(col("current_score") - col("prior_score"))
    return compared.withColumn("change_points", change)
