"""DuckDB SQL equivalents of the population reports."""

from itertools import combinations

from steadydose.plans.common_sql import NORMALIZED_GENDER, GRADE_NUMBER, pearson
from steadydose.plans.scoring_sql import MATRIX_SCORE_COLUMNS
from steadydose.schemas import MATRIX_SCORES

ADHERENCE_BY_REGION = """
SELECT CASE grouping(state, county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county'
            WHEN 3 THEN 'state' ELSE 'all' END AS area_level,
       state, county, city, count(*) AS patients, count(adherence_score) AS scored,
       avg(price_sensitivity_score) AS mean_price_sensitivity,
       avg(awareness_score) AS mean_awareness,
       avg(coverage_confusion_score) AS mean_coverage_confusion,
       avg(refill_reminder_score) AS mean_refill_reminder,
       avg(adherence_score) AS mean_adherence
FROM prior_matrix
GROUP BY ROLLUP (state, county, city)"""

ADHERENCE_BY_DEMOGRAPHICS = f"""
SELECT concat_ws(',', if(grouping(age_decade) = 0, 'age_decade', NULL),
                      if(grouping(gender) = 0, 'gender', NULL),
                      if(grouping(patient_condition) = 0, 'patient_condition', NULL),
                      if(grouping(grade_number) = 0, 'grade_number', NULL)) AS grouped_by,
       age_decade, gender, patient_condition, grade_number, count(*) AS patients,
       avg(adherence_score) AS mean_adherence, median(adherence_score) AS median_adherence
FROM (
    SELECT floor(age / 10)::BIGINT * 10 AS age_decade, {NORMALIZED_GENDER} AS gender, patient_condition,
           {GRADE_NUMBER} AS grade_number, adherence_score
    FROM prior_matrix
    WHERE adherence_score IS NOT NULL)
GROUP BY CUBE (age_decade, gender, patient_condition, grade_number)
HAVING count(*) > 0"""

ADHERENCE_EXTREMES_BY_STATE = "\nUNION ALL".join(
    f"""
SELECT state, '{list_name}' AS list_name,
       (row_number() OVER (PARTITION BY state ORDER BY {score_expr} {direction}, id))::INT AS place,
       id, {score_expr} AS adherence_score
FROM prior_matrix m
WHERE id IS NOT NULL AND m.adherence_score IS NOT NULL
GROUP BY state, id
QUALIFY place <= 10"""
    for list_name, score_expr, direction in (
        ("lowest", "min(m.adherence_score)", "ASC"),
        ("highest", "max(m.adherence_score)", "DESC"),
    )
)

SCORE_DISTRIBUTION = f"""
SELECT DISTINCT score_name, points, count(*) OVER (PARTITION BY score_name, points) AS patients,
       if(points IS NULL, NULL,
          cume_dist() OVER (PARTITION BY score_name, points IS NULL ORDER BY points))
           AS share_at_or_below
FROM (
    SELECT score_name, round(score * 100)::INT AS points
    FROM prior_matrix UNPIVOT INCLUDE NULLS (score FOR score_name IN ({MATRIX_SCORE_COLUMNS})))"""

SCORE_CORRELATIONS = "\nUNION ALL".join(
    f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS row_count, {pearson(a, b)} AS correlation
FROM (SELECT *, {GRADE_NUMBER} AS grade_number FROM prior_matrix)
WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(
        sorted([*MATRIX_SCORES, "age", "no_of_dependant", "grade_number"]), 2
    )
)

ADHERENCE_PEER_RANK = """
SELECT id, patient_condition, adherence_score,
       rank() OVER (ORDER BY adherence_score) AS overall_rank,
       (overall_rank - 1) / count(*) OVER () AS overall_share_below,
       (rank() OVER (peers ORDER BY adherence_score) - 1) / count(*) OVER peers AS peer_share_below,
       avg(adherence_score) OVER peers AS peer_mean
FROM prior_matrix
WHERE adherence_score IS NOT NULL
WINDOW peers AS (PARTITION BY patient_condition)"""
