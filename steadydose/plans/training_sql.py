"""DuckDB SQL equivalents of the training jobs that do not fit a model."""

from steadydose.ml.features import CATEGORICAL_FEATURES, DEMOGRAPHIC_FEATURES
from steadydose.plans.common_sql import GRADE_NUMBER

_GRADE = rf"regexp_replace(({GRADE_NUMBER} + 0e0)::VARCHAR, '\.0$', '')"
_TRAINING_PATIENTS = (
    f"(SELECT * REPLACE ({_GRADE} AS annual_income_grade) FROM prior_matrix)"
)
_INFERENCE_PATIENTS = (
    "(SELECT * REPLACE (printf('%05d', zip_code) AS zip_code) FROM new_patients)"
)


def _category_counts_sql(table: str, feature: str) -> str:
    return f"""(
    SELECT {feature}::VARCHAR AS category, count(*) AS row_count,
           count(*) / sum(count(*)) OVER () AS share
    FROM {table} GROUP BY 1)"""


ENCODE_CATEGORICALS = "\nUNION ALL".join(
    f"""
SELECT '{feature}' AS feature, category, row_count,
       (row_number() OVER (ORDER BY row_count DESC, category NULLS FIRST) - 1)::INT AS code
FROM {_category_counts_sql(_TRAINING_PATIENTS, feature)}"""
    for feature in CATEGORICAL_FEATURES
)

FEATURE_DRIFT = "\nUNION ALL".join(f"""
SELECT '{feature}' AS feature,
       count(t.row_count) AS training_categories, count(r.row_count) AS request_categories,
       coalesce(sum(r.row_count) FILTER (WHERE t.row_count IS NULL), 0)::BIGINT AS unseen_rows,
       sum(abs(coalesce(t.share, 0) - coalesce(r.share, 0))) / 2 AS distance
FROM {_category_counts_sql(_TRAINING_PATIENTS, feature)} t
FULL JOIN {_category_counts_sql(_INFERENCE_PATIENTS, feature)} r ON t.category IS NOT DISTINCT FROM r.category
HAVING count(*) > 0""" for feature in DEMOGRAPHIC_FEATURES if feature != "county")
