"""DuckDB SQL equivalents of the storage jobs."""

from steadydose.plans.common_sql import GRADE_NUMBER, FLAGGED_EVENTS, count_if
from steadydose.plans.scoring_sql import patient_matrix_sql
from steadydose.schemas import EVENT_COLUMNS, PATIENT_COLUMNS

_EVENT = ", ".join(EVENT_COLUMNS)
_PATIENT = ", ".join(PATIENT_COLUMNS)

ADHOC_SQL = f"""
SELECT grade, income_range_low, income_range_high, count(*) AS patients,
       avg(adherence_score) AS mean_adherence, {count_if("has_failed")} AS with_failed_check
FROM (
    SELECT *, id IN (SELECT patient_id FROM {FLAGGED_EVENTS} WHERE is_check AND is_failed)
                  AS has_failed
    FROM prior_matrix
    WHERE patient_condition = 'chronic' AND id IN (SELECT id FROM patient_dtl))
LEFT JOIN income_range_grade ON grade = {GRADE_NUMBER}
GROUP BY grade, income_range_low, income_range_high"""

TABLE_PREVIEW = """
SELECT (row_number() OVER (ORDER BY id))::INT AS row_no, * FROM activity_log QUALIFY row_no <= 5"""

TABLE_WRITE_MODES = "\nUNION ALL".join(
    f"""
SELECT {step_no} AS step_no, '{mode}' AS write_mode, {step_no != 3} AS written,
       count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       coalesce(sum(supply_days), 0)::BIGINT AS supply_days_total
FROM {relation}"""
    for step_no, mode, relation in (
        (1, "fail", "activity_log"),
        (
            2,
            "append",
            f"(FROM activity_log UNION ALL SELECT {_EVENT} FROM activity_batches)",
        ),
        (3, "fail", "(FROM activity_log UNION ALL BY NAME FROM activity_batches)"),
        (4, "replace", "activity_batches"),
    )
)

APPEND_ACTIVITY_BATCHES = """
WITH stored AS (
    SELECT id, NULL AS batch_no FROM activity_log
    UNION ALL
    SELECT id, batch_no FROM activity_batches)
SELECT batch_no, appended_rows,
       (SELECT count(*) FROM stored s
        WHERE s.batch_no IS NULL OR s.batch_no <= b.batch_no) AS table_rows,
       (SELECT count(DISTINCT id) FROM stored s
        WHERE s.batch_no IS NULL OR s.batch_no <= b.batch_no) AS table_ids
FROM (SELECT batch_no, count(*) AS appended_rows FROM activity_batches GROUP BY batch_no) b"""

MERGE_ACTIVITY = f"""
WITH winners AS (
    SELECT {_EVENT} FROM activity_batches
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_no DESC) = 1)
SELECT DISTINCT *, 'kept' AS merge_result FROM activity_log ANTI JOIN winners USING (id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN activity_log USING (id)
UNION ALL
SELECT *, 'resent' FROM (FROM winners INTERSECT FROM activity_log)
UNION ALL
SELECT *, 'updated' FROM (FROM winners EXCEPT FROM activity_log)
SEMI JOIN activity_log USING (id)"""

UPSERT_PATIENTS = f"""
SELECT *, NULL::BIGINT AS update_no FROM patient_dtl ANTI JOIN patient_updates USING (id)
UNION ALL
SELECT {_PATIENT}, update_no FROM patient_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_no DESC) = 1
    AND NOT is_deleted"""

REFRESH_PATIENT_MATRIX = patient_matrix_sql(
    f"(SELECT {_PATIENT} FROM ({UPSERT_PATIENTS}))",
    f"({MERGE_ACTIVITY})",
    "TIMESTAMP '2025-06-15'",
)
