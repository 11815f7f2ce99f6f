"""DuckDB SQL equivalents of the scoring jobs, using windows over full patient histories."""

from steadydose import schemas
from steadydose.plans.common_sql import (
    AS_OF,
    BANDED_PATIENTS,
    EVENT_TIME,
    NORMALIZED_GENDER,
    GRADE_NUMBER,
    FLAGGED_EVENTS,
    days,
    with_event_flags,
    pearson,
    min_max_scale,
    min_max_scale_or_zero,
    count_if,
)

BEHAVIOUR_SCORE_COLUMNS = ", ".join(schemas.BEHAVIOUR_SCORES)
MATRIX_SCORE_COLUMNS = ", ".join(schemas.MATRIX_SCORES)

_GENDER_WEIGHT = f"""
    (CASE {NORMALIZED_GENDER} WHEN 'female' THEN 0.1e0 WHEN 'non-binary' THEN 0.15e0 ELSE 0.05e0 END)"""
_STATE_WEIGHT = """
    if(state IN ('AK', 'AL', 'AR', 'KY', 'MS', 'MT', 'NM', 'WV', 'WY'), 0.1e0, 0e0)"""
_DEMOGRAPHIC = f"""
    printf('%.2f', 0.25e0 * {min_max_scale_or_zero("age", 18, 90)}
                 + 0.3e0 * (1 - {min_max_scale_or_zero(GRADE_NUMBER, 1, 4)})
                 + 0.15e0 * {min_max_scale_or_zero("no_of_dependant", 0, 5)}
                 + 0.2e0 * {_GENDER_WEIGHT}
                 + 0.1e0 * {_STATE_WEIGHT})::DOUBLE"""


def _event_metrics_sql(events: str, as_of: str) -> str:
    """Build a subquery that adds per-patient, full-history metrics to each event."""
    return f"""(
    SELECT *, count(*) OVER history AS n,
           {count_if("is_short")} OVER history AS short_refill_count,
           {count_if("is_check")} OVER history AS coverage_check_attempts,
           {count_if("is_check AND is_failed")} OVER history / n AS coverage_check_fail_rate,
           {count_if("is_reminder AND NOT is_answered")} OVER history / n AS reminder_ignore_rate,
           (sum(age_days) OVER history)::DOUBLE / n AS avg_reminder_response_delay
    FROM (SELECT *, coalesce({days("event_time", as_of)}, 90) AS age_days FROM {with_event_flags(events)})
    WINDOW history AS (PARTITION BY patient_id))"""


def patient_matrix_sql(patients: str, events: str, as_of: str = AS_OF) -> str:
    """Build the score table query for the given patient and event relations."""
    return f"""
SELECT * EXCLUDE (demographic),
       printf('%.2f', 0.25e0 * (1 - refill_reminder_score) + 0.2e0 * (1 - price_sensitivity_score)
                    + 0.2e0 * (1 - awareness_score) + 0.15e0 * (1 - coverage_confusion_score)
                    + 0.2e0 * demographic)::DOUBLE AS adherence_score
FROM (
    SELECT p.*, {_DEMOGRAPHIC} AS demographic,
           round_even((0.6e0 * (1 - {min_max_scale(GRADE_NUMBER, 1, 4)})
                     + 0.4e0 * {min_max_scale("short_refill_count", 0, 5)}) * 100, 0) / 100
               AS price_sensitivity_score,
           round_even((0.4e0 * {min_max_scale("age_days", 0, 90)}
                     + 0.3e0 * {min_max_scale_or_zero("session_duration", 0, 600)}
                     + 0.3e0 * is_answered::INT) * 100, 0) / 100 AS awareness_score,
           round_even((0.5e0 * {min_max_scale("coverage_check_attempts", 0, 5)}
                     + 0.5e0 * coverage_check_fail_rate) * 100, 0) / 100
               AS coverage_confusion_score,
           round_even((0.5e0 * reminder_ignore_rate
                     + 0.5e0 * {min_max_scale("avg_reminder_response_delay", 0, 72)}) * 100, 0) / 100
               AS refill_reminder_score
    FROM {patients} p
    LEFT JOIN (
        SELECT * FROM {_event_metrics_sql(events, as_of)}
        QUALIFY row_number() OVER (
            PARTITION BY patient_id
            ORDER BY event_time DESC NULLS FIRST, id DESC NULLS LAST,
                     coalesce(session_duration, 0) DESC, is_answered DESC) = 1
    ) latest ON latest.patient_id = p.id)"""


PATIENT_MATRIX = patient_matrix_sql("patient_dtl", "activity_log")

BEHAVIOUR_SCORES = f"SELECT id, {BEHAVIOUR_SCORE_COLUMNS} FROM ({PATIENT_MATRIX})"

DEMOGRAPHIC_SCORE = f"""
SELECT id, {_GENDER_WEIGHT} AS gender_weight, {_STATE_WEIGHT} AS state_weight,
       {_DEMOGRAPHIC} AS demographic_score
FROM patient_dtl"""

MATRIX_COLUMN_COUNTS = f"WITH matrix AS MATERIALIZED ({PATIENT_MATRIX})\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS column_name, count({name}) AS non_null_rows, count(*) AS total_rows"
    " FROM matrix"
    for name in (*schemas.PATIENT_COLUMNS, *schemas.MATRIX_SCORES)
)

EVENT_FEATURES = f"""
SELECT id, patient_id, event_time,
       coalesce(e.supply_days, 0) AS supply_days,
       coalesce(e.prescribed_medication_days, e.supply_days, 0) AS prescribed_medication_days,
       coalesce(session_duration, 0) AS session_duration,
       coalesce(attempt_count, 1) AS attempt_count,
       is_answered::INT AS refill_reminder_response,
       coalesce(e.prescribed_medication_days::BIGINT - coalesce(e.supply_days, 0), 0) AS days_diff,
       is_short::INT AS short_refill,
       is_check::INT AS coverage_check,
       (is_check AND is_failed)::INT AS coverage_check_fail,
       is_reminder::INT AS reminder_event,
       (is_reminder AND NOT is_answered)::INT AS reminder_ignored,
       is_refill::INT AS is_refill,
       coalesce({days("event_time", AS_OF)}, 90) AS days_since_last,
       if(e.supply_days <= 15, 1, 0) AS supply_short,
       if(e.prescribed_medication_days > 0, e.supply_days / e.prescribed_medication_days, NULL)
           AS adherence_ratio
FROM {FLAGGED_EVENTS} e"""

PATIENT_EVENT_MEASURES = f"""
SELECT patient_id, e.id AS event_id, state, {GRADE_NUMBER} AS grade_number, short_refill_count,
       coverage_check_attempts, coverage_check_fail_rate, reminder_ignore_rate,
       avg_reminder_response_delay
FROM patient_dtl p JOIN {_event_metrics_sql("activity_log", AS_OF)} e ON e.patient_id = p.id"""

LATEST_EVENT = f"""
SELECT *, {EVENT_TIME} AS event_time
FROM activity_log
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY event_time DESC NULLS FIRST, id DESC) = 1"""

EVENT_TIMELINE = f"""
SELECT row_no, patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY row_no) AS patient_row_no,
       id, event_time, event_type
FROM (
    SELECT *,
           row_number() OVER (ORDER BY patient_id NULLS LAST, event_time NULLS LAST, id) AS row_no
    FROM {FLAGGED_EVENTS})"""

PATIENT_INCOME_BANDS = f"""
SELECT id, annual_income_grade, grade_number, grade, income_range_low, income_range_high
FROM {BANDED_PATIENTS}"""

ACTIVITY_SUMMARY = f"""
SELECT patient_id,
       {count_if("supply_days <= 15")} AS num_short_refills,
       {count_if("is_refill")} AS num_refill_events,
       num_short_refills / count(*) AS short_supply_rate,
       avg(supply_days / prescribed_medication_days) FILTER (WHERE prescribed_medication_days > 0)
           AS mean_adherence_ratio,
       avg(supply_days) AS avg_supply_days,
       count(event_time) AS event_count,
       max(event_time) AS last_activity,
       min(event_time) AS first_activity,
       count(DISTINCT channel) AS unique_channels,
       {count_if("is_answered")} AS reminder_response_count,
       if(num_refill_events > 0, num_short_refills / num_refill_events, 0e0)
           AS multiple_short_refills_rate,
       {days("last_activity", AS_OF)} AS days_since_last,
       {days("first_activity", "last_activity")} AS active_days_span
FROM {FLAGGED_EVENTS}
WHERE patient_id IS NOT NULL
GROUP BY patient_id"""


def _barrier_profile_sql(patients: str) -> str:
    return f"""
SELECT p.*, band.*, summary.* EXCLUDE (patient_id),
       {min_max_scale_or_zero("1000000 - income_range_low", 0, 1000000)} AS income_score,
       if(lower(occupation) IN ('unemployed', 'retired', 'part-time'), 1e0, 0.2e0)
           AS occupation_risk,
       CASE patient_condition WHEN 'acute' THEN 0 WHEN 'chronic' THEN 1 END AS condition_numeric,
       {min_max_scale_or_zero("condition_numeric", 0, 1)} AS condition_score,
       {min_max_scale_or_zero("age", 18, 100)} AS age_score,
       (email IS NOT NULL AND phone IS NOT NULL)::INT AS digital_access_score,
       1 - {min_max_scale_or_zero("unique_channels", 1, 5)} AS channel_mismatch_score,
       1 - {min_max_scale_or_zero("reminder_response_count", 0, 10)} AS notification_gap_score,
       0.3e0 * coalesce(short_supply_rate, 0) + 0.2e0 * coalesce(multiple_short_refills_rate, 0)
           + 0.2e0 * (1 - coalesce(mean_adherence_ratio, 1)) + 0.2e0 * income_score
           + 0.1e0 * occupation_risk AS score_price_sensitivity,
       0.4e0 * {min_max_scale("coalesce(days_since_last, 90)", 0, 90)} + 0.3e0 * (1 - condition_score)
           + 0.3e0 * (1 - digital_access_score) AS score_awareness_gap,
       0.4e0 * age_score + 0.3e0 * (1 - digital_access_score) + 0.3e0 * channel_mismatch_score
           AS score_coverage_confusion,
       0.6e0 * notification_gap_score + 0.2e0 * (1 - digital_access_score)
           + 0.2e0 * channel_mismatch_score AS score_notification_response
FROM {patients} p
LEFT JOIN income_range_grade band ON grade = {GRADE_NUMBER}
LEFT JOIN ({ACTIVITY_SUMMARY}) summary ON summary.patient_id = p.id"""


BARRIER_PROFILE = _barrier_profile_sql("patient_dtl")

BARRIER_FACTORS = f"""
SELECT id, income_score, occupation_risk, condition_numeric, condition_score, age_score,
       digital_access_score, channel_mismatch_score, notification_gap_score
FROM ({BARRIER_PROFILE})"""

LEADING_BARRIER = f"""
SELECT id,
       CASE WHEN largest - score_price_sensitivity <= 1e-7 THEN 'score_price_sensitivity'
            WHEN largest - score_awareness_gap <= 1e-7 THEN 'score_awareness_gap'
            WHEN largest - score_coverage_confusion <= 1e-7 THEN 'score_coverage_confusion'
            ELSE 'score_notification_response' END AS barrier,
       largest AS barrier_score
FROM (
    SELECT *, greatest(score_price_sensitivity, score_awareness_gap, score_coverage_confusion,
                       score_notification_response) AS largest
    FROM ({BARRIER_PROFILE}))"""

COMPARE_SCORING_MODELS = f"""
SELECT topic, count(main) AS patients, avg(main) AS mean_main, avg(alternate) AS mean_alternate,
       avg(abs(main - alternate)) AS mean_abs_difference,
       {pearson("main", "alternate")} AS correlation
FROM (SELECT unnest(['price', 'awareness', 'coverage', 'reminder']) AS topic)
LEFT JOIN (
    SELECT * FROM (
        SELECT unnest(['price', 'awareness', 'coverage', 'reminder']) AS topic,
               unnest([{BEHAVIOUR_SCORE_COLUMNS}]) AS main,
               unnest([score_price_sensitivity, score_awareness_gap, score_coverage_confusion,
                       score_notification_response]) AS alternate
        FROM ({_barrier_profile_sql(f"({PATIENT_MATRIX})")}))
    WHERE main IS NOT NULL) USING (topic)
GROUP BY topic"""

SCORE_CHANGES = f"""
SELECT coalesce(earlier.id, fresh.id) AS id,
       CASE WHEN earlier.id IS NULL THEN 'new' WHEN fresh.id IS NULL THEN 'gone' ELSE 'both' END
           AS presence,
       earlier.score AS prior_score, fresh.score AS current_score,
       round((fresh.score - earlier.score) * 100)::INT AS change_points
FROM (SELECT id, max(adherence_score) AS score FROM prior_matrix GROUP BY id) earlier
FULL JOIN (SELECT id, max(adherence_score) AS score FROM ({PATIENT_MATRIX}) GROUP BY id) fresh
    ON earlier.id = fresh.id
WHERE coalesce(earlier.id, fresh.id) IS NOT NULL"""


def _scores_as_of_sql(as_of_date: str) -> str:
    prior_events = (
        f"(SELECT * FROM activity_log WHERE {EVENT_TIME} < TIMESTAMP '{as_of_date}')"
    )
    matrix = patient_matrix_sql(
        "patient_dtl", prior_events, f"TIMESTAMP '{as_of_date}'"
    )
    return f"SELECT DATE '{as_of_date}' AS as_of, id, {MATRIX_SCORE_COLUMNS} FROM ({matrix})"


ADHERENCE_BACKFILL = "\nUNION ALL ".join(
    _scores_as_of_sql(f"2025-0{month}-01") for month in range(1, 7)
)
