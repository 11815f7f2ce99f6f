"""DuckDB SQL batch queries that reproduce the final output of the streaming jobs."""

from steadydose.plans.common_sql import (
    AS_OF,
    DISTINCT_EVENTS,
    EVENT_TIME,
    DATED_PATIENT_EVENTS,
    count_if,
)
from steadydose.plans.scoring_sql import MATRIX_SCORE_COLUMNS, PATIENT_MATRIX

STREAM_INGEST_ACTIVITY = f"""
SELECT DISTINCT *, {EVENT_TIME} AS event_time, event_time::DATE AS event_date
FROM activity_log
WHERE event_time IS NOT NULL"""

STREAM_PATIENT_SCORES = f"""
SELECT id, (SELECT count(*) FROM activity_log WHERE patient_id = m.id) AS events_seen, {MATRIX_SCORE_COLUMNS}
FROM ({PATIENT_MATRIX}) m"""

STREAM_DAILY_ACTIVITY = f"""
SELECT event_time::DATE AS event_date, lower(channel) AS channel, count(*) AS event_count,
       {count_if("is_refill")} AS refills, {count_if("is_reminder")} AS reminders,
       {count_if("is_reminder AND NOT is_answered")} AS ignored_reminders,
       {count_if("is_check")} AS coverage_checks, {count_if("is_check AND is_failed")} AS failed_checks,
       coalesce(sum(session_duration), 0)::BIGINT AS session_seconds
FROM {DISTINCT_EVENTS}
WHERE event_time IS NOT NULL
GROUP BY 1, 2"""

STREAM_ACTIVITY_SESSIONS = f"""
SELECT patient_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, {count_if("is_check AND is_failed")} AS failed_checks,
       {count_if("is_refill")} AS refills
FROM (
    SELECT *, {count_if("after_pause")} OVER (PARTITION BY patient_id ORDER BY event_time)
                  AS session_no
    FROM (
        SELECT *, event_time > INTERVAL 30 MINUTE
                  + lag(event_time) OVER (PARTITION BY patient_id ORDER BY event_time)
                  AS after_pause
        FROM {DATED_PATIENT_EVENTS}))
GROUP BY patient_id, session_no"""

STREAM_MISSED_REFILLS = f"""
WITH events AS MATERIALIZED {DATED_PATIENT_EVENTS}
SELECT id AS reminder_id, patient_id, channel, event_time AS reminder_time,
       event_time + INTERVAL 7 DAY AS due_time
FROM events r
WHERE is_reminder AND due_time <= {AS_OF} AND NOT EXISTS (
    SELECT 1 FROM events f
    WHERE f.patient_id = r.patient_id AND f.is_refill AND f.is_success
      AND f.event_time > r.event_time AND f.event_time <= r.event_time + INTERVAL 7 DAY)"""
