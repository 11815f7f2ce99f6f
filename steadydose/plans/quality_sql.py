"""DuckDB SQL equivalents of the data quality jobs."""

from steadydose.plans.common_sql import (
    AS_OF,
    BANDED_PATIENTS,
    EVENT_TIME,
    FLAGGED_EVENTS,
    seconds,
    count_if,
)
from steadydose.schemas import PATIENT_COLUMNS

_IS_REGISTERED = "EXISTS (SELECT 1 FROM patient_dtl p WHERE p.id = e.patient_id)"
_HAS_EVENTS = "EXISTS (SELECT 1 FROM activity_log e WHERE e.patient_id = p.id)"

_PATIENT_CHECKS = {
    "null_id": count_if("id IS NULL"),
    "repeated_id": "count(id) - count(DISTINCT id)",
    "no_grade_number": count_if("grade_number IS NULL"),
    "no_band": count_if("grade_number IS NOT NULL AND grade IS NULL"),
    "unknown_condition": count_if(
        "coalesce(patient_condition, '') NOT IN ('acute', 'chronic')"
    ),
    "no_events": count_if(f"NOT {_HAS_EVENTS}"),
}
_EVENT_CHECKS = {
    "repeated_id": "count(*) - count(DISTINCT id)",
    "null_patient": count_if("patient_id IS NULL"),
    "unknown_patient": count_if(f"patient_id IS NOT NULL AND NOT {_IS_REGISTERED}"),
    "undated": count_if("event_time IS NULL"),
    "future": count_if(f"event_time > {AS_OF}"),
    "unknown_outcome": count_if(
        "coalesce(lower(event_outcome), '')"
        " NOT IN ('success', 'failed', 'abandoned', 'sent', 'ignored')"
    ),
}

VALIDATE_SOURCES = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{check_name}' AS check_name, {failure_count_expr} AS failing_rows,
       count(*) AS total_rows
FROM {relation}"""
    for table, relation, checks in (
        ("patient_dtl", f"{BANDED_PATIENTS} p", _PATIENT_CHECKS),
        ("activity_log", f"{FLAGGED_EVENTS} e", _EVENT_CHECKS),
    )
    for check_name, failure_count_expr in checks.items()
)

STRICT_TIME_CHECK = f"""
SELECT time_stamp, count(*) AS row_count, min(id) AS first_event_id
FROM {FLAGGED_EVENTS}
WHERE event_time IS NULL AND trim(time_stamp, ' ') <> ''
GROUP BY time_stamp"""

ORPHAN_EVENTS = f"""
SELECT *, if(patient_id IS NULL, 'null_patient', 'unknown_patient') AS reason
FROM activity_log e
WHERE NOT {_IS_REGISTERED}"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in PATIENT_COLUMNS
)

REPEATED_PATIENT_IDS = f"""
SELECT id, count(*) AS row_count, count(DISTINCT patient_dtl) AS versions,
       concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM patient_dtl
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1"""

LATE_ARRIVAL_REPORT = f"""
SELECT batch_no, count(*) AS deliveries, {count_if("is_resent")} AS resent,
       {count_if("NOT is_resent AND delay IS NULL")} AS undated,
       {count_if("NOT is_resent AND delay < 0")} AS ahead,
       {count_if("NOT is_resent AND delay > 86400")} AS late_one_day,
       {count_if("NOT is_resent AND delay > 2592000")} AS late_thirty_days,
       max(delay) FILTER (WHERE NOT is_resent) AS max_delay_seconds
FROM (
    SELECT batch_no, {seconds(EVENT_TIME, "received_at")} AS delay,
           id IN (SELECT id FROM activity_log)
               OR delivery_no > min(delivery_no) OVER (PARTITION BY id) AS is_resent
    FROM activity_batches)
GROUP BY batch_no"""

LINK_PATIENT_RECORDS = """
WITH RECURSIVE contacts AS (
    SELECT id, lower(trim(email, ' ')) AS contact, 'email' AS kind FROM patient_dtl
    WHERE id IS NOT NULL AND trim(email, ' ') <> ''
    UNION
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g'), 'phone' FROM patient_dtl
    WHERE id IS NOT NULL AND regexp_matches(phone, '[1-9]')
), spokes AS (
    SELECT id, min(id) OVER (PARTITION BY kind, contact) AS hub FROM contacts
), links AS MATERIALIZED (
    SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes
), reached AS (
    SELECT DISTINCT id, id AS origin FROM patient_dtl
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM spokes WHERE hub < id)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE b > origin
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY id"""
