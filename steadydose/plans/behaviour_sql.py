"""DuckDB SQL equivalents of the behaviour reports, using self-joins and recursive daily CTEs."""

from steadydose.plans.common_sql import (
    AS_OF,
    BANDED_PATIENTS,
    DISTINCT_EVENTS,
    DATED_PATIENT_EVENTS,
    days,
    seconds,
    count_if,
)
from steadydose.plans.scoring_sql import PATIENT_MATRIX

_FILLS = f"(SELECT * FROM {DATED_PATIENT_EVENTS} WHERE is_refill AND is_success AND supply_days > 0)"

REMINDER_RESPONSE_BY_CHANNEL = f"""
SELECT lower(channel) AS channel, hour(event_time)::INT AS hour_of_day, count(*) AS reminders,
       {count_if("is_answered")} AS answered, answered / reminders AS response_rate,
       count(DISTINCT patient_id) AS patients
FROM {DISTINCT_EVENTS}
WHERE is_reminder
GROUP BY 1, 2"""

COVERAGE_OUTCOMES_BY_MONTH = f"""
SELECT date_trunc('month', event_time)::DATE AS month_start, lower(channel) AS channel,
       count(*) AS checks, {count_if("is_success")} AS succeeded,
       {count_if("lower(event_outcome) = 'failed'")} AS failed,
       {count_if("lower(event_outcome) = 'abandoned'")} AS abandoned,
       {count_if("NOT is_success AND NOT is_failed")} AS other_outcomes,
       avg(is_failed::INT) AS fail_rate, avg(coalesce(attempt_count, 1)) AS mean_attempts
FROM {DISTINCT_EVENTS}
WHERE is_check
GROUP BY 1, 2"""

ROLLING_ACTIVE_PATIENTS = f"""
WITH active AS (
    SELECT DISTINCT patient_id, event_time::DATE AS day,
           min(event_time::DATE) OVER (PARTITION BY patient_id) AS first_day
    FROM {DATED_PATIENT_EVENTS})
SELECT activity_date,
       count(DISTINCT patient_id) FILTER (WHERE first_day = activity_date) AS first_seen,
       count(DISTINCT patient_id) FILTER (WHERE day = activity_date) AS active_1_day,
       count(DISTINCT patient_id) FILTER (WHERE day > activity_date - 7) AS active_7_days,
       count(DISTINCT patient_id) AS active_30_days
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date"""

SHORT_SUPPLY_BY_INCOME = f"""
SELECT grade, count(*) AS patients, sum(own)::BIGINT AS refills,
       sum(own_short)::BIGINT AS short_refills, short_refills / refills AS short_rate,
       avg(own_short / own) AS mean_patient_short_rate
FROM (SELECT patient_id, count(*) AS own, {count_if("is_short")} AS own_short
      FROM {DISTINCT_EVENTS} WHERE is_refill GROUP BY patient_id)
JOIN (SELECT id, min(grade) AS grade FROM {BANDED_PATIENTS} GROUP BY id) ON id = patient_id
GROUP BY grade"""

LAPSED_PATIENTS = f"""
SELECT id, last_fill, {days("last_fill", AS_OF)} AS days_since_fill, usual_channel
FROM (SELECT DISTINCT id FROM patient_dtl WHERE patient_condition = 'chronic' AND id IS NOT NULL)
LEFT JOIN (
    SELECT patient_id, max(event_time) AS last_fill FROM {_FILLS}
    WHERE event_time < {AS_OF} GROUP BY patient_id) f ON f.patient_id = id
LEFT JOIN (
    SELECT patient_id, lower(channel) AS usual_channel FROM {DATED_PATIENT_EVENTS}
    WHERE event_time < {AS_OF} AND channel <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, usual_channel) = 1
    ) c ON c.patient_id = id
WHERE last_fill IS NULL OR last_fill < TIMESTAMP '2025-03-03'"""

REFILL_GAPS = f"""
SELECT id, patient_id, event_time::DATE AS fill_date, supply_days,
       lag(id) OVER history AS previous_id,
       fill_date - lag(event_time::DATE) OVER history AS days_between,
       days_between - lag(supply_days) OVER history AS gap_days
FROM {_FILLS}
WINDOW history AS (PARTITION BY patient_id ORDER BY event_time, id)"""

# One row per patient per day, with the start-of-day supply on hand and the running gap length.
_CALENDAR = f"""
WITH RECURSIVE daily AS MATERIALIZED (
    SELECT patient_id, event_time::DATE AS day, sum(supply_days)::BIGINT AS supply
    FROM {_FILLS} WHERE event_time < {AS_OF} GROUP BY 1, 2
), calendar AS (
    SELECT patient_id, min(day) AS day, arg_min(supply, day) AS supply,
           arg_min(supply, day) AS stock, 0::BIGINT AS gap
    FROM daily GROUP BY patient_id
    UNION ALL
    SELECT c.patient_id, c.day + 1, coalesce(d.supply, 0),
           greatest(c.stock - 1, 0) + coalesce(d.supply, 0) AS in_hand,
           if(in_hand > 0, 0, c.gap + 1)
    FROM calendar c LEFT JOIN daily d ON d.patient_id = c.patient_id AND d.day = c.day + 1
    WHERE c.day + 1 < {AS_OF})"""

DAYS_COVERED = f"""{_CALENDAR}
SELECT patient_id, min(day) AS first_fill_date, count(*) AS period_days,
       sum(supply)::BIGINT AS supplied_days, {count_if("stock > 0")} AS covered_days,
       covered_days / period_days AS proportion_covered, max(gap) AS longest_gap_days
FROM calendar
GROUP BY patient_id"""

DAYS_COVERED_BY_MEDICINE = f"""
WITH RECURSIVE codes AS (
    SELECT DISTINCT event_id, medicine_code FROM refill_medicines WHERE medicine_code IS NOT NULL
), daily AS MATERIALIZED (
    SELECT patient_id, medicine_code, event_time::DATE AS day, sum(supply_days)::BIGINT AS supply
    FROM {_FILLS} LEFT JOIN codes ON event_id = id
    WHERE event_time < {AS_OF} GROUP BY ALL
), calendar AS (
    SELECT patient_id, medicine_code, min(day) AS day, arg_min(supply, day) AS supply,
           arg_min(supply, day) AS stock, 0::BIGINT AS gap
    FROM daily GROUP BY 1, 2
    UNION ALL
    SELECT c.patient_id, c.medicine_code, c.day + 1, coalesce(d.supply, 0),
           greatest(c.stock - 1, 0) + coalesce(d.supply, 0) AS in_hand,
           if(in_hand > 0, 0, c.gap + 1)
    FROM calendar c LEFT JOIN daily d ON d.patient_id = c.patient_id AND d.day = c.day + 1
        AND d.medicine_code IS NOT DISTINCT FROM c.medicine_code
    WHERE c.day + 1 < {AS_OF})
SELECT patient_id, medicine_code, min(day) AS first_fill_date, count(*) AS period_days,
       sum(supply)::BIGINT AS supplied_days, {count_if("stock > 0")} AS covered_days,
       covered_days / period_days AS proportion_covered, max(gap) AS longest_gap_days
FROM calendar
GROUP BY 1, 2"""

ADHERENCE_BY_MEDICINE = f"""
SELECT medicine_code, count(*) AS patients, avg(proportion_covered) AS mean_proportion_covered,
       avg((covered_days * 5 >= period_days * 4)::INT) AS adherent_share
FROM ({DAYS_COVERED_BY_MEDICINE})
GROUP BY medicine_code"""

REFILLS_DUE = f"""{_CALENDAR}
SELECT patient_id, max(day) FILTER (WHERE supply > 0) AS last_fill_date,
       (arg_max(stock, day) - 1)::INT AS days_in_hand, max(day) + days_in_hand AS last_covered_date
FROM calendar
GROUP BY patient_id
HAVING arg_max(stock, day) - 1 BETWEEN 1 AND 7"""

THERAPY_PERSISTENCE = f"""{_CALENDAR}, courses AS (
    SELECT bool_or(gap > 30) AS has_stopped,
           coalesce(min(day) FILTER (WHERE gap > 30) - 30 - min(day), count(*) - 31) AS days
    FROM calendar GROUP BY patient_id
), steps AS (
    SELECT days, (SELECT count(*) FROM courses o WHERE o.days >= c.days) AS at_risk,
           count(*) AS stopped
    FROM courses c WHERE has_stopped GROUP BY days)
SELECT days AS days_on_therapy, at_risk, stopped,
       product(1 - stopped / at_risk) OVER (ORDER BY days) AS share_persisting
FROM steps"""

COVERAGE_BY_SCORE = f"""
SELECT (round(score * 100)::INT // 5 * 5)::INT AS from_points, count(*) AS patients,
       avg(proportion_covered) AS mean_proportion_covered,
       avg((covered_days * 5 >= period_days * 4)::INT) AS adherent_share
FROM (SELECT id, max(adherence_score) AS score FROM ({PATIENT_MATRIX}) GROUP BY id)
JOIN ({DAYS_COVERED}) ON patient_id = id
WHERE score IS NOT NULL
GROUP BY from_points"""

REMINDER_TO_REFILL = f"""
WITH events AS MATERIALIZED {DATED_PATIENT_EVENTS}
SELECT r.id AS reminder_id, r.patient_id, r.event_time AS reminder_time, r.is_answered AS answered,
       f.id AS refill_id, {seconds("r.event_time", "f.event_time")} AS wait_seconds
FROM (FROM events WHERE is_reminder) r
LEFT JOIN (FROM events WHERE is_refill) f
    ON f.patient_id = r.patient_id AND f.event_time > r.event_time
   AND f.event_time <= r.event_time + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY f.event_time, f.id) = 1"""

REFILLS_AFTER_COVERAGE_CHECK = f"""
WITH events AS MATERIALIZED {DATED_PATIENT_EVENTS}
SELECT month_start, last_check, count(*) AS refills, {count_if("is_short")} AS short_refills,
       short_refills / refills AS short_rate
FROM (
    SELECT date_trunc('month', f.event_time)::DATE AS month_start, f.is_short,
           CASE WHEN c.id IS NULL THEN 'none' WHEN c.is_failed THEN 'failed' ELSE 'other' END
               AS last_check
    FROM (FROM events WHERE is_refill) f
    LEFT JOIN (FROM events WHERE is_check) c
        ON c.patient_id = f.patient_id AND c.event_time <= f.event_time
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY c.event_time DESC, c.id DESC) = 1)
GROUP BY month_start, last_check"""

APPROX_HEAVY_PATIENTS = """
SELECT patient_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM activity_log
WHERE patient_id IS NOT NULL
GROUP BY patient_id
QUALIFY estimated_rows * 200 >= total_rows"""
