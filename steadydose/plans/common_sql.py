"""DuckDB SQL fragments shared across job queries."""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"

AS_OF = "TIMESTAMP '2025-06-01'"

EVENT_TIME = f"""
    CASE WHEN regexp_full_match(trim(time_stamp, ' '), '{_TIMESTAMP_PATTERN}')
          AND NOT starts_with(trim(time_stamp, ' '), '0000')
         THEN try_cast(trim(time_stamp, ' ') AS TIMESTAMP) END"""

GRADE_NUMBER = r"""
    CASE WHEN regexp_full_match(trim(annual_income_grade, ' '), '[+-]?\d+(\.\d+)?')
         THEN try_cast(trim(annual_income_grade, ' ') AS DOUBLE) END"""

NORMALIZED_GENDER = f"regexp_replace(lower(gender), '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"

BANDED_PATIENTS = f"""(
    SELECT * FROM (SELECT *, {GRADE_NUMBER} AS grade_number FROM patient_dtl)
    LEFT JOIN income_range_grade ON grade = grade_number)"""


def with_event_flags(events: str) -> str:
    """Build a subquery that adds the parsed event time and classification flags to ``events``."""
    return f"""(
    SELECT *, {EVENT_TIME} AS event_time,
           coalesce(lower(event_type) = 'reminder', false) AS is_reminder,
           coalesce(lower(event_type) = 'coverage_check', false) AS is_check,
           coalesce(lower(event_type) LIKE '%refill%', false) AS is_refill,
           coalesce(lower(event_outcome) = 'success', false) AS is_success,
           coalesce(lower(event_outcome) IN ('failed', 'abandoned'), false) AS is_failed,
           coalesce(refill_reminder_response, false) AS is_answered,
           coalesce(supply_days, 0) < 0.7e0 * coalesce(prescribed_medication_days, supply_days, 0)
               AS is_short
    FROM {events})"""


FLAGGED_EVENTS = with_event_flags("activity_log")
DISTINCT_EVENTS = with_event_flags("(SELECT DISTINCT * FROM activity_log)")
DATED_PATIENT_EVENTS = f"""(
    SELECT * FROM {DISTINCT_EVENTS} WHERE patient_id IS NOT NULL AND event_time IS NOT NULL)"""


def count_if(condition: str) -> str:
    """Build an aggregate expression that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


def seconds(start: str, end: str) -> str:
    """Build an expression for the seconds between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def days(start: str, end: str) -> str:
    """Build an expression for the days between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def min_max_scale_or_zero(value: str, low: int, high: int) -> str:
    """Build an expression that scales and clips ``value`` to [0, 1], mapping null to 0."""
    scaled = f"(({value})::DOUBLE - {low}) / ({high - low}e0 + 1e-9)"
    return f"least(greatest(coalesce({scaled}, 0e0), 0e0), 1e0)"


def min_max_scale(value: str, low: int, high: int) -> str:
    """Build an expression that scales and clips ``value`` to [0, 1], preserving nulls."""
    return f"(CASE WHEN ({value}) IS NOT NULL THEN {min_max_scale_or_zero(value, low, high)} END)"


def pearson(left: str, right: str) -> str:
    """Build a Pearson correlation aggregate that is null if either column is constant."""
    return f"""CASE WHEN min({left}) < max({left}) AND min({right}) < max({right})
                    THEN corr({left}, {right}) END"""
