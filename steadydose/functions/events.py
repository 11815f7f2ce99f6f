"""Column expressions for events. All predicates are null-safe and return true or false.

Event types, outcomes and channels are lowercased for comparison, but not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, when

from steadydose.functions.parsing import lenient_time

# Outcomes reported by the service, and the subset that counts as failure.
KNOWN_OUTCOMES = ("success", "failed", "abandoned", "sent", "ignored")
FAILED_OUTCOMES = ("failed", "abandoned")

# Thresholds for a short refill (fraction of prescribed days, exclusive) and a short supply
# (days, inclusive).
SHORT_REFILL_RATIO = 0.7
SHORT_SUPPLY_DAYS = 15


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def event_time() -> Column:
    """Return the event timestamp, or null if it is missing or unparseable."""
    return lenient_time(col("time_stamp"))


def channel() -> Column:
    """Return the lowercased channel, used as a grouping key in reports."""
    return lower("channel")


def is_reminder() -> Column:
    """Return true for refill reminders."""
    return lower("event_type").eqNullSafe("reminder")


def is_coverage_check() -> Column:
    """Return true for insurance coverage checks."""
    return lower("event_type").eqNullSafe("coverage_check")


def is_refill() -> Column:
    """Return true for any type of refill, regardless of outcome."""
    return _null_to_false(lower("event_type").contains("refill"))


def has_outcome(*outcomes: str) -> Column:
    """Return true if the event outcome is one of ``outcomes``."""
    return _null_to_false(lower("event_outcome").isin(*outcomes))


def is_failed_check() -> Column:
    """Return true for failed or abandoned coverage checks."""
    return is_coverage_check() & has_outcome(*FAILED_OUTCOMES)


def is_successful_refill() -> Column:
    """Return true for refills with a ``success`` outcome."""
    return is_refill() & has_outcome("success")


def is_fill() -> Column:
    """Return true for successful refills with positive ``supply_days``."""
    return is_successful_refill() & _null_to_false(col("supply_days") > 0)


def is_answered() -> Column:
    """Return true if the patient responded. A null response counts as false."""
    return _null_to_false(col("refill_reminder_response"))


def is_ignored_reminder() -> Column:
    """Return true for reminders with no response. The ``ignored`` outcome is not considered."""
    return is_reminder() & ~is_answered()


def supplied_days() -> Column:
    """Return the days of medication supplied, defaulting to 0."""
    return coalesce("supply_days", lit(0))


def prescribed_days() -> Column:
    """Return the days of medication prescribed, defaulting to the days supplied."""
    return coalesce("prescribed_medication_days", supplied_days())


def session_seconds() -> Column:
    """Return the session duration in seconds, defaulting to 0."""
    return coalesce("session_duration", lit(0))


def attempts() -> Column:
    """Return the attempt count, defaulting to 1."""
    return coalesce("attempt_count", lit(1))


def is_short_refill() -> Column:
    """Return true if supply is below ``SHORT_REFILL_RATIO`` of prescribed days (any event type)."""
    return supplied_days() < prescribed_days() * SHORT_REFILL_RATIO


def is_short_supply() -> Column:
    """Return true for a non-null supply up to ``SHORT_SUPPLY_DAYS``, ignoring prescribed days."""
    return _null_to_false(col("supply_days") <= SHORT_SUPPLY_DAYS)


def adherence_ratio() -> Column:
    """Return supplied / prescribed days, uncapped. Null if either is null or prescribed <= 0."""
    prescribed = col("prescribed_medication_days")
    return when(prescribed > 0, col("supply_days") / prescribed)
