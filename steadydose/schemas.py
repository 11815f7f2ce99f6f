"""Table names, schemas and column names.

The spellings ``maritial_status`` and ``no_of_dependant`` match the source files.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PATIENTS = "patient_dtl"
EVENTS = "activity_log"
INCOME_BANDS = "income_range_grade"
MATRIX = "patient_matrix"
PRIOR_MATRIX = "prior_matrix"
NEW_PATIENTS = "new_patients"
EXPLAIN_REQUESTS = "explain_requests"
EVENT_DELIVERIES = "activity_batches"
PATIENT_UPDATES = "patient_updates"
REFILL_MEDICINES = "refill_medicines"

PATIENT_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("name", StringType())
    .add("address_line1", StringType())
    .add("address_line2", StringType())
    .add("county", StringType())
    .add("city", StringType())
    .add("state", StringType())
    .add("zip_code", StringType())
    .add("age", IntegerType())
    .add("email", StringType())
    .add("phone", StringType())
    .add("gender", StringType())
    .add("maritial_status", StringType())
    .add("occupation", StringType())
    .add("annual_income_grade", StringType())
    .add("patient_condition", StringType())
    .add("no_of_dependant", IntegerType())
)

EVENT_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("patient_id", LongType())
    .add("event_type", StringType())
    .add("supply_days", IntegerType())
    .add("prescribed_medication_days", IntegerType())
    .add("channel", StringType())
    .add("time_stamp", StringType())
    .add("event_outcome", StringType())
    .add("refill_reminder_response", BooleanType())
    .add("session_duration", IntegerType())
    .add("attempt_count", IntegerType())
)

INCOME_BAND_SCHEMA = (
    StructType()
    .add("grade", LongType())
    .add("income_range_low", LongType())
    .add("income_range_high", LongType())
)

# Prediction requests add a positional row_id, omit county and use numeric types for these columns.
_NUMERIC_CODES = {
    "zip_code": IntegerType(),
    "phone": LongType(),
    "annual_income_grade": IntegerType(),
}
NEW_PATIENT_SCHEMA = StructType(
    [StructField("row_id", LongType())]
    + [
        StructField(field.name, _NUMERIC_CODES.get(field.name, field.dataType))
        for field in PATIENT_SCHEMA
        if field.name != "county"
    ]
)

PATIENT_COLUMNS = tuple(PATIENT_SCHEMA.names)
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
INCOME_BAND_COLUMNS = tuple(INCOME_BAND_SCHEMA.names)

# Sequence number of the update that last wrote a patient row.
UPDATE_NO = "update_no"

# Personally identifiable columns. These are never used as model features.
IDENTITY_COLUMNS = ("id", "name", "address_line1", "address_line2", "email", "phone")

PRICE_SENSITIVITY = "price_sensitivity_score"
AWARENESS = "awareness_score"
COVERAGE_CONFUSION = "coverage_confusion_score"
REFILL_REMINDER = "refill_reminder_score"
DEMOGRAPHIC = "demographic_score"
ADHERENCE = "adherence_score"

BEHAVIOUR_SCORES = (PRICE_SENSITIVITY, AWARENESS, COVERAGE_CONFUSION, REFILL_REMINDER)
MATRIX_SCORES = (*BEHAVIOUR_SCORES, ADHERENCE)
