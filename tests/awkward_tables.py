"""Generate a small synthetic version of every table, with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates and boundary values are common. The data is
skewed: one account holds about a third of the events, and one event is heavily duplicated.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from steadydose.schemas import (
    EVENT_SCHEMA,
    INCOME_BAND_SCHEMA,
    MATRIX_SCORES,
    NEW_PATIENT_SCHEMA,
    PATIENT_SCHEMA,
)
from tests.support import write_table

MAX_INT32 = 2**31 - 1
SHARED_ACCOUNT_ID = 7_000_000_001
IDS = [None, -3, 0, 2**63 - 1, SHARED_ACCOUNT_ID, *range(1, 40)]


def _build_schema(*base_fields: StructField, **leading_fields) -> StructType:
    return StructType(
        [
            *(StructField(name, dtype) for name, dtype in leading_fields.items()),
            *base_fields,
        ]
    )


MATRIX_SCHEMA = _build_schema(
    *PATIENT_SCHEMA, *(StructField(n, DoubleType()) for n in MATRIX_SCORES)
)
DELIVERY_SCHEMA = _build_schema(
    *EVENT_SCHEMA,
    delivery_no=LongType(),
    batch_no=IntegerType(),
    received_at=TimestampNTZType(),
)
UPDATE_SCHEMA = _build_schema(
    *PATIENT_SCHEMA,
    update_no=LongType(),
    changed_at=TimestampNTZType(),
    is_deleted=BooleanType(),
)
LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

INCOME_BANDS = [
    {"grade": 1, "income_range_low": 0, "income_range_high": 29_999},
    {"grade": 2, "income_range_low": 30_000, "income_range_high": None},
    {"grade": 3, "income_range_low": None, "income_range_high": 99_999},
    {"grade": 4, "income_range_low": 2_000_000, "income_range_high": 9_999_999},
]

PATIENT_VALUES = {
    "id": IDS,
    "name": [
        None,
        "",
        " Ana ",
        'Bo "B" Ek',
        "Cy, Jr.",
        "back\\slash\\",
        '\\"',
        "#1",
        "Zoë 🙂",
    ],
    "address_line1": [
        None,
        "1 Elm",
        "two\nlines",
        "cr\ronly",
        "cr\r\nlf",
        '"',
        ",",
        "\t",
    ],
    "address_line2": [None, None, None, 'a "long", note ' * 900],
    "county": [None, "North", "north", ""],
    "city": [None, "Alder", "Birch", "null"],
    "state": [None, "WV", "wv", "WV ", "CA", "AK"],
    "zip_code": [None, "00501", "501", "90210", "123456"],
    "age": [None, -11, -1, 0, 18, 27, 54, 90, 100, 999, MAX_INT32, -MAX_INT32 - 1],
    "email": [
        None,
        "",
        " ",
        *(f"{c}@x.example" for c in "abcdefghijklmnop"),
        " A@X.example ",
    ],
    "phone": [
        None,
        "",
        "000-000",
        "n/a",
        "(555) 010-01",
        "55501001",
        *map(str, range(100, 400)),
    ],
    "gender": [
        None,
        "",
        "Female",
        " FEMALE\t",
        "\xa0non-binary\u2003",
        "Male",
        "fe male",
    ],
    "maritial_status": [None, "Single", "Married"],
    "occupation": [
        None,
        "Retired",
        "retired ",
        "UNEMPLOYED",
        "Part-Time",
        "Part-Time Worker",
    ],
    "annual_income_grade": [
        *(
            None,
            "",
            "1",
            "2",
            "3",
            "4",
            "5",
            "0",
            "-1",
            "+2",
            "02",
            " 3 ",
            "2.0",
            "2.50",
        ),
        *("2.", ".5", "1e0", "NaN", "2\n", "\t2", "٢"),
    ],
    "patient_condition": [None, "acute", "chronic", "chronic", "Chronic", "chronic "],
    "no_of_dependant": [None, -1, 0, 2, 5, 9],
}

EVENT_VALUES = {
    "patient_id": [*IDS[:-6], 98, 99, *[SHARED_ACCOUNT_ID] * 20],
    "event_type": [
        *(
            None,
            "",
            "reminder",
            "reminder",
            "REMINDER",
            "reminder ",
            "reminder_settings",
        ),
        *(
            "coverage_check",
            "Coverage_Check",
            "refill_order",
            "AUTO_REFILL",
            " refill",
            "leaflet",
        ),
    ],
    "supply_days": [None, -5, 0, 1, 2, 7, 15, 16, 21, 30, 63],
    "prescribed_medication_days": [None, -30, 0, 10, 30, 90, MAX_INT32],
    "channel": [None, "", "app", "APP", "app ", "web", "É", "é"],
    "event_outcome": [
        None,
        "success",
        "success",
        "SUCCESS",
        "failed",
        "Abandoned",
        "sent",
        "x",
    ],
    "refill_reminder_response": [None, True, False],
    "session_duration": [None, -1, 0, 50, 600, 601, MAX_INT32],
    "attempt_count": [None, 0, 3, MAX_INT32],
}

INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "  ",
        "pending",
        "2025",
        "2025-3-1",
        "03/01/2025",
        "2025-02-30",
        "0000-00-00",
    ),
    *("2025-03-01 24:00:00", "2025-03-01 10:00", "2025-03-01 10:00:60", "2025-03-01\n"),
    *("2025-03-01 10:00:00Z", "2025-03-01 10:00:00.", "2025-03-01 10:00:00.1234567"),
]
# Timestamps cluster around month starts, cutoff dates and the hour skipped by daylight saving time.
BASE_TIMESTAMPS = [
    *(datetime(2025, month, 1) for month in (1, 3, 5, 6)),
    *(
        datetime(2025, 3, 3),
        datetime(2025, 3, 9, 2),
        datetime(2025, 5, 25),
        datetime(2024, 12, 7),
    ),
]
OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(days=7),
]

EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        " ",
        " 30 ",
        "30.0",
        '"30.00"',
        "30.",
        "30.5",
        "+7",
        "007",
        "1e2",
        "ten",
        "-0",
    ),
    *(
        "2147483648",
        "12345678901234567",
        "9223372036854775808",
        "TRUE",
        " false ",
        "1",
        "0",
        "yes",
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int, events: int = 900) -> None:
    """Write every table to ``output_dir``. If ``events`` is 0, only the income bands have rows."""
    draw = random.Random(seed)
    base_count = events // 10

    def generate_with_duplicates(row_factory, count: int) -> list[dict]:
        rows = [row_factory(draw) for _ in range(count)]
        return rows + rows[: count // 10]

    activity_log = [
        _generate_event(draw) | {"id": f"{draw.choice('Eeé')}{n}"}
        for n in range(events)
    ]
    activity_log += activity_log[:base_count] + activity_log[:1] * 3 * base_count
    draw.shuffle(activity_log)
    deliveries = [
        _generate_delivery(draw, activity_log) | {"delivery_no": n}
        for n in range(2 * base_count)
    ]
    updates = [
        _generate_update(draw) | {"update_no": n} for n in range(base_count // 2)
    ]
    new_patients = [
        _generate_new_patient(draw) | {"row_id": n} for n in range(base_count)
    ]

    write_table(
        output_dir,
        "patient_dtl",
        generate_with_duplicates(_generate_patient, base_count // 2),
        PATIENT_SCHEMA,
    )
    write_table(output_dir, "activity_log", activity_log, EVENT_SCHEMA)
    write_table(output_dir, "income_range_grade", INCOME_BANDS, INCOME_BAND_SCHEMA)
    write_table(
        output_dir,
        "prior_matrix",
        generate_with_duplicates(_generate_scored_patient, 3 * base_count),
        MATRIX_SCHEMA,
    )
    write_table(output_dir, "new_patients", new_patients, NEW_PATIENT_SCHEMA)
    write_table(output_dir, "activity_batches", deliveries, DELIVERY_SCHEMA)
    write_table(output_dir, "patient_updates", updates, UPDATE_SCHEMA)
    for table_name, rows, schema in (
        (
            "patient_csv",
            generate_with_duplicates(_generate_patient, base_count),
            PATIENT_SCHEMA,
        ),
        (
            "activity_csv",
            generate_with_duplicates(_generate_event, 4 * base_count),
            EVENT_SCHEMA,
        ),
        ("income_csv", INCOME_BANDS * (base_count // 10), INCOME_BAND_SCHEMA),
    ):
        write_table(
            output_dir,
            table_name,
            _generate_csv_lines(draw, rows, schema) if rows else [],
            LINE_SCHEMA,
        )

    event_ids = [None, "N1", *(event["id"] for event in activity_log)]
    medicine_codes = [None, "", "MX1", "mx1", "MX2"]
    medicines = [
        {
            "record_no": n,
            "event_id": draw.choice(event_ids),
            "medicine_code": draw.choice(medicine_codes),
        }
        for n in range(2 * events)
    ]
    schema = StructType.fromDDL(
        "record_no bigint, event_id string, medicine_code string"
    )
    write_table(output_dir, "refill_medicines", medicines, schema)


def _generate_patient(draw: random.Random) -> dict:
    return {name: draw.choice(values) for name, values in PATIENT_VALUES.items()}


def _generate_scored_patient(draw: random.Random) -> dict:
    scores = [None, 0.0, 0.07, 0.29, 0.5, 0.57, 1.0]
    return _generate_patient(draw) | {
        name: draw.choice(scores) for name in MATRIX_SCORES
    }


def _generate_new_patient(draw: random.Random) -> dict:
    return _generate_patient(draw) | {
        "zip_code": draw.choice([None, 0, 501, 90210, 123456]),
        "annual_income_grade": draw.choice([None, -1, 2, 9]),
        "phone": 5550100,
        "city": draw.choice([None, "Alder", "Unheard-of"]),
    }


def _generate_update(draw: random.Random) -> dict:
    is_deleted = draw.random() < 0.3
    return ({} if is_deleted else _generate_patient(draw)) | {
        "id": draw.choice([SHARED_ACCOUNT_ID, *range(25, 45)]),
        "changed_at": datetime(2025, 6, draw.randint(1, 3)),
        "is_deleted": is_deleted,
    }


def _generate_timestamp_string(draw: random.Random) -> str | None:
    if draw.random() < 0.04:
        return draw.choice(INVALID_TIMESTAMPS)
    timestamp = draw.choice(BASE_TIMESTAMPS) + draw.choice(OFFSETS) * draw.choice(
        [-1, 1, 2]
    )
    text = timestamp.isoformat(draw.choice(" T"))
    return draw.choice([text, f" {text} ", text.removesuffix("T00:00:00")])


def _generate_event(draw: random.Random) -> dict:
    event = {name: draw.choice(values) for name, values in EVENT_VALUES.items()}
    return event | {
        "id": draw.choice([None, "X1", "X2"]),
        "time_stamp": _generate_timestamp_string(draw),
    }


def _generate_delivery(draw: random.Random, activity_log: list[dict]) -> dict:
    existing_event = draw.choice(activity_log[:60])
    event = draw.choice(
        [
            existing_event,
            existing_event | {"patient_id": 5},
            _generate_event(draw) | {"id": f"N{draw.randrange(50)}"},
        ]
    )
    received_at = draw.choice(BASE_TIMESTAMPS) + timedelta(days=draw.choice([0, 1, 30]))
    return event | {"batch_no": draw.choice([-1, 2, 10]), "received_at": received_at}


def _generate_csv_field(draw: random.Random, value) -> str:
    if draw.random() < 0.1:
        return draw.choice(EDGE_CASE_CSV_FIELDS)
    text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
    needs_quotes = "," in text or '"' in text or draw.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_lines(
    draw: random.Random, rows: list[dict], schema: StructType
) -> list[dict]:
    """Generate lines for five CSV files: plain, BOM, schema drift, single row and header only."""
    drifted_columns = draw.sample([*schema.names[:-1], "extra"], len(schema.names))
    files = [
        ("a.csv", "", schema.names, rows[0::3]),
        ("b.csv", "\N{BYTE ORDER MARK}", schema.names, rows[1::3]),
        ("c d.csv", "", drifted_columns, rows[2::3]),
        ("one.csv", "", schema.names, rows[:1]),
        ("none.csv", "\N{BYTE ORDER MARK}", schema.names, []),
    ]
    lines = []
    for first_line_no, (file_name, bom, columns, file_rows) in enumerate(
        files, start=1
    ):
        line_texts = [
            bom + ",".join(draw.choice([name, f'"{name}"']) for name in columns),
            "",
        ]
        for row in file_rows:
            fields = [_generate_csv_field(draw, row.get(name)) for name in columns]
            line_texts.append(
                ",".join(draw.choice([fields[:-2], [*fields, ""], *[fields] * 8]))
            )
        lines += [
            {
                "file_name": file_name,
                "line_no": first_line_no + 2 * n,
                "line_text": text,
            }
            for n, text in enumerate(line_texts)
        ]
    draw.shuffle(lines)
    return lines
