"""Test days covered and its downstream reports against hand-calculated refill histories.

Through 31 January, patient 1 is covered on days 1-20 and 26-31, with four days of supply left.
Patient 2 is covered on days 11-15 only. Patient 3 is covered from day 22, with twenty days left.
"""

from datetime import date

import pytest

from steadydose.operators import supply
from steadydose.schemas import EVENT_SCHEMA
from tests.support import frame

AS_OF = "2025-02-01"
FILLS = [
    ("a", 1, 1, 10),
    ("b", 1, 6, 10),
    ("b", 1, 6, 10),
    ("c", 1, 26, 10),
    ("d", 2, 11, 5),
    ("e", 3, 22, 30),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        {
            "id": key,
            "patient_id": patient,
            "time_stamp": f"2025-01-{day:02d}",
            "supply_days": days,
        }
        | {"event_type": "refill_order", "event_outcome": "success"}
        for key, patient, day, days in FILLS
    ]
    return frame(spark, rows, EVENT_SCHEMA)


def test_days_covered(events):
    assert sorted(supply.days_covered(events, AS_OF).collect()) == [
        (1, date(2025, 1, 1), 31, 30, 26, 26 / 31, 5),
        (2, date(2025, 1, 11), 21, 5, 5, 5 / 21, 16),
        (3, date(2025, 1, 22), 10, 30, 10, 1.0, 0),
    ]


def test_refills_due(events):
    due = supply.refills_due(events, AS_OF, within_days=7)
    assert due.collect() == [(1, date(2025, 1, 26), 4, date(2025, 2, 4))]


def test_persistence_curve(events):
    # Patient 3 is observed for 5 days, just long enough to be at risk when patient 2 discontinues.
    curve = supply.persistence_curve(events, AS_OF, grace_days=4)
    assert sorted(curve.collect()) == [(5, 3, 1, pytest.approx(2 / 3)), (20, 1, 1, 0.0)]


def test_coverage_by_score(spark, events):
    scores = [(1, 0.1), (1, 0.52), (2, 0.54), (3, 0.55), (4, 0.9)]
    matrix = spark.createDataFrame(scores, "id bigint, adherence_score double")
    bands = supply.coverage_by_score(matrix, supply.days_covered(events, AS_OF))
    expected_mean = pytest.approx((26 / 31 + 5 / 21) / 2)
    assert sorted(bands.collect()) == [(50, 2, expected_mean, 0.5), (55, 1, 1.0, 1.0)]


def test_coverage_is_computed_separately_per_medicine(spark, events):
    rows = [
        ("a", "X"),
        ("a", "X"),
        ("b", "Y"),
        ("c", "X"),
        ("c", "Y"),
        ("d", None),
        ("e", "X"),
    ]
    medicines = spark.createDataFrame(rows, "event_id string, medicine_code string")
    coverage = supply.days_covered_by_medicine(events, medicines, AS_OF)
    assert {
        row[:2]: (row.covered_days, row.period_days) for row in coverage.collect()
    } == {
        (1, "X"): (16, 31),
        (1, "Y"): (16, 26),
        (2, None): (5, 21),
        (3, "X"): (10, 10),
    }
    shares = supply.adherence_by_medicine(coverage).select(
        "medicine_code", "adherent_share"
    )
    assert dict(shares.collect()) == {"X": 0.5, "Y": 0.0, None: 0.0}
