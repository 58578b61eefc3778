"""Small hand-made warehouse tables (all rows made up for the tests) and a builder of Sources.

The golden case: five clubs, eight members, nine appointments and eleven agreements chosen so
that every funnel rule is exercised; its expected figures were derived by hand from the rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from clubfunnel.operators.periods import calendar
from clubfunnel.schemas import SOURCE_SCHEMAS
from clubfunnel.sources import Sources

D = dt.date
TS = dt.datetime


def day_key(d: dt.date) -> int:
    return int(d.strftime("%Y%m%d"))


def club_rows():
    # club_key, club_id, country, is_domestic, brand, is_test_club, close_date
    base = [
        (1, "L1", "USA", True, "Main", False, None),
        (2, "L2", "CYM", False, "Main", False, None),
        (3, "L3", "CAN", True, "Main", False, D(2024, 1, 1)),
        (4, "L4", "USA", True, "Main", False, D(2023, 12, 31)),
        (5, "L5", "USA", True, "Main", None, None),
        (6, "L6", "GBR", False, "Main", False, None),
        (7, "L7", "USA", True, "Other", False, None),
    ]
    return [(k, i, f"Club {i}", c, dom, b, t, D(2010, 1, 1), close)
            for k, i, c, dom, b, t, close in base]


def member_rows():
    base = [(10, None, 1), (11, False, 1), (12, False, 1), (13, False, 1), (14, False, 1),
            (20, False, 5), (30, True, 1), (31, False, None)]
    return [(k, f"M{k}", 1, test, typ, D(2015, 1, 1), TS(2020, 1, 1)) for k, test, typ in base]


def appointment_rows():
    base = [
        (1, "E1", 1, 20240105, 8, None), (2, "E2", 1, 20240120, 8, None),
        (3, "E3", 1, 20240108, 8, TS(2024, 1, 30, 23, 59, 59)),
        (4, "E4", 1, 20240109, 8, TS(2024, 1, 31)),
        (5, "E5", 2, 20240110, 8, None), (6, "E6", 1, 20240111, 8, None),
        (7, "E7", 1, 20240112, 2, None), (8, "E8", 1, 20240205, 8, None),
        (9, "E9", 3, 20231205, 8, TS(2023, 12, 6, 8)),
    ]
    rows = []
    for k, eid, club, key, typ, deleted in base:
        start = dt.datetime.strptime(str(key), "%Y%m%d")
        rows.append((k, eid, club, key, start, typ, deleted, "", start))
    return rows


def attendance_rows():
    base = [(1, 10, 7), (1, 10, 7), (2, 10, 3), (3, 11, 7), (4, 12, 7), (4, 20, 7), (5, 13, 7),
            (6, 30, 7), (6, 31, 7), (7, 14, 7), (8, 20, 3), (9, 11, 7)]
    return [(e, c, s, TS(2024, 1, 1), TS(2024, 1, 1)) for e, c, s in base]


def agreement_rows():
    base = [
        (1, "A1", 1, 1, 20230801, 20230801, 20231101, 0, None, None),
        (2, "A2", 1, 1, 20240105, 20240105, 20240405, 0, None, None),
        (3, "A3", 1, 1, 20240108, 20240108, 20240408, 0, None, None),
        (4, "A4", 1, 1, 20240110, 20240110, 20240410, 0, None, None),
        (5, "A5", 1, 1, 20230601, 20230601, 20230901, 2, None, 30),
        (6, "A6", 1, 1, 20240109, 20240109, 20240409, 0, None, None),
        (7, "A7", 1, 2, 20230701, 20230701, 20231231, 1, 30, None),
        (8, "A8", 1, 1, 20230702, 20230702, 20231015, 1, 30, None),
        (9, "A9", 1, 1, 20240131, 20240131, 20240430, 0, None, None),
        (10, "A10", 1, 1, 20240120, 20240120, 20240420, 0, None, None),
        (11, "A11", 1, 1, 20240105, 20240201, 20240501, 0, None, None),
    ]
    return [b + (TS(2024, 1, 1),) for b in base]


def party_rows():
    base = [(1, 10, 1, 100), (2, 10, 1, 100), (2, 12, 1, 50), (3, 11, 1, 100), (4, 13, 2, 100),
            (5, 20, 1, 100), (6, 20, 1, 100), (7, 11, 3, 100), (8, 14, 3, 100), (9, 14, 3, 100),
            (10, 10, 1, 0), (11, 10, 1, 100)]
    return [(i + 1, a, c, club, Decimal(v).quantize(Decimal("0.01")), "Buyer")
            for i, (a, c, club, v) in enumerate(base)]


def invoice_rows():
    base = [("A5", "Payment", 1, TS(2023, 9, 15, 9, 30)), ("A5", "Payment", 1, TS(2023, 10, 15, 9, 30)),
            ("A5", "Payment", 0, TS(2023, 11, 15, 9, 30)),
            ("A7", "Cancellation", 0, TS(2023, 10, 31, 12)),
            ("A7", "Cancellation", 1, TS(2023, 11, 20, 12))]
    return [(i + 1, a, 1, t, s, Decimal("10.00"), ts, "ok", ts)
            for i, (a, t, s, ts) in enumerate(base)]


def task_run_rows():
    return [(77, "club_funnel_load", TS(2024, 2, 10, 2), None, None, None, None, None, None),
            (76, "club_funnel_load", TS(2024, 2, 9, 2), TS(2024, 2, 9, 3), 1, 1, 0,
             "Completed", "")]


def build_sources(spark: SparkSession, **overrides) -> Sources:
    """Sources over the golden rows; keyword arguments replace a table's rows."""
    rows = {
        "club": club_rows(), "gym_member": member_rows(), "appointment": appointment_rows(),
        "attendance": attendance_rows(), "agreement": agreement_rows(),
        "agreement_party": party_rows(), "pt_invoice": invoice_rows(),
        "agreement_type": [(1, "Training Contract"), (2, "Membership")],
        "agreement_status": [(1, "Active", "Training Contract"),
                             (2, "Cancelled", "Training Contract"), (3, "Active", "Membership")],
        "task_run": task_run_rows(),
    }
    rows.update(overrides)
    frames = {name: spark.createDataFrame(r, SOURCE_SCHEMAS[name]) for name, r in rows.items()}
    frames["date_detail"] = calendar(spark, D(2017, 12, 1), D(2025, 12, 31))
    return Sources(**frames)
