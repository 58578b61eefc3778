"""Business constants of the funnel load, gathered in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class FunnelConfig:
    """Constants of the funnel rules.

    Text codes are stored in normalised form (trailing spaces removed, lower case), since every
    text filter compares normalised values.
    """

    # First month that the fact table holds.
    history_start: dt.date = dt.date(2019, 1, 1)
    # A month is loaded once this many days have passed since its last day.
    settle_days: int = 10
    # Club brand whose clubs get fact rows.
    brand: str = "main"
    # Countries whose clubs get fact rows although they are not domestic.
    extra_countries: tuple[str, ...] = ("cym",)
    # Countries whose clubs' training sales are counted.
    sales_countries: tuple[str, ...] = ("usa", "can")
    # Appointment type of a fitness consultation.
    consultation_type: int = 8
    # Attendance status of an attendee who showed up.
    showed_status: int = 7
    # Member type of pay-per-visit members.
    ppv_type: int = 5
    # Agreement category of personal-training contracts (type and status lookups).
    training_type: str = "training contract"
    # Invoice type of a cancellation.
    cancellation_type: str = "cancellation"
    # Invoice status of a paid invoice.
    paid_status: int = 1
    # A sale renews the previous agreement up to the end of this many months after its expiry.
    renewal_grace_months: int = 2
    # Deletion time standing for "never deleted".
    never_deleted: dt.datetime = dt.datetime(2999, 12, 31)
    # Longest club number the fact table accepts.
    max_club_number_length: int = 263
    # Longest error text kept in the run log.
    # Prefix of error-log messages, followed by the run key.
    error_prefix: str = "For LogTaskControlFlowKey: "


DEFAULT_CONFIG = FunnelConfig()

# Segment names: standard members and pay-per-visit members.
STD = "std"
PPV = "ppv"
SEGMENTS = (STD, PPV)

# Default as-of date and run key of the ready-to-run jobs: the day the warehouse extract was
# taken, and the key of the first run in the range reserved for jobs started by hand.
DEFAULT_TODAY = dt.date(2025, 1, 10)
DEFAULT_RUN_KEY = 9000001
# Backfill run i (1, 2, ...) gets the key RUN_KEY_BASE + i.
RUN_KEY_BASE = 9000000
