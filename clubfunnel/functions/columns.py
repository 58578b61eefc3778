"""Column expressions: text codes, integer day keys and time arithmetic.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: Column | str) -> Column:
    """Text code in comparable form: trailing spaces removed, then lower-cased.

    Codes in the warehouse are spelled with varying case and trailing blanks ('usa ', 'Usa');
    every text filter compares this normalised form. Leading spaces are kept, NULL stays NULL.
    """
    return F.lower(F.rtrim(_col(c)))


def decode_day_key(c: Column | str) -> Column:
    """Integer day key yyyyMMdd as a date.

    Under ANSI mode a key that names no date (such as 20240231) raises, which stops a load
    instead of silently dropping a sale.
    """
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def try_decode_day_key(c: Column | str) -> Column:
    """Like decode_day_key, but NULL for a key that names no real date (-1, 20240231)."""
    s = _col(c).cast("string")
    d = F.try_to_date(s, "yyyyMMdd")
    # The parser is lenient about field widths, so require the key to round-trip exactly.
    return F.when(F.date_format(d, "yyyyMMdd") == s, d)


def day_start(c: Column | str) -> Column:
    """A date as a zone-less timestamp at 00:00 of that day."""
    return _col(c).cast("timestamp_ntz")


def add_days(days: Column | str, ts: Column | str) -> Column:
    """Timestamp plus a whole number of days, keeping the time of day."""
    return F.timestamp_add("DAY", _col(days), _col(ts))


def month_bounds(d: Column | str) -> tuple[Column, Column]:
    """First and last day of the calendar month of a date."""
    return F.trunc(_col(d), "month"), F.last_day(_col(d))
