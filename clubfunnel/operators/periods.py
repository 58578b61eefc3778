"""Calendar months, the month to load and the club-month spine of the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig
from clubfunnel.functions import norm_text


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` in the layout of the calendar table.

    Generated on the executors from a one-row seed, so it needs no stored calendar.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d")
    )
    return days.select(
        F.date_format("d", "yyyyMMdd").cast("int").alias("date_id"),
        F.col("d").alias("calendar_date"),
        F.trunc("d", "month").alias("first_day_of_month"),
        F.last_day("d").alias("last_day_of_month"),
        F.month("d").alias("month"),
        F.year("d").alias("year"),
        F.dayofweek("d").alias("day_of_week"),
    )


def settled_months(date_detail: DataFrame, today: dt.date,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct calendar months from the history start on that have settled by ``today``.

    A month has settled once ``settle_days`` days have passed since its last day. The result is
    bounded by the number of months in the calendar, a lookup of fixed size.
    """
    return (
        date_detail
        .where(
            (F.col("first_day_of_month") >= F.lit(cfg.history_start))
            & (F.col("first_day_of_month") <= F.lit(today))
            & (F.datediff(F.lit(today), F.col("last_day_of_month")) >= cfg.settle_days)
        )
        .select(
            F.col("first_day_of_month").alias("month_start"),
            F.col("last_day_of_month").alias("month_end"),
        )
        .distinct()
    )


def reporting_month(date_detail: DataFrame, today: dt.date,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The month a load on ``today`` targets: the latest settled month.

    Always one row; both columns are NULL when no month qualifies.
    """
    latest = settled_months(date_detail, today, cfg).agg(
        F.max(F.struct("month_start", "month_end")).alias("m")
    )
    return latest.select(
        F.col("m.month_start").alias("month_start"), F.col("m.month_end").alias("month_end")
    )


def target_month(date_detail: DataFrame, today: dt.date,
                 cfg: FunnelConfig = DEFAULT_CONFIG) -> tuple[dt.date, dt.date] | None:
    """reporting_month as Python values, or None when no month qualifies."""
    row = reporting_month(date_detail, today, cfg).first()
    if row is None or row["month_start"] is None:
        return None
    return row["month_start"], row["month_end"]


def eligible_clubs(club: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clubs that get fact rows, before the closing-date test.

    Domestic or in one of the extra countries, of the configured brand, and flagged as not a
    test club (a NULL flag excludes the club).
    """
    country = norm_text("country")
    return club.where(
        (country.isin(*cfg.extra_countries) | (F.col("is_domestic") == F.lit(True)))
        & (norm_text("brand") == F.lit(cfg.brand))
        & (F.col("is_test_club") == F.lit(False))
    )


def club_month_spine(club: DataFrame, months: DataFrame, today: dt.date,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per eligible club and month, whether or not the club had any activity.

    A club stays eligible for every month that starts on or before its closing date (today when
    it has none); there is no opening-date test. ``months`` holds month_start and month_end and
    is bounded by the calendar, so it is broadcast to the club scan.
    """
    return (
        eligible_clubs(club, cfg)
        .select("club_key", "club_id", "close_date")
        .join(F.broadcast(months.select("month_start", "month_end")), how="cross")
        .where(F.col("month_start") <= F.coalesce(F.col("close_date"), F.lit(today)))
        .select(
            "club_key",
            F.col("club_id").alias("club_number"),
            "month_start",
            "month_end",
        )
        .dropDuplicates(["club_key", "month_start"])
    )


def month_spine(date_detail: DataFrame, club: DataFrame, today: dt.date,
                month_start: dt.date | None = None,
                cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """club_month_spine over every settled month, or only over ``month_start`` if given."""
    months = settled_months(date_detail, today, cfg)
    if month_start is not None:
        months = months.where(F.col("month_start") == F.lit(month_start))
    return club_month_spine(club, months, today, cfg)
