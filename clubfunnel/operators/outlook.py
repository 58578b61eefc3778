"""How consultation counts settle after a month's end, and what to expect of the months ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig
from clubfunnel.operators import measures, periods

# Months before a forecast month whose counts it may use: the newest and the oldest.
LEARNED = (3, 14)


def settling_curve(consults: DataFrame, date_detail: DataFrame, today: dt.date,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many of a month's consultations had arrived by each day after its end.

    ``consults`` carries ``booked_at`` and ``recorded_at``, the load times of the booking and of its
    attendee. Each booking counts from the first day on which a live row of it was there, so one pass
    gives all waits.
    """
    rows = consults.join(measures.consultation_days(date_detail), "start_date_key").join(
        F.broadcast(periods.settled_months(date_detail, today, cfg).select("month_start")), "month_start", "left_semi"
    ).where(measures.live_column(cfg))
    # A row loaded during a day is there from the next midnight on.
    wait = F.greatest(F.lit(0), F.datediff(F.greatest("booked_at", "recorded_at"), "month_end") + 1)
    showed = F.col("current_status_key") == cfg.showed_status
    bookings = rows.groupBy(*measures.GROUP_KEY, "event_id").agg(
        F.min(wait).alias("scheduled"), F.min(F.when(showed, wait)).alias("showed"))
    arrived = bookings.select("month_start", F.explode(F.array(
        F.struct(F.col("scheduled").alias("wait_days"), F.lit(1).alias("scheduled"), F.lit(0).alias("showed")),
        F.struct(F.col("showed").alias("wait_days"), F.lit(0).alias("scheduled"), F.lit(1).alias("showed")),
        F.struct(F.lit(0).alias("wait_days"), F.lit(0).alias("scheduled"), F.lit(0).alias("showed")),
    )).alias("a")).where("a.wait_days is not null").groupBy("month_start", "a.wait_days").agg(
        F.sum("a.scheduled").alias("scheduled"), F.sum("a.showed").alias("showed"))
    # From here on, there is a row per month and day.
    month = Window.partitionBy("month_start")
    so_far = month.orderBy("wait_days").rowsBetween(Window.unboundedPreceding, 0)
    names = ("scheduled", "showed")
    return arrived.select(
        "month_start", "wait_days", *[F.sum(c).over(so_far).alias(c) for c in names],
        *[F.try_divide(F.sum(c).over(so_far).cast("double"), F.sum(c).over(month)).alias(f"{c}_share") for c in names])


def consultation_forecast(funnel: DataFrame, first_month: dt.date, ahead: int = 3) -> DataFrame:
    """Each club's consultations from ``first_month`` on, and the number expected three months before.

    The forecast is the club's mean over the twelve months that were known then; a club without such
    months is expected to have none. The clubs of the last month get ``ahead`` further months.
    """
    counts = funnel.select("club_key", "month_start", (F.col("scheduled") + F.col("scheduled_ppv")).cast("long").alias("scheduled"))
    last = counts.agg(F.max("month_start").alias("last"))
    future = counts.join(F.broadcast(last), F.col("month_start") == F.col("last"), "left_semi").select(
        "club_key", F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("n"), "month_start").select(
        "club_key", F.add_months("month_start", F.col("n")).alias("month_start"), F.lit(None).cast("long").alias("scheduled"))
    number = 12 * F.year("month_start") + F.month("month_start")
    known = Window.partitionBy("club_key").orderBy(number).rangeBetween(-LEARNED[1], -LEARNED[0])
    return counts.unionByName(future).withColumn(
        "forecast", F.coalesce(F.avg("scheduled").over(known), F.lit(0.0))).where(
        F.col("month_start") >= F.lit(first_month))
