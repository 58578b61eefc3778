"""The four funnel measure families, per segment, club and month.

Each family is a set of groups keyed by (segment, club_key, month_start). A group exists only
where the family found something to count, and its value may still be 0; the fact merge treats
an absent group differently from a zero one, so the families stay separate until then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig, PPV, STD
from clubfunnel.functions import day_start
from clubfunnel.operators.staging import previous_expiration, renewal_flag

GROUP_KEY = ("segment", "club_key", "month_start")


def consultation_days(date_detail: DataFrame) -> DataFrame:
    """Calendar lookup from a consultation's day key to its month (fixed size, broadcast)."""
    return F.broadcast(date_detail.select(
        F.col("date_id").alias("start_date_key"),
        F.col("first_day_of_month").alias("month_start"),
        F.col("last_day_of_month").alias("month_end"),
    ))


def live_column(cfg: FunnelConfig = DEFAULT_CONFIG) -> F.Column:
    """A consultation is live in its month unless deleted before 00:00 of the month's last day."""
    return day_start("month_end") <= F.col("deleted_at")


def scheduled_showed(consults: DataFrame, date_detail: DataFrame,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live consultations scheduled, and those attended, counted by booking id.

    Two aggregation levels instead of two distinct counts: first one row per booking id and
    group (with whether it is live, and live and attended), then sums. Both levels combine
    map-side, so a club carrying a large share of all bookings is reduced before each shuffle.
    """
    rows = consults.join(consultation_days(date_detail), "start_date_key").where(
        F.col("month_start") >= F.lit(cfg.history_start)
    )
    live = live_column(cfg)
    per_booking = rows.groupBy(*GROUP_KEY, "month_end", "event_id").agg(
        F.max(live).alias("live"),
        F.max(live & F.coalesce(F.col("current_status_key") == cfg.showed_status, F.lit(False)))
        .alias("showed"),
    )
    return per_booking.groupBy(*GROUP_KEY, "month_end").agg(
        F.sum(F.col("live").cast("long")).alias("scheduled"),
        F.sum(F.col("showed").cast("long")).alias("showed"),
    ).select(*GROUP_KEY, "month_end", "scheduled", "showed")


def same_day_candidates(consults: DataFrame, date_detail: DataFrame,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consultations reduced to one row per member, club and calendar day.

    ``qualifies`` tells whether any of them was attended and live, which is what a same-day
    conversion needs; the row exists either way, since a matched sale creates a group even when
    it does not count.
    """
    rows = consults.join(consultation_days(date_detail), "start_date_key")
    qualifies = (F.coalesce(F.col("current_status_key") == cfg.showed_status, F.lit(False))
                 & live_column(cfg))
    return rows.groupBy(
        "segment", "customer_key", "club_id", "club_key", "start_date_key", "month_start",
        "month_end",
    ).agg(F.max(qualifies).alias("qualifies"))


def same_day_pairs(consults: DataFrame, sales: DataFrame, date_detail: DataFrame,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consultation days matched with the member's sales on the same day at the club number.

    ``qualifies`` tells whether the sale counts as a same-day conversion.
    """
    candidates = same_day_candidates(consults, date_detail, cfg)
    sale_pairs = sales.select(
        "segment", "customer_key", "club_id",
        F.col("sale_date_key").alias("start_date_key"), "agreement_id",
    ).distinct()
    return candidates.join(
        sale_pairs, ["segment", "customer_key", "club_id", "start_date_key"]
    )


def same_day_conversions(consults: DataFrame, sales: DataFrame, date_detail: DataFrame,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members, and member-agreement pairs, sold training on the day of a consultation.

    Consultation and sale match on segment, member, club number and day; the result is credited
    to the consultation's club key, so a sale booked under another key of the same club number
    still counts. Only attended, live consultations count, but any match creates the group.
    The member count exists for the standard segment only.
    """
    pairs = same_day_pairs(consults, sales, date_detail, cfg)
    q = F.col("qualifies")
    return pairs.groupBy(*GROUP_KEY, "month_end").agg(
        F.count_distinct(F.when(q, F.struct("customer_key", "agreement_id"))).alias("same_day"),
        F.count_distinct(F.when(q, F.col("customer_key"))).alias("members"),
    ).select(
        *GROUP_KEY, "month_end", "same_day",
        F.when(F.col("segment") == STD, F.col("members")).alias("same_day_members"),
    )


def consultation_day_range(consults: DataFrame) -> DataFrame:
    """Earliest and latest consultation day key per segment, member and club key.

    Any consultation counts: attended or not, deleted or not, in the calendar or not.
    """
    return consults.groupBy("segment", "customer_key", "club_id", "club_key").agg(
        F.min("start_date_key").alias("first_day_key"),
        F.max("start_date_key").alias("last_day_key"),
    )


def other_day_pairs(consults: DataFrame, sales: DataFrame) -> DataFrame:
    """Sales whose member had a consultation at that club number on another day.

    Instead of joining every consultation to every sale of the member (an inequality join that
    grows with their product), each member's consultations at a club are reduced to the first
    and last day: one on another day than the sale exists exactly when either differs from the
    sale day.
    """
    ranges = consultation_day_range(consults)
    return sales.select(
        "segment", "customer_key", "club_id", "sale_date_key", "agreement_id",
        "month_start", "month_end",
    ).join(ranges, ["segment", "customer_key", "club_id"]).where(
        (F.col("first_day_key") != F.col("sale_date_key"))
        | (F.col("last_day_key") != F.col("sale_date_key"))
    )


def other_day_sales(consults: DataFrame, sales: DataFrame,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Member-agreement pairs whose member had a consultation at that club number on another day.

    Grouped by the sale's month and credited to the consultation's club key.
    """
    return other_day_pairs(consults, sales).groupBy(*GROUP_KEY, "month_end").agg(
        F.count_distinct(F.struct("customer_key", "agreement_id")).alias("other_day")
    )


def renewal_rows(sales: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sale rows with their previous expiry and whether they are a renewal."""
    return previous_expiration(sales).withColumn("is_renewal", renewal_flag(cfg))


def renewals(sales: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Training agreements sold within the grace window after the member's previous expiry.

    Credited to the sale's club and month; no consultation is needed, and months before the
    history start appear too.
    """
    return (
        renewal_rows(sales, cfg)
        .where(F.col("is_renewal"))
        .groupBy(*GROUP_KEY, "month_end")
        .agg(F.count_distinct("agreement_id").alias("renewed"))
    )


# Measure families: the columns each sets, standard names; ppv columns add the suffix.
FAMILIES = {
    "scheduled": ("scheduled", "showed"),
    "same_day": ("same_day", "same_day_members"),
    "other_day": ("other_day",),
    "renewed": ("renewed",),
}


def fact_column(measure: str, segment: str) -> str:
    return measure if segment == STD else f"{measure}_ppv"


def wide_groups(scheduled: DataFrame | None, same_day: DataFrame | None,
                other_day: DataFrame | None, renewed: DataFrame | None) -> DataFrame:
    """All groups of the given families and both segments, one row per (club_key, month_start).

    For every family and segment, ``has_<family>_<segment>`` tells whether its group exists, and
    the value columns are named as in the fact table. One union and one aggregation, so the
    families cost a single shuffle. A family passed as None is left out.
    """
    given = {
        "scheduled": scheduled, "same_day": same_day, "other_day": other_day,
        "renewed": renewed,
    }
    parts = {family: df for family, df in given.items() if df is not None}
    value_cols = sorted({c for f in parts for c in FAMILIES[f]})
    unioned = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.select(
                "segment", "club_key", "month_start",
                F.lit(family).alias("family"),
                *[
                    (F.col(c) if c in FAMILIES[family] else F.lit(None)).cast("long").alias(c)
                    for c in value_cols
                ],
            )
            for family, df in parts.items()
        ],
    )
    aggs = []
    for family in parts:
        for segment in (STD, PPV):
            hit = (F.col("family") == family) & (F.col("segment") == segment)
            aggs.append(F.max(hit).alias(f"has_{family}_{segment}"))
            for c in FAMILIES[family]:
                if segment == PPV and c == "same_day_members":
                    continue
                aggs.append(F.max(F.when(hit, F.col(c))).alias(fact_column(c, segment)))
    return unioned.groupBy("club_key", "month_start").agg(*aggs)
