"""Approximate aggregates for dashboards, and groups of members who buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig
from clubfunnel.functions import norm_text
from clubfunnel.operators import measures
from clubfunnel.operators.components import connected_components

# Sketches of 2^14 cells: small groups are counted almost exactly, large ones within about 1%.
SKETCH_SIZE = 14


def estimated_distinct(values: Column) -> Column:
    """Estimated number of distinct non-null values, 0 if there are none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, SKETCH_SIZE)).cast("double")


def approx_scheduled_showed(consults: DataFrame, date_detail: DataFrame,
                            cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct live and attended bookings per segment, club and month.

    One aggregation with mergeable sketches instead of an exact distinct count; an empty input
    estimates exactly 0.
    """
    rows = consults.join(measures.consultation_days(date_detail), "start_date_key").where(
        F.col("month_start") >= F.lit(cfg.history_start))
    live = measures.live_column(cfg)
    showed = live & (F.col("current_status_key") == cfg.showed_status)
    return rows.groupBy(*measures.GROUP_KEY).agg(
        estimated_distinct(F.when(live, F.col("event_id"))).alias("approx_scheduled"),
        estimated_distinct(F.when(showed, F.col("event_id"))).alias("approx_showed"),
    )


def approx_members_reached(appointment: DataFrame, attendance: DataFrame,
                           cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct members who booked a consultation, per club and year."""
    appts = appointment.where(
        (F.col("event_type_key") == cfg.consultation_type) & F.col("club_key").isNotNull()
    ).select("event_key", "club_key", F.year("start_ts").alias("year"))
    return appts.join(attendance.select("event_key", "customer_key"), "event_key").groupBy(
        "club_key", "year"
    ).agg(estimated_distinct(F.col("customer_key")).alias("approx_members"))


def invoice_amount_quantiles(pt_invoice: DataFrame,
                             cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and 90th percentile of paid payment amounts per club.

    percentile_approx returns amounts of the club's own rows; its accuracy parameter bounds the
    rank error by n / 10000. Copies of an invoice count once; they are told by its key, so the long
    response texts are not shuffled.
    """
    paid = pt_invoice.where(
        (norm_text("invoice_type") == F.lit("payment"))
        & (F.col("invoice_status") == cfg.paid_status)).select("invoice_key", "club_key", "amount").distinct()
    return paid.groupBy("club_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", 0.5, 10000).alias("p50"),
        F.percentile_approx("amount", 0.9, 10000).alias("p90"),
    )


def co_buyer_groups(agreement_party: DataFrame) -> DataFrame:
    """Connected groups of members linked by sharing agreements, named by their smallest member.

    Each agreement links its members to the smallest one among them, so no pairs of members are
    formed and a very large agreement adds one link per member.
    """
    parties = agreement_party.select("agreement_key", "customer_key").distinct()
    centres = parties.groupBy("agreement_key").agg(F.min("customer_key").alias("a"))
    links = parties.join(centres, "agreement_key").select("a", F.col("customer_key").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "customer_key")
    labels = parties.select("customer_key").distinct().join(found, "customer_key", "left").select(
        "customer_key", F.coalesce("component", "customer_key").alias("group_key"))
    sizes = labels.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_key").select("customer_key", "group_key", "group_size")
