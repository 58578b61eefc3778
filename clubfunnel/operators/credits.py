"""Who is credited with a payment or a sale, and which sales the funnel leaves out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig
from clubfunnel.functions import norm_text
from clubfunnel.operators import measures
from clubfunnel.operators.sequences import carry_last
from clubfunnel.operators.staging import checkpointed, partitions_of, sale_identity


def payment_allocation(pt_invoice: DataFrame, agreement: DataFrame, agreement_party: DataFrame,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each agreement has paid, split among its parties by relationship value, to the cent.

    Shares are cut to whole cents, and the cents left over go one each to the parties that lost most.
    All arithmetic is on whole numbers, so the shares add up to the payments exactly. Payments of
    agreements without parties, and those without an agreement, stay in a row without a party.
    """
    paid = pt_invoice.where(F.col("invoice_status") == cfg.paid_status).select(
        "invoice_key", "agreement_id", "amount").distinct()
    totals = paid.groupBy("agreement_id").agg((F.sum("amount") * 100).cast("decimal(18,0)").alias("cents"))
    parties = agreement_party.where(F.col("relationship_value") > 0).join(
        agreement.select("agreement_key", "agreement_id"), "agreement_key").select(
        "agreement_id", "relationship_key", "customer_key", "club_key",
        (F.col("relationship_value") * 100).cast("decimal(18,0)").alias("part"))
    together = Window.partitionBy("agreement_id")
    shares = totals.join(parties, "agreement_id", "left").withColumn(
        "whole", F.coalesce(F.sum("part").over(together), F.lit(1))).withColumn(
        "due", F.abs("cents") * F.coalesce("part", F.lit(1).cast("decimal(18,0)")))
    cut = shares.withColumn("lost", F.col("due") % F.col("whole")).withColumn(
        "cut", ((F.col("due") - F.col("lost")) / F.col("whole")).cast("decimal(18,0)"))
    missing = F.abs("cents") - F.sum("cut").over(together)
    place = F.row_number().over(together.orderBy(F.desc("lost"), "relationship_key"))
    return cut.withColumn("missing", missing).withColumn("place", place).select(
        "agreement_id", "relationship_key", "customer_key", "club_key",
        (F.signum("cents").cast("int") * (F.col("cut") + (F.col("place") <= F.col("missing")).cast("int")) / 100)
        .cast("decimal(28,2)").alias("amount"))


def sale_attribution(consults: DataFrame, sales: DataFrame, date_detail: DataFrame,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each training sale with the member's last attended, live consultation up to its day.

    ``consults`` carries the bookings' ``start_ts``. Consultations and sales of a member form one
    timeline, and each sale takes the last consultation before it; no pairs are formed, and a member
    with very many rows spans several tasks.
    """
    days = F.broadcast(date_detail.select(
        F.col("date_id").alias("start_date_key"), F.col("calendar_date").alias("day"),
        F.col("last_day_of_month").alias("month_end")))
    attended = consults.where(F.col("current_status_key") == cfg.showed_status).join(days, "start_date_key").where(
        measures.live_column(cfg)).select("customer_key", "day", "start_ts", "event_key", "club_key").distinct()
    # Of consultations at the same time, the one with the smallest key comes last.
    events = attended.select(
        "customer_key", "day", F.lit(0).alias("sold"), "start_ts", (-F.col("event_key")).alias("place"),
        F.lit(None).cast("string").alias("agreement_id"),
        F.struct("event_key", "club_key", F.col("day").alias("consultation_date")).alias("consultation"))
    sold = sales.groupBy("customer_key", "agreement_id").agg(F.min("sale_date").alias("day")).withColumn(
        "sold", F.lit(1))
    credited = carry_last(
        events.unionByName(sold, allowMissingColumns=True), ["customer_key"],
        ["day", "sold", "start_ts", "place", "agreement_id"], {"credited": F.col("consultation")},
        partitions_of(sales), checkpointed)
    return credited.where("sold = 1").select(
        "customer_key", "agreement_id", F.col("day").alias("sale_date"), "credited.*",
        F.datediff("day", "credited.consultation_date").alias("days_to_sale"))


def sale_reconciliation(candidates: DataFrame, sales: DataFrame, consults: DataFrame, agreement: DataFrame,
                        agreement_party: DataFrame, agreement_type: DataFrame, agreement_status: DataFrame,
                        club: DataFrame, segments: DataFrame, date_detail: DataFrame, spine: DataFrame,
                        today: dt.date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every agreement party with the sales measures that count it, or the first rule that keeps it out.

    ``candidates`` are the sale rows with the agreement, member and club that give them, and ``sales``
    the distinct ones up to ``today``. A measure counts a sale only where the credited club and month
    have a fact row.
    """
    reported = spine.select("club_key", "month_start")
    pair = ["customer_key", "club_id", "sale_date_key", "agreement_id"]
    same_day = measures.same_day_pairs(consults, sales, date_detail, cfg).where("qualifies").withColumnRenamed(
        "start_date_key", "sale_date_key")
    other_day = measures.other_day_pairs(consults, sales)
    matched = same_day.select(*pair, "club_key", "month_start", F.lit(True).alias("same")).unionByName(
        other_day.select(*pair, "club_key", "month_start", F.lit(False).alias("same"))).join(
        reported, ["club_key", "month_start"], "left_semi").groupBy(*pair).agg(
        F.max("same").alias("same_day"), F.max(~F.col("same")).alias("other_day"))
    renewed = measures.renewal_rows(sales, cfg).where("is_renewal").join(
        reported, ["club_key", "month_start"], "left_semi").select(
        "customer_key", sale_identity().alias("sale"), F.lit(True).alias("renewed"))
    party = ["agreement_key", "customer_key", "club_key"]
    counted = candidates.where(F.col("sale_day") <= F.lit(today)).select(
        *party, "club_id", "sale_date_key", "agreement_id", sale_identity().alias("sale")).distinct().join(
        matched, pair, "left").join(renewed, ["customer_key", "sale"], "left").select(
        *party, "same_day", "other_day", "renewed")

    def fits(column: str) -> F.Column:
        return norm_text(column) == F.lit(cfg.training_type)

    agreements = agreement.select("agreement_key", "agreement_type_key", "current_status_key", "sale_date_key").join(
        F.broadcast(agreement_type.select("agreement_type_key", fits("agreement_type").alias("type_fits"))),
        "agreement_type_key", "left").join(
        F.broadcast(agreement_status.select(F.col("agreement_status_key").alias("current_status_key"),
                                            fits("agreement_type").alias("status_fits"))),
        "current_status_key", "left").join(
        F.broadcast(date_detail.select(F.col("date_id").alias("sale_date_key"), F.col("calendar_date").alias("sale_day"))),
        "sale_date_key", "left").select(
        "agreement_key", F.coalesce(F.col("type_fits") & F.col("status_fits"), F.lit(False)).alias("trains"), "sale_day")
    rows = agreement_party.join(agreements, "agreement_key", "left").join(
        club.where(norm_text("country").isin(*cfg.sales_countries)).select("club_key", F.lit(True).alias("sells")),
        "club_key", "left").join(
        segments.select("customer_key", F.lit(True).alias("counts")), "customer_key", "left").join(
        counted, party, "left")
    valued = F.coalesce(F.col("relationship_value") > 0, F.lit(False))
    flags = {name: valued & F.coalesce(name, F.lit(False)) for name in ("same_day", "other_day", "renewed")}
    outcome = (
        F.when(F.col("trains").isNull(), "no_agreement")
        .when(~valued, "no_value")
        .when(~F.col("trains"), "not_training")
        .when(F.col("sale_day").isNull(), "no_day")
        .when(F.col("sale_day") > F.lit(today), "future")
        .when(F.col("sells").isNull(), "no_club")
        .when(F.col("counts").isNull(), "no_member")
        .when(flags["same_day"] | flags["other_day"] | flags["renewed"], "counted")
        .otherwise("not_counted")
    )
    return rows.select("relationship_key", *party, outcome.alias("outcome"),
                       *[flag.alias(name) for name, flag in flags.items()])
