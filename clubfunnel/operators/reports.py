"""Reports over the funnel figures, the staged consultations and sales, and the invoices."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, PPV, STD, FunnelConfig
from clubfunnel.functions import day_start, norm_text, try_decode_day_key
from clubfunnel.operators import measures
from clubfunnel.schemas import PPV_MEASURES, STD_MEASURES


def by_segment(funnel: DataFrame, measures: tuple[str, ...],
               keys: tuple[str, ...] = ("club_key", "month_start")) -> DataFrame:
    """One row per funnel row and segment with the segment's values under unsuffixed names.

    ``same_day_members`` exists for the standard segment only and is NULL for ppv.
    """
    def seg_struct(segment: str):
        fields = [F.lit(segment).alias("segment")]
        for m in measures:
            if segment == PPV and m == "same_day_members":
                fields.append(F.lit(None).cast("int").alias(m))
            else:
                fields.append(F.col(m if segment == STD else f"{m}_ppv").alias(m))
        return F.struct(*fields)

    return funnel.select(*keys, F.explode(F.array(seg_struct(STD), seg_struct(PPV))).alias("s")) \
        .select(*keys, "s.*")


def funnel_conversion_rates(funnel: DataFrame) -> DataFrame:
    """Show rate of consultations and same-day close rate of attended ones, per segment."""
    rows = by_segment(funnel, ("scheduled", "showed", "same_day", "other_day"))
    return rows.select(
        "club_key", "month_start", "segment", "scheduled", "showed", "same_day", "other_day",
        F.when(F.col("scheduled") != 0, F.col("showed") / F.col("scheduled")).alias("show_rate"),
        F.when(F.col("showed") != 0, F.col("same_day") / F.col("showed")).alias("same_day_rate"),
    )


def with_country(funnel: DataFrame, club: DataFrame) -> DataFrame:
    """Funnel rows with the club's normalised country (NULL stays a group of its own)."""
    return funnel.join(club.select("club_key", norm_text("country").alias("country")),
                       "club_key")


ROLLUP_SUMS = ("scheduled", "showed", "total", "scheduled_ppv", "showed_ppv", "total_ppv")


def country_month_rollup(funnel: DataFrame, club: DataFrame) -> DataFrame:
    """Funnel sums per country and month over all eligible clubs."""
    return with_country(funnel, club).groupBy("country", "month_start").agg(
        F.count(F.lit(1)).alias("clubs"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in ROLLUP_SUMS],
    )


def funnel_rollup_cube(funnel: DataFrame, club: DataFrame) -> DataFrame:
    """Sums by country and year, with country subtotals and a grand total, labelled by level."""
    rows = with_country(funnel, club).withColumn("year", F.year("month_start"))
    sums = ("scheduled", "showed", "total", "total_ppv")
    rolled = rows.rollup("country", "year").agg(
        F.grouping_id().alias("gid"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in sums],
    )
    level = (F.when(F.col("gid") == 0, "country_year")
             .when(F.col("gid") == 1, "country").otherwise("all"))
    return rolled.select(level.alias("level"), "country", "year", *sums)


def club_trend_mom(funnel: DataFrame) -> DataFrame:
    """Month-over-month change in total training agreements per club; gaps are not bridged."""
    w = Window.partitionBy("club_key").orderBy("month_start")
    rows = funnel.select("club_key", "month_start",
                         (F.col("total") + F.col("total_ppv")).alias("agreements"))
    prev_month = F.lag("month_start").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month_start"), -1),
                  F.lag("agreements").over(w))
    return rows.select("club_key", "month_start", "agreements",
                       prev.alias("prev_agreements")).withColumn(
        "change", F.col("agreements") - F.col("prev_agreements"))


def top_clubs_by_conversion(funnel: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the clubs with the most same-day conversions across segments, ties kept."""
    w = Window.partitionBy("month_start").orderBy(F.col("conversions").desc())
    rows = funnel.select("month_start", "club_key", "club_number",
                         (F.col("same_day") + F.col("same_day_ppv")).alias("conversions"))
    return (rows.withColumn("rank", F.rank().over(w))
            .where((F.col("conversions") > 0) & (F.col("rank") <= top)))


def funnel_long_format(funnel: DataFrame) -> DataFrame:
    """One row per club, month, segment and measure: seven std rows and six ppv rows."""
    items = [F.struct(F.lit(STD).alias("segment"), F.lit(m).alias("measure"),
                      F.col(m).alias("value")) for m in STD_MEASURES]
    items += [F.struct(F.lit(PPV).alias("segment"), F.lit(m[: -len("_ppv")]).alias("measure"),
                       F.col(m).alias("value")) for m in PPV_MEASURES]
    return funnel.select("club_key", "month_start", F.explode(F.array(*items)).alias("m")) \
        .select("club_key", "month_start", "m.segment", "m.measure", "m.value")


def chain_monthly_totals(funnel: DataFrame) -> DataFrame:
    """Chain-wide funnel per month and segment over all eligible clubs."""
    cols = ("scheduled", "showed", "other_day", "same_day", "same_day_members", "renewed",
            "total")
    rows = by_segment(funnel, cols, keys=("month_start",))
    return rows.groupBy("month_start", "segment").agg(
        F.count(F.lit(1)).alias("clubs"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in cols],
    )


def member_funnel_journey(consults: DataFrame, sales: DataFrame, date_detail: DataFrame,
                          cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per member and segment with consultations: first consultation, first attended one,
    first training sale at any club, and the days from first consultation to first sale."""
    days = F.broadcast(date_detail.select(F.col("date_id").alias("start_date_key"),
                                          F.col("calendar_date").alias("day")))
    showed = F.col("current_status_key") == cfg.showed_status
    journey = consults.join(days, "start_date_key", "left").groupBy(
        "customer_key", "segment"
    ).agg(
        F.count_distinct("event_id").alias("consultations"),
        F.min("day").alias("first_consult_date"),
        F.min(F.when(showed, F.col("day"))).alias("first_showed_date"),
    )
    first_sale = sales.groupBy("customer_key", "segment").agg(
        F.min("sale_date").alias("first_sale_date"))
    return journey.join(first_sale, ["customer_key", "segment"], "left").withColumn(
        "days_to_sale", F.datediff("first_sale_date", "first_consult_date")
    )


def days_to_first_sale_histogram(journey: DataFrame) -> DataFrame:
    """Members per segment and bucket of days from first consultation to first sale."""
    d = F.col("days_to_sale")
    bucket = (
        F.when(F.col("first_sale_date").isNull(), "no_sale")
        .when(F.col("first_consult_date").isNull(), "no_dated_consult")
        .when(d < 0, "<0").when(d == 0, "0").when(d <= 7, "1-7").when(d <= 30, "8-30")
        .when(d <= 90, "31-90").otherwise(">90")
    )
    return journey.groupBy("segment", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("members"))


def renewal_chains(renewal_rows: DataFrame) -> DataFrame:
    """Per member: sales, renewals, and the longest chain of consecutive renewing sales.

    A row that is not a renewal starts a new chain, so each row's chain is named by the last
    such row at or before it (found with carry_last, which splits a very large member across
    tasks); the longest chain is the largest of those groups.
    """
    from clubfunnel.operators.sequences import carry_last
    from clubfunnel.operators.staging import SALE_ORDER, checkpointed, partitions_of
    ident = F.struct(*[F.col(c) for c in SALE_ORDER])
    starts = carry_last(renewal_rows, ["segment", "customer_key"], list(SALE_ORDER),
                        {"_start": F.when(~F.col("is_renewal"), ident)},
                        partitions_of(renewal_rows), checkpointed)
    chain = F.when(~F.col("is_renewal"), ident).otherwise(F.col("_start"))
    chains = starts.groupBy("segment", "customer_key", chain.alias("chain")).agg(
        F.count(F.lit(1)).alias("length"),
        F.sum(F.col("is_renewal").cast("long")).alias("renewals"),
    )
    return chains.groupBy("segment", "customer_key").agg(
        F.sum("length").alias("sales"),
        F.sum("renewals").alias("renewal_rows"),
        F.max("length").cast("int").alias("longest_chain"),
    )


def upcoming_expirations(sales: DataFrame, today: dt.date, days: int = 90) -> DataFrame:
    """Training agreements expiring within ``days`` after today, per segment, club and month."""
    expiry_day = F.to_date("expiry")
    return sales.where(
        (expiry_day > F.lit(today)) & (expiry_day <= F.date_add(F.lit(today), days))
    ).groupBy("segment", "club_key", F.trunc(expiry_day, "month").alias("expiry_month")).agg(
        F.count_distinct("agreement_id").alias("agreements"),
        F.count_distinct("customer_key").alias("members"),
    )


def payment_outcomes(pt_invoice: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoice outcomes per club, month and normalised invoice type, repeated rows removed."""
    status = F.col("invoice_status")
    paid = status == cfg.paid_status
    return (
        pt_invoice.where(F.col("response_ts").isNotNull())
        .select("invoice_key", "club_key", "invoice_type", "invoice_status", "amount",
                "response_ts").distinct()
        .groupBy("club_key", F.trunc(F.to_date("response_ts"), "month").alias("month_start"),
                 norm_text("invoice_type").alias("invoice_type"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum(F.coalesce(paid, F.lit(False)).cast("long")).alias("paid"),
            F.sum(F.coalesce(status == 0, F.lit(False)).cast("long")).alias("failed"),
            F.sum(F.coalesce(~status.isin(0, cfg.paid_status), F.lit(True)).cast("long"))
            .alias("other"),
            F.coalesce(F.sum(F.when(paid, F.col("amount"))),
                       F.lit(0).cast("decimal(28,2)")).alias("paid_amount"),
        )
    )


def no_show_rate_by_weekday(consults: DataFrame, date_detail: DataFrame,
                            cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consultation show rate by weekday (1 = Sunday) and segment, per booking and member."""
    days = F.broadcast(date_detail.select(F.col("date_id").alias("start_date_key"),
                                          "day_of_week"))
    units = consults.join(days, "start_date_key").groupBy(
        "segment", "day_of_week", "event_id", "customer_key"
    ).agg(F.max(F.coalesce(F.col("current_status_key") == cfg.showed_status, F.lit(False)))
          .alias("showed"))
    return units.groupBy("segment", "day_of_week").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.col("showed").cast("long")).alias("showed"),
    ).withColumn("show_rate", F.col("showed") / F.col("bookings"))


def segment_mix_by_club(gym_member: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members per home club: test, standard, pay-per-visit and untyped."""
    test = F.coalesce(F.col("is_test_member"), F.lit(False))
    typ = F.col("current_type_key")
    return gym_member.groupBy("home_club_key").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(test.cast("long")).alias("test"),
        F.sum((~test & typ.isNotNull() & (typ != cfg.ppv_type)).cast("long")).alias("std"),
        F.sum((~test & (typ == cfg.ppv_type)).cast("long")).alias("ppv"),
        F.sum((~test & typ.isNull()).cast("long")).alias("no_type"),
    ).select("home_club_key", "members", *[
        F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("test", "std", "ppv", "no_type")])


def closed_club_activity(club: DataFrame, appointment: DataFrame, agreement: DataFrame,
                         agreement_party: DataFrame,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closed clubs with consultations or agreement parties dated after the closing date."""
    closed = club.where(F.col("close_date").isNotNull()).select("club_key", "club_id",
                                                                "close_date")
    consult_after = (
        appointment.where(F.col("event_type_key") == cfg.consultation_type)
        .join(closed, "club_key")
        .where(F.to_date("start_ts") > F.col("close_date"))
        .groupBy("club_key").agg(F.count_distinct("event_key").alias("consultations_after"))
    )
    sales_after = (
        agreement_party.select("agreement_key", "club_key")
        .join(agreement.select("agreement_key",
                               try_decode_day_key("sale_date_key").alias("sale_date")),
              "agreement_key")
        .join(closed, "club_key")
        .where(F.col("sale_date") > F.col("close_date"))
        .groupBy("club_key").agg(F.count_distinct("agreement_key").alias("sales_after"))
    )
    return (
        closed.join(consult_after, "club_key", "left").join(sales_after, "club_key", "left")
        .select("club_key", "club_id", "close_date",
                F.coalesce(F.col("consultations_after"), F.lit(0)).alias("consultations_after"),
                F.coalesce(F.col("sales_after"), F.lit(0)).alias("sales_after"))
        .where((F.col("consultations_after") > 0) | (F.col("sales_after") > 0))
    )


def self_renewing_agreements(renewal_rows: DataFrame) -> DataFrame:
    """Renewal rows whose preceding row is the same agreement (at another club)."""
    return renewal_rows.where(
        F.col("is_renewal") & (F.col("prev_agreement_id") == F.col("agreement_id"))
    ).select("segment", "customer_key", "agreement_id", "club_key", "prev_club_key",
             "sale_date", "prev_expiry")


def null_expiry_sales(candidates: DataFrame, today: dt.date) -> DataFrame:
    """Training sale rows without an expiry, counted by the first reason that applies."""
    rt = F.col("renew_type")
    reason = (
        F.when(rt.isNull(), "renew_type_missing")
        .when(~rt.isin(0, 1, 2), "renew_type_unknown")
        .when(F.col("end_date").isNull()
              & (rt.isin(0, 1) | ((rt == 2) & F.col("last_payment_ts").isNull())),
              "end_date_missing")
        .when(((rt == 1) & F.col("renewal_cycle").isNull())
              | ((rt == 2) & F.col("billing_cycle").isNull()), "cycle_missing")
    )
    from clubfunnel.operators.staging import SALE_COLUMNS
    rows = (candidates.where((F.col("sale_day") <= F.lit(today)) & F.col("expiry").isNull())
            .select(*SALE_COLUMNS, reason.alias("reason")).distinct())
    return rows.groupBy("segment", "reason").agg(
        F.count(F.lit(1)).alias("sale_rows"),
        F.count_distinct("agreement_id").alias("agreements"),
    )


def funnel_revenue(pt_invoice: DataFrame, consults: DataFrame, sales: DataFrame,
                   date_detail: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paid amounts per invoice club and month, and the parts that each sales measure explains.

    An invoice belongs to a part if the measure counts its agreement for any member, club or
    month. Parts can overlap. Invoices are summed up per agreement first, which leaves one row
    per club and month of the many without an agreement.
    """
    measured = {
        "same_day": measures.same_day_pairs(consults, sales, date_detail, cfg).where("qualifies"),
        "other_day": measures.other_day_pairs(consults, sales),
        "renewed": measures.renewal_rows(sales, cfg).where("is_renewal"),
    }
    agreements = reduce(DataFrame.unionByName, [
        df.select("agreement_id", F.lit(name).alias("measure")) for name, df in measured.items()
    ]).groupBy("agreement_id").agg(
        *[F.max(F.col("measure") == name).alias(name) for name in measured])
    paid = (
        pt_invoice
        .where((F.col("invoice_status") == cfg.paid_status) & F.col("response_ts").isNotNull())
        .select("invoice_key", "agreement_id", "club_key", "amount", "response_ts").distinct()
        .groupBy("agreement_id", "club_key",
                 F.trunc(F.to_date("response_ts"), "month").alias("month_start"))
        .agg(F.sum("amount").alias("amount"))
    )

    def total(amount: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias(name)

    return paid.join(agreements, "agreement_id", "left").groupBy("club_key", "month_start").agg(
        total(F.col("amount"), "paid_amount"),
        *[total(F.when(F.col(name), F.col("amount")), f"{name}_amount") for name in measured])


def training_retention(sales: DataFrame, target: DataFrame) -> DataFrame:
    """Per month of first sale and later month, the members with a running training agreement.

    ``target`` is the one row of ``reporting_month``, whose month is the last one shown. An
    agreement runs from its start to its expiry, and never without an expiry. Each member is
    reduced to the distinct month ranges of their agreements, of which the calendar has few,
    however many agreements a member has.
    """
    starts, ends = F.trunc("start_date", "month"), F.trunc(F.to_date("expiry"), "month")
    members = sales.groupBy("segment", "customer_key").agg(
        F.trunc(F.min("sale_date"), "month").alias("cohort_month"),
        F.collect_set(F.when(starts <= ends, F.struct(starts.alias("first"), ends.alias("last"))))
        .alias("terms"))
    last_month = F.broadcast(target.select(F.col("month_start").alias("last_month")))
    months = members.join(last_month, F.col("cohort_month") <= F.col("last_month")).select(
        "segment", "cohort_month", "terms",
        F.explode(F.sequence("cohort_month", "last_month", F.expr("INTERVAL 1 MONTH")))
        .alias("month_start"))
    running = F.exists("terms", lambda t: F.col("month_start").between(t["first"], t["last"]))
    return months.groupBy("segment", "cohort_month", "month_start").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(running).alias("active"),
    ).withColumn("retention", F.col("active") / F.col("members"))


def consultation_reconciliation(appointment: DataFrame, attendance: DataFrame,
                                segments: DataFrame, club: DataFrame, date_detail: DataFrame,
                                spine: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every consultation with the first rule that keeps it out of the funnel, or 'counted'.

    The rules in order: no attendee, an unknown club, a day that the calendar lacks, no attendee
    whom the funnel counts, deleted before the month's last day, and a club and month without a
    fact row.
    """
    attendees = (
        attendance.select("event_key", "customer_key").distinct()
        .join(segments.select("customer_key", F.lit(True).alias("counts")), "customer_key", "left")
        .groupBy("event_key").agg(F.coalesce(F.max("counts"), F.lit(False)).alias("has_member"))
    )
    reported = spine.select("club_key", "month_start", F.lit(True).alias("reported"))
    rows = (
        appointment.where(F.col("event_type_key") == cfg.consultation_type)
        .select("event_key", "event_id", "club_key", "start_date_key", "deleted_at")
        .join(measures.consultation_days(date_detail), "start_date_key", "left")
        .join(attendees, "event_key", "left")
        .join(club.select("club_key", F.lit(True).alias("known_club")), "club_key", "left")
        .join(reported, ["club_key", "month_start"], "left")
    )
    outcome = (
        F.when(F.col("has_member").isNull(), "no_attendee")
        .when(F.col("known_club").isNull(), "no_club")
        .when(F.col("month_start").isNull(), "no_day")
        .when(~F.col("has_member"), "no_member")
        .when(F.col("deleted_at") < day_start("month_end"), "deleted")
        .when(F.col("reported").isNull(), "not_reported")
        .otherwise("counted")
    )
    return rows.select("event_key", "event_id", "club_key", "month_start", outcome.alias("outcome"))
