"""How long members stay in training, and when they pay for more than one agreement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig
from clubfunnel.operators.sequences import carry_last
from clubfunnel.operators.staging import checkpointed, partitions_of

PAID = 1


def agreement_spells(sales: DataFrame) -> DataFrame:
    """The unbroken stretches of days on which each agreement runs for each member.

    A sale row runs from its start to its expiry's day, both included. Rows without either, or that
    expire before they start, add no days.
    """
    terms = sales.select(
        "customer_key", "agreement_id", F.to_date("start_date").alias("first"), F.to_date("expiry").alias("last"),
    ).where((F.col("first") <= F.col("last")) & F.col("agreement_id").isNotNull()).distinct()
    one = Window.partitionBy("customer_key", "agreement_id").orderBy("first", "last")
    covered = F.max("last").over(one.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > F.date_add(covered, 1), F.lit(True))
    return terms.withColumn("begins", begins.cast("int")).withColumn("spell", F.sum("begins").over(one)).groupBy(
        "customer_key", "agreement_id", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def overlapping_agreements(sales: DataFrame, pt_invoice: DataFrame) -> DataFrame:
    """Periods in which a member has two or more agreements at once, with what was paid in them.

    A sweep over the days on which agreements begin and end counts how many run, so no pairs of
    agreements are formed. Periods of a member are at least a day apart, so the calendar bounds their
    number, however many agreements there are.
    """
    spells = checkpointed(agreement_spells(sales))
    changes = spells.select("customer_key", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("by")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("by")))).alias("c"),
    ).groupBy("customer_key", "c.day").agg(F.sum("c.by").alias("by"))
    running = carry_last(changes, ["customer_key"], ["day"], {}, partitions_of(sales), checkpointed,
                         sums={"before": F.col("by")})
    after = F.col("before") + F.col("by")
    edges = running.where((F.col("before") < 2) != (after < 2)).withColumn("opens", after >= 2)
    ends = F.date_sub(F.lead("day").over(Window.partitionBy("customer_key").orderBy("day")), 1)
    periods = edges.withColumn("last_day", ends).where("opens").groupBy("customer_key").agg(
        F.collect_list(F.struct(F.col("day").alias("first_day"), "last_day")).alias("periods"))
    within = spells.join(periods, "customer_key").select(
        "customer_key", "agreement_id", "first", "last", F.explode(F.filter("periods", lambda p: (
            p["first_day"] <= F.col("last")) & (p["last_day"] >= F.col("first")))).alias("p"),
    ).select("customer_key", "agreement_id", "first", "last", "p.*")
    payments = pt_invoice.where((F.col("invoice_status") == PAID) & F.col("response_ts").isNotNull()).select(
        "invoice_key", "agreement_id", "amount", F.to_date("response_ts").alias("day")).distinct()
    key = ["customer_key", "first_day", "last_day"]
    paid = within.join(payments, "agreement_id").where(F.col("day").between(
        F.greatest("first", "first_day"), F.least("last", "last_day"))).groupBy(*key).agg(F.sum("amount").alias("paid"))
    return within.groupBy(*key).agg(F.countDistinct("agreement_id").alias("agreements")).join(paid, key, "left").select(
        *key, (F.datediff("last_day", "first_day") + 1).alias("days"), "agreements",
        F.coalesce("paid", F.lit(0)).cast("decimal(28,2)").alias("paid_amount"))


def training_survival(sales: DataFrame, today: dt.date, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The share of members still in training by months since their first sale, per segment.

    A member's training ends with the first expiry after which no sale follows within the renewal
    grace that lasts longer. Members whose grace has not run out are unfinished: they count as
    at risk up to their last known month and then leave without having lapsed. The share is the
    product, over all months so far, of the part of those at risk that did not lapse.
    """
    member = ["segment", "customer_key"]
    terms = sales.where(F.col("expiry").isNotNull()).select(
        *member, "sale_date", F.to_date("expiry").alias("end"))
    limit = F.last_day(F.add_months("end", cfg.renewal_grace_months))
    # Each expiry asks, on the last day of its grace, how long the sales up to then last.
    timeline = terms.select(*member, "sale_date", "end", F.explode(F.array(
        F.struct(F.col("sale_date").alias("day"), F.lit(0).alias("asks"), F.col("end").alias("lasts")),
        F.struct(limit.alias("day"), F.lit(1).alias("asks"), F.lit(None).cast("date").alias("lasts")))).alias("t"),
    ).where(F.col("t.day").isNotNull())
    so_far = Window.partitionBy(*member).orderBy("t.day", "t.asks").rowsBetween(Window.unboundedPreceding, 0)
    last = (F.col("t.asks") == 1) & (F.coalesce(F.col("longest") <= F.col("end"), F.lit(True)))
    ended = timeline.withColumn("longest", F.max("t.lasts").over(so_far)).groupBy(*member).agg(
        F.min("sale_date").alias("began"), F.min(F.when(last, F.struct("end", F.col("t.day").alias("limit")))).alias("e"))
    lapsed = F.col("e.limit") < F.lit(today)
    end = F.when(lapsed, F.col("e.end")).otherwise(F.least(F.col("e.end"), F.lit(today)))
    months = F.greatest(F.lit(0), 12 * (F.year(end) - F.year("began")) + F.month(end) - F.month("began"))
    counts = ended.select("segment", months.alias("months"), lapsed.alias("lapsed")).groupBy("segment", "months").agg(
        F.count_if("lapsed").alias("lapsed"), F.count_if(~F.col("lapsed")).alias("unfinished"))
    # From here on, there is a row per segment and month of the calendar.
    every = counts.groupBy("segment").agg(F.max("months").alias("most")).select(
        "segment", F.explode(F.sequence(F.lit(0), "most")).alias("months"))
    table = every.join(counts, ["segment", "months"], "left").fillna(0, ["lapsed", "unfinished"])
    by_month = Window.partitionBy("segment").orderBy("months")
    at_risk = F.sum(F.col("lapsed") + F.col("unfinished")).over(by_month.rowsBetween(0, Window.unboundedFollowing))
    return table.withColumn("at_risk", at_risk).select(
        "segment", "months", "at_risk", "lapsed", "unfinished",
        F.product(1 - F.col("lapsed") / F.col("at_risk")).over(
            by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("share"))
