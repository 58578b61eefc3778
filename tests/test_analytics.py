"""Approximate aggregates against exact counts, and co-buyer groups against a brute force."""

import datetime as dt
from decimal import Decimal
import math

from pyspark.sql import functions as F

from clubfunnel.jobs import analytics, funnel
from clubfunnel.operators.analytics import co_buyer_groups
from clubfunnel.schemas import SOURCE_SCHEMAS


def test_approx_scheduled_within_tolerance(spark, sf001):
    exact = {(r["segment"], r["club_key"], r["month_start"]): r
             for r in funnel.scheduled_showed(spark, sf001).collect()}
    approx = analytics.approx_scheduled_by_club_month(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["segment"], r["club_key"], r["month_start"])]
        for a, x in ((r["approx_scheduled"], e["scheduled"]), (r["approx_showed"], e["showed"])):
            assert (a == 0) if x == 0 else abs(a - x) <= 0.05 * x


def test_approx_members_within_tolerance(spark, sf001):
    from clubfunnel.sources import warehouse_sources
    src = warehouse_sources(spark, sf001)
    appts = src.appointment.where("event_type_key = 8 AND club_key IS NOT NULL")
    exact = {(r["club_key"], r["year"]): r["n"] for r in
             appts.join(src.attendance, "event_key")
             .groupBy("club_key", F.year("start_ts").alias("year"))
             .agg(F.count_distinct("customer_key").alias("n")).collect()}
    approx = analytics.approx_members_reached(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        x = exact[(r["club_key"], r["year"])]
        assert abs(r["approx_members"] - x) <= 0.05 * x


def test_quantiles_are_near_rank(spark, sf001):
    from clubfunnel.sources import warehouse_sources
    src = warehouse_sources(spark, sf001)
    paid = (src.pt_invoice.distinct()
            .where("lower(rtrim(invoice_type)) = 'payment' AND invoice_status = 1"))
    amounts = {}
    for r in paid.select("club_key", "amount").collect():
        amounts.setdefault(r["club_key"], []).append(r["amount"])
    for r in analytics.invoice_amount_quantiles(spark, sf001).collect():
        values = sorted(amounts[r["club_key"]])
        n = len(values)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, p in ((r["p50"], 0.5), (r["p90"], 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(k - target) <= slack for k in ranks)


def brute_force_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_agreement = {}
    for a, c in pairs:
        find(c)
        by_agreement.setdefault(a, []).append(c)
    for members in by_agreement.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_co_buyer_groups_match_union_find(spark):
    # Made-up parties: a long chain 1-2-...-12 through shared agreements, a couple, singles
    # and a repeated party row.
    pairs = [(100 + i, i) for i in range(1, 13)] + [(100 + i, i + 1) for i in range(1, 12)]
    pairs += [(200, 50), (200, 51), (300, 60), (301, 61), (301, 61)]
    rows = [(i, a, c, 1, Decimal("1.00"), "Buyer") for i, (a, c) in enumerate(pairs)]
    parties = spark.createDataFrame(rows, SOURCE_SCHEMAS["agreement_party"])
    got = {r["customer_key"]: (r["group_key"], r["group_size"])
           for r in co_buyer_groups(parties).collect()}
    assert got == brute_force_groups(pairs)


def test_co_buyer_groups_job(spark, sf001):
    out = analytics.co_buyer_groups(spark, sf001)
    rows = out.collect()
    assert rows and all(r["group_key"] <= r["customer_key"] for r in rows)
    assert len({r["customer_key"] for r in rows}) == len(rows)
