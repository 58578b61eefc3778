"""Forecasts and shares of payments on small made-up rows, and the forecasts' accuracy on the tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clubfunnel.jobs import reports
from clubfunnel.operators import credits, outlook


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def test_forecasts_use_only_counts_known_three_months_before(spark):
    rows = [(club, month(i), i * club, 1) for club in (1, 2) for i in range(30)] + [(3, month(29), 5, 5)]
    funnel = spark.createDataFrame(rows, "club_key long, month_start date, scheduled int, scheduled_ppv int")

    def forecasts(df):
        return {(r["club_key"], r["month_start"]): r["forecast"]
                for r in outlook.consultation_forecast(df, month(0)).collect()}

    got = forecasts(funnel)
    assert len(got) == len(rows) + 9
    assert got[1, month(20)] == sum(range(6, 18)) / 12 + 1 and got[2, month(32)] == 2 * sum(range(18, 30)) / 12 + 1
    assert got[1, month(2)] == 0 and got[3, month(31)] == 0 and got[3, month(32)] == 10
    changed = forecasts(funnel.withColumn("scheduled", F.when(F.col("month_start") < month(20), F.col("scheduled")).otherwise(99)))
    assert all(changed[key] == value for key, value in got.items() if key[1] < month(23))
    assert changed[1, month(23)] != got[1, month(23)]


def test_forecasts_beat_the_count_of_three_months_before(spark, sf001):
    out = reports.consultation_forecast(spark, sf001, first_month=dt.date(2023, 10, 1)).toPandas()
    known = {(r.club_key, r.month_start): r.scheduled for r in out.itertuples()}
    year = [r for r in out.itertuples() if r.month_start.year == 2024]

    def before(day):
        return dt.date(day.year - (day.month < 4), (day.month - 4) % 12 + 1, 1)

    error = sum((r.forecast - r.scheduled) ** 2 for r in year)
    assert error <= 0.7 * sum((known[r.club_key, before(r.month_start)] - r.scheduled) ** 2 for r in year)
    assert (out.forecast >= 0).all() and out[out.scheduled.isna()].month_start.nunique() == 3


def test_payments_are_split_to_the_cent(spark):
    invoices = [(1, "a", 1, "10.00"), (1, "a", 1, "10.00"), (2, "b", 1, "-0.05"), (3, None, 1, "7.00"), (4, "c", 1, "1.00"),
                (5, "a", 2, "99.00"), (6, "d", 1, "0.01")]
    paid = spark.createDataFrame(invoices, "invoice_key long, agreement_id string, invoice_status int, amount string")
    agreements = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "d")], "agreement_key long, agreement_id string")
    parties = [(1, 1, "1"), (2, 2, "1"), (3, 1, "1"), (4, 1, "0"), (5, 3, "1"), (6, 3, "1"), (7, 4, "1"), (8, 4, "2.5"), (9, 1, None)]
    party = spark.createDataFrame(parties, "relationship_key long, agreement_key long, relationship_value string").select(
        "relationship_key", "agreement_key", F.lit(1).alias("customer_key"), F.lit(1).alias("club_key"),
        F.col("relationship_value").cast("decimal(18,2)"))
    out = credits.payment_allocation(paid.withColumn("amount", F.col("amount").cast("decimal(18,2)")), agreements, party)
    got = {(r["agreement_id"], r["relationship_key"]): r["amount"] for r in out.collect()}
    assert got == {k: Decimal(v) for k, v in {
        ("a", 1): "3.34", ("a", 2): "3.33", ("a", 3): "3.33", ("b", 5): "-0.03", ("b", 6): "-0.02",
        (None, None): "7.00", ("c", None): "1.00", ("d", 7): "0.00", ("d", 8): "0.01"}.items()}
