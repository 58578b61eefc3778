"""Scoring inputs: labels and features against brute force on made-up timelines."""

import datetime as dt

from pyspark.sql import types as T

from clubfunnel.operators import scoring
from clubfunnel.operators.periods import calendar
from clubfunnel.schemas import SOURCE_SCHEMAS

D = dt.date
CONSULT_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()), T.StructField("club_id", T.StringType()),
    T.StructField("club_key", T.LongType()), T.StructField("customer_key", T.LongType()),
    T.StructField("start_date_key", T.IntegerType()), T.StructField("event_key", T.LongType()),
    T.StructField("event_id", T.StringType()), T.StructField("current_status_key", T.IntegerType()),
    T.StructField("deleted_at", T.TimestampNTZType()),
])
SALE_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()), T.StructField("customer_key", T.LongType()),
    T.StructField("club_id", T.StringType()), T.StructField("sale_date", T.DateType()),
])
MEMBER_SCHEMA = T.StructType([T.StructField("customer_key", T.LongType()),
                              T.StructField("join_date", T.DateType())])


def test_conversion_labels(spark):
    # Made-up timelines: member 1 buys 10 days after one consultation and 40 days after
    # another; member 2 buys at another club number; member 3's window is still open.
    never = dt.datetime(2999, 12, 31)
    consults = [
        ("std", "C1", 1, 1, 20240101, 1, "E1", 7, never),
        ("std", "C1", 1, 1, 20240301, 2, "E2", 7, never),
        ("std", "C1", 1, 1, 20240302, 3, "E3", 3, never),
        ("std", "C1", 1, 2, 20240101, 4, "E4", 7, never),
        ("ppv", "C1", 1, 3, 20241230, 5, "E5", 7, never),
    ]
    sales = [("std", 1, "C1", D(2024, 1, 11)), ("std", 1, "C1", D(2024, 4, 10)),
             ("std", 2, "C2", D(2024, 1, 5))]
    # Made-up forms: member 1 corrected the one for the first consultation.
    intake = [(1, 1, 1, dt.datetime(2023, 12, 30), "rehab", 2, None, True, 1.5),
              (2, 1, 1, dt.datetime(2023, 12, 31), "rehab", 4, None, True, 1.5)]
    out = scoring.consultation_outcomes(
        spark.createDataFrame(consults, CONSULT_SCHEMA), spark.createDataFrame(sales, SALE_SCHEMA),
        spark.createDataFrame([(1, D(2023, 1, 1))], MEMBER_SCHEMA),
        calendar(spark, D(2023, 1, 1), D(2025, 12, 31)),
        spark.createDataFrame(intake, SOURCE_SCHEMAS["consultation_intake"]), D(2025, 1, 10))
    got = {(r["customer_key"], r["consult_date"]): (
        r["converted"], r["prior_sales"], r["prior_consults"], r["interest"],
        r["interest_unknown"], r["monthly_budget_unknown"]) for r in out.collect()}
    assert got == {
        (1, D(2024, 1, 1)): (True, 0.0, 0.0, 4.0, 0.0, 1.0),
        (1, D(2024, 3, 1)): (False, 1.0, 1.0, 0.0, 1.0, 1.0),
        (2, D(2024, 1, 1)): (False, 0.0, 0.0, 0.0, 1.0, 1.0),
        (3, D(2024, 12, 30)): (None, 0.0, 0.0, 0.0, 1.0, 1.0),
    }


def test_renewal_labels(spark):
    from clubfunnel.operators.measures import renewal_rows
    schema = T.StructType([
        T.StructField("segment", T.StringType()), T.StructField("agreement_id", T.StringType()),
        T.StructField("sale_date_key", T.IntegerType()), T.StructField("customer_key", T.LongType()),
        T.StructField("club_id", T.StringType()), T.StructField("club_key", T.LongType()),
        T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
        T.StructField("sale_date", T.DateType()), T.StructField("expiry", T.TimestampNTZType()),
        T.StructField("renew_type", T.IntegerType()),
    ])

    def sale(aid, cust, sold, end):
        return ("std", aid, int(sold.strftime("%Y%m%d")), cust, "C1", 1, sold, end, sold,
                dt.datetime.combine(end, dt.time()), 0)

    # Made-up sales: A1 renewed by A2; A2 never renewed and its window has closed; A3 is active.
    rows = [sale("A1", 1, D(2023, 1, 1), D(2023, 6, 30)),
            sale("A2", 1, D(2023, 7, 15), D(2023, 12, 31)),
            sale("A3", 2, D(2024, 10, 1), D(2025, 3, 31))]
    agreements = spark.createDataFrame([(1, "A1"), (2, "A2")], "agreement_key long, agreement_id string")
    usage = spark.createDataFrame([(1, 8, 6, None, D(2023, 1, 31)), (2, 0, 0, 3, D(2023, 8, 14))],
                                  SOURCE_SCHEMAS["agreement_usage"])
    out = scoring.agreement_outcomes(renewal_rows(spark.createDataFrame(rows, schema)),
                                     scoring.usage_by_agreement(agreements, usage), D(2025, 1, 10))
    got = {r["agreement_id"]: (r["renewed"], r["active"], r["prior_sales"], r["attended_share"],
                               r["attended_share_unknown"], r["trainer_rating"])
           for r in out.collect()}
    assert got == {"A1": (True, False, 0.0, 0.75, 0.0, 0.0), "A2": (False, False, 1.0, 0.0, 1.0, 3.0),
                   "A3": (None, True, 0.0, 0.0, 1.0, 0.0)}


def test_propensity_jobs_score_probabilities(spark, sf001):
    from clubfunnel.jobs import scoring as jobs
    for df in (jobs.conversion_propensity(spark, sf001), jobs.renewal_propensity(spark, sf001)):
        assert df.count() > 0
        assert df.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_models_tell_outcomes_apart_on_later_cases(spark, sf001):
    from clubfunnel.jobs import scoring as jobs
    assert jobs.conversion_model(spark, sf001)[2] > 0.75
    assert jobs.renewal_model(spark, sf001)[2] > 0.75
