"""Staging and measure jobs against their reference SQL at sf0.01."""

import pytest

from clubfunnel.jobs import funnel, reference_sql as ref, staging

CASES = [
    ("reporting_month", staging.reporting_month, ref.REPORTING_MONTH),
    ("club_month_spine", staging.club_month_spine, ref.CLUB_MONTH_SPINE),
    ("member_segments", staging.member_segments, ref.MEMBER_SEGMENTS),
    ("consultations", staging.consultations, ref.CONSULTATIONS),
    ("cancellation_dates", staging.cancellation_dates, ref.CANCELLATION_DATES),
    ("last_payment_dates", staging.last_payment_dates, ref.LAST_PAYMENT_DATES),
    ("agreement_expiration", staging.agreement_expiration, ref.AGREEMENT_EXPIRATION),
    ("training_sales", staging.training_sales, ref.TRAINING_SALES),
    ("previous_expiration", staging.previous_expiration, ref.PREVIOUS_EXPIRATION),
    ("scheduled_showed", funnel.scheduled_showed, ref.SCHEDULED_SHOWED),
    ("same_day_conversions", funnel.same_day_conversions, ref.SAME_DAY_CONVERSIONS),
    ("other_day_sales", funnel.other_day_sales, ref.OTHER_DAY_SALES),
    ("renewals", funnel.renewals, ref.RENEWALS),
    ("funnel_measures_recompute", funnel.funnel_measures_recompute,
     ref.FUNNEL_MEASURES_RECOMPUTE),
    ("funnel_entry_slice", funnel.funnel_entry_slice, ref.FUNNEL_ENTRY_SLICE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    from tests.helpers import assert_same_rows
    n = assert_same_rows(job(spark, sf001), sql, sf001)
    assert n > 0
