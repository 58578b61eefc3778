"""The deploy path: an empty fact, then one load that restores the target month only."""

import datetime as dt

from clubfunnel.jobs import funnel, load
from clubfunnel.schemas import MEASURES


def test_deploy_restores_the_target_month(spark, sf001):
    month = dt.date(2024, 12, 1)
    key = ["club_key", "month_start", *MEASURES]
    fact = load.funnel_deploy_and_load(spark, sf001)
    got = sorted(map(tuple, fact.select("fact_key", *key).collect()))
    expected = funnel.funnel_measures_recompute(spark, sf001).where(f"month_start = '{month}'")
    assert sorted(row[1:] for row in got) == sorted(map(tuple, expected.select(*key).collect()))
    assert [row[0] for row in got] == list(range(1, len(got) + 1))
