"""The hand-derived golden case: a first load into an empty fact, and a restatement."""

import datetime as dt

import pytest

from clubfunnel.operators.fact import conform_fact
from clubfunnel.plans.refresh import MonthlyLoad
from clubfunnel.schemas import FACT_SCHEMA, MEASURES
from clubfunnel.sources import work_root
from tests.golden import build_sources

TODAY = dt.date(2024, 2, 10)
COLS = ["club_key", "month_start"] + list(MEASURES)

FIRST_LOAD = {
    (1, dt.date(2024, 1, 1)): (3, 2, 3, 2, 1, 2, 7, 1, 1, 1, 1, 1, 3),
    (2, dt.date(2024, 1, 1)): (1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (3, dt.date(2024, 1, 1)): (0, 0, 0, 0, 0, 1, 1, 0, 0, 0, 0, 0, 0),
}


def measures_by_key(df):
    return {(r["club_key"], r["month_start"]): tuple(r[m] for m in MEASURES)
            for r in df.select(*COLS).collect()}


def prior_fact(spark):
    # Made-up prior fact rows; measures not listed are 0.
    rows = [
        (1, dt.date(2023, 8, 1), {"scheduled": 0, "other_day": 5, "renewed": 0, "total": 5}),
        (1, dt.date(2023, 12, 1), {"scheduled": 9, "other_day": 0, "renewed": 4, "total": 0}),
        (3, dt.date(2023, 12, 1), {"scheduled": 9, "other_day": 0, "renewed": 0, "total": 0}),
        (4, dt.date(2024, 1, 1), {"scheduled": 9, "other_day": 0, "renewed": 0, "total": 0}),
    ]
    out = []
    for i, (club, month, vals) in enumerate(rows):
        end = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        out.append((i + 1, club, f"L{club}", month, end,
                    *[vals.get(m, 0) for m in MEASURES], dt.datetime(2024, 1, 10), 1))
    return spark.createDataFrame(out, FACT_SCHEMA)


@pytest.mark.parametrize("sequential", [False, True])
def test_first_load(spark, sequential):
    load = MonthlyLoad(spark, build_sources(spark), work_root(spark))
    run = load.run_sequential if sequential else load.run
    fact = run(TODAY, 77)
    assert measures_by_key(fact) == FIRST_LOAD
    keys = sorted((r["club_key"], r["fact_key"], r["created_by"], r["created_date"])
                  for r in fact.collect())
    assert keys == [(1, 1, 77, dt.datetime(2024, 2, 10)), (2, 2, 77, dt.datetime(2024, 2, 10)),
                    (3, 3, 77, dt.datetime(2024, 2, 10))]
    log = {r["run_key"]: r for r in load.current_run_log().collect()}
    assert log[77]["load_status"] == "Completed"
    assert log[77]["rows_inserted"] == 3
    assert log[77]["error_message"] == "|"
    assert log[76]["load_status"] == "Completed" and log[76]["rows_inserted"] == 1


@pytest.mark.parametrize("sequential", [False, True])
def test_restatement(spark, sequential):
    load = MonthlyLoad(spark, build_sources(spark), work_root(spark))
    load.publish_fact(conform_fact(prior_fact(spark)), None)
    run = load.run_sequential if sequential else load.run
    fact = run(TODAY, 77)
    got = measures_by_key(fact)
    expected = dict(FIRST_LOAD)
    zero = dict.fromkeys(MEASURES, 0)
    for club, month, vals in [(1, dt.date(2023, 8, 1), {"other_day": 1, "total": 1}),
                              (1, dt.date(2023, 12, 1), {"scheduled": 9, "renewed": 4, "total": 4}),
                              (3, dt.date(2023, 12, 1), {})]:
        row = dict(zero, **vals)
        expected[(club, month)] = tuple(row[m] for m in MEASURES)
    assert got == expected
    new_keys = sorted(r["fact_key"] for r in fact.where("month_start = '2024-01-01'").collect())
    assert new_keys == [5, 6, 7]
