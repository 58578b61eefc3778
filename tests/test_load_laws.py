"""Run-level guarantees of the monthly load on the golden tables."""

import datetime as dt

import pytest

from clubfunnel.plans.refresh import MonthlyLoad
from clubfunnel.schemas import FACT_COLUMNS, MEASURES
from clubfunnel.sources import work_root
from tests.golden import build_sources

TODAY = dt.date(2024, 2, 10)


def rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS).collect())


def test_failed_publish_keeps_previous_fact_and_logs(spark):
    sources = build_sources(spark)
    load = MonthlyLoad(spark, sources, work_root(spark))
    before = rows(load.run(dt.date(2024, 1, 10), 76))

    def crash(version):
        raise RuntimeError("disk went away")

    with pytest.raises(RuntimeError):
        load.run(TODAY, 77, before_commit=crash)
    assert rows(load.served_fact()) == before
    errors = load.error_log.read().collect()
    assert len(errors) == 1
    assert errors[0]["error_message"].startswith("For LogTaskControlFlowKey: 77 - ")
    log = {r["run_key"]: r for r in load.current_run_log().collect()}
    assert log[77]["load_status"] == "Procedure Failed"
    assert log[77]["rows_inserted"] == len(before)
    assert log[77]["error_message"] == "|disk went away"

    rerun = rows(load.run(TODAY, 78))
    clean = MonthlyLoad(spark, sources, work_root(spark))
    clean.run(dt.date(2024, 1, 10), 76)
    assert rerun == rows(clean.run(TODAY, 78))


def test_rerun_same_day_only_restamps_the_target_month(spark):
    load = MonthlyLoad(spark, build_sources(spark), work_root(spark))
    load.run(dt.date(2024, 1, 10), 76)
    first = {(r["club_key"], r["month_start"]): r for r in load.run(TODAY, 77).collect()}
    second = {(r["club_key"], r["month_start"]): r for r in load.run(TODAY, 78).collect()}
    assert first.keys() == second.keys()
    top = max(r["fact_key"] for r in first.values())
    for key, old in first.items():
        new = second[key]
        assert [new[m] for m in MEASURES] == [old[m] for m in MEASURES]
        if key[1] == dt.date(2024, 1, 1):
            assert new["fact_key"] > top and new["created_by"] == 78
        else:
            assert new.asDict() == old.asDict()


def test_unknown_run_key_leaves_run_log_unchanged(spark):
    sources = build_sources(spark)
    load = MonthlyLoad(spark, sources, work_root(spark))
    load.run(TODAY, 12345)
    assert sorted(map(tuple, load.current_run_log().collect())) == \
        sorted(map(tuple, sources.task_run.collect()))


def test_no_target_month_still_restates(spark):
    from tests.test_golden import prior_fact
    from clubfunnel.operators.fact import conform_fact
    load = MonthlyLoad(spark, build_sources(spark), work_root(spark))
    load.publish_fact(conform_fact(prior_fact(spark)), None)
    fact = load.run(dt.date(2019, 2, 9), 79)
    by_key = {(r["club_key"], r["month_start"]): r for r in fact.collect()}
    assert len(by_key) == 4
    # No sale is visible on that date, so August keeps its stale other-day value, while the
    # scheduled group of club 3's December (run-date independent) overwrites it with 0.
    assert by_key[(1, dt.date(2023, 8, 1))]["other_day"] == 5
    assert by_key[(3, dt.date(2023, 12, 1))]["scheduled"] == 0


def test_publish_log_counts_every_version(spark):
    import os
    from clubfunnel.jobs.load import fact_publish_log
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log = sorted(fact_publish_log(spark, folder).collect(), key=lambda r: r["version"])
    assert [r["version"] for r in log] == list(range(1, 73))
    assert [r["run_key"] for r in log] == [9000000 + i for i in range(1, 73)]
    counts = [r["row_count"] for r in log]
    assert counts == sorted(counts) and counts[0] > 0
    assert log[-1]["last_month"] == dt.date(2024, 12, 1)
