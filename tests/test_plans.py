"""Physical plans: no Python in the hot path, filters at the scans, no cartesian products."""

import datetime as dt
import os
import re

from clubfunnel.jobs import funnel, staging
from clubfunnel.plans.refresh import MonthlyLoad
from clubfunnel.plans.replay import Run
from clubfunnel.schemas import FACT_COLUMNS
from clubfunnel.sources import warehouse_sources, work_root


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_measures_plan_is_jvm_only(spark, sf001):
    text = plan_text(funnel.funnel_measures_recompute(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert marker not in text


def test_filters_reach_the_scans(spark, sf001):
    text = plan_text(staging.consultations(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_type_key), EqualTo(event_type_key,8)" in text
    sales = plan_text(staging.training_sales(spark, sf001))
    assert "GreaterThan(relationship_value,0.00)" in sales


def test_replay_matches_sequential_on_warehouse_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sources = warehouse_sources(spark, folder)
    runs = [Run(dt.date(2019, m, 10), 9000000 + m) for m in (10, 11, 12)] + \
        [Run(dt.date(2020, m, 10), 9000012 + m) for m in (1, 2, 3)]
    chained = MonthlyLoad(spark, sources, work_root(spark))
    chained.run_many(runs)
    one_by_one = MonthlyLoad(spark, sources, work_root(spark), inputs=chained.inputs)
    for r in runs:
        one_by_one.run_sequential(r.today, r.run_key)
    for v in range(1, len(runs) + 1):
        a = sorted(tuple(r) for r in chained.fact.read(v).select(*FACT_COLUMNS).collect())
        b = sorted(tuple(r) for r in one_by_one.fact.read(v).select(*FACT_COLUMNS).collect())
        assert a == b, f"version {v}"
