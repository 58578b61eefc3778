"""Failures at any point of a load are logged and leave the served fact alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clubfunnel.plans.refresh import MonthlyLoad
from clubfunnel.sources import work_root
from clubfunnel.streaming.jobs import _land, _landed
from tests.golden import build_sources
from tests.test_load_laws import rows

TODAY = dt.date(2024, 2, 10)


@pytest.mark.parametrize("step", ["write_versions", "commit_many", "read_versions"])
def test_failing_step_is_logged(spark, step):
    load = MonthlyLoad(spark, build_sources(spark), work_root(spark))
    before = rows(load.run(dt.date(2024, 1, 10), 76))

    def fail(*args, **options):
        raise OSError("x" * 5000)

    setattr(load.fact, step, fail)
    with pytest.raises(OSError):
        load.run(TODAY, 77)
    assert rows(load.served_fact()) == before
    assert [r["error_message"] for r in load.error_log.read().collect()] == [
        "For LogTaskControlFlowKey: 77 - " + "x" * 5000]
    closed = load.current_run_log().where("run_key = 77").first()
    assert closed["load_status"] == "Procedure Failed"
    assert closed["error_message"].endswith("|" + "x" * 5000)


@pytest.mark.parametrize("table,change", [
    ("agreement", lambda df: df.drop("renew_type")),
    ("attendance", lambda df: df.withColumn("load_ts", F.col("load_ts").cast("string"))),
    ("club", None)])
def test_failing_to_open_sources_is_logged(spark, tmp_path, table, change):
    for name, df in build_sources(spark).items():
        if name == table:
            if change is None:
                continue
            df = change(df)
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    load = MonthlyLoad(spark, str(tmp_path), work_root(spark))
    with pytest.raises(Exception, match=table):
        load.run(TODAY, 77)
    logged = load.error_log.read().collect()
    assert len(logged) == 1 and logged[0]["error_message"].startswith("For LogTaskControlFlowKey: 77 - ")
    assert load.current_run_log().where("run_key = 77").first()["load_status"] == "Procedure Failed"
    with pytest.raises(Exception, match=table):
        load.open(77)
    assert load.error_log.read().count() == 2


def test_replayed_batch_changes_nothing(spark):
    schema = spark.range(0).schema
    path = work_root(spark)
    assert _landed(spark, path, schema).count() == 0
    for batch, ids in enumerate([(0, 3), (3, 5), (3, 5)]):
        _land(path)(spark.range(*ids), min(batch, 1))
    assert sorted(r["id"] for r in _landed(spark, path, schema).collect()) == [0, 1, 2, 3, 4]
