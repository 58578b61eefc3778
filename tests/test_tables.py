"""Checks of stored tables, and the fact's view and differences, on small rows made up here."""

import datetime as dt

import pytest

from clubfunnel.operators import fact
from clubfunnel.schemas import FACT_SCHEMA, MEASURES, SOURCE_SCHEMAS
from clubfunnel.sources import work_root
from clubfunnel.sources.warehouse import SchemaMismatch, read_table

JAN = dt.date(2024, 1, 1)


def fact_rows(spark, *rows):
    """Fact rows from (club_key, measures that are not 0)."""
    return spark.createDataFrame([
        (key, key, f"C{key}", JAN, dt.date(2024, 1, 31), *[values.get(m, 0) for m in MEASURES],
         dt.datetime(2024, 2, 10), 7) for key, values in rows], FACT_SCHEMA)


def test_changed_columns_fail_the_read(spark):
    path = work_root(spark)
    stored = spark.createDataFrame([], SOURCE_SCHEMAS["club"])
    stored = stored.drop("club_id").withColumn("club_key", stored["club_key"].cast("string"))
    stored.write.parquet(f"{path}/club.parquet")
    with pytest.raises(SchemaMismatch) as error:
        read_table(spark, path, "club")
    assert "missing column club_id" in str(error.value)
    assert "column club_key is string, declared bigint" in str(error.value)


def test_funnel_view(spark):
    view = fact.funnel_view(fact_rows(spark, (1, {"total": 3}), (2, {})), "funnel_for_test")
    assert len(view.columns) == 16
    assert not {"fact_key", "club_key", "created_date", "created_by"} & set(view.columns)
    found = spark.sql("SELECT club_number, month_start, total FROM funnel_for_test").collect()
    assert sorted(map(tuple, found)) == [("C1", JAN, 3), ("C2", JAN, 0)]


def test_restatement_diff(spark):
    before = fact_rows(spark, (1, {"total": 3, "renewed": 1}), (2, {"total": 5}))
    after = fact_rows(spark, (1, {"total": 4, "renewed": 1}), (3, {}))
    found = set(map(tuple, fact.restatement_diff(before, after).collect()))
    gone = {(2, JAN, m, 5 if m == "total" else 0, None) for m in MEASURES}
    new = {(3, JAN, m, None, 0) for m in MEASURES}
    assert found == {(1, JAN, "total", 3, 4)} | gone | new
