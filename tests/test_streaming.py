"""Streaming jobs, once their streams are consumed, against the batch definitions."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from clubfunnel.jobs import reference_sql as ref
from clubfunnel.schemas import SOURCE_SCHEMAS
from clubfunnel.streaming import jobs

CASES = [
    ("attendance_dedup_stream", jobs.attendance_dedup_stream, ref.ATTENDANCE_DEDUP_STREAM),
    ("invoice_dates_stream", jobs.invoice_dates_stream, ref.INVOICE_DATES_STREAM),
    ("scheduled_showed_stream", jobs.scheduled_showed_stream, ref.SCHEDULED_SHOWED_STREAM),
    ("funnel_incremental_stream", jobs.funnel_incremental_stream,
     ref.FUNNEL_INCREMENTAL_STREAM),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch(spark, sf001, name, job, sql):
    from tests.helpers import assert_same_rows
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_dedup_restart_emits_nothing_twice(spark, sf001):
    from clubfunnel.sources import work_root
    root = work_root(spark, "dedup-restart")
    first = jobs.attendance_dedup_stream(spark, sf001, root).count()
    again = jobs.attendance_dedup_stream(spark, sf001, root).count()
    assert first == again > 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_days_close_at_the_same_time_in_any_zone(spark, sf001, zone):
    from tests.helpers import assert_same_rows
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same_rows(jobs.late_row_watermark(spark, sf001), ref.LATE_ROW_WATERMARK, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_rows_are_dropped_in_any_order_and_after_a_restart(spark, tmp_path):
    """Made-up bookings of one day that arrive before, at and after its closing, in several files."""
    day = dt.datetime(2024, 3, 1, 23, 30)
    closing = dt.datetime(2024, 3, 11)
    just, soon = closing - dt.timedelta(microseconds=1), day + dt.timedelta(days=1)
    # event_key, event_id, club_key, event type, start, arrival
    appointments = [
        [(1, "a", 5, 8, day, soon), (2, "b", 5, 8, day, just)],
        [(3, "c", 5, 8, day, closing), (4, "a", 5, 8, day, soon), (5, "e", None, 8, day, soon)],
        [(6, "f", 5, 3, day, soon), (7, "g", 6, 8, day, soon), (8, "h", 5, 8, day, soon)]]
    # event_key, status, arrival
    attendance = [
        [(3, 7, soon), (1, 1, soon), (1, 1, soon), (4, 7, soon), (8, 1, soon)],
        [(2, 7, soon), (2, 7, just), (7, 7, closing), (5, 7, soon), (8, 7, closing)],
        [(6, 7, soon), (1, 3, closing + dt.timedelta(days=99)), (7, None, soon), (9, 7, soon)]]

    def put(name, rows, names):
        schema = SOURCE_SCHEMAS[name]
        full = [[dict(zip(names, r)).get(f.name) for f in schema.fields] for r in rows]
        loose = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
        spark.createDataFrame(full, loose).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def run():
        return sorted(map(tuple, jobs.late_row_watermark(spark, str(tmp_path), root=f"{tmp_path}/job").collect()))

    results = []
    for part in range(3):
        put("appointment", appointments[part],
            ["event_key", "event_id", "club_key", "event_type_key", "start_ts", "load_ts"])
        put("attendance", attendance[2 - part], ["event_key", "current_status_key", "load_ts"])
        results.append(run())
    # In time: booking a twice (one attended), b, h without its late attendance, and g without its late one.
    want = [(5, day.date(), 3, 2), (6, day.date(), 1, 0)]
    assert results[-1] == want and results[0] != want
    assert run() == want


@pytest.mark.parametrize("job", [jobs.scheduled_showed_stream, jobs.invoice_dates_stream,
                                 jobs.funnel_incremental_stream])
def test_restart_from_checkpoint_gives_same_result(spark, sf001, job):
    from clubfunnel.sources import work_root
    root = work_root(spark, "restart")
    first = sorted(map(repr, map(tuple, job(spark, sf001, root=root).collect())))
    again = sorted(map(repr, map(tuple, job(spark, sf001, root=root).collect())))
    assert first == again and first


BACKLOGS = [
    (jobs.funnel_incremental_stream, ref.FUNNEL_INCREMENTAL_STREAM),
    (jobs.late_row_watermark, ref.LATE_ROW_WATERMARK),
    (jobs.invoice_dates_stream, ref.INVOICE_DATES_STREAM),
    (jobs.attendance_dedup_stream, ref.ATTENDANCE_DEDUP_STREAM),
    (jobs.scheduled_showed_stream, ref.SCHEDULED_SHOWED_STREAM),
]


@pytest.mark.parametrize("job,sql", BACKLOGS, ids=lambda x: getattr(x, "__name__", ""))
def test_backlog_of_many_files_takes_one_batch(spark, sf001, tmp_path, job, sql):
    from tests.helpers import TABLES, assert_same_rows
    for name in TABLES:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        rows.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path), root=f"{tmp_path}/job"), sql, sf001)
    batches = [p.name for p in tmp_path.glob("job/checkpoint/**/commits/[0-9]*")]
    assert batches and set(batches) == {"0"}
