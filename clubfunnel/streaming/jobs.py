"""Streaming jobs: deduplicated attendance, invoice dates, scheduled and showed counts, the
incrementally maintained funnel, and day counts without rows that came too late."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clubfunnel.config import DEFAULT_CONFIG, DEFAULT_TODAY, FunnelConfig
from clubfunnel.operators import measures, staging
from clubfunnel.plans.refresh import funnel_measures, stage_inputs
from clubfunnel.schemas import SOURCE_SCHEMAS
from clubfunnel.sources import VersionedTable, warehouse_sources, work_root
from clubfunnel.sources.store import read_or_none
from clubfunnel.sources.warehouse import table_path
from pyspark.sql import types as T

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, source_path: str, name: str) -> DataFrame:
    """A warehouse table read as a stream of its files, in stored order, with its schema.

    A batch takes all files that have come since the last one. Every batch reads and commits its
    state anew, so a backlog of many files costs no more than one of the same rows in few files.

    The path is given as a glob matching only the table's own path, which the file source
    accepts both for a folder of files and for a single file.
    """
    path = table_path(source_path, name)
    glob = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(SOURCE_SCHEMAS[name]).parquet(glob)


def _drain(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> None:
    """Run a stream over all that has come, with its state on disk unless the session names a store."""
    chosen = spark.conf.get(STATE_STORE, None)
    if chosen is None:
        spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.trigger(availableNow=True).start(path)
    finally:
        if chosen is None:
            spark.conf.unset(STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def attendance_dedup_stream(spark: SparkSession, source_path: str,
                            root: str | None = None) -> DataFrame:
    """Append each distinct attendance row once to an output table; returns that table.

    Deduplication state lives in the checkpoint, so a restart does not emit a row twice; the
    file sink commits each batch exactly once.
    """
    root = root or work_root(spark, "attendance-dedup")
    rows = stream_table(spark, source_path, "attendance").dropDuplicates()
    _drain(spark, rows.writeStream.format("parquet")
           .option("checkpointLocation", f"{root}/checkpoint"), f"{root}/rows")
    return spark.read.schema(SOURCE_SCHEMAS["attendance"]).parquet(f"{root}/rows")


def _land(path: str):
    """foreachBatch writer that keeps each batch in a folder of its own.

    A replayed batch replaces its own folder and nothing else, and no batch rewrites earlier ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:06d}")
    return write


def _landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches under ``path``; none if no batch has come yet."""
    rows = read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())


INVOICE_DATES_SCHEMA = T.StructType([
    T.StructField("agreement_id", T.StringType()),
    T.StructField("cancellation_ts", T.TimestampNTZType()),
    T.StructField("last_payment_ts", T.TimestampNTZType()),
    T.StructField("has_cancellation", T.BooleanType()),
    T.StructField("has_payment", T.BooleanType()),
])


def invoice_dates_stream(spark: SparkSession, source_path: str, root: str | None = None,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest cancellation and latest paid time per agreement id, from the invoice stream.

    A streaming aggregation keeps min and max per agreement id in checkpointed state. Each batch
    adds the ids it changed; reading takes the minimum and maximum over batches, which a repeated
    batch cannot alter. Late and repeated rows are applied.
    """
    root = root or work_root(spark, "invoice-dates")
    dates = staging.invoice_dates(stream_table(spark, source_path, "pt_invoice"), cfg)
    _drain(spark, dates.writeStream.outputMode("update")
           .option("checkpointLocation", f"{root}/checkpoint")
           .foreachBatch(_land(f"{root}/dates")))
    out = _landed(spark, f"{root}/dates", INVOICE_DATES_SCHEMA).groupBy("agreement_id").agg(
        F.min("cancellation_ts").alias("cancellation_ts"),
        F.max("last_payment_ts").alias("last_payment_ts"),
        F.max("has_cancellation").alias("has_cancellation"),
        F.max("has_payment").alias("has_payment"),
    ).where(F.col("has_cancellation") | F.col("has_payment"))
    return out.select(
        "agreement_id",
        F.when(F.col("has_cancellation"), F.col("cancellation_ts")).alias("cancellation_ts"),
        F.when(F.col("has_payment"), F.col("last_payment_ts")).alias("last_payment_ts"),
    )


BOOKING_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("club_key", T.LongType()),
    T.StructField("month_start", T.DateType()),
    T.StructField("month_end", T.DateType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("live", T.BooleanType()),
    T.StructField("showed", T.BooleanType()),
])


def scheduled_showed_stream(spark: SparkSession, source_path: str, root: str | None = None,
                            cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scheduled and showed counts kept current from the attendance stream.

    Attendance joins the static appointments, members, clubs and calendar. The stream keeps one
    state row per booking id and group (whether it is live, and live and attended); merging
    takes the maximum, so repeated and corrected rows cannot inflate the counts. The counts are
    sums over the maintained booking table.
    """
    src = warehouse_sources(spark, source_path)
    root = root or work_root(spark, "scheduled-showed")
    segments = staging.member_segments(src.gym_member, cfg)
    attendance = stream_table(spark, source_path, "attendance")
    consults = staging.consultation_rows(src.appointment, attendance, segments, src.club, cfg)
    rows = consults.join(measures.consultation_days(src.date_detail), "start_date_key").where(
        F.col("month_start") >= F.lit(cfg.history_start))
    live = measures.live_column(cfg)
    showed = live & F.coalesce(F.col("current_status_key") == cfg.showed_status, F.lit(False))
    bookings = rows.groupBy(*measures.GROUP_KEY, "month_end", "event_id").agg(
        F.max(live).alias("live"), F.max(showed).alias("showed"))
    _drain(spark, bookings.writeStream.outputMode("update")
           .option("checkpointLocation", f"{root}/checkpoint")
           .foreachBatch(_land(f"{root}/bookings")))
    latest = _landed(spark, f"{root}/bookings", BOOKING_SCHEMA).groupBy(
        *measures.GROUP_KEY, "month_end", "event_id").agg(
        F.max("live").alias("live"), F.max("showed").alias("showed"))
    return latest.groupBy(*measures.GROUP_KEY, "month_end").agg(
        F.sum(F.col("live").cast("long")).alias("scheduled"),
        F.sum(F.col("showed").cast("long")).alias("showed"),
    )


STREAMED_TABLES = ("appointment", "attendance", "agreement_party", "pt_invoice")


def funnel_incremental_stream(spark: SparkSession, source_path: str,
                              today: dt.date = DEFAULT_TODAY, root: str | None = None,
                              cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The full club-month funnel, maintained while appointments, attendance, agreement
    parties and invoices arrive.

    Each stream lands its micro-batches in a landing table (one folder per batch id, so a
    replayed batch overwrites itself). After every batch the funnel is recomputed from the
    landed rows and the static tables and published as a new version of the result table, so
    late rows, however late, change the month they belong to. When every stream is consumed the
    result equals the funnel recomputed from the full tables.
    """
    from clubfunnel.schemas import FACT_SCHEMA
    src = warehouse_sources(spark, source_path)
    root = root or work_root(spark, "funnel-stream")
    result_schema = T.StructType([f for f in FACT_SCHEMA.fields
                                  if f.name not in ("fact_key", "created_date", "created_by")])
    result = VersionedTable(spark, f"{root}/funnel", result_schema)
    landing = {name: f"{root}/landing/{name}" for name in STREAMED_TABLES}
    state = {"version": result.latest_version() or 0}

    def republish() -> None:
        current = replace(src, **{
            name: _landed(spark, landing[name], SOURCE_SCHEMAS[name]) for name in STREAMED_TABLES})
        state["version"] += 1
        result.write_version(funnel_measures(stage_inputs(current, cfg, materialize=True),
                                             today, cfg),
                             state["version"])
        result.commit(state["version"], None, None)

    def lander(name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            _land(landing[name])(batch, batch_id)
            republish()
        return write

    for name in STREAMED_TABLES:
        _drain(spark, stream_table(spark, source_path, name).writeStream
               .option("checkpointLocation", f"{root}/checkpoint/{name}")
               .foreachBatch(lander(name)))
    return result.read()


def late_row_watermark(spark: SparkSession, source_path: str, open_days: int = 10,
                       root: str | None = None,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consultations scheduled and showed per club and day, without rows that came too late.

    Appointments and attendance are streams, joined as their rows come, in any order. A joined row
    has arrived when both its parts have. A day closes ``open_days`` days after it begins, and what
    arrives from then on is dropped. Arrival is read from the rows' load times, not from a
    watermark, so the counts do not depend on how the streams are cut into batches. Days that are
    still open are included.

    Both the join and the bookings seen so far are checkpointed state: repeated rows add nothing, and
    a restart goes on where the last run ended. The join must remember all rows, as any of them may
    still find a partner; for long streams choose Spark's RocksDB state store, which keeps them on disk.
    """
    root = root or work_root(spark, "late-rows")
    appointments = stream_table(spark, source_path, "appointment").where(
        (F.col("event_type_key") == cfg.consultation_type) & F.col("club_key").isNotNull()).select(
        "event_key", "club_key", "event_id", F.to_date("start_ts").alias("day"),
        F.col("load_ts").alias("booked_load_ts"))
    attendance = stream_table(spark, source_path, "attendance").select(
        "event_key", "load_ts",
        F.coalesce(F.col("current_status_key") == cfg.showed_status, F.lit(False)).alias("showed"))
    closing = F.date_add("day", open_days).cast("timestamp_ntz")
    in_time = attendance.join(appointments, "event_key").where(
        F.greatest("load_ts", "booked_load_ts") < closing)
    bookings = in_time.select("club_key", "day", "event_id", "showed").dropDuplicates()
    _drain(spark, bookings.writeStream.format("parquet")
           .option("checkpointLocation", f"{root}/checkpoint"), f"{root}/bookings")
    seen = spark.read.schema(bookings.schema).parquet(f"{root}/bookings")
    return seen.groupBy("club_key", "day", "event_id").agg(F.max("showed").alias("showed")).groupBy(
        "club_key", "day").agg(
        F.count("event_id").alias("scheduled"),
        F.count(F.when(F.col("showed"), F.col("event_id"))).alias("showed"))
