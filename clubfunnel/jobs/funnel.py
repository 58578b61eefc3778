"""Jobs computing the funnel measures from the sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, DEFAULT_TODAY, STD, FunnelConfig
from clubfunnel.operators import measures, periods, staging
from clubfunnel.plans.refresh import funnel_measures, stage_inputs
from clubfunnel.sources import warehouse_sources


def _inputs(spark, source_path, cfg):
    return stage_inputs(warehouse_sources(spark, source_path), cfg)


def scheduled_showed(spark: SparkSession, source_path: str,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live consultations scheduled and attended per segment, club and month."""
    return _inputs(spark, source_path, cfg).scheduled


def same_day_conversions(spark: SparkSession, source_path: str,
                         today: dt.date = DEFAULT_TODAY,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Same-day conversions per segment, club and month."""
    inputs = _inputs(spark, source_path, cfg)
    return measures.same_day_conversions(
        inputs.consults, staging.sales_as_of(inputs.sales, today), inputs.date_detail, cfg
    )


def other_day_sales(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales to members with a consultation at the club number on another day."""
    inputs = _inputs(spark, source_path, cfg)
    return measures.other_day_sales(inputs.consults, staging.sales_as_of(inputs.sales, today),
                                    cfg)


def renewals(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
             cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Renewed training agreements per segment, club and sale month."""
    inputs = _inputs(spark, source_path, cfg)
    return measures.renewals(staging.sales_as_of(inputs.sales, today), cfg)


def funnel_measures_recompute(spark: SparkSession, source_path: str,
                              today: dt.date = DEFAULT_TODAY,
                              cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The full funnel of every eligible club and settled month from the sources alone."""
    inputs = stage_inputs(warehouse_sources(spark, source_path), cfg, materialize=True)
    return funnel_measures(inputs, today, cfg)


def funnel_entry_slice(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consultations scheduled and attended in the target month per eligible club (std).

    Zeros where a club had no live consultation group. Only appointments whose day key belongs
    to the target month can reach its groups, so those keys (at most 31, from the calendar) are
    pushed into the appointment scan instead of counting every month and keeping one.
    """
    src = warehouse_sources(spark, source_path)
    target = periods.target_month(src.date_detail, today, cfg)
    month = target[0] if target else None
    spine = periods.month_spine(src.date_detail, src.club, today, month, cfg)
    if month is None:
        spine = spine.limit(0)
        keys: list[int] = []
    else:
        keys = [r["date_id"] for r in src.date_detail
                .where(F.col("first_day_of_month") == F.lit(month)).select("date_id").collect()]
    segments = staging.member_segments(src.gym_member, cfg)
    appts = src.appointment.where(F.col("start_date_key").isin(keys))
    consults = staging.consultation_rows(appts, src.attendance, segments, src.club, cfg)
    std = measures.scheduled_showed(consults, src.date_detail, cfg).where(
        F.col("segment") == STD).select("club_key", "month_start", "scheduled", "showed")
    return spine.join(std, ["club_key", "month_start"], "left").select(
        "club_key", "club_number", "month_start", "month_end",
        F.coalesce(F.col("scheduled"), F.lit(0)).cast("bigint").alias("scheduled"),
        F.coalesce(F.col("showed"), F.lit(0)).cast("bigint").alias("showed"),
    )
