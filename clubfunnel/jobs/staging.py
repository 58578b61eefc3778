"""Jobs returning the periods and staged inputs of the funnel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clubfunnel.config import DEFAULT_CONFIG, DEFAULT_TODAY, FunnelConfig
from clubfunnel.operators import periods, staging
from clubfunnel.sources import warehouse_sources


def reporting_month(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The month a load on ``today`` targets (month_start, month_end; NULL when none)."""
    src = warehouse_sources(spark, source_path)
    return periods.reporting_month(src.date_detail, today, cfg)


def club_month_spine(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every eligible club for every settled month as of ``today``."""
    src = warehouse_sources(spark, source_path)
    return periods.month_spine(src.date_detail, src.club, today, cfg=cfg)


def member_segments(spark: SparkSession, source_path: str,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members that count, tagged std or ppv."""
    src = warehouse_sources(spark, source_path)
    return staging.member_segments(src.gym_member, cfg)


def consultations(spark: SparkSession, source_path: str,
                  cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct consultation attendee rows per segment."""
    src = warehouse_sources(spark, source_path)
    segments = staging.member_segments(src.gym_member, cfg)
    return staging.consultations(src.appointment, src.attendance, segments, src.club, cfg)


def cancellation_dates(spark: SparkSession, source_path: str,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest cancellation invoice time per agreement id."""
    src = warehouse_sources(spark, source_path)
    return staging.cancellation_dates(src.pt_invoice, cfg)


def last_payment_dates(spark: SparkSession, source_path: str,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest paid invoice time per agreement id."""
    src = warehouse_sources(spark, source_path)
    return staging.last_payment_dates(src.pt_invoice, cfg)


def agreement_expiration(spark: SparkSession, source_path: str,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expiry of every agreement."""
    src = warehouse_sources(spark, source_path)
    return staging.agreement_expiration(src.agreement, src.pt_invoice, cfg)


def _sales(src, today: dt.date, cfg: FunnelConfig) -> DataFrame:
    segments = staging.member_segments(src.gym_member, cfg)
    return staging.training_sales(
        src.agreement, src.agreement_party, src.agreement_type, src.agreement_status,
        src.club, segments, src.date_detail, src.pt_invoice, today, cfg,
    )


def training_sales(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct personal-training sale rows per segment, sold by ``today``."""
    return _sales(warehouse_sources(spark, source_path), today, cfg)


def previous_expiration(spark: SparkSession, source_path: str,
                        today: dt.date = DEFAULT_TODAY,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Training sales with the expiry of the member's preceding sale."""
    sales = _sales(warehouse_sources(spark, source_path), today, cfg)
    return staging.previous_expiration(sales).select(*staging.SALE_COLUMNS, "prev_expiry")
