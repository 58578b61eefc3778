"""Approximate dashboard aggregates and co-buyer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig
from clubfunnel.operators import analytics
from clubfunnel.plans.refresh import stage_inputs
from clubfunnel.sources import warehouse_sources


def approx_scheduled_by_club_month(spark: SparkSession, source_path: str,
                                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated scheduled and showed consultations per segment, club and month."""
    src = warehouse_sources(spark, source_path)
    return analytics.approx_scheduled_showed(stage_inputs(src, cfg).consults, src.date_detail,
                                             cfg)


def approx_members_reached(spark: SparkSession, source_path: str,
                           cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct members who booked a consultation, per club and year."""
    src = warehouse_sources(spark, source_path)
    return analytics.approx_members_reached(src.appointment, src.attendance, cfg)


def invoice_amount_quantiles(spark: SparkSession, source_path: str,
                             cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and 90th percentile of paid payments per club."""
    return analytics.invoice_amount_quantiles(
        warehouse_sources(spark, source_path).pt_invoice, cfg)


def co_buyer_groups(spark: SparkSession, source_path: str) -> DataFrame:
    """Members grouped by shared agreements, with each group's smallest member as its key."""
    src = warehouse_sources(spark, source_path)
    return analytics.co_buyer_groups(src.agreement_party)
