"""Reporting jobs over the recomputed funnel, the staged inputs and the invoices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clubfunnel.config import DEFAULT_CONFIG, DEFAULT_TODAY, FunnelConfig
from clubfunnel.operators import credits, measures, memberships, outlook, periods, reports, staging
from clubfunnel.plans.refresh import funnel_measures, stage_inputs
from clubfunnel.sources import warehouse_sources


def _funnel(spark, source_path, today, cfg):
    src = warehouse_sources(spark, source_path)
    return src, funnel_measures(stage_inputs(src, cfg, materialize=True), today, cfg)


def funnel_conversion_rates(spark: SparkSession, source_path: str,
                            today: dt.date = DEFAULT_TODAY,
                            cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Show rate and same-day close rate per club, month and segment."""
    return reports.funnel_conversion_rates(_funnel(spark, source_path, today, cfg)[1])


def country_month_rollup(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel sums per normalised country and month."""
    src, funnel = _funnel(spark, source_path, today, cfg)
    return reports.country_month_rollup(funnel, src.club)


def funnel_rollup_cube(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel sums by country and year with subtotals and a grand total."""
    src, funnel = _funnel(spark, source_path, today, cfg)
    return reports.funnel_rollup_cube(funnel, src.club)


def club_trend_mom(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Month-over-month change of total agreements per club."""
    return reports.club_trend_mom(_funnel(spark, source_path, today, cfg)[1])


def top_clubs_by_conversion(spark: SparkSession, source_path: str,
                            today: dt.date = DEFAULT_TODAY,
                            cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ten clubs per month with the most same-day conversions, ties kept."""
    return reports.top_clubs_by_conversion(_funnel(spark, source_path, today, cfg)[1])


def funnel_long_format(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The funnel unpivoted to one row per club, month, segment and measure."""
    return reports.funnel_long_format(_funnel(spark, source_path, today, cfg)[1])


def chain_monthly_totals(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Chain-wide funnel per month and segment."""
    return reports.chain_monthly_totals(_funnel(spark, source_path, today, cfg)[1])


def _journey(spark, source_path, today, cfg):
    src = warehouse_sources(spark, source_path)
    inputs = stage_inputs(src, cfg)
    sales = staging.sales_as_of(inputs.sales, today)
    return reports.member_funnel_journey(inputs.consults, sales, src.date_detail, cfg)


def member_funnel_journey(spark: SparkSession, source_path: str,
                          today: dt.date = DEFAULT_TODAY,
                          cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per member with consultations: first consultation, attendance and sale dates."""
    return _journey(spark, source_path, today, cfg)


def days_to_first_sale_histogram(spark: SparkSession, source_path: str,
                                 today: dt.date = DEFAULT_TODAY,
                                 cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members per segment by days from first consultation to first sale."""
    return reports.days_to_first_sale_histogram(_journey(spark, source_path, today, cfg))


def _renewal_rows(spark, source_path, today, cfg):
    inputs = stage_inputs(warehouse_sources(spark, source_path), cfg)
    return measures.renewal_rows(staging.sales_as_of(inputs.sales, today), cfg)


def renewal_chains(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per member: sales, renewals and the longest renewal chain."""
    return reports.renewal_chains(_renewal_rows(spark, source_path, today, cfg))


def self_renewing_agreements(spark: SparkSession, source_path: str,
                             today: dt.date = DEFAULT_TODAY,
                             cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Renewals that only count because the preceding row is the same agreement."""
    return reports.self_renewing_agreements(_renewal_rows(spark, source_path, today, cfg))


def upcoming_expirations(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The renewal worklist: agreements expiring in the next 90 days."""
    inputs = stage_inputs(warehouse_sources(spark, source_path), cfg)
    return reports.upcoming_expirations(staging.sales_as_of(inputs.sales, today), today)


def null_expiry_sales(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                      cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Training sale rows without an expiry, by reason."""
    src = warehouse_sources(spark, source_path)
    candidates = staging.sale_candidates(
        src.agreement, src.agreement_party, src.agreement_type, src.agreement_status, src.club,
        staging.member_segments(src.gym_member, cfg), src.date_detail, src.pt_invoice, cfg)
    return reports.null_expiry_sales(candidates, today)


def payment_outcomes(spark: SparkSession, source_path: str,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoice outcomes per club, month and invoice type."""
    return reports.payment_outcomes(warehouse_sources(spark, source_path).pt_invoice, cfg)


def no_show_rate_by_weekday(spark: SparkSession, source_path: str,
                            cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consultation show rate by weekday and segment."""
    src = warehouse_sources(spark, source_path)
    inputs = stage_inputs(src, cfg)
    return reports.no_show_rate_by_weekday(inputs.consults, src.date_detail, cfg)


def segment_mix_by_club(spark: SparkSession, source_path: str,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members per home club by segment."""
    return reports.segment_mix_by_club(warehouse_sources(spark, source_path).gym_member, cfg)


def closed_club_activity(spark: SparkSession, source_path: str,
                         cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closed clubs with activity dated after closing."""
    src = warehouse_sources(spark, source_path)
    return reports.closed_club_activity(src.club, src.appointment, src.agreement,
                                        src.agreement_party, cfg)


def funnel_revenue(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Paid invoice amounts per club and month, and how much comes from each sales measure."""
    src = warehouse_sources(spark, source_path)
    inputs = stage_inputs(src, cfg, materialize=True)
    return reports.funnel_revenue(src.pt_invoice, inputs.consults,
                                  staging.sales_as_of(inputs.sales, today), src.date_detail, cfg)


def training_retention(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members still in training in each month after their first sale, by month of that sale."""
    src = warehouse_sources(spark, source_path)
    sales = staging.sales_as_of(stage_inputs(src, cfg).sales, today)
    return reports.training_retention(sales, periods.reporting_month(src.date_detail, today, cfg))


def consultation_reconciliation(spark: SparkSession, source_path: str,
                                today: dt.date = DEFAULT_TODAY,
                                cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether the funnel counts each consultation, or which rule leaves it out."""
    src = warehouse_sources(spark, source_path)
    return reports.consultation_reconciliation(
        src.appointment, src.attendance, staging.member_segments(src.gym_member, cfg), src.club,
        src.date_detail, periods.month_spine(src.date_detail, src.club, today, cfg=cfg), cfg)


def overlapping_agreements(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                           cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Periods in which members pay for two or more training agreements at once."""
    src = warehouse_sources(spark, source_path)
    sales = staging.sales_as_of(stage_inputs(src, cfg).sales, today)
    return memberships.overlapping_agreements(sales, src.pt_invoice)


def training_survival(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                      cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The share of members still in training by months since their first sale."""
    src = warehouse_sources(spark, source_path)
    return memberships.training_survival(staging.sales_as_of(stage_inputs(src, cfg).sales, today), today, cfg)


def payment_allocation(spark: SparkSession, source_path: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each agreement has paid, split among its parties to the cent."""
    src = warehouse_sources(spark, source_path)
    return credits.payment_allocation(src.pt_invoice, src.agreement, src.agreement_party, cfg)


def sale_attribution(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each training sale with the attended consultation that it is credited to."""
    src = warehouse_sources(spark, source_path)
    consults = staging.consultation_rows(src.appointment, src.attendance, staging.member_segments(src.gym_member, cfg),
                                         src.club, cfg, more=("start_ts",))
    sales = staging.sales_as_of(stage_inputs(src, cfg).sales, today)
    return credits.sale_attribution(consults, sales, src.date_detail, cfg)


def sale_reconciliation(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                        cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which sales measures count each agreement party, or which rule leaves it out."""
    src = warehouse_sources(spark, source_path)
    segments = staging.member_segments(src.gym_member, cfg)
    candidates = staging.checkpointed(staging.sale_candidates(
        src.agreement, src.agreement_party, src.agreement_type, src.agreement_status, src.club, segments,
        src.date_detail, src.pt_invoice, cfg))
    consults = staging.checkpointed(staging.consultation_rows(
        src.appointment, src.attendance, segments, src.club, cfg))
    return credits.sale_reconciliation(
        candidates, staging.sales_as_of(staging.distinct_sales(candidates), today), consults, src.agreement,
        src.agreement_party, src.agreement_type, src.agreement_status, src.club, segments, src.date_detail,
        periods.month_spine(src.date_detail, src.club, today, cfg=cfg), today, cfg)


def settling_curve(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many of a month's consultations had reached the warehouse by each day after its end."""
    src = warehouse_sources(spark, source_path)
    consults = staging.consultation_rows(
        src.appointment.withColumnRenamed("load_ts", "booked_at"),
        src.attendance.withColumnRenamed("load_ts", "recorded_at"),
        staging.member_segments(src.gym_member, cfg), src.club, cfg, more=("booked_at", "recorded_at"))
    return outlook.settling_curve(consults, src.date_detail, today, cfg)


def consultation_forecast(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                          first_month: dt.date = dt.date(2024, 1, 1),
                          cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each club's scheduled consultations since ``first_month`` and their forecasts, up to three months ahead."""
    return outlook.consultation_forecast(_funnel(spark, source_path, today, cfg)[1], first_month)
