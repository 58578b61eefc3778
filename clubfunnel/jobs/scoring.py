"""Propensity jobs: attended consultations scored for conversion, agreements for renewal.

Each model is trained on outcomes already known on ``today`` (a consultation whose 30-day
window has passed, an agreement whose grace window has closed), fitting on the earlier part
and leaving the latest year out for evaluation, then scores the open cases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, DEFAULT_TODAY, FunnelConfig
from clubfunnel.operators import measures, scoring, staging
from clubfunnel.plans.refresh import stage_inputs
from clubfunnel.sources import warehouse_sources
from clubfunnel.sources.warehouse import read_table

HOLDOUT_DAYS = 365


def conversion_model(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                     cfg: FunnelConfig = DEFAULT_CONFIG):
    """(outcomes, fitted model, held-out AUC) for the conversion propensity."""
    src = warehouse_sources(spark, source_path)
    inputs = stage_inputs(src, cfg)
    rows = scoring.consultation_outcomes(
        inputs.consults, staging.sales_as_of(inputs.sales, today), src.gym_member,
        src.date_detail, read_table(spark, source_path, "consultation_intake"), today,
        cfg=cfg).checkpoint(eager=True)
    cutoff = today - dt.timedelta(days=HOLDOUT_DAYS)
    model = scoring.fit_logistic(rows.where(F.col("consult_date") < F.lit(cutoff)),
                                 scoring.CONVERSION_FEATURES, "converted")
    auc = scoring.holdout_auc(model, rows.where(F.col("consult_date") >= F.lit(cutoff)),
                              "converted")
    return rows, model, auc


def conversion_propensity(spark: SparkSession, source_path: str,
                          today: dt.date = DEFAULT_TODAY,
                          cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every attended consultation with the chance of a sale at that club number in 30 days.

    ``converted`` holds the known outcome where the window has passed, NULL otherwise.
    """
    rows, model, _ = conversion_model(spark, source_path, today, cfg)
    return scoring.score(model, rows)


def renewal_model(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                  cfg: FunnelConfig = DEFAULT_CONFIG):
    """(outcomes, fitted model, held-out AUC) for the renewal propensity."""
    src = warehouse_sources(spark, source_path)
    inputs = stage_inputs(src, cfg)
    usage = scoring.usage_by_agreement(src.agreement,
                                       read_table(spark, source_path, "agreement_usage"))
    flagged = measures.renewal_rows(staging.sales_as_of(inputs.sales, today), cfg)
    rows = scoring.agreement_outcomes(flagged, usage, today, cfg).checkpoint(eager=True)
    cutoff = today - dt.timedelta(days=HOLDOUT_DAYS)
    model = scoring.fit_logistic(rows.where(F.col("renewal_window_end") < F.lit(cutoff)),
                                 scoring.RENEWAL_FEATURES, "renewed")
    # Open windows have a known outcome only where it is a renewal, so they can't be held out.
    closed = F.col("renewal_window_end").between(F.lit(cutoff), F.lit(today - dt.timedelta(days=1)))
    auc = scoring.holdout_auc(model, rows.where(closed), "renewed")
    return rows, model, auc


def renewal_propensity(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                       cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active training agreements (grace window still open, not yet renewed), scored by the
    chance that the member renews within the window."""
    rows, model, _ = renewal_model(spark, source_path, today, cfg)
    return scoring.score(model, rows.where(F.col("active")))
