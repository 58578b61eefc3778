"""Jobs that run the monthly load and maintain the fact table.

Each job keeps its fact versions, run log and error log in a fresh folder under the session's
``spark.checkpoint.dir`` and returns what it published, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfunnel.config import (
    DEFAULT_CONFIG, DEFAULT_RUN_KEY, DEFAULT_TODAY, RUN_KEY_BASE, FunnelConfig,
)
from clubfunnel.operators import fact as fact_ops
from clubfunnel.operators import periods
from clubfunnel.plans.audit import run_audit as audit_rows
from clubfunnel.plans.refresh import (
    MonthlyLoad, history_months, missing_months, refresh_fact, run_months,
)
from clubfunnel.sources import VersionedTable, work_root
from clubfunnel.schemas import RUN_LOG_SCHEMA

VIEW_NAME = "funnel_view"
# Time of day the nightly load window closes; the default end time of a closed run.
LOAD_WINDOW_END = dt.time(3, 0)


def new_load(spark: SparkSession, source_path: str,
             cfg: FunnelConfig = DEFAULT_CONFIG, run_key: int = DEFAULT_RUN_KEY) -> MonthlyLoad:
    """A monthly load over the tables in ``source_path`` with an empty fact store.

    If the tables cannot be opened, the error is logged under ``run_key`` and raised.
    """
    load = MonthlyLoad(spark, source_path, work_root(spark), cfg)
    load.open(run_key)
    return load


def build_history(load: MonthlyLoad, until: dt.date, exclude: tuple[dt.date, ...] = (),
                  cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the load once per settled month as of ``until``, oldest first, each on its first
    settled day with key RUN_KEY_BASE + month number; months in ``exclude`` are skipped."""
    months = [m for m in history_months(load.sources.date_detail, until, cfg=cfg)
              if m not in exclude]
    return run_months(load, months, RUN_KEY_BASE, cfg)


def history_before(load: MonthlyLoad, today: dt.date,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The history as it stood before the load on ``today``: every settled month but the last."""
    months = history_months(load.sources.date_detail, today, cfg=cfg)
    return run_months(load, months[:-1], RUN_KEY_BASE, cfg)


def funnel_history_backfill(spark: SparkSession, source_path: str,
                            today: dt.date = DEFAULT_TODAY,
                            cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the fact from nothing by running the monthly load once per month, in order.

    Every run publishes its own fact version and closes its control-log row where one exists.
    A month is loaded only by its own run, never filled by a later one.
    """
    load = new_load(spark, source_path, cfg)
    try:
        return build_history(load, today, cfg=cfg)
    finally:
        load.release()


def funnel_refresh(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                   run_key: int = DEFAULT_RUN_KEY,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly load on ``today`` over the history of all earlier months."""
    load = new_load(spark, source_path, cfg, run_key)
    try:
        history_before(load, today, cfg)
        return load.run(today, run_key)
    finally:
        load.release()


def funnel_deploy_and_load(spark: SparkSession, source_path: str,
                           today: dt.date = DEFAULT_TODAY, run_key: int = DEFAULT_RUN_KEY,
                           cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deploy: replace the fact with an empty typed table, recreate the view, load once.

    History is lost and only the target month is restored.
    """
    load = new_load(spark, source_path, cfg, run_key)
    try:
        load.reset()
        fact_ops.funnel_view(load.served_fact(), VIEW_NAME)
        published = load.run(today, run_key)
        fact_ops.funnel_view(load.served_fact(), VIEW_NAME)
        return published
    finally:
        load.release()


def funnel_view(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The reporting view over the latest published fact of a full history build."""
    load = new_load(spark, source_path, cfg)
    try:
        build_history(load, today, cfg=cfg)
        return fact_ops.funnel_view(load.served_fact(), VIEW_NAME)
    finally:
        load.release()


def replace_month(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                  run_key: int = DEFAULT_RUN_KEY,
                  cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reseed the target month of a fully built history: its rows replaced by zero rows."""
    load = new_load(spark, source_path, cfg, run_key)
    try:
        prior = build_history(load, today, cfg=cfg)
        target = periods.target_month(load.sources.date_detail, today, cfg)
        month = target[0] if target else None
        spine = periods.month_spine(load.sources.date_detail, load.sources.club, today, month,
                                    cfg)
        return fact_ops.replace_month(prior, spine, month, today, run_key)
    finally:
        load.release()


def stamp_rows(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
               run_key: int = DEFAULT_RUN_KEY,
               cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The target month's new fact rows, keyed after the history before ``today``."""
    load = new_load(spark, source_path, cfg, run_key)
    try:
        prior = history_before(load, today, cfg)
        target = periods.target_month(load.sources.date_detail, today, cfg)
        month = target[0] if target else None
        spine = periods.month_spine(load.sources.date_detail, load.sources.club, today, month,
                                    cfg)
        return fact_ops.stamp_rows(spine, prior, today, run_key)
    finally:
        load.release()


def restatement_diff(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                     run_key: int = DEFAULT_RUN_KEY,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every measure value that the load on ``today`` changed in the history before it."""
    load = new_load(spark, source_path, cfg, run_key)
    try:
        before = history_before(load, today, cfg)
        after = load.run(today, run_key)
        return fact_ops.restatement_diff(before, after)
    finally:
        load.release()


def catch_up(load: MonthlyLoad, today: dt.date,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load every month missed since the fact's latest month, oldest first, up to ``today``."""
    return run_months(load, missing_months(load, today, cfg), RUN_KEY_BASE, cfg)


def run_audit(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
              run_key: int = DEFAULT_RUN_KEY,
              end_time: dt.datetime | None = None,
              cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Close the latest control-log run with the row count of today's loaded fact.

    The run closed is the one with the largest run_key in task_run; the updated log is
    published as a new version of the job's run log and returned.
    """
    load = new_load(spark, source_path, cfg, run_key)
    try:
        history_before(load, today, cfg)
        fact = load.run(today, run_key)
        log = load.current_run_log()
        latest = log.agg(F.max("run_key")).first()[0]
        end = end_time or dt.datetime.combine(today, LOAD_WINDOW_END)
        table = VersionedTable(spark, f"{load.root}/closed_task_run", RUN_LOG_SCHEMA)
        return table.publish(audit_rows(log, fact, latest, True, "", end, cfg), latest)
    finally:
        load.release()


def fact_publish_log(spark: SparkSession, source_path: str, today: dt.date = DEFAULT_TODAY,
                     cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The publish history of a full history build: one row per committed fact version.

    Each row gives the version, the run key that published it, the months it covers and its
    row count, so an operator can see which load produced which snapshot.
    """
    load = new_load(spark, source_path, cfg)
    try:
        build_history(load, today, cfg=cfg)
    finally:
        load.release()
    latest = load.fact_version or 0
    versions = load.fact.read_versions(1, latest).groupBy("version").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
    )
    commits = load.fact.commits().select("version", "run_key", "committed_at")
    return commits.join(versions, "version", "left").select(
        "version", "run_key", "committed_at", "first_month", "last_month",
        F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
    )
