"""The monthly load: reseed the settled month, restate every month, publish the new fact.

``refresh_fact`` is the pure plan from the previous fact to the next. ``MonthlyLoad`` adds the
run around it: typed sources, an integrity check before publishing, an all-or-nothing publish
of a new fact version, the run-control log and the error log. Chains of loads (deploy,
backfill, catch-up) reuse one ``MonthlyLoad``, whose staged inputs do not depend on the run
date and are therefore computed once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig
from clubfunnel.operators import fact as fact_ops
from clubfunnel.operators import measures, periods, staging
from clubfunnel.plans import replay
from clubfunnel.plans.audit import error_record, run_audit
from clubfunnel.schemas import ERROR_LOG_SCHEMA, FACT_SCHEMA, RUN_LOG_SCHEMA
from clubfunnel.sources import AppendTable, Sources, VersionedTable, read_table, warehouse_sources


class FactIntegrityError(RuntimeError):
    """The new fact failed its integrity check and was not published."""


@dataclass(frozen=True)
class FunnelInputs:
    """Staged inputs of the measures, independent of the run date."""

    club: DataFrame
    date_detail: DataFrame
    consults: DataFrame
    sales: DataFrame
    scheduled: DataFrame

    def release(self) -> None:
        for df in (self.consults, self.sales, self.scheduled):
            df.unpersist()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back, with its lineage cut."""
    return df.checkpoint(eager=True)


def stage_inputs(sources: Sources, cfg: FunnelConfig = DEFAULT_CONFIG,
                 persist: bool = False, materialize: bool = False) -> FunnelInputs:
    """Stage consultations, sales and the run-date-independent groups.

    The funnel uses the staged consultations and sales several times each, and Spark does not
    share those scans between the uses (each prunes other columns). ``materialize``
    checkpoints them once, so appointments, attendance, parties and invoices are read and
    joined a single time; ``persist`` keeps them cached (memory, spilling to disk) for a chain
    of loads, where lost partitions are recomputed from the sources.
    """
    segments = staging.member_segments(sources.gym_member, cfg)
    consults = staging.consultation_rows(
        sources.appointment, sources.attendance, segments, sources.club, cfg
    )
    sales = staging.staged_sales(
        sources.agreement, sources.agreement_party, sources.agreement_type,
        sources.agreement_status, sources.club, segments, sources.date_detail,
        sources.pt_invoice, cfg,
    )
    if materialize:
        consults, sales = checkpointed(consults), checkpointed(sales)
    if persist:
        consults = consults.persist(StorageLevel.MEMORY_AND_DISK)
        sales = sales.persist(StorageLevel.MEMORY_AND_DISK)
    scheduled = measures.scheduled_showed(consults, sources.date_detail, cfg)
    if persist:
        scheduled = scheduled.persist(StorageLevel.MEMORY_AND_DISK)
    return FunnelInputs(sources.club, sources.date_detail, consults, sales, scheduled)


def measure_groups(inputs: FunnelInputs, today: dt.date,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Groups of all four families and both segments for a load on ``today``, in wide form."""
    sales = staging.sales_as_of(inputs.sales, today)
    return measures.wide_groups(
        inputs.scheduled,
        measures.same_day_conversions(inputs.consults, sales, inputs.date_detail, cfg),
        measures.other_day_sales(inputs.consults, sales, cfg),
        measures.renewals(sales, cfg),
    )


def funnel_measures(inputs: FunnelInputs, today: dt.date,
                    cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The full funnel of every eligible club and settled month from the sources alone.

    Zeros where a family has no group; independent of any earlier fact.
    """
    spine = periods.month_spine(inputs.date_detail, inputs.club, today, cfg=cfg)
    return fact_ops.fill_measures(spine, measure_groups(inputs, today, cfg))


def refresh_fact(inputs: FunnelInputs, prior: DataFrame, today: dt.date, run_key: int,
                 cfg: FunnelConfig = DEFAULT_CONFIG,
                 target: tuple[dt.date, dt.date] | None | str = "auto") -> DataFrame:
    """The next fact: reseed the target month, restate all months, recompute the totals.

    The target month is reporting_month(today) unless given. Without one nothing is removed or
    added, but every row is still restated. Nothing here is filtered to the target month: the
    other-day and renewal rules and the restatement of old months need the full history.
    """
    if target == "auto":
        target = periods.target_month(inputs.date_detail, today, cfg)
    month_start = target[0] if target else None
    if month_start is not None:
        spine = periods.month_spine(inputs.date_detail, inputs.club, today, month_start, cfg)
    else:
        spine = None
    reseeded = fact_ops.replace_month(prior, spine, month_start, today, run_key) \
        if spine is not None else fact_ops.conform_fact(prior)
    merged = fact_ops.apply_measures(reseeded, measure_groups(inputs, today, cfg))
    return fact_ops.agreement_totals(merged)


class MonthlyLoad:
    """Runs monthly loads against one fact store, run log and error log.

    ``sources`` are the warehouse tables, or the folder that holds them. A folder is opened by the
    first run that needs it, so a missing or retyped column is logged as that run's failure.
    ``fact`` and ``run_log`` are versioned tables; the run log starts as a copy of the
    warehouse's task_run table. Every run publishes one fact version or none. A chain of runs
    is computed as one plan (see ``replay``) whenever that reproduces the runs one by one, and
    falls back to running them in sequence otherwise.
    """

    def __init__(self, spark: SparkSession, sources: Sources | str, root: str,
                 cfg: FunnelConfig = DEFAULT_CONFIG, inputs: FunnelInputs | None = None):
        self.spark = spark
        self._sources = sources
        self.cfg = cfg
        self.root = root.rstrip("/")
        self.fact = VersionedTable(spark, f"{self.root}/fact", FACT_SCHEMA)
        self.run_log = VersionedTable(spark, f"{self.root}/task_run", RUN_LOG_SCHEMA)
        self.error_log = AppendTable(spark, f"{self.root}/error_log", ERROR_LOG_SCHEMA)
        self._inputs = inputs
        self._fact_version = self.fact.latest_version()
        self._log_version = self.run_log.latest_version()

    @property
    def sources(self) -> Sources:
        if isinstance(self._sources, str):
            self._sources = warehouse_sources(self.spark, self._sources)
        return self._sources

    def open(self, run_key: int, end_time: dt.datetime | None = None) -> None:
        """Open the sources ahead of a run; if that fails, the run is logged as failed."""
        try:
            self.sources
        except Exception as exc:
            self.fail_run(run_key, exc, end_time)
            raise

    @property
    def inputs(self) -> FunnelInputs:
        if self._inputs is None:
            self._inputs = stage_inputs(self.sources, self.cfg, materialize=True, persist=True)
        return self._inputs

    @property
    def fact_version(self) -> int | None:
        return self._fact_version

    def served_fact(self) -> DataFrame:
        """The latest published fact, as readers see it."""
        return self.fact.read(self._fact_version)

    def current_run_log(self) -> DataFrame:
        if self._log_version is None:
            if isinstance(self._sources, str):
                return read_table(self.spark, self._sources, "task_run")
            return self._sources.task_run
        return self.run_log.read(self._log_version)

    def publish_fact(self, df: DataFrame, run_key: int | None,
                     before_commit: Callable[[int], None] | None = None) -> DataFrame:
        """Write ``df`` as the next version, check it, then commit it."""
        version = (self._fact_version or 0) + 1
        stored = self.fact.write_version(df, version, sort_by=("month_start", "club_key"))
        violations = fact_ops.fact_integrity_check(stored, self.sources.club, self.cfg)
        if not violations.isEmpty():
            raise FactIntegrityError(
                "new fact violates its constraints: "
                + ", ".join(sorted(r["rule"] for r in violations.select("rule").distinct().collect()))
            )
        if before_commit is not None:
            before_commit(version)
        self.fact.commit(version, run_key, None)
        self._fact_version = version
        return stored

    def reset(self, run_key: int | None = None) -> DataFrame:
        """Replace the fact with an empty typed table, losing its history."""
        return self.publish_fact(fact_ops.empty_fact(self.spark), run_key)

    def close_runs(self, closings: list[tuple[int, bool, str, DataFrame]],
                   end_time: dt.datetime | None) -> None:
        """Close control-log rows: (run_key, succeeded, error text, fact served afterwards).

        Rows missing from the log are not created; when none of the keys is present the log
        keeps its version.
        """
        if not closings:
            return
        log = self.current_run_log()
        keys = [k for k, _, _, _ in closings]
        present = {r["run_key"] for r in
                   log.where(F.col("run_key").isin(keys)).select("run_key").collect()}
        if not present:
            return
        end = end_time or dt.datetime.now()
        for run_key, ok, text, fact in closings:
            if run_key in present:
                log = run_audit(log, fact, run_key, ok, text, end, self.cfg)
        version = (self._log_version or 0) + 1
        self.run_log.write_version(log, version)
        self.run_log.commit(version, closings[-1][0], None)
        self._log_version = version

    def fail_run(self, run_key: int, exc: BaseException, end_time: dt.datetime | None) -> None:
        """Record a failed run: an error row, and its log row closed as failed."""
        self.error_log.append(error_record(self.spark, run_key, exc, cfg=self.cfg))
        self.close_runs([(run_key, False, str(exc), self.served_fact())], end_time)

    def run_sequential(self, today: dt.date, run_key: int,
                       end_time: dt.datetime | None = None,
                       before_commit: Callable[[int], None] | None = None) -> DataFrame:
        """One monthly load computed on its own from the served fact."""
        try:
            return self._load_alone(today, run_key, end_time, before_commit)
        except Exception as exc:
            self.fail_run(run_key, exc, end_time)
            raise

    def _load_alone(self, today: dt.date, run_key: int, end_time: dt.datetime | None,
                    before_commit: Callable[[int], None] | None) -> DataFrame:
        new = refresh_fact(self.inputs, self.served_fact(), today, run_key, self.cfg)
        published = self.publish_fact(new, run_key, before_commit)
        self.close_runs([(run_key, True, "", published)], end_time)
        return published

    def run(self, today: dt.date, run_key: int, end_time: dt.datetime | None = None,
            before_commit: Callable[[int], None] | None = None) -> DataFrame:
        """One monthly load on ``today``; returns the published fact.

        On failure nothing is published, readers keep the previous fact, an error row is
        appended, the run's log row is closed as failed, and the error is raised again.
        """
        return self.run_many([replay.Run(today, run_key)], end_time, before_commit)

    def run_many(self, runs: list[replay.Run], end_time: dt.datetime | None = None,
                 before_commit: Callable[[int], None] | None = None) -> DataFrame:
        """A chain of monthly loads, each publishing its own fact version, in order.

        All snapshots are computed and written by one plan; each is then checked and committed
        in run order. The first run that fails stops the chain as the sequential loads would:
        earlier runs stay published, the failed one is logged and its error raised.
        """
        if not runs:
            return self.served_fact()
        done = 0
        try:
            targets = replay.run_targets(self.spark, self.sources.date_detail, runs, self.cfg)
            targets = targets.persist()
            target_rows = targets.orderBy("run_idx").collect()
            prior = self.served_fact()
            prior_end = prior.agg(F.max("month_end")).first()[0]
            in_order = all(a.today <= b.today for a, b in zip(runs, runs[1:]))
            if in_order and replay.applies([r["target_start"] for r in target_rows], prior_end,
                                           runs[0].today):
                done, failure = self._replay(runs, targets, target_rows, prior, before_commit)
                self.close_runs([(runs[i].run_key, True, "", self.fact.read(
                    self._fact_version - done + i + 1)) for i in range(done)], end_time)
                if failure is not None:
                    raise failure
            else:
                for r in runs:
                    self._load_alone(r.today, r.run_key, end_time, before_commit)
                    done += 1
            targets.unpersist()
            return self.served_fact()
        except Exception as exc:
            self.fail_run(runs[min(done, len(runs) - 1)].run_key, exc, end_time)
            raise

    def _key_bases(self, targets: DataFrame, target_rows, prior: DataFrame) -> dict[int, int]:
        counts = {r["run_idx"]: r["n"] for r in
                  replay._new_rows(self.sources.club, targets, self.cfg)
                  .groupBy("run_idx").agg(F.count(F.lit(1)).alias("n")).collect()}
        inserting = [r["run_idx"] for r in target_rows if counts.get(r["run_idx"], 0) > 0]
        if not inserting:
            return {}
        first = inserting[0]
        earlier = [r["target_start"] for r in target_rows
                   if r["run_idx"] < first and r["target_start"] is not None]
        alive = prior
        if earlier:
            alive = prior.where(~F.col("month_start").isin(earlier)
                                | F.col("month_start").isNull())
        base = alive.agg(F.coalesce(F.max("fact_key"), F.lit(0))).first()[0]
        bases, total = {}, 0
        for r in target_rows:
            i = r["run_idx"]
            bases[i] = base + total
            total += counts.get(i, 0)
        return bases

    def _replay(self, runs, targets, target_rows, prior,
                before_commit) -> tuple[int, BaseException | None]:
        """Compute, check and commit all runs; how many were committed, and what stopped the next."""
        cfg = self.cfg
        n = len(runs)
        rows = replay.row_lifetimes(self.spark, prior, self.sources.club, targets,
                                    self._key_bases(targets, target_rows, prior), n, cfg)
        groups = replay.replay_groups(self.inputs, [r.today for r in runs], cfg)
        snaps = replay.replay_snapshots(rows, groups, n)
        base_version = self._fact_version or 0
        self.fact.write_versions(
            snaps.withColumn("version", F.col("run_idx") + F.lit(base_version)), "version",
            sort_by=("month_start", "club_key"),
        )
        written = self.fact.read_versions(base_version + 1, base_version + n)
        bad = fact_ops.fact_integrity_check(written, self.sources.club, cfg, by=("version",))
        bad_versions = sorted({r["version"] for r in
                               bad.select("version").distinct().collect()})
        failure: BaseException | None = None
        good = n
        if bad_versions:
            good = bad_versions[0] - base_version - 1
            failure = FactIntegrityError("new fact violates its constraints")
        if before_commit is not None:
            for i in range(1, good + 1):
                try:
                    before_commit(base_version + i)
                except Exception as exc:
                    failure, good = exc, i - 1
                    break
        self.fact.commit_many([(base_version + i, runs[i - 1].run_key, None)
                               for i in range(1, good + 1)])
        if good:
            self._fact_version = base_version + good
        return good, failure

    def release(self) -> None:
        if self._inputs is not None:
            self._inputs.release()


def month_run_date(month_start: dt.date, cfg: FunnelConfig = DEFAULT_CONFIG) -> dt.date:
    """The first day a load targets ``month_start``: its last day plus the settling period."""
    nxt = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1) + dt.timedelta(days=cfg.settle_days)


def month_index(month_start: dt.date, cfg: FunnelConfig = DEFAULT_CONFIG) -> int:
    """1 for the history start month, 2 for the next, and so on."""
    start = cfg.history_start
    return (month_start.year - start.year) * 12 + month_start.month - start.month + 1


def history_months(date_detail: DataFrame, today: dt.date, after: dt.date | None = None,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """Settled months as of ``today`` (after ``after`` if given), oldest first.

    The list is bounded by the calendar's months, so it is brought to the driver to order the
    sequential loads.
    """
    months = periods.settled_months(date_detail, today, cfg)
    if after is not None:
        months = months.where(F.col("month_start") > F.lit(after))
    return [r["month_start"] for r in months.orderBy("month_start").collect()]


def run_months(load: MonthlyLoad, months: list[dt.date], run_key_base: int,
               cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the monthly load once per month, in order, each on its first settled day.

    Month m's run gets key ``run_key_base + month_index(m)``. Returns the last published fact.
    """
    runs = [replay.Run(month_run_date(m, cfg), run_key_base + month_index(m, cfg))
            for m in months]
    return load.run_many(runs)


def missing_months(load: MonthlyLoad, today: dt.date,
                   cfg: FunnelConfig = DEFAULT_CONFIG) -> list[dt.date]:
    """Settled months after the fact's latest loaded month, oldest first."""
    last = load.served_fact().agg(F.max("month_start")).first()[0]
    return history_months(load.sources.date_detail, today, last, cfg)
