"""A chain of monthly loads computed as one plan.

Running the load once per month re-derives every measure from the sources each time, so a
backfill of N months costs N full passes. The result of the chain is nevertheless a simple
function of the run dates, which this module computes in one pass:

* Which rows exist after run j, their keys and audit stamps, follow from the runs' target
  months and the spine of each target month (one small table for all runs).
* Scheduled and showed groups do not depend on the run date at all.
* Same-day and other-day groups of a month only involve sales of that month, which every run
  that holds the month already sees in full (a month is loaded only after it has ended). They
  are therefore the same in every run that can restate the row.
* Renewal groups do change between runs: a sale sold later can start earlier and become the
  preceding sale of an older one. One pass over each member's ordered sales lists, for every sale,
  the sales that precede it in some run, with the runs in which they do: nearly always one.

A row of month m keeps, per measure family, the value of the latest run (since the row was
created) in which the family's group existed, or its initial value (0 for new rows) when none
did; totals are the sums of the stored values. This matches the sequential load exactly when
each month is targeted at most once and no prior fact row lies in a month that ends after the
first run date; ``applies`` tells whether that holds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfunnel.config import DEFAULT_CONFIG, PPV, SEGMENTS, STD, FunnelConfig
from clubfunnel.operators import measures, periods, staging
from clubfunnel.operators.fact import conform_fact
from clubfunnel.operators.sequences import number_rows, predecessors
from clubfunnel.schemas import FACT_COLUMNS, MEASURES

RUN_SCHEMA = T.StructType([
    T.StructField("run_idx", T.IntegerType()),
    T.StructField("today", T.DateType()),
    T.StructField("run_key", T.LongType()),
])


@dataclass(frozen=True)
class Run:
    today: dt.date
    run_key: int


def run_targets(spark: SparkSession, date_detail: DataFrame, runs: list[Run],
                cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per run: its index (1, 2, ...), date, key and target month (NULL when none)."""
    runs_df = spark.createDataFrame(
        [(i + 1, r.today, r.run_key) for i, r in enumerate(runs)], RUN_SCHEMA
    )
    months = (
        date_detail.where(F.col("first_day_of_month") >= F.lit(cfg.history_start))
        .select(F.col("first_day_of_month").alias("month_start"),
                F.col("last_day_of_month").alias("month_end"))
        .distinct()
    )
    settled = runs_df.join(
        F.broadcast(months),
        (F.col("month_start") <= F.col("today"))
        & (F.datediff(F.col("today"), F.col("month_end")) >= cfg.settle_days),
        "left",
    )
    best = settled.groupBy("run_idx", "today", "run_key").agg(
        F.max(F.struct("month_start", "month_end")).alias("t")
    )
    return best.select(
        "run_idx", "today", "run_key",
        F.col("t.month_start").alias("target_start"), F.col("t.month_end").alias("target_end"),
    )


def applies(targets: list[tuple], prior_last_month_end: dt.date | None,
            first_today: dt.date) -> bool:
    """Whether the one-pass plan reproduces the sequential loads for these runs."""
    months = [t for t in targets if t is not None]
    if len(months) != len(set(months)):
        return False
    return prior_last_month_end is None or prior_last_month_end <= first_today


def _new_rows(club: DataFrame, targets: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """The spine rows each run inserts, with the run's index and stamps."""
    tgt = targets.where(F.col("target_start").isNotNull())
    return (
        periods.eligible_clubs(club, cfg)
        .select("club_key", "club_id", "close_date")
        .join(F.broadcast(tgt), how="cross")
        .where(F.col("target_start") <= F.coalesce(F.col("close_date"), F.col("today")))
        .select(
            "run_idx", "run_key", "today", "club_key",
            F.col("club_id").alias("club_number"),
            F.col("target_start").alias("month_start"),
            F.col("target_end").alias("month_end"),
        )
        .dropDuplicates(["run_idx", "club_key"])
    )


def row_lifetimes(spark: SparkSession, prior: DataFrame, club: DataFrame,
                  targets: DataFrame, key_base: dict[int, int], n_runs: int,
                  cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every fact row that exists after some run, with ``born`` and ``died`` run indexes.

    A row exists in the snapshots born <= j < died. Prior rows are born at 0 and die at the
    first run targeting their month; inserted rows are born at their run and never die. The
    ``init_*`` columns hold the values a family keeps while no group restates it.
    """
    bases = spark.createDataFrame(
        [(i, b) for i, b in key_base.items()] or [(0, 0)],
        "run_idx int, key_base int",
    )
    numbered = number_rows(_new_rows(club, targets, cfg), ["month_start", "club_key"], "number",
                           staging.partitions_of(club), staging.checkpointed, keys=("run_idx",))
    new = (
        numbered.join(F.broadcast(bases), "run_idx")
        .withColumn("fact_key", F.col("key_base") + F.col("number"))
        .select(
            F.col("fact_key").cast("int").alias("fact_key"), "club_key", "club_number",
            "month_start", "month_end",
            *[F.lit(0).alias(f"init_{m}") for m in MEASURES],
            F.col("today").cast("timestamp_ntz").alias("created_date"),
            F.col("run_key").alias("created_by"),
            F.col("run_idx").alias("born"), F.lit(n_runs + 1).alias("died"),
        )
    )
    deaths = targets.where(F.col("target_start").isNotNull()).groupBy(
        F.col("target_start").alias("month_start")
    ).agg(F.min("run_idx").alias("died"))
    old = (
        conform_fact(prior)
        .join(F.broadcast(deaths), "month_start", "left")
        .select(
            "fact_key", "club_key", "club_number", "month_start", "month_end",
            *[F.col(m).alias(f"init_{m}") for m in MEASURES],
            "created_date", "created_by",
            F.lit(0).alias("born"),
            F.coalesce(F.col("died"), F.lit(n_runs + 1)).alias("died"),
        )
        .where(F.col("died") > 1)
    )
    return old.unionByName(new)


def renewal_runs(sales: DataFrame, todays: list[dt.date],
                 cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Renewal groups of every run, as arrays indexed by run.

    One row per (segment, club_key, month_start): ``ren_exists[i]`` tells whether run i+1 has a
    renewal group there and ``ren_count[i]`` holds its count of distinct agreements. Run i's
    preceding sale is the last earlier row already sold on run i's date. ``todays`` ascend.
    """
    n = len(todays)
    # The first run that sees the sale; sales after the last run never count.
    since = F.size(F.filter(F.array(*map(F.lit, todays)), lambda today: today < F.col("sale_day"))) + 1
    seen = sales.where(F.col("sale_day") <= F.lit(todays[-1])).withColumns({
        "since": since, "expires": F.to_date("expiry")})
    looked = predecessors(seen, ["segment", "customer_key"], list(staging.SALE_ORDER), "since",
                          "expires", n, staging.partitions_of(sales), staging.checkpointed)
    in_grace = F.filter("before", lambda b: F.col("sale_date") <= F.last_day(
        F.add_months(b["value"], cfg.renewal_grace_months)))
    spans = looked.select(*measures.GROUP_KEY, "agreement_id", F.explode(in_grace).alias("b"))
    # An agreement counts once a run, so its spans are joined before runs are counted.
    runs = F.flatten(F.collect_set(F.sequence("b.first", "b.last")))
    agreements = spans.groupBy(*measures.GROUP_KEY, "agreement_id").agg(runs.alias("runs"))
    changes = F.concat(
        F.transform(F.array_except("runs", F.transform("runs", lambda i: i + 1)),
                    lambda i: F.struct(i.alias("run"), F.lit(1).alias("by"))),
        F.transform(F.array_except(F.transform("runs", lambda i: i + 1), F.col("runs")),
                    lambda i: F.struct(i.alias("run"), F.lit(-1).alias("by"))),
        F.array(F.struct(F.lit(1).alias("run"), F.lit(0).alias("by"))))
    per_run = agreements.select(
        *measures.GROUP_KEY, F.col("agreement_id").isNotNull().cast("int").alias("has_id"),
        F.explode(changes).alias("c"),
    ).groupBy(*measures.GROUP_KEY, "c.run").agg(
        F.sum("c.by").alias("rows"), F.sum(F.col("c.by") * F.col("has_id")).alias("agreements"))
    # From one change to the next, the counts stay.
    by_run = Window.partitionBy(*measures.GROUP_KEY).orderBy("run")
    steps = per_run.select(
        *measures.GROUP_KEY, "run", (F.lead("run", 1, n + 1).over(by_run) - F.col("run")).alias("length"),
        (F.sum("rows").over(by_run) > 0).alias("exists"), F.sum("agreements").over(by_run).alias("count"))
    groups = steps.where(F.col("run") <= n).groupBy(*measures.GROUP_KEY).agg(
        F.sort_array(F.collect_list(F.struct("run", "length", "exists", "count"))).alias("steps"))
    return groups.select(*measures.GROUP_KEY, *[
        F.flatten(F.transform("steps", lambda s: F.array_repeat(s[name], s["length"].cast("int")))).alias(f"ren_{name}")
        for name in ("exists", "count")])


def replay_groups(inputs, todays: list[dt.date], cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Groups of all families for a chain of runs, one row per (club_key, month_start)."""
    last_sales = staging.sales_as_of(inputs.sales, max(todays))
    fixed = measures.wide_groups(
        inputs.scheduled,
        measures.same_day_conversions(inputs.consults, last_sales, inputs.date_detail, cfg),
        measures.other_day_sales(inputs.consults, last_sales, cfg),
        None,
    )
    ren = renewal_runs(inputs.sales, todays, cfg)
    ren_wide = ren.groupBy("club_key", "month_start").agg(*[
        expr
        for seg in SEGMENTS
        for expr in (
            F.max(F.when(F.col("segment") == seg, F.col("ren_exists"))).alias(f"ren_exists_{seg}"),
            F.max(F.when(F.col("segment") == seg, F.col("ren_count"))).alias(f"ren_count_{seg}"),
        )
    ])
    return fixed.join(ren_wide, ["club_key", "month_start"], "full")


def _latest_value(exists: Column, counts: Column, first: Column, last: Column,
                  init: Column) -> Column:
    """Value of the latest run in [first, last] whose group exists, else ``init``."""
    hits = F.filter(F.sequence(first, last),
                    lambda i: F.coalesce(F.element_at(exists, i), F.lit(False)))
    latest = F.array_max(hits)
    return F.when(latest.isNotNull(), F.element_at(counts, latest).cast("int")).otherwise(init)


def replay_snapshots(rows: DataFrame, groups: DataFrame, n_runs: int,
                     last_only: bool = False) -> DataFrame:
    """The fact after each run j, with a ``run_idx`` column (or only after the last run)."""
    joined = rows.join(groups, ["club_key", "month_start"], "left")
    first_run = F.greatest(F.col("born"), F.lit(1))
    last_alive = F.least(F.col("died") - 1, F.lit(n_runs))
    if last_only:
        snaps = joined.where(F.col("died") > n_runs).withColumn("run_idx", F.lit(n_runs))
    else:
        snaps = joined.withColumn("run_idx", F.explode(F.sequence(first_run, last_alive)))
    snaps = snaps.where(F.col("run_idx") >= first_run)
    out = {}
    for family, cols in measures.FAMILIES.items():
        for seg in SEGMENTS:
            for c in cols:
                if seg == PPV and c == "same_day_members":
                    continue
                name = measures.fact_column(c, seg)
                init = F.col(f"init_{name}")
                if family == "renewed":
                    out[name] = _latest_value(F.col(f"ren_exists_{seg}"), F.col(f"ren_count_{seg}"),
                                              first_run, F.col("run_idx"), init)
                else:
                    present = F.coalesce(F.col(f"has_{family}_{seg}"), F.lit(False))
                    out[name] = F.when(present, F.col(name).cast("int")).otherwise(init)
    out["total"] = out["same_day"] + out["other_day"] + out["renewed"]
    out["total_ppv"] = out["same_day_ppv"] + out["other_day_ppv"] + out["renewed_ppv"]
    cols = [out[c].alias(c) if c in out else F.col(c) for c in FACT_COLUMNS]
    return snaps.select(F.col("run_idx"), *cols)
