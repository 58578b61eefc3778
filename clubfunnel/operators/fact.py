"""Maintenance of the fact table: reseeding a month, merging measures, totals, checks, view.

The fact holds one row per club and month (clubs x months, small next to the sources). Since
Parquet is immutable, the month's delete and the in-place updates a database would do are
expressed as one DataFrame plan from the previous fact to the next, written as a new version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubfunnel.config import DEFAULT_CONFIG, FunnelConfig, PPV, SEGMENTS, STD
from clubfunnel.operators.measures import FAMILIES, fact_column
from clubfunnel.operators.sequences import number_rows
from clubfunnel.operators.staging import checkpointed, partitions_of
from clubfunnel.schemas import FACT_COLUMNS, FACT_SCHEMA, MEASURES, VIEW_COLUMNS


def empty_fact(spark: SparkSession) -> DataFrame:
    """An empty fact table with its declared types."""
    return spark.createDataFrame([], FACT_SCHEMA)


def conform_fact(df: DataFrame) -> DataFrame:
    """Columns of the fact in declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA])


def stamp_rows(new_rows: DataFrame, prior: DataFrame, today: dt.date,
               run_key: int) -> DataFrame:
    """Fact rows for new club-months: surrogate keys after the prior maximum, zero measures.

    The keys continue from the largest fact_key of ``prior`` (0 when it has none), numbered in
    (month_start, club_key) order. The prior maximum is a one-row aggregate, joined without a
    shuffle.
    """
    max_key = prior.agg(F.coalesce(F.max("fact_key"), F.lit(0)).alias("max_key"))
    numbered = number_rows(
        new_rows.select("club_key", "club_number", "month_start", "month_end"),
        ["month_start", "club_key"], "number", partitions_of(new_rows), checkpointed)
    return conform_fact(
        numbered.join(F.broadcast(max_key), how="cross")
        .select(
            (F.col("max_key") + F.col("number")).alias("fact_key"),
            "club_key", "club_number", "month_start", "month_end",
            *[F.lit(0).alias(m) for m in MEASURES],
            F.lit(today).cast("timestamp_ntz").alias("created_date"),
            F.lit(run_key).cast("bigint").alias("created_by"),
        )
    )


def replace_month(prior: DataFrame, spine: DataFrame, month_start: dt.date | None,
                  today: dt.date, run_key: int) -> DataFrame:
    """Drop the target month from the fact and insert fresh zero-measure rows for it.

    ``spine`` holds the eligible clubs of the target month. Rows of other months stay as they
    are, including rows with a NULL month; a club no longer eligible loses only its target-month
    row. With no target month the fact is returned unchanged.
    """
    prior = conform_fact(prior)
    if month_start is None:
        return prior
    kept = prior.where(~F.col("month_start").eqNullSafe(F.lit(month_start)))
    fresh = stamp_rows(spine.where(F.col("month_start") == F.lit(month_start)), prior,
                       today, run_key)
    return kept.unionByName(fresh)


def apply_measures(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge measure groups into the fact, in every month.

    ``groups`` is wide_groups' output. For each fact row and each family and segment, a group
    with the same club_key and month_start overwrites the family's columns (zero included);
    without one the old values stay. Groups without a fact row are dropped, and totals are left
    alone. A left join keeps one output row per fact row.
    """
    merged = conform_fact(fact).alias("f").join(
        groups.alias("g"), ["club_key", "month_start"], "left"
    )
    out = {c: F.col(f"f.{c}") for c in FACT_COLUMNS if c not in ("club_key", "month_start")}
    out["club_key"] = F.col("club_key")
    out["month_start"] = F.col("month_start")
    for family, cols in FAMILIES.items():
        for segment in SEGMENTS:
            present = F.coalesce(F.col(f"g.has_{family}_{segment}"), F.lit(False))
            for c in cols:
                if segment == PPV and c == "same_day_members":
                    continue
                name = fact_column(c, segment)
                out[name] = F.when(present, F.col(f"g.{name}").cast("int")).otherwise(
                    F.col(f"f.{name}")
                )
    return merged.select(*[out[c].alias(c) for c in FACT_COLUMNS])


def agreement_totals(fact: DataFrame) -> DataFrame:
    """Total agreements per segment: the sum of the stored same-day, other-day and renewed values.

    Recomputed on every row, also where the measures were not restated. The three families
    overlap, so one agreement can add up to 3.
    """
    return fact.withColumns({
        "total": F.col("same_day") + F.col("other_day") + F.col("renewed"),
        "total_ppv": F.col("same_day_ppv") + F.col("other_day_ppv") + F.col("renewed_ppv"),
    })


def fact_integrity_check(fact: DataFrame, club: DataFrame,
                         cfg: FunnelConfig = DEFAULT_CONFIG,
                         by: tuple[str, ...] = ()) -> DataFrame:
    """One row per violation of the fact's keys and references; a clean fact gives none.

    Rules: 'null_key' (a row without fact_key), 'duplicate_key' (once per fact_key held by
    several rows, with the repeat count), 'orphan_club' (a non-NULL club_key missing from the
    club table) and 'club_number_too_long'. With ``by``, several facts stacked in one frame
    (such as the versions of a chain of loads) are checked separately, keyed by those columns.
    """
    keys = [F.col(c) for c in by]
    null_key = fact.where(F.col("fact_key").isNull()).select(
        *keys, F.lit("null_key").alias("rule"), "fact_key", "club_key",
        F.lit(1).cast("bigint").alias("rows"),
    )
    duplicate = (
        fact.where(F.col("fact_key").isNotNull())
        .groupBy(*by, "fact_key").agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(*keys, F.lit("duplicate_key").alias("rule"), "fact_key",
                F.lit(None).cast("bigint").alias("club_key"), "rows")
    )
    orphan = (
        fact.where(F.col("club_key").isNotNull())
        .join(club.select("club_key"), "club_key", "left_anti")
        .select(*keys, F.lit("orphan_club").alias("rule"), "fact_key", "club_key",
                F.lit(1).cast("bigint").alias("rows"))
    )
    too_long = fact.where(F.length("club_number") > cfg.max_club_number_length).select(
        *keys, F.lit("club_number_too_long").alias("rule"), "fact_key", "club_key",
        F.lit(1).cast("bigint").alias("rows"),
    )
    return reduce(DataFrame.unionByName, [null_key, duplicate, orphan, too_long])


def funnel_view(fact: DataFrame, name: str | None = None) -> DataFrame:
    """The reporting view: the sixteen business columns of every fact row, unfiltered.

    With ``name``, the projection is also registered as a temporary view of that name.
    """
    view = fact.select(*VIEW_COLUMNS)
    if name:
        view.createOrReplaceTempView(name)
    return view


def fill_measures(spine: DataFrame, groups: DataFrame) -> DataFrame:
    """Funnel figures of every spine row from the groups alone, 0 where a family has none."""
    values = [c for c in MEASURES if not c.startswith("total")]
    joined = spine.join(groups, ["club_key", "month_start"], "left")
    return agreement_totals(joined.select(
        "club_key", "club_number", "month_start", "month_end",
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in values],
        F.lit(0).alias("total"), F.lit(0).alias("total_ppv"),
    )).select("club_key", "club_number", "month_start", "month_end", *MEASURES)


def restatement_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every measure value that changed, appeared or disappeared between two fact snapshots.

    Rows are matched on (club_key, month_start) with a full outer join; each snapshot is first
    unpivoted to one row per measure, so a NULL compares unequal to any number.
    """
    def long(df: DataFrame, value: str) -> DataFrame:
        return df.select(
            "club_key", "month_start", F.lit(True).alias(f"in_{value}"),
            F.explode(F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).cast("int").alias("v"))
                for m in MEASURES
            ])).alias("m"),
        ).select("club_key", "month_start", f"in_{value}", "m.measure",
                 F.col("m.v").alias(value))

    joined = long(before, "old_value").join(
        long(after, "new_value"), ["club_key", "month_start", "measure"], "full"
    )
    return joined.where(
        F.col("in_old_value").isNull() | F.col("in_new_value").isNull()
        | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    ).select("club_key", "month_start", "measure", "old_value", "new_value")


def fact_month_gaps(fact: DataFrame, spine: DataFrame) -> DataFrame:
    """Spine months whose fact club-months differ from the spine's clubs.

    F rows outside the spine's months are ignored. missing_clubs counts spine clubs without a
    fact row in the month, extra_clubs distinct fact clubs absent from the spine.
    """
    months = spine.select("month_start").distinct()
    fact_rows = fact.join(F.broadcast(months), "month_start", "left_semi")
    spine_keys = spine.select("month_start", "club_key").distinct().withColumn("in_spine", F.lit(True))
    fact_keys = (fact_rows.where(F.col("club_key").isNotNull())
                 .select("month_start", "club_key").distinct()
                 .withColumn("in_fact", F.lit(True)))
    keys = spine_keys.join(fact_keys, ["month_start", "club_key"], "full")
    per_month = keys.groupBy("month_start").agg(
        F.sum((F.col("in_spine") & F.col("in_fact").isNull()).cast("long")).alias("missing_clubs"),
        F.sum((F.col("in_fact") & F.col("in_spine").isNull()).cast("long")).alias("extra_clubs"),
    )
    spine_counts = spine.groupBy("month_start").agg(F.count(F.lit(1)).alias("spine_clubs"))
    fact_counts = fact_rows.groupBy("month_start").agg(F.count(F.lit(1)).alias("fact_rows"))
    return (
        spine_counts.join(per_month, "month_start")
        .join(fact_counts, "month_start", "left")
        .where((F.col("missing_clubs") > 0) | (F.col("extra_clubs") > 0))
        .select("month_start", "spine_clubs",
                F.coalesce(F.col("fact_rows"), F.lit(0)).alias("fact_rows"),
                "missing_clubs", "extra_clubs")
    )
