"""Look-backs against plain statements, with one key holding most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from clubfunnel.operators.sequences import carry_last, number_rows, predecessors


def test_carry_last_matches_window(spark):
    rng = random.Random(7)
    # Made-up rows: key 1 holds most of them, values are NULL about a third of the time.
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 60)
        value = None if rng.random() < 0.33 else rng.randint(0, 1000)
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k long, pos long, v long")
    items = {"prev_v": F.col("v"), "prev_row": F.struct("pos", "v")}
    got = carry_last(df, ["k"], ["pos"], items, 8,
                     lambda d: d.checkpoint(eager=True),
                     sums={"before": F.lit(1), "v_before": F.coalesce("v", F.lit(0))})
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.last("v", ignorenulls=True).over(w).alias("prev_v"),
                     F.last(F.struct("pos", "v"), ignorenulls=True).over(w).alias("prev_row"),
                     F.coalesce(F.sum(F.lit(1)).over(w), F.lit(0)).alias("before"),
                     F.coalesce(F.sum(F.coalesce("v", F.lit(0))).over(w), F.lit(0))
                     .alias("v_before"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    ranged = df.repartitionByRange(8, "k", "pos").select("k", F.spark_partition_id().alias("p"))
    hot_chunks = ranged.where("k = 1").select("p").distinct().count()
    assert hot_chunks > 1


def test_predecessors_at_every_step(spark):
    rng = random.Random(8)
    # Made-up rows: key 1 holds most of them; later rows often appear earlier.
    rows = [(1 if rng.random() < 0.6 else rng.choice([None, *range(2, 40)]), i, rng.randint(1, 12),
             rng.choice([None, i])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, pos long, since int, v long").repartition(5)
    out = predecessors(df, ["k"], ["pos"], "since", "v", 10, 8, lambda d: d.checkpoint(eager=True))
    got = {r["pos"]: {i: b["value"] for b in r["before"] for i in range(b["first"], b["last"] + 1)}
           for r in out.collect()}
    for k, pos, since, _ in rows:
        earlier = [r for r in rows[:pos] if r[0] == k]
        want = {}
        for step in range(since, 11):
            there = [r for r in earlier if r[2] <= step]
            if there:
                want[step] = there[-1][3]
        assert got[pos] == want
    assert out.select(F.max(F.size("before"))).first()[0] <= 11


def test_numbers_run_through_all_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("pos"), (F.col("id") % 3).alias("k"))
    store = lambda d: d.checkpoint(eager=True)
    out = number_rows(df, ["pos"], "n", 8, store)
    assert sorted((r["n"], r["pos"]) for r in out.collect()) == [(i + 1, i) for i in range(1000)]
    each = number_rows(df, ["pos"], "n", 8, store, keys=("k",)).collect()
    for k in range(3):
        mine = sorted((r["pos"], r["n"]) for r in each if r["k"] == k)
        assert [n for _, n in mine] == [*range(1, len(mine) + 1)]
    assert number_rows(df.limit(0), ["pos"], "n", 8, store).count() == 0
