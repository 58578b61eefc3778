"""Mixing sources to target sizes by entropy balancing.

Each document gets a rate between 0 and a largest number of copies. Among all rates that meet
every source's target, entropy balancing picks those closest to one copy each: their odds are an
exponential function of the document's size. One number per source, its tilt, fixes them all; it
is found by Newton steps on sums over documents, for all sources in parallel.

Rates become whole copies at random, which evens out among many documents but not for a text that
makes up much of its source. The few such texts are rounded first, one after another, and the
others are then balanced for what is left of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubfunnel.llm.texts import bind, free_name, stored, word_count

STEPS = 60      # of Newton's method; each source needs fewer
BINS = 64       # size classes per doubling of the size, of which a source has some hundreds at most
ROUNDINGS = 64  # random roundings of all rates to try
LARGE = 1 / 200  # share of its source from which on a document is rounded by itself


def capped_targets(sources: DataFrame, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` with ``target``: ``total_share`` of all sizes, dealt by weight.

    ``sources`` has one row per source with ``source_size`` and ``weight``. No target exceeds
    ``most`` times its source's size; what a source cannot take goes to the others by weight.
    Sources fill up in the order of their limit per unit of weight, so one pass in that order
    finds who is full. The table has one row per source and is small enough for one task.
    """
    if total_share > most:
        raise ValueError("the sources cannot supply more than `most` times their size")
    everything = Window.partitionBy()
    limit = F.col("source_size") * most
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * total_share
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    filled = sources.withColumn("limit", limit).withColumn("level", level).withColumn(
        "full", F.col("limit") <= F.col("weight") * F.col("level"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return filled.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(
        F.least("limit", F.col("weight") * level))).drop("limit", "level", "full")


def _tilted(size: Column, tilt: Column, scale: Column, most: float) -> Column:
    """Copies to expect of a document: most / (1 + exp(-tilt * size))."""
    return most / (1 + F.exp(-tilt * size / scale))


def solve_tilts(rows: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with each source's ``tilt`` and ``scale``.

    ``rows`` has a document's ``place`` (its source's number) and ``size``. Rates depend on nothing
    else, so documents are first summed up by classes of nearly equal size. The sum of words times
    rates is concave in the tilt on the side where the solution lies, so steps from 0 never
    overshoot.
    """
    bins = rows.where("size > 0").groupBy(
        "place", F.floor(F.log2("size") * BINS).alias("bin")).agg(
        F.sum("size").alias("words"), F.avg("size").alias("size"))
    sources = bins.groupBy("place").agg(
        F.sort_array(F.collect_list(F.struct("size", "words"))).alias("bins"),
        (F.sum("words") / F.sum(F.col("words") / F.col("size"))).alias("scale"))
    target, scale = F.col("target"), F.col("scale")

    def step(tilt: Column, _: Column) -> Column:
        def add(total: Column, b: Column) -> Column:
            rate = _tilted(b["size"], tilt, scale, most)
            return F.struct(
                (total["now"] + b["words"] * rate).alias("now"),
                (total["slope"] + b["words"] * b["size"] / scale * rate * (1 - rate / most)).alias("slope"))

        zero = F.struct(F.lit(0.0).alias("now"), F.lit(0.0).alias("slope"))
        return bind(F.aggregate("bins", zero, add), lambda sums: tilt + F.when(
            sums["slope"] > 0, (target - sums["now"]) / sums["slope"]).otherwise(0.0))

    solved = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.lit(0.0), step)
    partial = (target > 0) & (target < F.col("source_size") * most * (1 - 1e-9))
    return targets.join(sources, "place", "left").withColumn(
        "tilt", F.when(partial, solved)).drop("bins")


def _copies(size: Column, key: Column, rounding: Column, most: float, plan: str = "") -> Column:
    """The rate rounded up or down, at random by the document's key and the rounding's number.

    Sources without a tilt give all they can, or nothing. ``plan`` stands before the columns' names.
    """
    target, tilt, scale = (F.col(plan + name) for name in ("target", "tilt", "scale"))
    rate = F.coalesce(_tilted(size, tilt, scale, most), F.when(target > 0, most).otherwise(0.0))
    return F.floor(rate + F.pmod(F.xxhash64(key, rounding), F.lit(1 << 32)) / float(1 << 32))


def fix_large(rows: DataFrame, tilts: DataFrame, most: float) -> DataFrame:
    """What large documents leave to the others: each source's ``target`` and ``source_size`` for them.

    ``fixed`` lists the large documents' keys and copies. From the largest on, each is rounded to the
    nearest number of copies after adding what the ones before it were rounded off. There are less
    than 1 / ``LARGE`` of them in a source.
    """
    rate = F.coalesce(_tilted(F.col("size"), F.col("tilt"), F.col("scale"), most),
                      F.when(F.col("target") > 0, most).otherwise(0.0))
    large = rows.join(tilts, "place").where(F.col("size") > F.col("source_size") * LARGE).select(
        "place", "key", "size", rate.alias("rate")).groupBy("place", "key", "size", "rate").agg(
        (F.count(F.lit(1)) * F.col("size")).alias("words"))

    def add(done: Column, doc: Column) -> Column:
        wanted = doc["rate"] + done["left"] / doc["words"]
        return bind(F.greatest(F.lit(0.0), F.least(F.lit(most), F.round(wanted))), lambda copies: F.struct(
            ((wanted - copies) * doc["words"]).alias("left"),
            (done["taken"] + copies * doc["words"]).alias("taken"),
            F.concat(done["fixed"], F.array(F.struct(doc["key"].alias("key"), copies.alias("copies")))).alias("fixed")))

    none = F.array().cast("array<struct<key:bigint,copies:double>>")
    start = F.struct(F.lit(0.0).alias("left"), F.lit(0.0).alias("taken"), none.alias("fixed"))
    docs = F.sort_array(F.collect_list(F.struct("words", "key", "rate")), asc=False)
    done = large.groupBy("place").agg(docs.alias("docs"), F.sum("words").alias("words")).select(
        "place", "words", F.aggregate("docs", start, add).alias("done"))
    rest = F.col("source_size") - F.coalesce("words", F.lit(0))
    return tilts.drop("tilt", "scale").join(done, "place", "left").select(
        "place", "source", F.greatest(F.lit(0.0), F.least(
            rest * most, F.col("target") - F.coalesce("done.taken", F.lit(0.0)))).alias("target"),
        rest.alias("source_size"), F.coalesce("done.fixed", none).alias("fixed"))


def best_roundings(rows: DataFrame, tilts: DataFrame, most: float) -> DataFrame:
    """``tilts`` with the number of the ``rounding`` that brings each source nearest its target."""
    words = [F.sum(F.col("size") * _copies(F.col("size"), F.col("key"), F.lit(i), most)).alias(f"words{i}")
             for i in range(ROUNDINGS)]
    sums = rows.join(tilts, "place").groupBy("place").agg(*words)
    misses = F.array(*[F.struct(F.abs(F.col("target") - F.col(f"words{i}")), F.lit(i).alias("rounding"))
                       for i in range(ROUNDINGS)])
    return tilts.join(sums, "place").withColumn(
        "rounding", F.array_min(misses)["rounding"]).select(*tilts.columns, "rounding")


def mix_sources(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", most: int = 2) -> DataFrame:
    """``docs`` with ``size`` in words, ``source_size``, ``target`` and ``copies`` (0 to ``most``).

    ``targets`` has one row per ``source`` (null is a source like any other) with ``source_size``
    and ``target``, both in words. The words of all copies of a source come as near its target as
    its documents allow. The result depends on the rows alone, so reruns agree. Texts that are null
    or have no words have size 0. Columns of these names are replaced.
    """
    key = free_name(docs, "key_")
    numbered = stored(targets.select("source", "source_size", "target").withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mix-targets")
    sized = docs.withColumns({
        "size": word_count(F.col(text_col)), key: F.xxhash64(id_col, text_col, source_col)})
    small = stored(sized.select(
        F.col(source_col).alias("name"), "size", F.col(key).alias("key")).join(
        numbered, F.col("name").eqNullSafe(F.col("source"))).select("place", "key", "size"),
        "mix-sizes")
    tilts = stored(solve_tilts(small, numbered, float(most)), "mix-tilts")
    rest = stored(fix_large(small, tilts, float(most)), "mix-rest")
    others = small.join(rest.select("place", "fixed"), "place").where(
        ~F.exists("fixed", lambda f: f["key"] == F.col("key"))).select("place", "key", "size")
    tilts = stored(solve_tilts(others, rest, float(most)), "mix-rest-tilts")
    best = best_roundings(others, tilts, float(most)).select("place", "rounding")
    given = numbered.select("place", "source_size", F.col("target").alias("whole_target"))
    name = free_name(docs, "plan_")
    plan = stored(tilts.drop("source_size").join(best, "place", "left").join(given, "place"), "mix-plan").select(
        F.struct("*").alias(name))
    keep = [f"`{c}`" for c in docs.columns
            if c.lower() not in ("size", "source_size", "target", "copies")]
    out = sized.select(*keep, F.col(source_col).alias(free_name(docs, "name_")), "size", key).join(
        plan, F.col(free_name(docs, "name_")).eqNullSafe(F.col(f"{name}.source")))
    fixed = F.filter(f"{name}.fixed", lambda f: f["key"] == F.col(key))
    copies = _copies(F.col("size"), F.col(key), F.coalesce(f"{name}.rounding", F.lit(0)), float(most), f"{name}.")
    return out.select(
        *keep, "size", F.col(f"{name}.source_size").alias("source_size"),
        F.col(f"{name}.whole_target").alias("target"),
        F.coalesce(F.get(fixed, F.lit(0))["copies"].cast("long"), copies).alias("copies"))
