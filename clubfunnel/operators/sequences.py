"""Ordered look-backs within a key that stay balanced when one key holds much of the data.

A window partitioned by the key sends all rows of a key to one task. ``carry_last`` instead
range-partitions the rows by (key, order), so a very large key is split into contiguous chunks
across tasks; each chunk is scanned with a window of its own, and the value a chunk needs from
earlier chunks of the same key travels through a table with a few rows per partition.
``predecessors`` splits a key in the same way when rows appear one after another over time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PID = "_chunk"


def carry_last(df: DataFrame, keys: list[str], order: list[str], items: dict[str, Column],
               partitions: int, materialize: Callable[[DataFrame], DataFrame],
               sums: dict[str, Column] | None = None) -> DataFrame:
    """Adds, for every item, its last non-NULL value over the rows before each row, and for
    every entry of ``sums`` the sum over those rows (0 when there are none).

    "Before" means earlier in ``order`` (column names, ascending with NULLs first) within the
    same ``keys``; the order must be total within a key. ``materialize`` must store the
    range-partitioned rows reliably (for example ``DataFrame.checkpoint``), so every use sees
    the same chunks. Each item or sum is a Column expression over ``df``'s columns.
    """
    sums = sums or {}
    names = list(items)
    totals = list(sums)
    sort = [F.col(c).asc_nulls_first() for c in order]
    ranged = materialize(
        df.select("*", *[items[n].alias(f"_item_{n}") for n in names],
                  *[sums[n].alias(f"_sum_{n}") for n in totals])
        .repartitionByRange(partitions, *[F.col(k).asc_nulls_first() for k in keys], *sort)
        .withColumn(PID, F.spark_partition_id())
    )
    key_struct = F.struct(*[F.col(k) for k in keys])
    ordering = F.struct(*[F.col(c) for c in order])
    local = Window.partitionBy(*keys, PID).orderBy(*sort).rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = ranged.select(
        "*",
        *[F.last(f"_item_{n}", ignorenulls=True).over(local).alias(f"_local_{n}")
          for n in names],
        *[F.sum(f"_sum_{n}").over(local).alias(f"_localsum_{n}") for n in totals],
    )

    # Per chunk of a partition's last key: its last non-NULL value of every item and its sums.
    bounds = ranged.groupBy(PID).agg(F.min(key_struct).alias("first_key"),
                                     F.max(key_struct).alias("last_key"))
    tails = (ranged.join(F.broadcast(bounds), PID)
             .where(key_struct == F.col("last_key"))
             .groupBy(PID, "last_key").agg(
                 *[F.max_by(f"_item_{n}", F.when(F.col(f"_item_{n}").isNotNull(), ordering))
                   .alias(f"_tail_{n}") for n in names],
                 *[F.sum(f"_sum_{n}").alias(f"_tailsum_{n}") for n in totals]))
    # Each partition's first key receives what earlier chunks of that key hold.
    ends = tails.select(PID, F.col("last_key").alias("_key"), F.lit(1).alias("kind"),
                        *[f"_tail_{n}" for n in names], *[f"_tailsum_{n}" for n in totals])
    heads = bounds.select(
        PID, F.col("first_key").alias("_key"), F.lit(0).alias("kind"),
        *[F.lit(None).cast(ends.schema[f"_tail_{n}"].dataType).alias(f"_tail_{n}")
          for n in names],
        *[F.lit(None).cast(ends.schema[f"_tailsum_{n}"].dataType).alias(f"_tailsum_{n}")
          for n in totals],
    )
    carried = Window.partitionBy("_key").orderBy(PID, "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    carries = heads.unionByName(ends).select(
        F.col(PID).alias("_carry_pid"), "_key", "kind",
        *[F.last(f"_tail_{n}", ignorenulls=True).over(carried).alias(f"_carry_{n}")
          for n in names],
        *[F.sum(f"_tailsum_{n}").over(carried).alias(f"_carrysum_{n}") for n in totals],
    ).where(F.col("kind") == 0).drop("kind")
    joined = scanned.join(
        F.broadcast(carries),
        (F.col(PID) == F.col("_carry_pid"))
        & (F.struct(*[scanned[k] for k in keys]) == F.col("_key")),
        "left",
    )
    return joined.select(
        *[scanned[c] for c in df.columns],
        *[F.coalesce(scanned[f"_local_{n}"], carries[f"_carry_{n}"]).alias(n) for n in names],
        *[(F.coalesce(scanned[f"_localsum_{n}"], F.lit(0))
           + F.coalesce(carries[f"_carrysum_{n}"], F.lit(0))).alias(n) for n in totals],
    )


def number_rows(df: DataFrame, order: list[str], name: str, partitions: int,
                materialize: Callable[[DataFrame], DataFrame], keys: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... in ``order``, anew for each value of ``keys`` if there are any.

    Rows are numbered within range partitions, after the row counts of the partitions before, so no
    single task sees them all. ``order`` and ``materialize`` are as for ``carry_last``.
    """
    one = "_all"
    counted = carry_last(df.withColumn(one, F.lit(0)), [one, *keys], order, {}, partitions, materialize,
                         sums={name: F.lit(1)})
    return counted.withColumn(name, F.col(name) + 1).drop(one)


class Sequence:
    """The rows of one key that are still right before later ones at some step, newest last.

    A row hides older ones from the step at which it appears, so each row kept appears later than
    the one before it.
    """

    def __init__(self, rows: Iterable[tuple[int, object]] = ()):
        self.rows = list(rows)

    def before(self, since: int, last: int) -> Iterator[tuple[int, int, object]]:
        """First step, last step and value of each row right before one that appears at ``since``."""
        for appeared, value in reversed(self.rows):
            if appeared <= last:
                yield max(appeared, since), last, value
            if appeared <= since:
                return
            last = min(last, appeared - 1)

    def add(self, since: int, value: object) -> None:
        while self.rows and self.rows[-1][0] >= since:
            self.rows.pop()
        self.rows.append((since, value))


def predecessors(df: DataFrame, keys: list[str], order: list[str], since: str, value: str,
                 last_step: int, partitions: int,
                 materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``before``: which earlier row is right before each row, step by step.

    A row exists from step ``since`` on. At any step, the row right before another is the last one
    that exists then, earlier in ``order`` and with the same ``keys``. It changes when a row in
    between appears. ``before`` lists the ``value`` of each such row, with the ``first`` and
    ``last`` step at which it is the one, from the row's own ``since`` up to ``last_step``; steps
    without an earlier row are missing. Most rows have one entry, however many steps there are.

    ``order`` must be total within a key, ascending with NULLs first. ``materialize`` must store the
    range-partitioned rows reliably, as for ``carry_last``.
    """
    sort = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    ranged = materialize(
        df.repartitionByRange(partitions, *sort).sortWithinPartitions(*sort)
        .withColumn("_key", F.struct(*keys)).withColumn(PID, F.spark_partition_id()))
    field = ranged.schema[value]
    row = T.StructType([T.StructField("since", T.IntegerType()), T.StructField("value", field.dataType)])
    key_type = ranged.schema["_key"].dataType

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For a chunk: its first and last key, and what the last key leaves to later chunks."""
        first = key = chunk = None
        for batch in batches:
            for chunk, now, step, item in zip(*(batch.column(c).to_pylist() for c in (PID, "_key", since, value))):
                if now != key:
                    first, key, seen = first or now, now, Sequence()
                seen.add(step, item)
        if key is not None:
            rows = [{"since": a, "value": b} for a, b in seen.rows]
            yield pa.RecordBatch.from_pylist(
                [{"chunk": chunk, "first": first, "last": key, "rows": rows}], schema=ends_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    ends_type = T.StructType([
        T.StructField("chunk", T.IntegerType()), T.StructField("first", key_type),
        T.StructField("last", key_type), T.StructField("rows", T.ArrayType(row))])
    ends_schema = to_arrow_schema(ends_type)
    # At most a row per chunk and step reaches the driver.
    carried, key, seen = {}, None, Sequence()
    for chunk in ranged.select(PID, "_key", since, value).mapInArrow(ends, ends_type).orderBy("chunk").collect():
        if chunk["first"] == key:
            carried[chunk["chunk"]] = list(seen.rows)
        if chunk["last"] != key:
            key, seen = chunk["last"], Sequence()
        for a, b in chunk["rows"]:
            seen.add(a, b)

    before_type = T.ArrayType(T.StructType([
        T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()),
        T.StructField("value", field.dataType)]))
    out_type = T.StructType([*df.schema.fields, T.StructField("before", before_type)])
    before_arrow = to_arrow_schema(T.StructType([T.StructField("before", before_type)])).field(0).type

    given = df.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = seen = None
        for batch in batches:
            found = []
            for chunk, now, step, item in zip(*(batch.column(c).to_pylist() for c in (PID, "_key", since, value))):
                if now != key:
                    seen = Sequence(carried.get(chunk, ()) if key is None else ())
                    key = now
                found.append([{"first": a, "last": b, "value": v} for a, b, v in seen.before(step, last_step)])
                seen.add(step, item)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in given), pa.array(found, before_arrow)],
                names=out_type.fieldNames())

    return ranged.mapInArrow(scan, out_type)
