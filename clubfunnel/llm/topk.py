"""Exact search for the vectors with the largest inner products, by reading sorted lists.

Each component of the candidates forms a list sorted by value. Reading the lists from the end
that suits a query gives every candidate a lower bound (what was read, and the worst value for
the rest) and an upper bound (what was read, and the last value read for the rest). Once too few
candidates can still reach the best k lower bounds, only their final scores are worked out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfunnel.llm.texts import stored

DEPTHS = (1 / 16, 1 / 4, 1)  # shares of the lists read before the bounds are compared
CANDIDATES, QUERIES = 1 << 12, 1 << 12  # rows of a block
AT_ONCE = 1 << 8  # queries that read a block's lists together


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of at least ``width`` components; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), sizes.max(initial=width)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


@dataclass
class Lists:
    """A block of candidates with one sorted list per component."""

    rows: np.ndarray
    ids: np.ndarray
    candidates: np.ndarray

    def __post_init__(self) -> None:
        order = self.candidates.argsort(axis=0, kind="stable")
        self.values = self.candidates.astype(float)
        self.sorted = np.take_along_axis(self.values, order, axis=0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(order))[:, None], axis=0)
        self.largest = np.abs(self.values).max(axis=0, initial=0)


def best_candidates(queries: np.ndarray, query_rows: np.ndarray, block: Lists,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, candidate rows and scores that include each query's ``k`` best candidates."""
    n, place, lists, values = len(block.ids), block.place, block.sorted, block.values
    # A list is read from the top where the query's component is positive, else from the bottom.
    up, down = queries.clip(min=0).astype(float), queries.clip(max=0).astype(float)
    slack = 1e-9 * (np.abs(queries).astype(float) @ block.largest)[:, None]
    alive = np.arange(n)
    own = query_rows[:, None] == block.rows[None, :]
    possible = ~own
    for share in DEPTHS:
        depth = max(1, int(n * share))
        top, bottom = place[alive] >= n - depth, place[alive] < depth
        here = values[alive]
        upper = (up @ np.where(top, here, lists[n - depth]).T
                 + down @ np.where(bottom, here, lists[depth - 1]).T) + slack
        lower = (up @ np.where(top, here, lists[0]).T
                 + down @ np.where(bottom, here, lists[-1]).T) - slack
        lower[own[:, alive]] = -np.inf
        if len(alive) > k:
            limit = np.partition(lower, -k, axis=1)[:, -k, None]
            possible[:, alive] &= upper >= limit
        alive = np.flatnonzero(possible.any(axis=0))
        if possible.sum() <= 4 * k * len(queries):
            break
    row, column = np.nonzero(possible)
    return row, column, np.einsum("ij,ij->i", queries[row], block.candidates[column])


def top_k(vectors: DataFrame, is_query, id_col: str, vector_col: str, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the candidate's id and ``score``: the ``k`` best per query.

    ``vectors`` holds ids (long) and whole-number vectors; ``is_query`` is a condition on its rows.
    All rows are candidates for every query but the query's own row. Rows with equal ids are separate
    queries and candidates, also for one another. Ties go to the smaller id. Rows without an id or vector
    take no part; missing components count as 0. Queries and candidates meet in blocks, so no task holds
    more than one block of each.
    """
    rows = stored(vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).dropna(
        subset=["id", "vector"]).withColumn("row", F.monotonically_increasing_id()), "vectors")
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking")).first()
    blocks = counts["n"] // CANDIDATES + 1
    asking = counts["asking"] // QUERIES + 1
    spread = F.xxhash64("row")
    candidates = rows.select("row", "id", "vector", F.pmod(spread, F.lit(blocks)).alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(asking - 1))).alias("part"))
    queries = rows.where("asks").select(
        "row", "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(spread, F.lit(asking)).alias("part"))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "id", "score"]
        if not len(asked) or not len(offered):
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        asked, offered = asked.combine_chunks(), offered.combine_chunks()
        offers = _matrix(offered["vector"].combine_chunks())
        asks = _matrix(asked["vector"].combine_chunks(), offers.shape[1])
        block = Lists(offered["row"].to_numpy(), offered["id"].to_numpy(),
                      np.pad(offers, ((0, 0), (0, asks.shape[1] - offers.shape[1]))))
        query_rows, query_ids, out = asked["row"].to_numpy(), asked["id"].to_numpy(), []
        for at in range(0, len(asks), AT_ONCE):
            some = query_rows[at:at + AT_ONCE]
            row, column, score = best_candidates(asks[at:at + AT_ONCE], some, block, k)
            best = np.lexsort((block.ids[column], -score, row))
            first = np.searchsorted(row[best], row[best])
            best = best[np.arange(len(best)) - first < k]
            out.append(pa.table([some[row[best]], query_ids[at + row[best]], block.ids[column[best]], score[best]],
                                names=names))
        return pa.concat_tables(out)

    found = queries.groupBy("block", "part").cogroup(candidates.groupBy("block", "part")).applyInArrow(
        search, "query_row long, query_id long, id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int = 256) -> DataFrame:
    """``vectors`` with components floor(scale * x); rows with a null or non-finite one are left out."""
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector_col).isNotNull()).where(~bad).withColumn(
        vector_col, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)))
