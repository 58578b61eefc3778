"""Ranked search for the documents that fit each of many query texts best.

The index holds, for each shard of documents, a list per term of the documents that have it. Terms
belong to owners by how common they are. Bundles of queries visit the owners one after another,
rarest terms first, and carry their documents' scores so far. A document leaves a bundle when its score
and the most that the coming owners can add stay below what others in its shard have already.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfunnel.llm.suffixes import text_bytes
from clubfunnel.llm.texts import slices, stored

# A term is a run of ASCII letters, digits, and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# An owner has the terms that up to this share of all documents hold.
OWNERS = (0.002, 0.02, 0.1, 1.0)
BUNDLE = 256  # queries
SHARD_BYTES = 1 << 24  # of text

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def terms(text: Column) -> Column:
    """The distinct terms of a text, with A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.coalesce(F.regexp_extract_all(lower, F.lit(TERM), 0), F.array().cast("array<string>")))


def posting_lists(ids: pa.Array, texts: pa.Array) -> dict[str, pa.Array]:
    """A row per term with the documents that have it and how often, all numbered from zero.

    The row of the empty term, which no text holds, has the ids and lengths of all documents with terms.
    """
    data, offsets = text_bytes(texts)
    folded = _FOLDED[data]
    inside = folded > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    length = np.diff(np.searchsorted(starts, offsets))
    found = np.flatnonzero(length)
    length = length[found]
    # Without the bytes between them, terms follow one another as in an Arrow array.
    ends = np.append(np.cumsum(inside)[starts] - 1, inside.sum())
    coded = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(folded[inside])).dictionary_encode()
    doc = np.repeat(np.arange(len(found)), length)
    pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) * max(len(found), 1) + doc, return_counts=True)
    term, doc = np.divmod(pairs, max(len(found), 1))
    first = np.append(np.flatnonzero(np.diff(term, prepend=-1)), len(term))

    def lists(values: np.ndarray, own: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(np.append(first, len(values) + len(own)), pa.int32()),
            pa.array(np.concatenate([values, own]), pa.int32()))

    n = len(first) - 1
    return {
        "term": pa.array([*coded.dictionary.to_pylist(), ""], pa.string()),
        "docs": lists(doc, np.arange(len(found))), "counts": lists(times, length),
        "ids": pa.ListArray.from_arrays(
            pa.array([0] * (n + 1) + [len(found)], pa.int32()), ids.take(pa.array(found)))}


def build_index(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``posting_lists`` for shards of about ``SHARD_BYTES`` of text, with the shard's number."""
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("term", T.StringType()),
        T.StructField("docs", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType())),
        T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        for batch in batches:
            for some in slices(batch, "text", SHARD_BYTES):
                lists = posting_lists(some.column("id"), some.column("text"))
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard] * len(lists["term"])), **lists})
                shard += 1

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(work, schema)


def visit(k: int, n_docs: int, n_terms: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds an owner's posting lists to the scores that a bundle carries for one shard."""
    def add(bundle: pa.Table, lists: pa.Table) -> pa.Table:
        if not len(lists) or not len(bundle):
            return bundle
        carried = {name: bundle[name][0].values.to_numpy() for name in ("lengths", "queries", "docs", "scores")}
        norm = 50 + 50 * carried["lengths"].astype(np.int64) * n_docs // n_terms
        scores = np.zeros((bundle["size"][0].as_py(), len(norm)), np.int64)
        scores[carried["queries"], carried["docs"]] = carried["scores"]
        # Queries without terms here lose no documents.
        coming = np.full(len(scores), np.iinfo(np.int64).max >> 1)
        for row in range(len(lists)):
            doc = lists["docs"][row].values.to_numpy()
            times = lists["counts"][row].values.to_numpy().astype(np.int64)
            queries = lists["queries"][row].values
            asking = queries.field("query").to_numpy()
            scores[np.ix_(asking, doc)] += lists["weight"][row].as_py() * (
                10**9 * times // (1000 * times + 20 * norm[doc]))
            coming[asking] = queries.field("coming").to_numpy()
        alive = scores > 0
        if len(norm) > k:
            alive &= scores + coming[:, None] >= np.partition(scores, -k, axis=1)[:, -k, None]
        queries, doc = np.nonzero(alive)
        for name, values in (("queries", queries), ("docs", doc), ("scores", scores[queries, doc])):
            kind = bundle.schema.field(name).type
            bundle = bundle.set_column(bundle.schema.get_field_index(name), name, pa.ListArray.from_arrays(
                pa.array([0, len(values)], pa.int32()), pa.array(values, kind.value_type)).cast(kind))
        return bundle

    return add


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id",
                   text_col: str = "text", query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above zero for each query, fewer if there are no more.

    Returns ``query_col``, ``rank`` from 1, ``id_col`` and ``score``. Equal scores are ranked by id, null
    last. A score adds up over the query's distinct terms: the term's weight, which falls with the number
    of documents that have it, times a part that grows with its occurrences and falls with the
    document's length. All of it is in whole numbers, so results do not depend on the order of adding.

    A null text has no terms. Rows with equal document ids are separate documents; queries with equal
    ids are one query with all their terms. Queries without terms, or without hits, have no rows.
    """
    asked = stored(queries.groupBy(F.col(query_col).alias("query_id")).agg(
        F.array_distinct(F.flatten(F.collect_list(terms(F.col(query_text_col))))).alias("terms")), "queries")
    bundles = asked.count() // BUNDLE + 1
    within = Window.partitionBy("bundle").orderBy("query_id")
    asked = asked.withColumn("bundle", F.pmod(F.xxhash64("query_id"), F.lit(bundles)).cast("int")).withColumn(
        "query", F.row_number().over(within) - 1)
    wanted = asked.select("bundle", "query", F.explode("terms").alias("term"))
    index = build_index(docs, id_col, text_col)
    index = stored(index.join(wanted.select("term").union(
        docs.sparkSession.createDataFrame([("",)], "term string")).distinct(), "term", "left_semi"), "index")
    totals = index.where("term = ''").agg(
        F.sum(F.size("docs")), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_terms = totals[0] or 1, totals[1] or 1

    holders = index.where("term != ''").groupBy("term").agg(
        F.sum(F.size("docs")).alias("df"), F.max(F.array_max("counts")).cast("long").alias("most"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = F.size(F.filter(F.array(*map(F.lit, OWNERS[:-1])), lambda share: share * n_docs < F.col("df")))
    # No document is shorter than empty, so none gets more than this from a term.
    most = F.col("weight") * F.expr("(1000000000 * most) div (1000 * most + 1000)")
    later = Window.partitionBy("bundle", "query").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    wanted = wanted.join(holders.select("term", "most", weight.alias("weight"), owner.alias("owner")), "term")
    wanted = wanted.withColumn("coming", F.coalesce(F.sum(most).over(later), F.lit(0)))
    lists = stored(index.drop("ids").join(
        wanted.groupBy("bundle", "term", "weight", "owner").agg(
            F.collect_list(F.struct("query", "coming")).alias("queries")), "term"), "posting-lists")

    sizes = asked.groupBy("bundle").agg(F.count(F.lit(1)).cast("int").alias("size"))
    state = index.where("term = ''").select(
        "shard", "ids", F.col("counts").alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"),
        F.array().cast("array<int>").alias("queries"), F.array().cast("array<int>").alias("docs"),
        F.array().cast("array<long>").alias("scores")).join(sizes, "bundle")
    for number in range(len(OWNERS)):
        state = state.groupBy("shard", "bundle").cogroup(
            lists.where(F.col("owner") == number).groupBy("shard", "bundle")).applyInArrow(
            visit(k, n_docs, n_terms), state.schema)
    hits = state.select("bundle", "ids", F.explode(F.arrays_zip("queries", "docs", "scores")).alias("hit")).select(
        "bundle", F.col("hit.queries").alias("query"), F.get("ids", F.col("hit.docs")).alias("id"),
        F.col("hit.scores").alias("score"))
    best = Window.partitionBy("bundle", "query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(
        asked, ["bundle", "query"]).select(
        F.col("query_id").alias(query_col), "rank", F.col("id").alias(id_col), "score")
