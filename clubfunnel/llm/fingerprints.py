"""Near-duplicate texts by SimHash fingerprints that differ in at most two bits.

Fingerprints are split into three segments. Two differing bits leave one segment untouched
and at most one error in the next or the previous one, so close fingerprints agree on one
segment exactly and on another one up to a single bit. That second agreement is found with
the binary Golay code of length 23, whose codewords' surroundings of radius 3 fill the space:
a word's codeword is among the codewords of any word one bit away from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfunnel.llm.texts import free_name, stored
from clubfunnel.operators.components import connected_components

MAX_BITS = 2
# First bit and width of each segment; a segment is looked up together with the next one.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# The generator polynomial of the (23, 12) Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
# From this many fingerprints with one key on, comparing them in pairs is left to ``_stars``.
CROWD = 64


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def _corrections() -> np.ndarray:
    """For every syndrome, the error of at most three bits that causes it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, np.int64)
    table[_syndrome(errors)] = errors
    return table


def golay_index(words: np.ndarray, corrections: np.ndarray) -> np.ndarray:
    """The number (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ corrections[_syndrome(words)]) >> 11


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, upper-case A-Z taken as lower case.

    A text with fewer words has one shingle, a text without words the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else iter([words])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42))
    total, counts = 0, np.zeros(64, np.int64)
    while len(block := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint_column(shingle: int):
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_py(), shingle) for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return of


def _keys(prints: DataFrame) -> DataFrame:
    """Keys under which a fingerprint offers itself and, ``own`` ones, under which it looks.

    A key is a segment's number and bits, and a codeword's number for the segment after it.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corrections = _corrections()
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            parts = [((values >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64)
                     for at, n in SEGMENTS]
            for i, exact in enumerate(parts):
                near = parts[(i + 1) % 3]
                around = np.stack([near, *(near ^ (1 << b) for b in range(23))])
                index = golay_index(around.ravel(), corrections).reshape(around.shape)
                own = index[0].copy()
                index = np.sort(index, axis=0)
                fresh = np.ones(index.shape, bool)
                fresh[1:] = index[1:] != index[:-1]
                row, col = np.nonzero(fresh)
                codeword = index[row, col]
                key = (np.int64(i) << 34) | (exact[col] << 12) | codeword
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), batch.column(0).take(pa.array(col)),
                     pa.array(codeword == own[col])], names=["key", "print", "own"])

    return prints.mapInArrow(work, "key long, print long, own boolean")


def _stars(prints: DataFrame) -> DataFrame:
    """Links among fingerprints at most two bits apart, without forming their pairs.

    Two such fingerprints both lie within one bit of some value between them, so each links to
    the smallest fingerprint around every value within one bit of itself.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), b) for b in range(64)])
    around = prints.select("print", F.explode(flips).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
    centres = around.groupBy("middle").agg(
        F.min("print").alias("a"), F.max("print").alias("most")).where("a <> most")
    return around.join(centres, "middle").select("a", F.col("print").alias("b")).where("a <> b")


def close_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``print`` within ``MAX_BITS`` bits.

    Fingerprints under one key are compared in pairs. Where ``crowd`` or more share a key, pairs
    would grow with their square, so these fingerprints are linked by ``_stars`` instead.
    """
    keys = stored(_keys(prints), "fingerprint-keys")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    crowded = keys.join(sizes.where(F.col("size") >= crowd), "key").select("print").distinct()
    few = keys.join(sizes.where(F.col("size") < crowd).select("key"), "key")
    look = few.where("own").select("key", F.col("print").alias("a"))
    pairs = look.join(few.select("key", F.col("print").alias("b")), "key").where(
        (F.col("a") != F.col("b"))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")
    return pairs.union(_stars(crowded))


def _members(prints: DataFrame) -> DataFrame:
    """Every distinct ``print`` with the ``least`` id that has it and the ``component`` it is in."""
    smallest = prints.groupBy("print").agg(F.min("id").alias("least"))
    groups = connected_components(close_links(smallest.select("print")))
    return smallest.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts whose fingerprints differ in two bits or fewer are linked, texts without words
    included; ``component_id`` is the smallest id that links lead to, the row's own included.
    Rows with a null id link others, but give no component id; where all ids of a component are
    null, so is ``component_id``. Repeated rows stay repeated.
    """
    prints = stored(docs.select(
        F.col(id_col).alias("id"), fingerprint_column(shingle)(F.col(text_col)).alias("print")),
        "fingerprints")
    members = _members(prints)
    named = members.join(
        members.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return prints.join(named.select("print", "component_id"), "print").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest id.

    Null ids come last. Among equal ids the text's hash decides, and among equal texts that of the whole
    row; equal rows leave one as well. ``docs`` is read twice and must give the same rows both times, so
    that no copy of the texts has to be kept.
    """
    text_hash, row_hash = free_name(docs, "text_hash_"), free_name(docs, "row_hash_")
    # Maps have no hash.
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    rows = docs.withColumns({text_hash: F.xxhash64(text_col), row_hash: F.xxhash64(*hashed)})
    given = F.col(id_col)
    rank = F.struct(given.isNull().alias("unnamed"), given.alias("id"), F.col(text_hash).alias("text"),
                    F.col(row_hash).alias("row"))
    prints = stored(rows.select(rank.alias("id"), fingerprint_column(shingle)(F.col(text_col)).alias("print")),
                    "fingerprints")
    first = _members(prints).groupBy("component").agg(F.min("least").alias("least")).select(
        F.col("least.text").alias(text_hash), F.col("least.row").alias(row_hash))
    return rows.join(first, [text_hash, row_hash], "left_semi").dropDuplicates([text_hash, row_hash]).select(
        *[F.col(f"`{c}`") for c in docs.columns])
