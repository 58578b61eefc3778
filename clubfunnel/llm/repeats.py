"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words. Comparing every window of a corpus would shuffle
one row per word, so windows are sifted by length: at each length, only the window with the
smallest hash speaks for the long windows around it, and only long windows whose spokesman
occurs again are looked at with twice the length, until the full length is reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfunnel.llm.texts import Words, free_name, mix, slices, stored, window_hashes

SPANS = "array<struct<start:int,n:int>>"


def lengths(window: int, shortest: int) -> list[int]:
    """Window lengths to sift by: halves of ``window``, none below ``shortest``, ascending."""
    out = [window]
    while (half := (out[0] + 1) // 2) >= max(shortest, 1) and half < out[0]:
        out.insert(0, half)
    return out


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the place of its smallest one, the leftmost if tied."""
    least, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        if len(least) <= step:
            return at[:0]
        right = least[step:] < least[:-step]
        at = np.where(right, at[step:], at[:-step])
        least = np.where(right, least[step:], least[:-step])
        size += step
    return at


def spokesmen(texts: pa.Array, length: int, window: int, spans: pa.Array | None) -> dict:
    """One row per run of long windows that share the smallest window of ``length`` words.

    ``spans`` restricts the starts of long windows, per text. A row has the text's index, the
    run's first start and size, the hash that it is grouped by, and a hash of all words that the
    run covers: rows equal in both cover equal words.
    """
    found = Words(texts)
    hashes = found.hashes()
    whole = window_hashes(hashes, window)
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    usable = text[:len(whole)] == text[len(hashes) - len(whole):]
    if spans is not None:
        usable &= covered(found, spans, 1)[:len(whole)]
    starts = np.flatnonzero(usable)
    small = window_hashes(hashes, length)
    spoken = leftmost_minimum(small, window - length + 1)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(spoken) != 0) | (np.diff(starts) != 1)
    run = np.flatnonzero(new)
    last = starts[np.append(run[1:], len(starts))[:len(run)] - 1]
    begin, at = starts[run], spoken[run]
    shape = ((last - begin) * window + at - begin).astype(np.uint64)
    return {
        "text": text[begin], "start": begin - found.first[text[begin]], "n": last - begin + 1,
        "spokesman": small[at].view(np.int64),
        "context": mix(mix(whole[begin], whole[last]), shape).view(np.int64),
    }


def covered(found: Words, spans: pa.Array, window: int) -> np.ndarray:
    """Which words lie in a window of ``window`` words that starts in one of their text's spans."""
    counts = np.diff(spans.offsets.to_numpy())
    flat = spans.flatten()
    begin = np.repeat(found.first[:-1], counts) + flat.field("start").to_numpy()
    change = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + flat.field("n").to_numpy() + window - 1, -1)
    return np.cumsum(change)[:-1] > 0


def _rows(docs: DataFrame, length: int, window: int) -> DataFrame:
    """The rows of ``spokesmen`` for a frame with id, version, text and perhaps spans."""
    has_spans = "spans" in docs.columns
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("version", T.IntegerType()),
        T.StructField("start", T.IntegerType()), T.StructField("n", T.IntegerType()),
        T.StructField("spokesman", T.LongType()), T.StructField("context", T.LongType()),
    ])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = spokesmen(part.column("text"), length, window,
                                part.column("spans") if has_spans else None)
                at = pa.array(out["text"])
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(at), part.column("version").take(at),
                    pa.array(out["start"], pa.int32()), pa.array(out["n"], pa.int32()),
                    pa.array(out["spokesman"]), pa.array(out["context"]),
                ], names=schema.fieldNames())

    return docs.mapInArrow(work, schema)


def _repeated(rows: DataFrame) -> DataFrame:
    """Per text, the runs whose spokesman occurs again.

    ``sure`` runs cover the same words wherever the spokesman occurs, so all their windows
    repeat. The others need a longer look. Counts are combined before the shuffle, so a passage
    that a third of all texts share is one row per task there. Rows with one id and text have the
    same runs, which are kept once however many such rows there are.
    """
    groups = rows.groupBy("spokesman").agg(
        F.count(F.lit(1)).alias("times"), F.min("context").alias("low"), F.max("context").alias("high"),
    ).where("times > 1").select("spokesman", (F.col("low") == F.col("high")).alias("sure"))
    span = F.struct("start", "n")
    return rows.join(groups, "spokesman").groupBy("id", "version").agg(
        F.collect_set(F.when(F.col("sure"), span)).alias("sure"),
        F.collect_set(F.when(~F.col("sure"), span)).alias("spans"))


def _cut(window: int):
    """A column function: the text without the words that its spans' windows cover."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        batch = pa.RecordBatch.from_arrays([texts, spans], names=["text", "spans"])
        for part in slices(batch, "text"):
            found = Words(part.column("text"))
            gone = covered(found, part.column("spans"), window)
            # From each removed run's first word to the next kept word, or to the text's end.
            raw = found.data.tobytes()
            for a, b, begin, end in zip(found.first, found.first[1:], found.offsets, found.offsets[1:]):
                turns = np.flatnonzero(np.diff(gone[a:b], prepend=False)) + a
                places = [begin, *found.starts[turns], end]
                out.append(b"".join(raw[x:y] for x, y in zip(places[::2], places[1::2])).decode())
        return pa.array(out, pa.string())

    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 35, shortest: int = 16) -> DataFrame:
    """``docs`` with a column ``kept``: the text without passages that occur elsewhere.

    A word goes if some window of ``window`` consecutive words of its text covers it whose words
    also start at another place of any text, the same one included. All occurrences go, the
    first included, and windows are judged on the text as given, not on what is left of it. What
    stays keeps its own white space.

    A null text stays null; a text shorter than the window stays whole. A row that is repeated
    exactly is a second occurrence of all its windows. Ids may be null or repeated. A column named
    ``kept`` is replaced.
    """
    key_id, version, spans, gone_id, gone_version = (
        free_name(docs, n) for n in ("id_", "version_", "spans_", "gone_id_", "gone_version_"))
    text, given = F.col(text_col), F.col(id_col)
    number = given if isinstance(docs.schema[id_col].dataType, T.LongType) else F.when(
        given.isNotNull(), F.xxhash64(given))
    keyed = docs.withColumns({
        key_id: F.coalesce(number, F.xxhash64(text)), version: F.hash(text)})
    texts = keyed.select(F.col(key_id).alias("id"), F.col(version).alias("version"),
                         text.alias("text"))
    first, *longer = lengths(window, shortest)
    marks = _repeated(_rows(texts, first, window))
    for length in longer:
        marks = stored(marks, "repeats")
        open_texts = marks.where(F.size("spans") > 0).select(
            F.col("id").alias("open_id"), F.col("version").alias("open_version"), "spans")
        again = texts.join(
            open_texts.hint("shuffle_hash"),
            (F.col("id") == F.col("open_id")) & (F.col("version") == F.col("open_version"))).select(
            "id", "version", "text", "spans")
        marks = marks.select("id", "version", "sure", F.array().cast(SPANS).alias("spans")).union(
            _repeated(_rows(again, length, window)).select("id", "version", "sure", "spans"))
        marks = marks.groupBy("id", "version").agg(
            F.flatten(F.collect_list("sure")).alias("sure"),
            F.flatten(F.collect_list("spans")).alias("spans"))
    gone = marks.where(F.size("sure") > 0).select(
        F.col("id").alias(gone_id), F.col("version").alias(gone_version),
        F.col("sure").alias(spans))
    cut = _cut(window)
    joined = keyed.join(
        gone.hint("shuffle_hash"),
        (F.col(key_id) == F.col(gone_id)) & (F.col(version) == F.col(gone_version)), "left")
    touched = F.col(spans).isNotNull()
    shorter = cut(F.when(touched, text), F.coalesce(spans, F.array().cast(SPANS)))
    return joined.withColumn("kept", F.when(touched, shorter).otherwise(text)).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() != "kept"], "kept")
