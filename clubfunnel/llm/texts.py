"""Shared helpers: words of a text as columns or as NumPy arrays, and tables kept between steps.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubfunnel.sources.store import work_root

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20_240_101)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column) -> Column:
    """The words of a text in order, an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), 0), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    Without this, an expression that a lambda refers to is evaluated again for every element.
    """
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation of earlier steps.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, and at least one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of 64-bit hashes."""
    x = (a * _BASE) ^ (b + np.uint64(0x7F4A7C15F39CC060))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


class Words:
    """Where the words of an array of texts lie.

    ``data`` holds the UTF-8 bytes of all texts, ``offsets`` each text's place in it, ``starts``
    and ``ends`` each word's, and ``first`` the number of words before each text.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        self.data = data[self.offsets[0]:self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        word = ~_IS_SPACE[self.data]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(word))]
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        begins[inner] = word[inner]
        stops[inner - 1] = word[inner - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self, block: int = 1 << 18) -> np.ndarray:
        """A 64-bit hash of every word, the same for equal words anywhere."""
        out = np.empty(len(self.starts), np.uint64)
        for a in range(0, len(out), block):
            starts, ends = self.starts[a:a + block], self.ends[a:a + block]
            lengths = ends - starts
            before = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) - np.repeat(before, lengths)
            values = _BYTE_VALUES[self.data[np.repeat(starts, lengths) + at]]
            weights = np.full(lengths.max(), _BASE).cumprod()
            out[a:a + block] = np.add.reduceat(values * weights[at], before)
        return mix(out, out >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive hashes, by doubling the run."""
    out, size = hashes, 1
    while 2 * size <= length:
        out, size = mix(out[:-size], out[size:]) if len(out) > size else out[:0], 2 * size
    if size < length:
        step = length - size
        out = mix(out[:-step], out[step:]) if len(out) > step else out[:0]
    return out
