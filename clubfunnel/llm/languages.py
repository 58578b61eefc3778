"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter's slots hold one bit per language instead of a single bit. The slots that an
n-gram hashes to, combined with AND, give the set of languages that contain it, at the cost of
one lookup for any number of languages. A text's hits are counted per language and corrected for
the hits that the filter gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubfunnel.llm.texts import mix, slices

UNKNOWN = "und"
PROBES = 3
MASK_BITS = 62  # languages per 64-bit slot


@dataclass
class LanguageModel:
    """``slots[w][i]`` is the set of languages (numbers from 62 * w on) in slot i."""

    languages: list[str]
    slots: np.ndarray
    _letters: np.ndarray | None = field(default=None, repr=False)


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all letter trigrams and 4-grams, and each one's text.

    Letters are lower-cased. A word's first and last letters also count with the gap beside them.
    """
    lowered = ["" if t is None else t.lower() for t in texts.to_pylist()]
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
    codes = np.frombuffer("\0".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(lowered)), sizes)
    inner = letters[codes]
    codes = np.where(inner, codes, 0).astype(np.uint64)
    codes = np.concatenate([np.zeros(1, np.uint64), codes])  # a gap before the first text
    inner = np.concatenate([[False], inner])
    text = np.concatenate([[0], text])
    hashes, owners = [], []
    for n in (3, 4):
        if len(codes) < n:
            continue
        whole = np.ones(len(codes) - n + 1, bool)
        for i in range(1, n - 1):
            whole &= inner[i:len(codes) - n + 1 + i]
        at = np.flatnonzero(whole)
        # Three letters fit into 63 bits; the fourth is mixed in, 0 where there is none.
        packed = codes[at] << np.uint64(42) | codes[at + 1] << np.uint64(21) | codes[at + 2]
        fourth = codes[at + 3] + np.uint64(1) if n == 4 else np.zeros(1, np.uint64)
        hashes.append(mix(mix(packed, packed), fourth))
        owners.append(text[at + 1])
    return np.concatenate(hashes), np.concatenate(owners)


def probes(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each hash; ``size`` is a power of two."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return [((hashes + step * np.uint64(i)) & np.uint64(size - 1)).astype(np.int64)
            for i in range(PROBES)]


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    texts_per_language: int = 4000, ngrams_per_language: int = 20_000,
                    size: int = 1 << 18) -> LanguageModel:
    """A filter fitted to labelled texts.

    About ``texts_per_language`` texts of each language are read, chosen by a hash of the row; this
    bounds the cost of fitting. An n-gram enters a language's filter if it is at least half as
    frequent there as in the language where it is most frequent, the ``ngrams_per_language``
    most frequent ones first. Rows without a language or text teach nothing; languages are
    numbered by code point.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    # One row per language, so the counts go to all tasks and the texts stay where they are.
    sample = rows.join(F.broadcast(counts), "lang").where(chance * F.col("rows") < texts_per_language).select(
        "text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            for part in slices(batch, "text"):
                langs = part.column("lang").dictionary_encode()
                hashes, text = ngrams(part.column("text"), letters)
                number = langs.indices.to_numpy()[text]
                for i, lang in enumerate(langs.dictionary.to_pylist()):
                    found, times = np.unique(hashes[number == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)),
                         pa.array(times)], names=["lang", "ngram", "times"])

    grams = sample.mapInArrow(count, "lang string, ngram long, times long").groupBy(
        "lang", "ngram").agg(F.sum("times").alias("times"))
    grams = grams.withColumn("rate", F.col("times") / F.sum("times").over(Window.partitionBy("lang")))
    typical = grams.withColumn("most", F.max("rate").over(Window.partitionBy("ngram"))).where(
        "2 * rate >= most")
    by_rate = Window.partitionBy("lang").orderBy(F.desc("rate"), "ngram")
    chosen = typical.withColumn("place", F.row_number().over(by_rate)).where(
        F.col("place") <= ngrams_per_language).select("lang", "ngram")
    # At most ngrams_per_language rows a language reach the driver, to fill slots of a fixed number.
    table = chosen.toArrow()
    known = table.column("lang").to_pylist()
    languages = sorted(set(known))
    number = {lang: i for i, lang in enumerate(languages)}
    slots = np.zeros((len(languages) // MASK_BITS + 1, size), np.int64)
    langs = np.array([number[lang] for lang in known], np.int64)
    for at in probes(table.column("ngram").to_numpy().view(np.uint64), size):
        np.bitwise_or.at(slots, (langs // MASK_BITS, at), np.int64(1) << (langs % MASK_BITS))
    return LanguageModel(languages, slots)


def identify(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Each text's language and the share of its n-grams that the language accounts for."""
    if model._letters is None:
        model._letters = letter_table()
    hashes, text = ngrams(texts, model._letters)
    at = probes(hashes, model.slots.shape[1])
    total = np.bincount(text, minlength=len(texts))
    shares = np.zeros((len(model.languages), len(texts)))
    for word, slots in enumerate(model.slots):
        sets = slots[at[0]]
        for more in at[1:]:
            sets &= slots[more]
        for i in range(word * MASK_BITS, min((word + 1) * MASK_BITS, len(model.languages))):
            bit = i % MASK_BITS
            hits = np.bincount(text[(sets >> bit) & 1 == 1], minlength=len(texts))
            chance = ((slots >> bit) & 1).mean() ** PROBES
            shares[i] = (hits / np.maximum(total, 1) - chance) / (1 - chance)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = shares.argmax(axis=0)
    names = [model.languages[b] if n else UNKNOWN for b, n in zip(best, total)]
    return names, np.where(total > 0, shares.max(axis=0).clip(0, 1), 0.0)


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged by the whole text alone.

    A null text or one without letters gets ``und`` and 0, as does every text if the model knows no
    language. Ties go to the language first by code point. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.slots))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        here = LanguageModel(*shared.value)
        for texts in batches:
            names, scores = [], []
            for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", 1 << 20):
                found, score = identify(part.column("text"), here)
                names += found
                scores.append(score)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]))],
                names=["lang_pred", "score"])

    found = judged(F.col(text_col))
    return docs.withColumn("score", found).withColumns(
        {"lang_pred": F.col("score.lang_pred"), "score": F.col("score.score")})
