"""Token ids of a corpus in compressed files that can be read from any place.

Texts are encoded in the order of their ids and packed into blocks. Within a block, frequent
pairs of symbols are replaced by new symbols over and over (Re-Pair). A block keeps its rules and
how many ids each new symbol stands for, so a reader finds any position by adding up lengths and
expands only the symbols it needs. Blocks are rows of Parquet files, written and committed by
Spark.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubfunnel.llm.texts import slices

# Times a pair must occur in a block to become a rule. Rules for rarer pairs take more room than they save,
# and so many of them would need wider symbols.
LEAST_PAIRS = 10
BUCKETS = 19  # bits of a pair's hash by which pairs are counted first
KNOWN_WORDS = 400_000  # about 80 MB
BATCH = 10_000  # words to encode at a time
# A Latin letter and an ASCII character after it that is neither letter nor white space. İ is left
# out: in lower case it ends in a combining dot, which is no letter.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
LETTER_END = rf"([{LATIN}])([!-@\[-`{{-~])"
LATIN_WORD = re.compile(f"[{LATIN}]+")


class WordEncoder:
    """Ids of whole texts, with each distinct word encoded once.

    The vocabulary drops white space and splits there and after letters, so a text's ids are those
    of its words in a row, with punctuation behind a word taken as a word of its own. The later half of
    the known words is forgotten when they become too many to keep.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.end = np.array([end_id], np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words that are not known yet.

        Words of Latin letters stay in one piece, and only the last id of a piece has the vocabulary's suffix
        for ends of words, if there is one. So they are encoded as one text, which takes a third of the time.
        """
        code = self.end.dtype.char
        latin = [w for w in words if LATIN_WORD.fullmatch(w)]
        for i in range(0, len(latin), BATCH):
            some = latin[i:i + BATCH]
            ids = array(code, self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids)
            ends = (np.flatnonzero(self.ends_word[np.frombuffer(ids, self.end.dtype)]) + 1) * self.end.itemsize
            if len(ends) == len(some):
                raw, ends = ids.tobytes(), ends.tolist()
                self.known.update(zip(some, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        rest = [w for w in words if w not in self.known]
        for i in range(0, len(rest), BATCH):
            encoded = self.tokenizer.encode_batch_fast(rest[i:i + BATCH], add_special_tokens=False)
            self.known.update(zip(rest[i:i + BATCH], (array(code, e.ids).tobytes() for e in encoded)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, an end id after each, and each text's number of ids."""
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()), LETTER_END, r"\1 \2")
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            # Common words come early, so the first half stays.
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
            new = [w for w in distinct if w not in self.known]
        self._learn(new)
        # The distinct words' ids one after another, the end id last.
        pieces = [*map(self.known.__getitem__, distinct), self.end.tobytes()]
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.end.itemsize
        begins = np.cumsum(sizes) - sizes
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        order = np.insert(coded.indices.to_numpy(), offsets[1:], len(pieces) - 1)
        lengths = sizes[order]
        after = np.cumsum(lengths)
        at = np.arange(lengths.sum()) + np.repeat(begins[order] - after + lengths, lengths)
        ends = after[offsets[1:] + np.arange(len(texts))]
        return np.frombuffer(b"".join(pieces), self.end.dtype)[at], np.diff(ends, prepend=0)


_ENCODERS: dict[tuple[str, int], WordEncoder] = {}


def _encoder(path: str, end_id: int) -> WordEncoder:
    """One encoder per Python process, so that tasks share the words it knows.

    Spark runs a process per core, so more threads in each would only wait for one another.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if (path, end_id) not in _ENCODERS:
        _ENCODERS[path, end_id] = WordEncoder(path, end_id)
    return _ENCODERS[path, end_id]


def _buckets(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKETS)).view(np.int64)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols that stand for ``ids``, and the rules: pair i is what symbol first_symbol + i means.

    Each pass replaces all pairs that are frequent enough; where two of them overlap, the left one
    is replaced. No such pair is left then, so the next pass looks only at pairs with a new symbol.
    Ends when a pass finds no frequent pair.
    """
    symbols, rules = ids.astype(np.int64), []
    count = 0
    at, pairs = np.arange(len(symbols) - 1), symbols[:-1] << 32 | symbols[1:]
    while len(at):
        # Only pairs whose bucket is full enough can be frequent, so few are left to sort.
        bucket = _buckets(pairs)
        maybe = np.flatnonzero((np.bincount(bucket) >= LEAST_PAIRS)[bucket])
        pairs, bucket = pairs[maybe], bucket[maybe]
        found, times = np.unique(pairs, return_counts=True)
        chosen = found[times >= LEAST_PAIRS]
        if not len(chosen):
            break
        # A bucket leads to the last rule in it; only where it has others, rules are searched.
        own = _buckets(chosen)
        rule = np.zeros(1 << BUCKETS, np.int64)
        rule[own] = np.arange(len(chosen))
        place = rule[bucket]
        shared = np.zeros(1 << BUCKETS, bool)
        shared[own[rule[own] != np.arange(len(chosen))]] = True
        search = np.flatnonzero(shared[bucket])
        place[search] = np.searchsorted(chosen, pairs[search]).clip(max=len(chosen) - 1)
        same = chosen[place] == pairs
        hit, place = at[maybe[same]], place[same]
        # In a run of overlapping pairs, every other one counts.
        start = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        run = np.repeat(start, np.diff(np.append(start, len(hit))))
        counts = (np.arange(len(hit)) - run) % 2 == 0
        hit = hit[counts]
        symbols[hit] = first_symbol + count + place[counts]
        symbols = np.delete(symbols, hit + 1)
        new = symbols >= first_symbol + count
        at = np.flatnonzero(new[:-1] | new[1:])
        pairs = symbols[at] << 32 | symbols[at + 1]
        rules.append(np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1))
        count += len(chosen)
    return symbols, np.concatenate([*rules, np.empty((0, 2), np.int64)])


def rule_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.ones(len(rules), np.int64)
    while True:
        of = np.where(rules >= first_symbol, lengths[(rules - first_symbol).clip(min=0)], 1)
        if np.array_equal(of.sum(axis=1), lengths):
            return lengths
        lengths = of.sum(axis=1)


def _spelled(symbols: np.ndarray, rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that symbols stand for, one symbol's after another's."""
    out = symbols
    while (new := out >= first_symbol).any():
        at = np.cumsum(1 + new) - 1 - new
        wider = np.empty(len(out) + new.sum(), np.int64)
        wider[at] = out
        pairs = rules[out[new] - first_symbol]
        wider[at[new]], wider[at[new] + 1] = pairs[:, 0], pairs[:, 1]
        out = wider
    return out


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int,
           start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that reach into them.

    Each rule among these symbols is spelled out once and copied to where it stands.
    """
    sizes = np.ones(len(symbols), np.int64)
    new = symbols >= first_symbol
    sizes[new] = lengths[symbols[new] - first_symbol]
    after = np.cumsum(sizes)
    a, b = np.searchsorted(after, [start, stop - 1], side="right")
    skipped = after[a - 1] if a else 0
    symbols, new, sizes, after = symbols[a:b + 1], new[a:b + 1], sizes[a:b + 1], after[a:b + 1] - skipped
    rule = symbols[new].astype(np.int64) - first_symbol
    used = np.flatnonzero(np.bincount(rule, minlength=len(rules)))
    place = np.zeros(len(rules), np.int64)
    place[used] = np.cumsum(lengths[used], dtype=np.int64) - lengths[used]
    out = np.empty(sizes.sum(), np.int64)
    begin = after - sizes
    out[begin[~new]] = symbols[~new]
    # For every id of a rule's symbol, how far its place in the spelled rules lies from its place here.
    to = np.flatnonzero(np.repeat(new, sizes))
    shift = np.repeat(place[rule] - begin[new], sizes[new])
    out[to] = _spelled(used + first_symbol, rules, first_symbol)[to + shift]
    return out[start - skipped:stop - skipped]


def smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint16 if values.max(initial=0) < 1 << 16 else np.uint32)


def _block_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("before", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("first_symbol", T.IntegerType()),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("sizes", T.ArrayType(T.LongType())),
        T.StructField("width", T.IntegerType()), T.StructField("symbols", T.BinaryType()),
        T.StructField("rules", T.BinaryType()), T.StructField("rule_lengths", T.BinaryType()),
    ])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = 1, parts: int | None = None) -> None:
    """Encode all texts and write them to ``path`` in ascending order of their ids, null first.

    An end id follows each text; a null text has only that. Rows with equal ids are ordered by
    their text's hash. ``parts`` is the number of files, by default one per shuffle partition.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = _block_schema(docs.schema[id_col].dataType)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", F.xxhash64("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(tokenizer_file, end_id), 0
        first_symbol = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, sizes = encoder.encode(part.column("text"))
                symbols, rules = compress(ids, first_symbol)
                lengths, symbols = rule_lengths(rules, first_symbol), smallest(symbols)
                yield pa.RecordBatch.from_pylist([{
                    "part": TaskContext.get().partitionId(), "before": before, "n_tokens": len(ids),
                    "first_symbol": first_symbol, "ids": part.column("id").to_pylist(),
                    "sizes": sizes.tolist(), "width": symbols.itemsize, "symbols": symbols.tobytes(),
                    "rules": rules.astype("<u4").tobytes(), "rule_lengths": lengths.astype("<u4").tobytes(),
                }], schema=arrow_schema)
                before += len(ids)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    ordered.mapInArrow(work, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``tokens`` of every text in the files at ``path``.

    ``start`` counts the ids of all texts before. ``tokens`` holds the ids as little-endian 32-bit
    numbers.
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["ids"].dataType.elementType
    # A block knows what lies before it in its part, so only the parts' sums, a row each, are sent around.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    starts = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("part_start"))
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                get = {k: block[k].as_py() for k in ("start", "n_tokens", "first_symbol", "width")}
                rules = np.frombuffer(block["rules"].as_py(), "<u4").reshape(-1, 2).astype(np.int64)
                ids = expand(np.frombuffer(block["symbols"].as_py(), f"<u{get['width']}"), rules,
                             np.frombuffer(block["rule_lengths"].as_py(), "<u4"), get["first_symbol"],
                             0, get["n_tokens"]).astype("<u4")
                sizes = block["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    block["ids"].values, pa.array(get["start"] + ends - sizes), pa.array(sizes),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                ], names=schema.fieldNames())

    placed = blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("before"))
    return placed.drop("part", "part_start", "before").mapInArrow(work, schema)
