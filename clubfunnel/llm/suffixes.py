"""Removal of byte strings that an earlier document already has, by sorting suffixes.

Sorting all suffixes of a corpus would shuffle many times its size. So the texts are sifted first:
of the windows of a text, those in a row that share their smallest hash of ``GRAM`` bytes form a run,
and only runs whose hash occurs in another document are sorted. Equal windows have equal
hashes, so they always meet in one part, where a deep-shallow sort puts them next to one another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubfunnel.llm.texts import free_name, mix, slices

GRAM = 16
PART_BYTES = 6_000_000  # of text for each part that is sorted at once
SHALLOW = 24  # bytes that are compared in columns before tries take over
NO_ID = 2**63 - 1  # stands for a null id: later than all others
PACKED = "part int, packed binary"
SPANS = "array<struct<version:long,start:int,n:int>>"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and where each begins, with the end of the last. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data), np.uint64)
    for k in range(min(8, len(data))):
        count = (len(data) - k + 7) // 8
        out[k::8] = padded[k:k + 8 * count].view(">u8")
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers each, in a row."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def runs(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Runs of windows in a row that share their smallest hash: text, start, n and hash of each.

    A run has at most ``window`` windows, so its first and last one cover it.
    """
    data, offsets = text_bytes(texts)
    places = max(len(data) - window + 1, 0)
    ahead = eights(data)
    least, size = mix(ahead[:len(data) - GRAM + 1], ahead[GRAM - 8:len(data) - 7]), 1
    while size < window - GRAM + 1 and places:
        step = min(size, window - GRAM + 1 - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    # Windows that reach over a text's end are none.
    over = np.zeros(len(data) + 1, np.int32)
    np.add.at(over, np.maximum(offsets[1:] - window + 1, offsets[:-1]), 1)
    np.add.at(over, offsets[1:], -1)
    least, inside = least[:places], np.cumsum(over)[:places] == 0
    change = np.ones(places, bool)
    change[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    change[offsets[(offsets > 0) & (offsets < places)]] = True
    begin = np.flatnonzero(change)
    count = np.diff(np.append(begin, places))
    begin, count = begin[inside[begin]], count[inside[begin]]
    pieces = -(-count // window)
    within = ranges(np.zeros(len(begin), np.int64), pieces) * window
    start, n = np.repeat(begin, pieces) + within, np.minimum(np.repeat(count, pieces) - within, window)
    text = np.searchsorted(offsets, start, side="right") - 1
    return {"text": text, "start": start - offsets[text], "n": n, "hash": mix(least[start], least[start])}


def packed(rows: pa.RecordBatch, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each part that occurs, with its rows compressed together."""
    order = np.argsort(part, kind="stable")
    rows, part = rows.take(pa.array(order)), part[order]
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
    out, options = [], pa.ipc.IpcWriteOptions(compression="zstd")
    for a, b in zip(cuts, cuts[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows.slice(a, b - a))
        out.append(sink.getvalue().to_pybytes())
    yield pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]], pa.int32()), pa.array(out, pa.binary())], names=["part", "packed"])


def by_part(rows: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on the number and the unpacked rows of each part."""
    def unpack(given: pa.Table) -> pa.Table:
        return work(given["part"][0].as_py(), pa.concat_tables(
            pa.ipc.open_stream(blob.as_buffer()).read_all() for blob in given["packed"]).combine_chunks())

    return rows.groupBy("part").applyInArrow(unpack, schema)


def found_again(part: int, rows: pa.Table) -> pa.Table:
    """The runs whose hash occurs under two ids or more, with their part."""
    key, ids = rows["key"].to_numpy(), rows["id"].to_numpy()
    order = np.argsort(key)
    key = key[order]
    group = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    low, high = np.minimum.reduceat(ids[order], group), np.maximum.reduceat(ids[order], group)
    again = np.repeat(low < high, np.diff(np.append(group, len(key))))
    rows = rows.take(pa.array(order[again]))
    return rows.append_column("part", pa.array(np.full(len(rows), part, np.int32)))


def blind_order(strings: list[bytes]) -> list[list[int]]:
    """The numbers of strings of one length in ascending order, equal ones together.

    A blind trie keeps only where strings branch, not what lies between. A string goes down it by its
    bytes there, is compared once with a string at the end, and branches off where they differ.
    """
    root: list | tuple[int, dict] = [0]
    for i, string in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, tuple):
            at, ways = node
            node = ways.get(string[at]) or next(iter(ways.values()))
        like = strings[node[0]]
        if like == string:
            node.append(i)
            continue
        differ = next(k for k, (a, b) in enumerate(zip(like, string)) if a != b)
        above, node = None, root
        while isinstance(node, tuple) and node[0] < differ:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, tuple) and node[0] == differ:
            node[1][string[differ]] = [i]
            continue
        branch = (differ, {like[differ]: node, string[differ]: [i]})
        if above is None:
            root = branch
        else:
            above[1][string[above[0]]] = branch
    out, rest = [], [root]
    while rest:
        node = rest.pop()
        if isinstance(node, tuple):
            rest += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            out.append(node)
    return out


def sorted_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings of ``length`` bytes at ``starts``, and which differ from the one before.

    Multikey quicksort takes eight bytes as one character and goes on only where strings are equal so
    far. From ``SHALLOW`` bytes on, groups that are not equal as a whole are ordered by blind tries.
    """
    ahead = eights(data)
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    steps = [*range(0, length - 8, 8), length - 8]

    def tied() -> tuple[np.ndarray, np.ndarray]:
        """Places in ``order`` whose string equals a neighbour so far, and the number of their group."""
        alone = new & np.append(new[1:], True)
        return np.flatnonzero(~alone), np.cumsum(new)[~alone]

    for depth in [s for s in steps if s < SHALLOW]:
        at, group = tied()
        character = ahead[starts[order[at]] + depth]
        by = np.lexsort((character, group))
        order[at], character = order[at[by]], character[by]
        new[at[1:]] |= character[1:] != character[:-1]
    deep = [s for s in steps if s >= SHALLOW]
    at, group = tied()
    if not deep or not len(at):
        return order, new
    first = at[np.flatnonzero(np.diff(group, prepend=-1))]
    size = np.diff(np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(at)))
    other = np.zeros(len(at), bool)
    for depth in deep:
        character = ahead[starts[order[at]] + depth]
        other |= character != np.repeat(ahead[starts[order[first]] + depth], size)
    mixed = np.logical_or.reduceat(other, np.cumsum(size) - size)
    raw = data.tobytes()
    for a, n in zip(first[mixed].tolist(), size[mixed].tolist()):
        members = order[a:a + n].copy()
        groups = blind_order([raw[s + SHALLOW:s + length] for s in starts[members].tolist()])
        order[a:a + n] = members[np.concatenate(groups)]
        new[[*accumulate(map(len, groups[:-1]), initial=a)]] = True
    return order, new


def marked_runs(docs: pa.RecordBatch, window: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The bytes of each text's ``runs``, and the part that each run belongs to."""
    data, offsets = text_bytes(docs.column("text"))
    found = docs.column("runs")
    text = np.repeat(np.arange(len(docs)), np.diff(found.offsets.to_numpy()))
    start, n, key, part = (found.flatten().field(name).to_numpy() for name in ("start", "n", "key", "part"))
    # Rows that share an id share their runs, which may not fit each of their texts.
    fits = np.flatnonzero(start + n + window - 1 <= np.diff(offsets)[text])
    text, length = text[fits], n[fits].astype(np.int64) + window - 1
    raw = data[ranges(offsets[text] + start[fits], length)]
    ends = np.append(0, np.cumsum(length)).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        docs.column("id").take(pa.array(text)), docs.column("version").take(pa.array(text)),
        pa.array(start[fits]), pa.array(n[fits]), pa.array(key[fits]),
        pa.Array.from_buffers(pa.binary(), len(fits), [None, pa.py_buffer(ends), pa.py_buffer(raw)]),
    ], names=["id", "version", "start", "n", "key", "bytes"]), part[fits].astype(np.int64)


def earlier_elsewhere(rows: pa.Table, window: int) -> pa.Table:
    """The bytes of each run that lie in windows which also start under a smaller id."""
    ids, n, key = rows["id"].to_numpy(), rows["n"].to_numpy().astype(np.int64), rows["key"].to_numpy()
    coded = rows["bytes"].combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    code = coded.indices.to_numpy().astype(np.int64)
    data, offsets = text_bytes(coded.dictionary)
    # From here on, equal runs count once, under their smallest id.
    by = np.lexsort((ids, code))
    one = by[np.flatnonzero(np.diff(code[by], prepend=-1))]
    count = n[one]
    before = np.cumsum(count) - count
    smallest = np.repeat(ids[one], count)
    # Only runs that share their hash with a different run need sorting.
    _, same, sharing = np.unique(key[one], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(sharing[same] > 1)
    starts, place = ranges(offsets[shared], count[shared]), ranges(before[shared], count[shared])
    if len(starts):
        order, new = sorted_suffixes(data, starts, window)
        group = np.flatnonzero(new)
        place = place[order]
        least = np.minimum.reduceat(smallest[place], group)
        smallest[place] = np.repeat(least, np.diff(np.append(group, len(place))))
    low, high = np.minimum.reduceat(smallest, before), np.maximum.reduceat(smallest, before)
    whole = ids > high[code]
    parts = np.flatnonzero(~whole & (ids > low[code]))
    # Windows of runs that are covered in part, as stretches of covered ones.
    inside = ranges(np.zeros(len(parts), np.int64), n[parts])
    owner = np.repeat(parts, n[parts])
    gone = smallest[before[code[owner]] + inside] < ids[owner]
    begins = gone & ~(np.append(False, gone[:-1]) & (inside > 0))
    ends = gone & ~(np.append(gone[1:], False) & (np.append(inside[1:], 0) > 0))
    row = np.concatenate([np.flatnonzero(whole), owner[begins]])
    start = np.concatenate([np.zeros(whole.sum(), np.int64), inside[begins]])
    last = np.concatenate([n[whole] - 1, inside[ends]])
    return pa.table({
        "id": ids[row], "version": rows["version"].to_numpy()[row],
        "start": pa.array(rows["start"].to_numpy()[row] + start, pa.int32()),
        "n": pa.array(last - start + window, pa.int32())})


def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's bytes outside its spans, the number of those inside, and the number of gaps."""
    kept, removed, gaps = [], [], []
    for text, found in zip(texts, spans):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8)
        change = np.zeros(len(data) + 1, np.int32)
        start = found.values.field("start").to_numpy()
        np.add.at(change, start, 1)
        np.add.at(change, start + found.values.field("n").to_numpy(), -1)
        gone = np.cumsum(change)[:-1] > 0
        kept.append(data[~gone].tobytes())
        removed.append(int(gone.sum()))
        gaps.append(int((np.diff(gone, prepend=False) & gone).sum()))
    return pa.StructArray.from_arrays([
        pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(gaps, pa.int64())],
        names=["kept", "n_removed", "n_spans"])


def remove_earlier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 50) -> DataFrame:
    """``docs`` with the bytes of each text that no document with a smaller id already has.

    A byte goes if a string of ``window`` bytes covers it that also starts in a document with a smaller
    id. Strings overlap, do not cross documents, and are judged on the texts as given. New columns,
    which replace others of their name: ``kept`` (binary: a cut may fall inside a character),
    ``n_removed`` bytes and ``n_spans``, the number of stretches taken out.

    Ids are whole numbers. Rows with the same id do not count as earlier than one another; a null id
    counts as later than all others. A null text counts as empty.
    """
    if window < GRAM:
        raise ValueError(f"a window has at least {GRAM} bytes")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // PART_BYTES + 1
    key, spans, cut = (free_name(docs, name) for name in ("id_", "spans_", "cut_"))
    own = [c for c in docs.columns if c.lower() not in ("kept", "n_removed", "n_spans")]
    # One shuffle of the texts serves all steps below.
    dealt = docs.select(*[F.col(f"`{c}`") for c in own if c != id_col], F.coalesce(
        F.col(id_col).cast("long"), F.lit(NO_ID)).alias(key)).repartition(key)
    given = dealt.select(F.col(key).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # A copy of an earlier text goes as a whole, so only the first of equal texts are looked into.
    firsts = given.groupBy(F.sha2("text", 256)).agg(F.min("id").alias("id")).select("id").distinct()
    texts = given.join(firsts.hint("shuffle_hash"), "id", "left_semi")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                found = runs(some.column("text"), window)
                # The upper half of a hash gives the part, the lower one tells it from others there.
                part = (found["hash"] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                yield from packed(pa.RecordBatch.from_arrays([
                    some.column("id").take(pa.array(found["text"])), pa.array(found["start"], pa.int32()),
                    pa.array(found["n"], pa.int16()), pa.array(found["hash"].astype(np.uint32).view(np.int32)),
                ], names=["id", "start", "n", "key"]), part.astype(np.int64))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "text"):
                rows, part = marked_runs(some, window)
                yield from packed(rows, part)

    marks = by_part(texts.mapInArrow(sift, PACKED), found_again, "id long, start int, n short, key int, part int")
    marks = marks.groupBy("id").agg(F.collect_set(F.struct("start", "n", "key", "part")).alias("runs"))
    sorted_ = texts.join(marks, "id").select("id", F.xxhash64("text").alias("version"), "text", "runs")
    gone = by_part(sorted_.mapInArrow(collect, PACKED), lambda _, rows: earlier_elsewhere(rows, window),
                   "id long, version long, start int, n int")
    gone = firsts.join(gone.groupBy("id").agg(
        F.collect_set(F.struct("version", "start", "n")).alias(spans)), "id", "left").select(
        F.col("id").alias(key), F.coalesce(spans, F.array().cast(SPANS)).alias(spans))
    text = F.coalesce(text_col, F.lit(""))
    length = F.octet_length(text).cast("long")
    copied = F.col(spans).isNull() & (length >= window)
    touched = F.size(spans) > 0
    of_text = F.filter(spans, lambda s: s["version"] == F.xxhash64(text))
    out = dealt.join(gone, key, "left").withColumn(
        cut, F.arrow_udf(cut_out, "struct<kept:binary,n_removed:long,n_spans:long>")(
            F.when(touched, text), F.when(touched, of_text).otherwise(F.array().cast(SPANS))))
    return out.select(
        *[F.nullif(F.col(key), F.lit(NO_ID)).alias(c) if c == id_col else F.col(f"`{c}`") for c in own],
        F.when(copied, F.lit(b"")).when(touched, F.col(f"{cut}.kept")).otherwise(text.cast("binary")).alias("kept"),
        F.when(copied, length).otherwise(F.col(f"{cut}.n_removed")).alias("n_removed"),
        F.when(copied, 1).otherwise(F.col(f"{cut}.n_spans")).alias("n_spans"))
