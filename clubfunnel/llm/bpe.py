"""Byte-level BPE as a transducer that is built while it runs.

BPE joins neighbouring tokens in the order of their ranks, which seems to need the whole piece of
text. But every prefix of a piece has one encoding, and its last token is the only one that fits
the encoding before it: two tokens fit if encoding their joint bytes gives the same two again.
So a piece can be read byte by byte. A state is the last token that is certain and the bytes read
since; tokens leave as soon as all ways to go on agree on them. States and moves are worked out
when first needed and kept.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as the vocabulary's split pattern has it: the Unicode property White_Space.
_WS = r"\t-\r \x85\xa0  -     　"
# The split pattern in two steps. No match of it holds both white space and another character,
# except for one leading blank, so texts are first cut there and equal parts are split once. Latin
# letters in front of an ASCII character that is no letter are a match of their own, and are cut
# off too: words with and without punctuation then share a part.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PARTS = re.compile(
    rf" ?[{_LATIN}]+(?![^\x00-@\[-`{{-\x7f])| ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+| +")
KEPT_PARTS = 450_000
LONGEST_KEPT = 40  # characters


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def halves(ranks: dict[bytes, int], token: bytes) -> tuple[bytes, bytes]:
    """The two parts whose joining makes a token of two or more bytes."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
        i = joined.index(min(joined))
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


class Transducer:
    """Encodes pieces of text by the ranks of byte strings; single bytes must all have one.

    A state is the places where a later token can start, the leftmost first, the end of the bytes
    read last. Each is three items in a row: the bytes since that place, the token before it, and the
    ids up to it that are not certain yet. Bytes are numbered as beginnings of tokens. States are
    numbered, too; a move is a state's number and a byte.
    """

    def __init__(self, ranks: dict[bytes, int], kept_states: int = 250_000):
        self.ranks, self.kept_states = ranks, kept_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        # For each beginning of a token and a next byte, the longer beginning; and the beginnings
        # that are tokens, or begin longer ones.
        self.longer: dict[int, int] = {}
        self.whole: dict[int, bytes] = {}
        for token in ranks:
            at = 0
            for byte in token:
                at = self.longer.setdefault(at << 8 | byte, len(self.longer) + 1)
            self.whole[at] = token
        self.begins = {step >> 8 for step in self.longer}
        # Bound to the ranks alone: with a reference back to this object, its memory would not go with it.
        self.halves = lru_cache(None)(partial(halves, ranks))
        start = (0, None, ())
        self.states, self.numbers = [start], {start: 0}
        # The state after each move, negative if ids become certain by it; no move leads back to the start.
        self.next: dict[int, int] = {}
        self.sure: dict[int, bytes] = {}

    def fits(self, left: bytes | None, right: bytes) -> bool:
        """Whether the bytes of two tokens in a row encode to these two.

        They do not if, at some time, the parts on either side of the border would have been
        joined before one of them became part of its token. This goes back in time from the whole
        tokens, undoing the later joining first. Of equal joinings, the left one comes first.
        """
        if left is None:
            return True
        ranks = self.ranks
        until_left = until_right = 1 << 40
        while True:
            across = ranks.get(left + right, 1 << 40)
            if across < until_left and across <= until_right and across < 1 << 40:
                return False
            left_rank = ranks[left] if len(left) > 1 else -1
            right_rank = ranks[right] if len(right) > 1 else -1
            if left_rank < 0 and right_rank < 0:
                return True
            # Of the same rank, the left token was joined first, so the right one is undone first.
            if left_rank > right_rank:
                until_left, left = left_rank, self.halves(left)[1]
            else:
                until_right, right = right_rank, self.halves(right)[0]

    def _step(self, state: tuple, byte: int) -> tuple[tuple, bytes]:
        """The state that a byte leads to, and the ids that become certain by it."""
        state = iter(state)
        places, paths, last = [], [], None
        for since, before, ids in zip(state, state, state):
            at = self.longer.get(since << 8 | byte)
            if at is None:
                continue
            if last is None and at in self.whole and self.fits(before, self.whole[at]):
                last = self.whole[at]
                path = (*ids, self.ranks[last])
            if at in self.begins:
                places += at, before, ids
                paths.append(ids)
        places += 0, last, path
        n = 0
        for step in zip(path, *paths):
            if step.count(step[0]) < len(step):
                break
            n += 1
        if n:
            places[2::3] = [ids[n:] for ids in places[2::3]]
        return tuple(places), array("i", path[:n]).tobytes()

    def encode(self, piece: bytes) -> bytes:
        """The ids of a piece as the bytes of 32-bit numbers."""
        if piece in self.ranks:
            return array("i", [self.ranks[piece]]).tobytes()
        number, state, out, known, sure = 0, None, [], self.next.get, self.sure
        for byte in piece:
            move = None
            if number is not None:
                move = number << 8 | byte
                after = known(move)
                if after is not None:
                    if after < 0:
                        out.append(sure[move])
                        after = -after
                    number = after
                    continue
                state = self.states[number]
            state, ids = self._step(state, byte)
            out.append(ids)
            number = self.numbers.get(state)
            if len(self.states) < self.kept_states:
                if number is None:
                    number = self.numbers[state] = len(self.states)
                    self.states.append(state)
                if move is not None:
                    self.next[move] = -number if ids else number
                    if ids:
                        sure[move] = ids
        out.append(array("i", (state if number is None else self.states[number])[-1]).tobytes())
        return b"".join(out)


class Codec:
    """Ids of texts and back. Ids travel as the bytes of 32-bit numbers.

    The ids of up to ``kept_parts`` parts of text are remembered, and half as many states. Parts that
    come first stay, as common words come early; long ones are not kept.
    """

    def __init__(self, ranks: dict[bytes, int], kept_parts: int = KEPT_PARTS):
        self.transducer = Transducer(ranks, kept_parts // 2)
        self.kept_parts = kept_parts
        self.known: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        pieces = [part] if part.isspace() else _PIECES.findall(part)
        found = b"".join([self.transducer.encode(p.encode()) for p in pieces])
        if len(self.known) < self.kept_parts and len(part) <= LONGEST_KEPT:
            self.known[part] = found
        return found

    def encode(self, text: str | None) -> bytes:
        known = self.known.get
        return b"".join([known(part) or self._part(part) for part in _PARTS.findall(text or "")])

    def decode(self, ids: bytes, block: int = 1 << 18) -> Iterator[str]:
        """The text in parts. Characters whose bytes lie in two parts are held back until whole;
        bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = self.transducer.tokens
        for i in range(0, len(ids), block):
            yield decoder.decode(b"".join(map(tokens.__getitem__, memoryview(ids[i:i + block]).cast("i"))))
        yield decoder.decode(b"", final=True)


_CODECS: dict[str, Codec] = {}


def _codec(path: str) -> Codec:
    """One codec per Python process and rank file, so that tasks share what it has learnt."""
    if path not in _CODECS:
        _CODECS[path] = Codec(read_ranks(path))
    return _CODECS[path]


def encode_texts(docs: DataFrame, ranks_file: str, text_col: str = "text",
                 kept_parts: int | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text; a null or empty text has none.

    ``ranks_file`` must be readable on every executor. Special tokens are ordinary text. A
    column named ``ids`` is replaced.

    Python processes remember parts of text from task to task. An executor may have more processes than
    run at once, and each keeps its memory while idle. With ``kept_parts``, each task instead remembers
    that many parts, about half a kilobyte each, and forgets them at its end; this takes more time.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks_file) if kept_parts is None else Codec(read_ranks(ranks_file), kept_parts)
        for texts in batches:
            # One growing buffer, whose memory goes back when it is done, unlike that of many small ones.
            found, offsets = bytearray(), [0]
            for text in texts:
                found += codec.encode(text.as_py())
                offsets.append(len(found) // 4)
            yield pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.frombuffer(found, np.int32)))

    return docs.withColumn("ids", ids(F.col(text_col)))


def decode_ids(docs: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of its token ids; null ids give null.

    ``ranks_file`` is read where the query is built. Bytes that are no UTF-8 become U+FFFD; an id
    without a token is an error. A column named ``decoded`` is replaced.

    Tokens are looked up by Spark itself. In Python, each task would need a second process beside the
    one that encodes; they take turns, so both would keep the encoder's memory.
    """
    tokens = {rank: token.hex() for token, rank in read_ranks(ranks_file).items()}
    # One string, which the optimizer splits once for the whole query. "?" is no hex digit, so a text with
    # an id that no token has comes out null.
    spelled = F.split(F.lit(" ".join(tokens.get(i, "?") for i in range(max(tokens) + 1))), " ")
    ids = F.col(ids_col)
    text = F.unhex(F.array_join(F.transform(ids, lambda i: F.coalesce(F.get(spelled, i), F.lit("?"))), ""))
    unknown = F.when(ids.isNotNull(), F.raise_error(F.lit("an id has no token")).cast("string"))
    return docs.withColumn("decoded", F.coalesce(F.make_valid_utf8(text.cast("string")), unknown))
