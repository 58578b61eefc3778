"""Plain statements of what the operators return, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def kept_words(texts, window=35):
    """Per text, the words outside windows that start at two or more places."""
    split = [words(t) for t in texts]
    times = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if times[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


def fingerprint(text, shingle=3):
    w = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x) for x in words(text)]
    runs = [w[i:i + shingle] for i in range(len(w) - shingle + 1)] or ([w] if w else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, prints, bits=2):
    """The smallest id that links between fingerprints lead to, for every row."""
    groups = {p: p for p in prints}

    def root(p):
        while groups[p] != p:
            p = groups[p]
        return p

    distinct = list(groups)
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= bits:
                groups[root(a)] = root(b)
    least = {}
    for i, p in zip(ids, prints):
        if i is not None:
            least[root(p)] = min(least.get(root(p), i), i)
    return [least.get(root(p)) for p in prints]


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    w, t = words(text), text or ""
    lines = [x for x in t.split("\n") if WORD.search(x)]
    runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    times = Counter(runs)
    again = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(5)}
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)),
            len(again))


def targets(sizes, weights, share=1.5, most=2.0):
    """Targets by repeated dealing: what full sources cannot take goes to the others."""
    left, full, out = share * sum(sizes), set(), [0.0] * len(sizes)
    while True:
        open_ = [i for i in range(len(sizes)) if i not in full]
        rest = left - sum(most * sizes[i] for i in full)
        for i in range(len(sizes)):
            out[i] = most * sizes[i] if i in full else rest * weights[i] / sum(weights[j] for j in open_)
        over = {i for i in open_ if out[i] > most * sizes[i]}
        if not over:
            return out
        full |= over


def nearest(vectors, is_query, k=5):
    """(query, rank, id, score) for (id, components) pairs."""
    rows = []
    for own, (q, a) in enumerate(vectors):
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for n, (i, b) in enumerate(vectors) if n != own)
            rows += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return rows


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


def url_verdict(url, rules, otherwise="allow"):
    """host, path, rule, verdict."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, otherwise)))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def without_earlier(rows, window=50):
    """Per (id, text): the bytes outside strings that start under a smaller id too, bytes and stretches removed."""
    rows = [(math.inf if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, data in rows:
        for a in range(len(data) - window + 1):
            first[data[a:a + window]] = min(first.get(data[a:a + window], i), i)
    out = []
    for i, data in rows:
        gone = bytearray(len(data))
        for a in range(len(data) - window + 1):
            if first[data[a:a + window]] < i:
                gone[a:a + window] = b"\1" * window
        kept = bytes(x for x, g in zip(data, gone) if not g)
        out.append((kept, sum(gone), (b"\0" + gone).count(b"\0\1")))
    return out


def ranking(docs, queries, k):
    """(query, rank, id, score) of the best documents, both given as (id, text)."""
    def terms(text):
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))

    counted = [(i, c) for i, t in docs if (c := terms(t))]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    rows = []
    for query, text in queries:
        scores = []
        for i, c in counted:
            norm = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        scores.sort(key=lambda s: (s[:2], s[2] or 0))
        rows += [(query, n, i, -s) for n, (s, _, i) in enumerate(scores[:k], 1)]
    return rows


def middle_moved(id_, text, seed=1):
    """n, form, prefix and middle length, output."""
    digest, text = sha(f"{seed}:{'' if id_ is None else id_}"), text or ""
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return len(text), form, a, b - a, s + p + m if form == "spm" else p + s + m
