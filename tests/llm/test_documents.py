"""Search, suffix sorting and fill-in-the-middle against plain statements, on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubfunnel.llm import middles, search, suffixes
from tests.llm import brute

PIECES = ["ab", "é", "xyz ", "q", "\n", "日本", "aaaaaa", "The quick ", "<P", "<S>", ">", "\U0001f600", "\x00"]


def made_up(rng, n):
    return "".join(rng.choice(PIECES) + rng.choice("abcdeFGH ") for _ in range(n))


def rows_with_repeats(seed):
    rng = random.Random(seed)
    shared, base = made_up(rng, 80), made_up(rng, 300)
    texts = [None, "", "a", "a" * 49, "a" * 50, "a" * 51, "a" * 400, "a" * 130 + "b" + "a" * 70, "ab" * 200]
    texts += [shared, shared, made_up(rng, 5000)]
    texts += [made_up(rng, 20) + shared[rng.randrange(30):50 + rng.randrange(40)] + made_up(rng, 20) for _ in range(30)]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = "Z"
        texts.append("".join(copy))
    rows = [*enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, (None, shared), (None, shared + "x"), (rows[0][0], base), rows[1], (3, shared)]


def docs_of(spark, rows):
    clashing = "id string, kept string, n string, form string, id_ string, spans_ string, cut_ string, found_ string, term string, shard string"
    return spark.createDataFrame([(*r, *"abcdefghij") for r in rows], f"doc_id long, text string, {clashing}").repartition(3)


@pytest.mark.parametrize("seed,window", [(1, 50), (2, 50), (3, 23), (4, 70)])
def test_bytes_of_earlier_documents_go(spark, monkeypatch, seed, window):
    monkeypatch.setattr(suffixes, "PART_BYTES", 3000)
    rows = rows_with_repeats(seed)
    out = suffixes.remove_earlier(docs_of(spark, rows), window=window)
    got = [(r["doc_id"], r["text"], bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in out.collect()]
    want = [(*row, *cut) for row, cut in zip(rows, brute.without_earlier(rows, window))]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert {"id", "id_", "spans_", "cut_"} < set(out.columns)


def test_deep_shallow_order():
    rng = random.Random(5)
    data = bytes(rng.choice(b"ab") for _ in range(400)) * 3 + bytes(range(256))
    starts = np.array(rng.sample(range(len(data) - 60), 900))
    order, new = suffixes.sorted_suffixes(np.frombuffer(data, np.uint8), starts, 60)
    strings = [data[s:s + 60] for s in starts[order]]
    assert strings == sorted(strings)
    assert new.tolist() == [True] + [a != b for a, b in zip(strings, strings[1:])]


def test_blind_tries_order_strings():
    rng = random.Random(6)
    strings = [bytes(rng.choice(b"abc") for _ in range(7)) for _ in range(500)]
    groups = suffixes.blind_order(strings)
    assert [strings[g[0]] for g in groups] == sorted(set(strings))
    assert all(strings[i] == strings[g[0]] for g in groups for i in g) and sum(map(len, groups)) == 500


@pytest.mark.parametrize("bundle", [256, 3])
def test_best_documents_for_each_query(spark, monkeypatch, bundle):
    monkeypatch.setattr(search, "BUNDLE", bundle)
    monkeypatch.setattr(search, "SHARD_BYTES", 5000)
    rng = random.Random(7)
    words = [f"{rng.choice(['w', 'É', 'Q', '日'])}{int(rng.paretovariate(0.6))}" for _ in range(3000)]

    def text(n):
        return rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=n))

    rows = [(i, text(rng.randrange(1, 60))) for i in range(400)] + [(900, None), (901, ""), (902, " .!")]
    rows += [(500 + i, rows[3][1]) for i in range(20)] + [(None, rows[3][1]), rows[3]]
    items = [(f"q{i}", text(12)) for i in range(9)] + [("same", rows[3][1]), ("none", None), ("un", "unheard"), (None, text(5))]
    got = search.rank_documents(docs_of(spark, rows), spark.createDataFrame(items, "item_id string, text string"), k=15)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, brute.ranking(rows, items, 15)))


def test_middles(spark):
    rows = rows_with_repeats(8)
    out = middles.move_middles(docs_of(spark, rows)).withColumn("back", middles.restored(F.col("output"), F.col("form")))
    got = [(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["back"]) for r in out.collect()]
    want = [(i, *brute.middle_moved(i, t), t or "") for i, t in rows]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_middles_between_larger_units(spark):
    text = "é" * 50
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    out = middles.move_middles(docs, unit=r"\X", plain_percent=0).collect()
    assert all(r["n"] == 50 and r["prefix_chars"] % 2 == r["middle_chars"] % 2 == 0 for r in out)


def test_nothing_from_nothing(spark):
    none = docs_of(spark, [(1, "a")]).limit(0)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert suffixes.remove_earlier(none).count() == 0
    assert middles.move_middles(none).count() == 0
    assert search.rank_documents(none, items).count() == 0
    assert search.rank_documents(docs_of(spark, [(1, "a")]), items.limit(0)).count() == 0
