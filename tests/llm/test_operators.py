"""The operators against plain statements of their results, on small made-up rows.

The rows include null and empty texts, repeated rows, ties, and columns whose names the operators use.
"""

import gc
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from clubfunnel.llm import bpe, fingerprints, languages, mixing, pages, quality, repeats, tokens, topk, urls
from clubfunnel.llm.texts import stored
from clubfunnel.sources import work_root
from tests.llm import brute

DOCS = "doc_id long, text string, source string, kept string, size string, best_ string, id string"
# Names that the operators use within their plans.
INNER = ["gone_id", "open_id", "gone_id_", "scale", "tilt", "rounding", "mixed_source", "place", "fixed", "plan_", "name_",
         "best_host", "best_path", "best_", "spans_", "version", "spans"]


def sample(seed=1):
    rng = random.Random(seed)
    vocabulary = ["Aa", "bb", "cc,", "dé", "e", "ff.", "GG", "hh", "ü", "jj"]

    def some(n):
        return [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(n)]

    shared = some(60)
    texts = [None, "", " \n\t", "one", "one two\nthree", " ".join(shared), "\n".join(shared)]
    texts += [" ".join(some(20) + shared[:50] + some(30)) for _ in range(3)]
    texts += [" ".join(some(5) + shared[10:44] + some(9)), " ".join(some(2500)), " ".join(some(3) * 30)]
    texts += ["x y z\nx y z\n\nx y z", "a b  c", "word " * 80]
    near = some(200)
    texts += [" ".join(near[:i] + ["changed"] + near[i:]) for i in (3, 70, 199)]
    return texts


def frame(spark, texts):
    rows = [(i, t, [None, "s1", "s2"][i % 3], "k", "s", "b", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "x", None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, sample()).repartition(3)


@pytest.mark.parametrize("window,shortest", [(35, 16), (35, 5), (4, 4)])
def test_repeats(docs, window, shortest):
    out = repeats.remove_repeats(docs, window=window, shortest=shortest).collect()
    texts = [r["text"] for r in out]
    assert sorted(map(str, texts)) == sorted(str(r["text"]) for r in docs.collect())
    assert [brute.words(r["kept"]) for r in out] == brute.kept_words(texts, window)


def test_copies_of_a_text_share_its_spans(spark):
    text = " ".join(f"w{i % 70}" for i in range(300))
    sizes = []
    for copies in (2, 40):
        rows = spark.createDataFrame([(1, 1, text)] * copies, "id long, version int, text string")
        marks = repeats._repeated(repeats._rows(rows, 18, 35)).collect()
        sizes.append([len(r["sure"]) + len(r["spans"]) for r in marks])
    assert sizes[0] == sizes[1] and sizes[0][0] > 0


def test_near_duplicates(docs):
    given = docs.collect()
    prints = [brute.fingerprint(r["text"]) for r in given]
    want = zip([r["doc_id"] for r in given], prints,
               brute.components([r["doc_id"] for r in given], prints))
    got = fingerprints.near_duplicates(docs).collect()
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={i}, fingerprint='{p:016x}', component_id={c})" for i, p, c in want)
    left = fingerprints.one_of_each(docs).select("doc_id").collect()
    ids = {r["doc_id"] for r in left}
    assert ids == {r["component_id"] for r in got} | {None}


def test_one_row_of_each_group_of_near_duplicates(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, a), (1, a), (None, a), (7, a), (None, b), (None, b), (3, c), (3, b + " more"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = fingerprints.one_of_each(docs)
    prints = [brute.fingerprint(t) for _, t in rows]
    groups = brute.components(list(range(len(rows))), prints)
    want = [min((rows[i] for i, g in enumerate(groups) if g == group), key=lambda r: (r[0] is None, r[0] or 0))
            for group in set(groups)]
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, want))
    # Nothing is left that repeats, so the texts stay whole.
    assert repeats.remove_repeats(left.where("doc_id = 1")).first()["kept"] == a


def test_near_duplicates_go_without_a_copy_of_the_texts(spark, monkeypatch):
    kept, text = [], " ".join(f"w{i}" for i in range(50))
    monkeypatch.setattr(fingerprints, "stored", lambda df, name: kept.append(df) or stored(df, name))
    rows = [(1, text, s, {"k": 1}) for s in "abcd"] * 2 + [(2, text, "e", None)]
    schema = "doc_id long, text string, source string, more map<string, int>"
    left = [fingerprints.one_of_each(spark.createDataFrame(some, schema).repartition(n)).collect()
            for n, some in ((1, rows), (5, rows[::-1]))]
    assert left[0] == left[1] and len(left[0]) == 1 and left[0][0]["doc_id"] == 1
    assert not any("string" in kind for df in kept for _, kind in df.dtypes)


@pytest.mark.parametrize("crowd", [2, 64])
def test_links_connect_all_close_fingerprints(spark, crowd):
    rng = random.Random(7)
    values = [rng.getrandbits(64) for _ in range(30)]
    values += [v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in values for _ in range(8)]
    values += [values[0] ^ 1 << i for i in range(64)]
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = fingerprints.close_links(spark.createDataFrame([(v,) for v in signed], "print long"), crowd)
    found = {r["node"]: r["component"] for r in fingerprints.connected_components(links).collect()}
    want = brute.components(signed, values)
    assert [found.get(v, v) for v in signed] == want


def test_mix(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(300), rng.choice(["a", "b", "b", "b", None])) for i in range(900)]
    docs = spark.createDataFrame(rows + [(None, None, "a"), (5, "", "only empty")],
                                 "doc_id long, text string, source string")
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.size(F.filter(F.split("text", " "), lambda w: w != "")), F.lit(0))).alias("source_size"))
    sources = sorted(sizes.fillna(0).collect(), key=lambda r: (r["source"] is None, r["source"]))
    weights = [5, 2, 1, 5]
    table = spark.createDataFrame([(r["source"], r["source_size"] if r["source_size"] > 0 else 0, w)
                                   for r, w in zip(sources, weights)], "source string, source_size long, weight int")
    targets = mixing.capped_targets(table)
    want = dict(zip([r["source"] for r in sources],
                    brute.targets([r["source_size"] if r["source_size"] > 0 else 0 for r in sources], weights)))
    assert {r["source"]: r["target"] for r in targets.collect()} == pytest.approx(want)
    out = mixing.mix_sources(docs, targets).collect()
    assert len(out) == 902 and all(0 <= r["copies"] <= 2 for r in out)
    for source, target in want.items():
        taken = sum(r["size"] * r["copies"] for r in out if r["source"] == source)
        assert taken == pytest.approx(target, rel=0.02)
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), targets).collect()))


def test_mix_of_a_source_with_one_very_long_text(spark):
    rows = [(0, "w " * 100_000, "a")] + [(i, "w " * 300, "a") for i in range(1, 1001)] + [(2000, "w " * 50, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("a", 400_000, 440_000.0), ("b", 50, 60.0)],
                                    "source string, source_size long, target double")
    out = mixing.mix_sources(docs, targets).collect()
    taken = {s: sum(r["size"] * r["copies"] for r in out if r["source"] == s) for s in "ab"}
    assert taken["a"] == pytest.approx(440_000, rel=0.01) and taken["b"] == 50
    assert all(0 <= r["copies"] <= 2 for r in out)


def test_columns_named_like_inner_ones(spark):
    words = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, words, "a", "http://a.com/x"), (2, words, "a", None)],
                                 "doc_id long, text string, source string, url string").select(
        "*", *[F.lit(7).alias(c) for c in INNER])
    targets = spark.createDataFrame([("a", 120, 120.0)], "source string, source_size long, target double")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    for out in (repeats.remove_repeats(docs), mixing.mix_sources(docs, targets), urls.apply_rules(docs, rules)):
        assert set(docs.columns) <= set(out.columns) and out.where(" and ".join(f"{c} = 7" for c in INNER)).count() == 2


def test_quality(spark, docs):
    out = docs.withColumn("m", quality.measures(F.col("text"))).collect()
    assert [tuple(r["m"]) for r in out] == [brute.quality(r["text"]) for r in out]


def test_bad_hosts(spark):
    rows = [("good", i < 10) for i in range(200)] + [("bad", i < 190) for i in range(200)]
    rows += [("tiny", True), (None, False), (None, None)]
    judged = quality.add_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean"))
    kept = {(r["source"], r["base_failed"]): r["kept"] for r in judged.collect()}
    assert kept == {("good", True): False, ("good", False): True, ("bad", True): False, ("bad", False): False,
                    ("tiny", True): False, (None, False): True, (None, None): True}
    assert quality.add_verdicts(judged.limit(0)).count() == 0


def test_urls(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/xy/", "allow"), ("net", "/q/", "block")]
    given = [None, "", "a.com/x", "http://A.com/xyz", "http://c.b.a.com/xy/1?q", "http://com", "http://com/",
             "http://aa.com/x#y", "ftp://x.net/q/://a.com/x", "http://x.net?/q/", "://", "http://u\n.com/\n"]
    frame = spark.createDataFrame([(u, "r", "v") for u in [*given, given[3]]], "url string, rule string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    out = urls.apply_rules(frame, table).collect()
    assert len(out) == len(given) + 1
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == brute.url_verdict(r["url"], rules) for r in out)
    assert urls.apply_rules(frame, table.limit(0)).where("verdict = 'allow'").count() == len(out)


def test_top_k(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.choice([0.5, -0.25, 1.0, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(150)]
    vectors += [(150, None), (151, [1.0, None] * 3), (152, [float("nan")] * 6), (153, [float("inf")] * 6),
                (154, vectors[0][1]), (200, vectors[0][1])]
    rows = topk.whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), "embedding")
    got = topk.top_k(rows, F.col("vec_id") % 50 == 0, "vec_id", "embedding")
    as_float = [(i, None if v is None else [x and float(np.float32(x)) for x in v]) for i, v in vectors]
    whole = [(i, w) for i, v in as_float if (w := brute.whole(v)) is not None]
    assert sorted(map(tuple, got.collect())) == sorted(brute.nearest(whole, lambda i: i % 50 == 0))
    assert topk.top_k(rows.limit(0), F.lit(True), "vec_id", "embedding").count() == 0


def test_every_row_asks(spark):
    rng = random.Random(8)
    vectors = [(i, [rng.randrange(-9, 9) for _ in range(4)]) for i in range(2 * topk.AT_ONCE + 40)]
    got = topk.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<long>"), F.lit(True), "vec_id", "embedding")
    assert sorted(map(tuple, got.collect())) == sorted(brute.nearest(vectors, lambda i: True))


def test_rows_with_equal_ids_are_separate_queries(spark):
    rng = random.Random(9)
    vectors = [(i, [rng.randrange(-9, 9) for _ in range(4)]) for i in range(120)]
    vectors += [vectors[50], vectors[7], (100, [9, -9, 9, -9]), (100, [9, -9, 9, -9])]
    got = topk.top_k(spark.createDataFrame(vectors, "vec_id long, embedding array<long>"), F.col("vec_id") % 50 == 0,
                     "vec_id", "embedding")
    want = brute.nearest(vectors, lambda i: i % 50 == 0)
    assert len(want) == 6 * 5 and sorted(map(tuple, got.collect())) == sorted(want)


def test_languages_on_unseen_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ei", "ber"], "cc": ["ão", "que", "lh", "os"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12))

    rows = [(lang, text(lang)) for lang in syllables for _ in range(80)]
    model = languages.learn_languages(spark.createDataFrame([*rows, (None, "x"), ("dd", None)], "lang string, text string"))
    assert model.languages == ["aa", "bb", "cc"]
    test = [(lang, text(lang)) for lang in syllables for _ in range(40)] + [("und", None), ("und", "12 !"), ("und", "")]
    out = languages.add_language(spark.createDataFrame(test, "score string, text string"), model)
    assert [r["lang_pred"] for r in out.collect()] == [lang for lang, _ in test]
    assert out.where("score < 0 or score > 1 or score is null").count() == 0


def test_token_files(spark, docs):
    path = work_root(spark)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(docs, path, file, parts=4)
    encoder = tokens.WordEncoder(file, 1)
    got = tokens.read_tokens(spark, path).orderBy("start").collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert [r["id"] for r in got] == sorted([*texts, 4], key=lambda i: (i is not None, i))
    start = 0
    for r in got:
        want = [*encoder.tokenizer.encode(texts[r["id"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"]) == (start, len(want))
        assert np.frombuffer(r["tokens"], "<u4").tolist() == want
        start += len(want)


def test_latin_words_are_encoded_together_and_early_ones_stay_known(monkeypatch):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    plain, asked = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **how):
            asked.append(len(texts))
            return plain.encode_batch_fast(texts, **how)

    encoder.tokenizer = Counting()
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 8)
    for text in ("The unbelievably größte Ǆungla", "ﬁve x² İstanbul don't", "some more Wörter", "The unbelievably new ones"):
        ids, sizes = encoder.encode(pa.array([text]))
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1] and sizes.tolist() == [len(ids)]
    assert {"The", "unbelievably"} <= set(encoder.known)
    assert asked[0] == 1 and sum(asked) < 10


def test_any_part_of_a_compressed_block():
    rng = random.Random(4)
    ids = np.array([rng.choice([1, 1, 2, 3]) for _ in range(3000)] + [7] * 500, np.uint16)
    symbols, rules = tokens.compress(ids, 8)
    lengths = tokens.rule_lengths(rules, 8)
    assert len(symbols) < len(ids) / 2
    for _ in range(100):
        a, b = sorted(rng.sample(range(len(ids) + 1), 2))
        assert np.array_equal(tokens.expand(symbols, rules, lengths, 8, a, b), ids[a:b])


def test_no_frequent_pair_is_left_in_a_large_block():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 40_000, 50)
    ids = np.concatenate([np.append(rng.integers(0, 40_000, 9_950), passage) for _ in range(12)])
    symbols, rules = tokens.compress(ids, 40_000)
    assert np.array_equal(tokens.expand(symbols, rules, tokens.rule_lengths(rules, 40_000), 40_000, 0, len(ids)), ids)
    assert len(symbols) <= len(ids) - 12 * 49
    assert np.unique(symbols[:-1] << 32 | symbols[1:], return_counts=True)[1].max() < tokens.LEAST_PAIRS


def test_byte_level_bpe(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(file)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    out = bpe.decode_ids(bpe.encode_texts(docs, file), file).collect()
    assert all(r["ids"] == own.encode_ordinary(r["text"] or "") and r["decoded"] == (r["text"] or "") for r in out)
    codec, rng = bpe.Codec(ranks), random.Random(6)
    letters = [*map(chr, range(0x250)), *"́一\U0001f600 　﻿", *" \n'stre1" * 30]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randrange(40)))
        ids = codec.encode(text)
        assert np.frombuffer(ids, np.int32).tolist() == own.encode_ordinary(text)
        assert "".join(codec.decode(ids, 8)) == text


def test_decoding_takes_no_python_process_of_its_own(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(docs, file), file)
    assert decoded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_decoding_of_any_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks, rng = bpe.read_ranks(file), random.Random(7)
    # Made-up bytes, most of which are no UTF-8.
    texts = [rng.choices([0x41, 0x80, 0xBF, 0xC3, 0xE2, 0xED, 0xF0, 0xFF], k=rng.randrange(9)) for _ in range(500)]
    rows = [(bytes(t), [ranks[bytes([b])] for b in t]) for t in texts] + [(None, None)]
    out = bpe.decode_ids(spark.createDataFrame(rows, "raw binary, ids array<int>"), file).collect()
    assert [r["decoded"] for r in out] == [
        None if r["raw"] is None else bytes(r["raw"]).decode("utf-8", "replace") for r in out]
    with pytest.raises(Exception, match="an id has no token"):
        bpe.decode_ids(spark.createDataFrame([([max(ranks.values()) + 1],)], "ids array<int>"), file).collect()


def test_encoding_with_bounded_memory_leaves_none_behind(spark, docs):
    file, kept_parts = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 1234

    @F.arrow_udf("long")
    def codecs(ids: pa.Array) -> pa.Array:
        left = sum(isinstance(x, bpe.Codec) and x.kept_parts == kept_parts for x in gc.get_objects())
        return pa.array([left] * len(ids))

    bounded = bpe.encode_texts(docs, file, kept_parts=kept_parts).select("doc_id", "text", "ids").collect()
    assert spark.range(0, 64, 1, 8).agg(F.max(codecs("id"))).first()[0] == 0
    assert bounded == bpe.encode_texts(docs, file).select("doc_id", "text", "ids").collect()


def test_known_moves_say_whether_ids_become_certain():
    coder = bpe.Transducer({bytes([i]): i for i in range(256)} | {b"ab": 256, b"abc": 257, b"de": 258})
    first = coder.encode(b"abcdeabdabcd")
    assert np.frombuffer(first, np.int32).tolist() == [257, 258, 256, 100, 257, 100]
    assert {move for move, to in coder.next.items() if to < 0} == set(coder.sure) != set()
    assert coder.encode(b"abcdeabdabcd") == first


def test_visible_text(spark):
    html = """<html><head><title>t</title><style>p{}</style></head><body hidden=x></body><h1>Top &amp; more</h1>
      <p>One <b>bold</b>  word<p>Two<br>lines<script>var x = "<p>";</script><div style="display: none">no</div>
      <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table>
      <pre>x
  y</pre>end"""
    want = "Top & more\n\nOne bold word\n\nTwo\nlines\n\n- a\n- b\n  1. c\n\nName       N\nlong name  1\n\nx\n  y\n\nend"
    assert pages.visible_text(html.replace("<body hidden=x></body>", "<body>")) == want
    frame = spark.createDataFrame([(html,), (None,), ("",), ("<td>x</table></p>",)], "html string")
    out = [r["text"] for r in pages.add_text(frame).collect()]
    assert out[1:] == [None, "", "x"]


@pytest.mark.parametrize("html,want", [
    ("<head><title>t</title><p>Hello", "Hello"),
    ("<html><head>\n<meta charset=x><style>p{}</style>\n Hello <b>you</b></head> there", "Hello you there"),
    ("<head><noscript><img alt=no></noscript><title>t</title><br>a<title>u</title>", "a"),
    ("<head><title>t</title></head><body>a", "a"),
])
def test_a_head_ends_where_the_body_begins(html, want):
    assert pages.visible_text(html) == want


@pytest.mark.parametrize("html,want", [
    ("so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></semantics></math>.", "so x=1."),
    ("<svg>none<title>t</title><defs><text>d</text></defs><g><text>Jan</text><text>F<tspan>eb</tspan></text></g></svg>",
     "Jan Feb"),
    ("<p>a<svg><foreignObject><div>b</div><p>c</p></foreignObject><desc>d</desc><text>e</text></svg>f",
     "a\nb\n\nc\n\ne f"),
    ("<svg><path><p>a<math><mi>x</mi><p>b", "ax\n\nb"),
    ("<text>a</text><desc>b</desc>", "ab"),
    ("<svg style='display:none'><text>a</text></svg>b", "b"),
])
def test_formulas_and_labels_of_drawings(html, want):
    assert pages.visible_text(html) == want


@pytest.mark.parametrize("html,want", [
    ("<table><tr><th colspan=2>Name<th>N<tr><td>Ann<td>Lee<td>1</table>", "Name      N\nAnn  Lee  1"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>", "a  b  c\n   d  e\nf  g"),
    ("<ol start=3><li>c<li value=7>g<li>h</ol>", "3. c\n7. g\n8. h"),
    ("a<div style='visibility:hidden'>b<p style='visibility: visible'>c<i style='visibility:hidden'>d</i></p>e</div>f", "a\n\nc\n\nf"),
    ("<div style='display:none'><p style='visibility:visible'>b</p></div>a", "a"),
    ("<table><tr><td colspan=x rowspan=-1>a<td>b</table>", "a  b"),
])
def test_spans_numbers_and_visibility(html, want):
    assert pages.visible_text(html) == want


@pytest.mark.parametrize("page", [
    lambda n: "<span>" * n + "<div>a" * n,
    lambda n: "<p><table><td>" + "<span>" * n + "<div>a</div>" * n,
    lambda n: "<table><tr><td>" + "x" * 9 * n + "<td>b" + "<tr><td>a<td>b" * n + "</table>",
    lambda n: "<table><tr>" + "<td>a" * n + "<td>" + "b<br>" * n + "</table>",
])
def test_work_and_text_grow_with_the_page(page):
    def cost(n):
        steps = 0

        def count(*_):
            nonlocal steps
            steps += 1
            return count

        sys.settrace(count)
        try:
            text = pages.visible_text(page(n))
        finally:
            sys.settrace(None)
        return steps, len(text)

    small, large = cost(500), cost(2000)
    assert all(b < 5 * a + 5000 for a, b in zip(small, large))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == 0
    assert fingerprints.one_of_each(none).count() == 0
    assert languages.add_language(none, languages.learn_languages(none, lang_col="source")).count() == 0
    assert pa.array([]).null_count == 0
