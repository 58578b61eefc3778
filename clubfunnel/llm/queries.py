"""The package's operators applied to a folder of tables, one function per operator.

Each function takes a session and a folder with ``<table>.parquet`` and covers the whole table. The
vocabulary files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubfunnel.llm import (
    bpe, fingerprints, languages, middles, mixing, pages, quality, repeats, search, suffixes, tokens, topk, urls,
)
from clubfunnel.llm.texts import SPACES, stored, word_count
from clubfunnel.sources.store import work_root

URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of the others."""
    out = repeats.remove_repeats(table(spark, folder, "documents", "doc_id", "text"))
    kept = F.coalesce("kept", F.lit(""))
    return out.select("doc_id", word_count(F.col("text")).alias("n_words"),
                      word_count(kept).alias("n_kept"),
                      F.trim(F.regexp_replace(kept, SPACES, " ")).alias("kept")).select(
        "doc_id", "n_words", (F.col("n_words") - F.col("n_kept")).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the labelled documents."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = languages.learn_languages(docs.where(~F.col("held_out")))
    return languages.add_language(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def source_targets(docs: DataFrame) -> DataFrame:
    """Targets for all sources: weights 5, 2, 1 in turn by name, 1.5 times all words in total."""
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return mixing.capped_targets(stored(sizes, "source-sizes").withColumn(
        "weight", F.get(weights, place % len(SOURCE_WEIGHTS))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    docs = table(spark, folder, "documents", "doc_id", "text", "source")
    return mixing.mix_sources(docs, source_targets(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to files and returns each one's place and checksum from them."""
    path = work_root(spark, "token-files")
    tokens.write_tokens(table(spark, folder, "documents", "doc_id", "text"), path,
                        tokenizer_file("word_bpe_49k.json"))
    return tokens.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every 50th vector."""
    vectors = topk.whole_vectors(table(spark, folder, "embeddings", "vec_id", "embedding"), "embedding")
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, "vec_id", "embedding")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return fingerprints.near_duplicates(table(spark, folder, "documents", "doc_id", "text"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.apply_rules(table(spark, folder, "pages", "page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of ``quality.measures`` and ``base_failed``."""
    return docs.withColumn("measures_", quality.measures(F.col("text"))).withColumn(
        "base_failed", quality.fails(F.col("measures_.n_words"), F.col("measures_.n_repeat_words")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept by its own and its source's record."""
    docs = measured(table(spark, folder, "documents", "doc_id", "text", "source")).select(
        "doc_id", "source", "measures_.*", "base_failed")
    return quality.add_verdicts(stored(docs, "quality")).drop("source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each page."""
    return pages.add_text(table(spark, folder, "pages", "page_id", "html")).select("page_id", "text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = bpe.encode_texts(table(spark, folder, "documents", "doc_id", "text"), ranks).drop("text")
    return bpe.decode_ids(coded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def later_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document an earlier one already has, and a digest of the others."""
    out = suffixes.remove_earlier(table(spark, folder, "documents", "doc_id", "text"))
    return out.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fill-in-the-middle form, and digests of the example and of the text it gives back."""
    out = middles.move_middles(table(spark, folder, "documents", "doc_id", "text"))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middles.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search.rank_documents(table(spark, folder, "documents", "doc_id", "text"),
                                 table(spark, folder, "benchmark", "item_id", "text"))
