"""Quality rules per document, and per host from its documents' failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubfunnel.llm.texts import SPACES, bind, free_name, stored, words

RUN = 5  # words in a window that counts as repeated when found twice


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of ``RUN`` words found at least twice in the text."""
    starts = F.sequence(F.lit(0), F.size(tokens) - RUN)
    hashes = F.when(F.size(tokens) >= RUN, F.transform(
        starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(RUN)])))

    def words_in(places: Column) -> Column:
        # A window adds the words up to the next repeated window's start, RUN at most.
        own = F.transform(places, lambda p, i: F.least(
            F.lit(RUN), F.coalesce(F.get(places, i + 1) - p, F.lit(RUN))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def twice(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: F.coalesce(
            x["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)) | F.coalesce(
            x["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False)))
        return bind(F.sort_array(F.transform(same, lambda x: x["at"])), words_in)

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) < F.size(found),
                      bind(F.sort_array(placed), twice)).otherwise(0)

    return F.coalesce(bind(hashes, count), F.lit(0))


def measures(text: Column) -> Column:
    """A struct of counts over a whole text; null counts as empty.

    n_words; word_chars, the characters in words; n_symbols, the characters ``#*$%&|<>``;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words, see above.
    """
    given = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(given, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
    dup_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return bind(words(given), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(given, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        dup_lines.cast("long").alias("n_dup_lines"),
        repeated_words(tokens).cast("long").alias("n_repeat_words")))


def fails(n_words: Column, n_repeat_words: Column, least_words: int = 10,
          repeat_percent: int = 20) -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return (n_words < least_words) | (100 * n_repeat_words > repeat_percent * n_words)


def host_rates(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """``host`` and ``rate``: its documents' failure rate, drawn towards the usual one.

    Hosts' rates are taken to follow a beta distribution whose mean and spread are estimated from
    all hosts, weighted by their documents and less the scatter that small counts have anyway. A
    host with few documents stays near the mean, one with many near its own rate.
    """
    hosts = stored(judged.groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(failed_col).cast("long")).alias("failed")), "hosts")
    all_ = hosts.agg(
        F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.col("n")).cast("double").alias("n_squares")).first()
    if not all_["n"]:
        return hosts.select("host", F.lit(0.0).alias("rate"))
    mean = all_["failed"] / all_["n"]
    between = all_["squares"] - all_["n"] * mean**2 - (all_["hosts"] - 1) * mean * (1 - mean)
    spread = between / max(all_["n"] - all_["n_squares"] / all_["n"], 1.0)
    # Without measurable differences among hosts, the prior outweighs every host.
    weight = mean * (1 - mean) / spread - 1 if spread > 0 else float(all_["n"])
    weight = max(weight, 1.0)
    return hosts.select("host", ((F.col("failed") + weight * mean) / (F.col("n") + weight)).alias("rate"))


def add_verdicts(judged: DataFrame, host_col: str = "source", failed_col: str = "base_failed",
                 worst_rate: float = 0.5) -> DataFrame:
    """``judged`` with ``kept``: the document passes its own rules and its host is not bad.

    A host is bad if its ``host_rates`` rate exceeds ``worst_rate``. Null is a host like any other.
    A null in ``failed_col`` counts as passed. A column named ``kept`` is replaced.
    """
    name = free_name(judged, "host_")
    failed = F.coalesce(F.col(failed_col), F.lit(False))
    bad = host_rates(judged.withColumn(failed_col, failed), host_col, failed_col).where(
        F.col("rate") > worst_rate).select(F.struct("host").alias(name))
    out = judged.join(bad, F.col(host_col).eqNullSafe(F.col(f"{name}.host")), "left")
    return out.withColumn("kept", ~failed & F.col(name).isNull()).drop(name)
