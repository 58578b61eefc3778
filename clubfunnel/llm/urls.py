"""Allow and block rules for URLs, by host and path.

A URL is expanded into the host suffixes and path prefixes that some rule could name. These
expressions meet the rules in an equi-join on a short hash, as with lists too long to hold in
memory; the full digest then confirms a match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubfunnel.llm.texts import free_name

SHORT = 8  # hex digits of the digest to join on


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#`` in lower case, and the path after it.

    Both are empty for null and for text without ``://``.
    """
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase,
                       string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def apply_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url",
                otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the URL's path starts with the rule's. The longest rule wins, then the longer host, then
    ``block``. Pages that no rule fits get a null rule and the verdict ``otherwise``. Different
    URLs are judged once per host and path, so many pages of one address cost one lookup. Columns of
    these names are replaced.
    """
    labels = F.size(F.split("host", r"\."))
    rules = rules.select("host", "path", "verdict").dropna().withColumn("labels", labels)
    # Which numbers of host labels and path lengths occur: at most a few per rule list.
    shapes = [F.struct(F.lit(r["labels"]).alias("labels"), F.lit(r["chars"]).alias("chars"))
              for r in rules.select("labels", F.length("path").alias("chars")).distinct().collect()]
    if not shapes:
        shapes = [F.struct(F.lit(-1).alias("labels"), F.lit(-1).alias("chars"))]
    known = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"), "verdict",
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_chars")
    ).withColumn("short", F.substring("rule_digest", 1, SHORT))

    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    fits = F.filter(F.array(*shapes), lambda s: (s["labels"] > 0) & (s["labels"] <= labels)
                    & (s["chars"] <= F.length("path")))
    asked = judged.select("host", "path").distinct().select(
        "host", "path", F.explode(fits).alias("shape")).select(
        "host", "path", _digest(
            F.expr("substring_index(host, '.', -shape.labels)"),
            F.expr("left(path, shape.chars)")).alias("digest"))
    found = asked.withColumn("short", F.substring("digest", 1, SHORT)).join(known, "short").where(
        F.col("digest") == F.col("rule_digest"))
    rank = F.struct(F.length("rule"), "host_chars", F.col("verdict") == "block")
    best = found.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), rank).alias("best"))
    name = free_name(judged, "best_")
    best = best.select(F.struct("host", "path", "best.*").alias(name))
    out = judged.join(best, (F.col("host") == F.col(f"{name}.host")) & (F.col("path") == F.col(f"{name}.path")),
                      "left")
    keep = [f"`{c}`" for c in judged.columns if c.lower() not in ("rule", "verdict")]
    return out.select(*keep, F.col(f"{name}.rule").alias("rule"),
                      F.coalesce(F.col(f"{name}.verdict"), F.lit(otherwise)).alias("verdict"))
