"""Fill-in-the-middle examples: texts rearranged so that a model learns to write what stands between.

A text is cut into prefix, middle and suffix, and the middle moves to the end. Markers tell the parts
apart. Each document's cuts and form follow from its id, so they are the same in every run.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubfunnel.llm.texts import free_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def draws(id_: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 from the seed and an id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def cuts(unit: str):
    """A column function: a text's number of units, and the two places that two draws choose.

    A place is the number of characters before it, at the end of as many units as the draw's remainder.
    """
    units = regex.compile(f"({unit})*", regex.DOTALL)

    @F.arrow_udf("struct<n:long,first:int,second:int>")
    def places(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        out = []
        for text, *drawn in zip(texts, one, two):
            found = units.fullmatch(text.as_py())
            if found is None:
                raise ValueError(f"a text does not consist of matches of {unit!r}")
            ends = found.ends(1)
            chosen = sorted(draw.as_py() % (len(ends) + 1) for draw in drawn)
            out.append((len(ends), *(ends[k - 1] if k else 0 for k in chosen)))
        n, first, second = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(first, pa.int32()), pa.array(second, pa.int32())],
            names=["n", "first", "second"])

    return places


def move_middles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = ".",
                 seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with each text rearranged for fill-in-the-middle training.

    New columns, which replace others of their name: ``n``, the text's units; ``form``; ``prefix_chars``
    and ``middle_chars``, null for plain texts; and ``output``. The form is

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of the others,
    * ``plain``: the text as it is, for ``plain_percent`` of all, and for texts that are empty or hold a
      marker.

    Cuts fall between matches of the regular expression ``unit``, which must cover any text; by default
    a unit is a character, and ``\\X`` keeps accents with their letters. A null text counts as empty. Rows
    with the same id draw the same numbers.
    """
    text, found = free_name(docs, "text_"), free_name(docs, "found_")
    one, two, plain, order = draws(F.col(id_col), seed)
    out = docs.withColumn(text, F.coalesce(text_col, F.lit("")))
    out = out.withColumn(found, cuts(unit)(F.col(text), one, two))
    first, second = F.col(f"{found}.first"), F.col(f"{found}.second")
    form = F.when(
        (F.col(text) == "") | F.col(text).rlike("|".join([PREFIX, SUFFIX, MIDDLE]))
        | (plain % 100 >= 100 - plain_percent), "plain",
    ).when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    start, length = F.lit(1), F.length(text)
    prefix = F.concat(F.lit(PREFIX), F.substring(text, start, first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, length))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    moved = F.col("form") != "plain"
    own = [F.col(f"`{c}`") for c in docs.columns
           if c.lower() not in ("n", "form", "prefix_chars", "middle_chars", "output")]
    return out.select(*own, text, found, form.alias("form")).select(
        *own, F.col(f"{found}.n").alias("n"), "form",
        F.when(moved, first.cast("long")).alias("prefix_chars"),
        F.when(moved, (second - first).cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col(text)).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` was given. No marker can arise where a part meets the next marker."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
