"""Drop lines that many documents share: menus, licences, signatures and other boilerplate.

Lines are exploded once and kept as narrow rows of hash and position. Counting the different
documents per hash finds the common lines; joined back, they give each document the positions that it
loses, and the text is put together again from the runs of lines between them. Only that last step
moves whole texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.scratch import saved

SPACES = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without ASCII white space around it, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_common_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the lines that `min_docs` or more documents hold; the greatest id keeps its own.

    Only lines whose key has at least `min_chars` code points count. Returns one row per
    document: ``doc_id``, ``text`` (the lines that stay, joined by line feeds), ``n_lines`` (before
    dropping) and ``n_dropped``. A null or empty text is one empty line. Rows that repeat an id are one document to
    the count, and each loses its common lines unless the id is the greatest. Rows without an id count as no
    document and lose all common lines. Other columns of `docs` are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("copy", F.xxhash64("text"))  # with the id, tells rows that repeat an id apart
    lines = docs.select("doc_id", "copy", F.posexplode(text_lines(F.col("text"))).alias("at", "line"))
    lines = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_chars)
    # two hashes of 64 bits, so that different lines do not meet in a large corpus
    hashes = F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    lines = saved(lines.select("doc_id", "copy", "at", *hashes), "line-hashes")

    held = lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
    common = saved(held.where(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper"), "common-lines")
    lost = lines.join(common, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    lost = lost.groupBy(F.col("doc_id").alias("loser"), F.col("copy").alias("loser_copy")).agg(F.sort_array(F.collect_set("at")).alias("lost"))

    same = docs["doc_id"].eqNullSafe(lost["loser"]) & docs["copy"].eqNullSafe(lost["loser_copy"])
    both = docs.join(lost.hint("shuffle_hash"), same, "left").withColumn("lines", text_lines(F.col("text")))
    # the runs of lines between the lost ones
    both = both.withColumn("ends", F.concat(F.array(F.lit(-1)), F.coalesce("lost", F.array().cast("array<int>")), F.array(F.size("lines"))))
    run = lambda k: F.slice("lines", F.get("ends", k - 1) + 2, F.get("ends", k) - F.get("ends", k - 1) - 1)
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size("ends") - 1), run))
    return both.select(
        "doc_id",
        F.when(F.col("lost").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("ends") - 2).cast("long").alias("n_dropped"),
    )
