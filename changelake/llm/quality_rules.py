"""Quality rules for documents, in built-in Spark expressions only.

Besides simple counts, each document gets the log-likelihood ratio of its word
n-grams between two multinomials: trusted target texts and the whole raw corpus.
N-grams are hashed into ``BUCKETS`` classes, so both models are small tables
whatever the corpus; the ratio is divided by the number of n-grams, and one fixed
threshold decides on every document.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 14
#: Windows of so many words count as repeated when they occur twice.
WINDOW = 8
#: Mean log-likelihood ratio per n-gram that a document must reach; among labelled texts, it keeps every good one and a few percent of the bad.
LEAST_RATIO = -0.1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _without(text: Column, signs: str) -> Column:
    return F.translate(text, signs, "")


def repeated_words(hashes: Column) -> Column:
    """Words, given by their hashes, in some window of ``WINDOW`` words that occurs twice or more in the text."""
    window = lambda hs: F.transform(F.sequence(F.lit(1), F.size(hs) - (WINDOW - 1)), lambda k: F.xxhash64(F.slice(hs, k, WINDOW)))

    def places(hashes: Column) -> Column:
        marked = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        same = lambda ms, k, h: F.coalesce(F.get(ms, k)["h"] == h, F.lit(False))
        twins = _let(marked, lambda ms: F.filter(ms, lambda m, k: same(ms, k - 1, m["h"]) | same(ms, k + 1, m["h"])))
        return F.array_sort(F.transform(twins, lambda m: m["k"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    count = lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(_let(places(hs), covered))
    return F.when(F.size(hashes) <= WINDOW, F.lit(0)).otherwise(_let(window(hashes), count)).cast("long")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _word_bucket(h: Column) -> Column:
    return F.pmod(h, F.lit(BUCKETS)).cast("int")


def _pair_bucket(hashes: Column, h: Column, k: Column) -> Column:
    return F.pmod(F.xxhash64(h, F.get(hashes, k + 1)), F.lit(BUCKETS)).cast("int")


def ratio_weights(corpus: DataFrame, trusted: DataFrame, text_col: str = "text") -> list[float]:
    """log p(bucket | trusted) - log p(bucket | corpus) for every bucket, from all texts of both."""

    def counts(df: DataFrame) -> dict[int, int]:
        both = lambda hs: F.concat(F.transform(hs, _word_bucket), F.transform(hs, lambda h, k: _pair_bucket(hs, h, k)))
        classes = df.select(F.explode(_let(_hashes(text_words(F.col(text_col))), both)).alias("b"))
        return {r["b"]: r["count"] for r in classes.groupBy("b").count().collect()}  # BUCKETS rows at most

    both = counts(trusted), counts(corpus)
    if not sum(both[0].values()):
        return [0.0] * BUCKETS
    logs = [[math.log((c.get(b, 0) + 1) / (sum(c.values()) + BUCKETS)) for b in range(BUCKETS)] for c in both]
    return [t - r for t, r in zip(*logs, strict=True)]


def quality_rules(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ratio and verdict per document.

    Words are runs of anything but ASCII white space; a null text has none.
    ``n_dup_lines`` are lines with a word that equal an earlier line. ``base_failed``:
    fewer than 20 words, or more than 30 % of them repeated. ``kept``: not failed, and a ratio
    of at least ``LEAST_RATIO``. Without trusted texts all ratios are 0. Other columns of `docs` are
    not read; rows that repeat an id are judged each by its text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # a foldable string keeps the weights one constant array in the plan
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    ratio_of = lambda hs: F.transform(hs, lambda h, k: F.get(table, _word_bucket(h)) + F.get(table, _pair_bucket(hs, h, k)))
    total = F.aggregate(_let(F.col("hashes"), ratio_of), F.lit(0.0), lambda s, r: s + r)
    df = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    df = df.withColumn("hashes", _hashes(text_words(text))).select(
        "doc_id",
        F.size("hashes").cast("long").alias("n_words"),
        F.length(_without(text, SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        _let(F.col("hashes"), repeated_words).alias("n_repeat_words"),
        total.alias("total"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    ratio = F.when(F.col("n_words") > 0, F.col("total") / (2 * F.col("n_words"))).otherwise(F.lit(0.0))
    return df.withColumns({"ratio": ratio, "base_failed": failed}).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO)).drop("total")
