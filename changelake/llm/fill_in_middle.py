"""Fill-in-the-middle rewriting: a model learns to write a text's middle from what stands around it.

A text is a sequence of units, each a word with the white space before it (the last may be
white space alone). Two places between units, drawn from a hash of the document's id, cut the text
into prefix, middle and suffix. One regular expression per row, whose counted groups take exactly the
units before each place, captures the three parts in a single match, and its replacement sets them
in their new order. The counted groups are possessive: they never give units back, so the
match needs neither backtracking nor a deep stack, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


def _draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 from the SHA-256 of ``seed:id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rewrite `percent` of the documents, `suffix_first` percent of those with the suffix in front.

    Returns one row per document: ``doc_id``, ``text`` (null becomes empty), ``n`` (its units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (code points) and ``output``. Forms: ``psm`` is prefix,
    suffix, middle, each behind its mark; ``spm`` is suffix, prefix, middle; ``plain`` is the unchanged text,
    also used for empty texts and those that hold a mark, and has null lengths. Parts may be
    empty. Rows that repeat an id are cut by the same draws; a null id draws like an empty one.
    Other columns of `docs` are not read.
    """
    df = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = df.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    one, other, chosen, order = _draws(seed, F.col("doc_id"))
    holds_mark = F.lit(False)
    for mark in MARKS:
        holds_mark = holds_mark | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | holds_mark | (chosen % 100 >= percent)
    df = df.select(
        "*",
        F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(one % (F.col("n") + 1), other % (F.col("n") + 1)).alias("start"),
        F.greatest(one % (F.col("n") + 1), other % (F.col("n") + 1)).alias("end"),
    )
    units = lambda count: F.concat(F.lit(f"({UNIT}{{"), count.cast("string"), F.lit("}+)"))
    parts = F.concat(F.lit(r"(?s)\A"), units(F.col("start")), units(F.col("end") - F.col("start")), F.lit(r"(.*+)\z"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    df = df.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", parts, order)))
    # the text holds no marks, so their places in the output give the lengths
    at = {mark: F.instr("output", mark) for mark in MARKS}
    after_prefix = F.when(F.col("form") == "psm", at[SUFFIX]).when(F.col("form") == "spm", at[MIDDLE])
    return df.select(
        "doc_id",
        "text",
        "n",
        "form",
        (after_prefix - at[PREFIX] - len(PREFIX)).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.length("output") - at[MIDDLE] - len(MIDDLE) + 1).cast("long").alias("middle_chars"),
        "output",
    )


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from a rewritten one and its form."""
    parts = F.split(output, "|".join(MARKS), -1)
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
