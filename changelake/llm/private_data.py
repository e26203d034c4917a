"""Find personal data in texts, in built-in Spark expressions and Spark's own boosted trees.

Exact rules find e-mail addresses, IP addresses, payment cards and phone numbers.
Beside them, generous patterns propose further spans, which may overlap. Boosted
trees learn from all proposals, by whether the exact rules confirm them, how such data looks
(groups of digits, separators, what stands around it) and score the unconfirmed ones;
what passes a threshold calibrated on held-out proposals is added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.quality_rules import _let
from changelake.llm.scratch import saved

KINDS = ("email", "ip", "card", "phone")
#: The exact rules' patterns. Possessive runs and the look-behinds keep them linear on long runs without changing a match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What may be personal data: an address with its signs spelled out, and grouped or long numbers.
PROPOSALS = (
    r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|[(\[{]at[)\]}])\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[{]dot[)\]}])\x20?[A-Za-z0-9-]{2,24}){1,4}",
    r"\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}",
    r"[0-9](?:[\x20.-]?[0-9]){6,18}",
)
#: Share of the proposals that the trees do not learn from: it calibrates the threshold.
HELD_OUT = 0.3
#: Share of the held-out proposals above the threshold that the exact rules must confirm.
PRECISION = 0.95
FEATURES = ("size", "digits", "letters", "separators", "groups", "longest", "dots", "at", "bracket", "before", "after", "near_digits")
_SPAN = "array<struct<start:int,end:int,hit:string>>"


def _running_totals(sizes: Column) -> Column:
    """Sums of an array's first 1, 2, ... numbers.

    Arrays grow by copying, so the sums are taken in blocks of about the square root of the array's size.
    """

    def sums(values: Column) -> Column:
        first = F.array().cast("array<int>")
        return F.aggregate(values, first, lambda out, v: F.concat(out, F.array(F.coalesce(F.get(out, F.size(out) - 1), F.lit(0)) + v)))

    def offset(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
        return _let(before, lambda t: F.flatten(F.transform(blocks, lambda b, k: F.transform(b, lambda v: v + F.coalesce(F.get(t, k - 1), F.lit(0))))))

    step = F.ceil(F.sqrt(F.size(sizes))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(sizes), step), lambda k: sums(F.slice(sizes, k, step)))
    return F.when(F.size(sizes) < 20, _let(sizes, sums)).otherwise(_let(blocks, offset))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start, end (code points) and hit."""
    none = F.array().cast(_SPAN)

    def spans(hits: Column, parts: Column) -> Column:
        sizes = F.transform(hits, lambda h, k: F.length(F.get(parts, k)) + F.length(h))
        span = lambda ends: F.transform(hits, lambda h, k: F.struct((F.get(ends, k) - F.length(h)).alias("start"), F.get(ends, k).alias("end"), h.alias("hit")))
        return _let(_let(sizes, _running_totals), span)

    found = lambda hits: F.when(F.size(hits) == 0, none).otherwise(_let(F.split(text, pattern, -1), lambda parts: spans(hits, parts)))
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def exact_spans(text: Column) -> Column:
    """Spans of the exact rules as structs of kind (place in ``KINDS``), start and end, in this order."""
    count = lambda s: F.length(_digits(s["hit"]))
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
    rules = (
        (F.contains(text, F.lit("@")), EMAIL, lambda s: F.lit(True)),
        (F.contains(text, F.lit(".")), IP, lambda s: s["hit"].rlike(rf"^{small}(?:\.{small}){{3}}$")),
        (F.lit(True), CARD, lambda s: count(s).between(16, 19) & F.call_function("luhn_check", _digits(s["hit"]))),
        (F.contains(text, F.lit("+")), PHONE, lambda s: count(s).between(8, 15)),
    )
    named = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    found = []
    for kind, (worth, pattern, good) in enumerate(rules):
        spans = F.transform(F.filter(matches(text, pattern), good), named(kind))
        found.append(F.when(worth, spans).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>")))
    return F.array_sort(F.concat(*found))


def _proposals(text: Column, exact: Column) -> Column:
    """Proposed spans with their surroundings and whether an exact span overlaps them."""
    near = lambda s: F.struct(
        s["start"].alias("start"),
        s["end"].alias("end"),
        s["hit"].alias("hit"),
        F.substring(text, F.greatest(s["start"] - 11, F.lit(1)), F.least(s["start"], F.lit(12))).alias("left"),
        F.substring(text, s["end"] + 1, F.lit(12)).alias("right"),
        F.exists(exact, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])).alias("known"),
    )
    return F.transform(F.concat(*(matches(text, p) for p in PROPOSALS)), near)


def _with_features(rows: DataFrame) -> DataFrame:
    hit, kind_of = F.col("p.hit"), lambda c: F.when(c.rlike("[0-9]"), 2).when(c.rlike(r"\p{L}"), 1).when(c.rlike(r"[\x20\x09-\x0D]"), 0).otherwise(3)
    runs = F.filter(F.split(hit, "[^0-9]+"), lambda x: x != "")
    values = {
        "size": F.length(hit),
        "digits": F.length(_digits(hit)),
        "letters": F.regexp_count(hit, F.lit("[A-Za-z]")),
        "separators": F.regexp_count(hit, F.lit(r"[\x20.-]")),
        "groups": F.size(runs),
        "longest": F.coalesce(F.array_max(F.transform(runs, lambda x: F.length(x))), F.lit(0)),
        "dots": F.regexp_count(hit, F.lit(r"\.")),
        "at": hit.rlike(r"@|[(\[{]at").cast("int"),
        "bracket": hit.rlike(r"[(\[{]").cast("int"),
        "before": kind_of(F.right("p.left", F.lit(1))),
        "after": kind_of(F.left("p.right", F.lit(1))),
        "near_digits": F.length(_digits(F.col("p.right"))),
    }
    return rows.withColumns({k: v.cast("double") for k, v in values.items()})


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(rows)


def _examples(proposals: DataFrame) -> DataFrame:
    """All proposals as examples: features, label (1: confirmed), whether held out, and how many are alike (weight)."""
    held = F.pmod(F.xxhash64("key", "p.start", "p.end"), F.lit(1000)) < 1000 * HELD_OUT
    rows = _with_features(proposals).select(*FEATURES, F.col("p.known").cast("double").alias("label"), held.alias("held"))
    names = [*FEATURES, "label", "held"]
    return rows.groupBy(*names).agg(F.count("*").cast("double").alias("weight")).orderBy(*names)


def _scored(proposals: DataFrame) -> DataFrame | None:
    """Unconfirmed proposals above the calibrated threshold; null if there is nothing to learn from."""
    examples = _assembled(saved(_examples(proposals), "proposal-examples"))
    sizes = {(r["held"], r["label"]): r["count"] for r in examples.groupBy("held", "label").count().collect()}
    if not all(sizes.get((held, label)) for held in (True, False) for label in (0.0, 1.0)):
        return None
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=5, maxBins=32, weightCol="weight").fit(examples.where("not held"))
    chance = vector_to_array("probability")[1]
    tested = trees.transform(examples.where("held")).select("label", "weight", F.round(chance, 2).alias("chance"))
    right, seen, threshold = 0.0, 0.0, None
    for row in tested.groupBy("chance").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("chance")).collect():  # 101 rows at most
        right, seen = right + row["right"], seen + row["n"]
        if right >= PRECISION * seen:
            threshold = row["chance"]
    if threshold is None:
        return None
    others = _assembled(_with_features(proposals.where(~F.col("p.known"))))
    return trees.transform(others).where(F.round(chance, 2) >= threshold).select("key", "p", chance.alias("chance"))


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, ``exact`` and ``added``, arrays of (kind, start, end) in this order.

    Kinds are places in ``KINDS``, ends are exclusive, places are code points. Added spans overlap
    neither an exact span nor each other. A null text has none; rows that repeat an id get the spans
    of their own text. If no proposal is confirmed, or all are, nothing is added. Other columns of
    `docs` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.xxhash64(text).alias("h"), F.crc32(text.cast("binary")).alias("c"), F.length(text).alias("n"))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), key.alias("key")).withColumn("exact", exact_spans(F.col("text")))
    rows = saved(rows.select("doc_id", "key", "exact", _proposals(F.col("text"), F.col("exact")).alias("proposals")), "exact-spans")
    added = _scored(rows.select("key", F.explode("proposals").alias("p")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    if added is None:
        return rows.select("doc_id", "exact", none.alias("added"))
    digits = F.length(_digits(F.col("p.hit")))
    kind = F.when(F.col("p.hit").rlike("[A-Za-z]"), 0).when(F.col("p.hit").rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), 1).when(digits >= 13, 2).otherwise(3)
    spans = F.array_sort(F.collect_set(F.struct((-F.col("chance")).alias("c"), kind.alias("kind"), F.col("p.start").alias("start"), F.col("p.end").alias("end"))))
    apart = F.aggregate(
        spans, none, lambda kept, s: F.when(F.exists(kept, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))))
    )
    found = added.groupBy("key").agg(F.array_sort(apart).alias("added"))
    return rows.join(found, "key", "left").select("doc_id", "exact", F.coalesce("added", none).alias("added"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
