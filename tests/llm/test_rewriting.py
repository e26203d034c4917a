"""Fill-in-the-middle rewriting and the dropping of common lines, against plain Python versions."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from changelake.llm.fill_in_middle import fill_in_middle, restored_text
from changelake.llm.line_dedup import drop_common_lines
from tests.llm.corpus import documents, odd_texts, prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SPACES = " \t\n\x0b\x0c\r"


def expected_middle(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_version_and_can_be_undone(spark):
    rnd = random.Random(4)
    texts = [*odd_texts(), *(prose(rnd, n) for n in range(1, 40)), " lead", "trail \n\n", "\n\nboth $1 \\ \n", "has <S> inside", "a\u0085b c 😀 \x00"] * 3
    docs = documents(spark, texts)
    for r in fill_in_middle(docs).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect():
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected_middle(r["doc_id"], texts[r["doc_id"]])
        assert r["back"] == (texts[r["doc_id"]] or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_middles_of_very_long_texts(spark):
    text = "\n".join(f"w{k} " * 5 for k in range(100_000)) + " " * 100_000
    rows = fill_in_middle(documents(spark, [text] * 8), percent=100).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert {r["n"] for r in rows} == {500_001} and all(r["back"] == text and r["form"] != "plain" for r in rows)


def test_middles_of_repeated_and_missing_ids(spark):
    docs = documents(spark, [None, "one two three four"]).unionByName(documents(spark, ["five six", "one two three four"]))
    docs = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = sorted((r["text"], r["doc_id"] or -1, r["output"]) for r in fill_in_middle(docs).collect())
    assert rows == sorted((r["text"] or "", r["doc_id"] or -1, expected_middle(r["doc_id"], r["text"])[4]) for r in docs.collect())


def expected_lines(rows, min_docs=3, min_chars=20):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))
    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(doc_id)
    held = {k: ids - {None} for k, ids in held.items() if len(k) >= min_chars}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), ())) < min_docs or max(held[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_common_lines_match_a_plain_version(spark):
    rnd = random.Random(2)
    pool = [prose(rnd, n) for n in (1, 2, 4, 6, 8, 8, 9)] + ["", " ", "İstanbul ÄÖ long enough line", "x" * 19, "y" * 20]
    dress = [lambda s: s, str.upper, lambda s: f" \t{s}\r", lambda s: f"\x0b{s}\x0c"]
    texts = ["\n".join(rnd.choice(dress)(rnd.choice(pool + [prose(rnd, 9)])) for _ in range(rnd.randint(0, 12))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n", "y" * 20, "\n".join(["y" * 20] * 3), "\n".join(f"{pool[5]}\n{k}" for k in range(30_000))]
    docs = documents(spark, texts)
    got = lambda df: sorted((tuple(r) for r in drop_common_lines(df).select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr)
    assert got(docs) == expected_lines(list(enumerate(texts)))
    # repeated rows, an id with two texts and rows without an id
    more = docs.limit(40).unionByName(docs.where("doc_id < 20")).unionByName(docs.where("doc_id > 50").withColumn("doc_id", F.lit(7).cast("long")))
    more = more.unionByName(docs.where("doc_id % 9 = 0").withColumn("doc_id", F.lit(None).cast("long")))
    assert got(more) == expected_lines([(r["doc_id"], r["text"]) for r in more.collect()])
    assert drop_common_lines(docs.limit(0)).count() == 0
