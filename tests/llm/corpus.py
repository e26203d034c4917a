"""Small made-up documents for the corpus tests, with the rows that real tables also hold."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, size string, component_id string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rnd, n, stems="tor mel van sil dor kan pel rim bos tul".split()):
    return " ".join("".join(rnd.choices(stems, k=rnd.randint(1, 3))) for _ in range(n))


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with columns whose names clash with those the operators use inside."""
    rows = [(k, t, "xx", sources[k % len(sources)], len(t or ""), -k, "r", "s", "c") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=1):
    """Null, empty, blank and one-word texts, copies, near copies, a long text and a text of one repeated word."""
    rnd = random.Random(seed)
    base = [prose(rnd, n) for n in (3, 4, 60, 80, 200, 300, 4000)]
    near = []
    for text in base[2:]:
        for edits in (1, 2, 4):
            w = text.split()
            for _ in range(edits):
                w[rnd.randrange(len(w))] = f"new{rnd.randrange(10**6)}"
            near.append(" ".join(w))
    return [None, "", " \t\n", "one", "One", "tab\tand\nline", *base, *base[3:5], *near, "same " * 500, "é ü 中文 😀"]
