"""What each stage of the corpus pipeline keeps."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, prose, words


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: two languages, copies, near copies, a benchmark item, and texts without a letter."""
    rnd = random.Random(11)
    other = "qua zet oxi ulu hyp wok jiv gam fud bex".split()
    texts = [prose(rnd, 80) if k % 2 else prose(rnd, 80, other) for k in range(40)]
    near = texts[3].split()
    near[40] = "changed"
    item = prose(rnd, 20)
    return texts + [texts[2], texts[2], " ".join(near), f"{prose(rnd, 30)} {item} {prose(rnd, 30)}", "short item text", None, "", "12 34 !"], item


def frame(spark, texts, kind="long"):
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "ab").otherwise("cd"))
    return docs.unionByName(docs.where("doc_id = 5")).withColumn("doc_id", F.col("doc_id").cast(kind))  # one row is repeated


@pytest.mark.parametrize("kind", ["long", "string"])
def test_each_stage_keeps_what_it_should(spark, workdir, corpus, kind):
    texts, item = corpus
    spark.createDataFrame([(1, item), (2, "Short item text"), (3, None)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    stage = {name: lambda docs, f=f: f(spark, docs, workdir) for name, f in corpus_pipeline.STAGES}
    ids = lambda df: sorted(int(r["doc_id"]) for r in df.select("doc_id").collect())
    docs = frame(spark, texts, kind)

    known = stage["language ID"](docs)
    assert known.columns == docs.columns and ids(known) == sorted([*range(45), 5])  # texts without a letter go
    single = stage["near duplicates"](known)
    copies = {40, 41, 42} if kind == "long" else {2, 3, 40, 41, 42}
    left = ids(single)
    assert single.columns == docs.columns and len(left) == 42 and set(range(45)) - set(left) <= copies
    clean = stage["decontamination"](single)
    assert clean.columns == docs.columns and ids(clean) == [k for k in left if k not in (43, 44)]
    mixed = stage["source mix"](clean)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(clean)) and mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    out = stage["token output"](mixed).collect()
    assert sorted(int(r["doc_id"]) for r in out) == ids(mixed) and all(r["n_tokens"] > len(words(texts[int(r["doc_id"])])) for r in out)


def test_stages_take_an_empty_table(spark, workdir, corpus):
    docs = frame(spark, corpus[0]).limit(0)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, workdir).count() == 0
