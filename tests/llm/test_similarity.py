"""Jaccard join, repeated passages and decontamination against brute force."""

import random

import numpy as np
import pyarrow as pa

from changelake.llm import repeated_passages as repeated
from changelake.llm.components import connected_components
from changelake.llm.decontaminate import benchmark_passages
from changelake.llm.jaccard_join import similar_components
from changelake.llm.repeated_passages import repeated_passages
from changelake.llm.text_kernel import shingles
from changelake.llm.text_kernel import words as hashed_words
from tests.llm.corpus import documents, odd_texts, prose, words


def shingle_set(text, width):
    w = words(text)
    return {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def brute_components(texts, width, percent):
    sets, part = [shingle_set(t, width) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return [(len(s), p) for s, p in zip(sets, part, strict=True)]


def test_equal_words_have_equal_hashes_anywhere_in_a_very_long_text():
    found = hashed_words(pa.array(["seven words " * 1_500_000]))  # 18 MB
    assert len(np.unique(found.hashes)) == 2


def test_components_equal_brute_force(spark):
    texts = odd_texts()
    for width, percent in ((4, 85), (5, 80)):
        got = similar_components(documents(spark, texts), width=width, percent=percent).orderBy("doc_id").collect()
        assert [(r["n_shingles"], r["component_id"]) for r in got] == brute_components(texts, width, percent)


def test_chained_near_copies_are_one_component(spark):
    rnd = random.Random(4)
    chain = [prose(rnd, 120).split()]
    for k in range(25):  # each text differs from the one before in one word
        chain.append([*chain[-1][: 4 * k], f"step{k}", *chain[-1][4 * k + 1 :]])
    texts = [" ".join(w) for w in chain]
    rnd.shuffle(texts)
    got = similar_components(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in got] == brute_components(texts, 4, 85)


def test_components_of_empty_tables_and_missing_ids(spark):
    docs = documents(spark, ["a b c d e", "a b c d e"])
    assert similar_components(docs.limit(0)).count() == 0
    nameless = docs.selectExpr("cast(null as long) doc_id", "text")
    assert [r["component_id"] for r in similar_components(nameless).collect()] == [None, None]


def test_connected_components_of_paths_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(200, 200), (7, 8)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 140)}


def test_repeated_passages(spark):
    rnd = random.Random(2)
    passage, other = prose(rnd, 60), prose(rnd, 70).split()
    changed = " ".join([*other[:30], "swapped", *other[31:]])
    fill = lambda: prose(rnd, rnd.randint(20, 90))
    texts = [f"{fill()} {passage} {fill()}", fill(), f"{passage} {fill()}", f"{fill()} {passage}", None, "", " ".join(other), f"{fill()} {changed}", "echo " * 80, "echo " * 90, fill()]
    found = repeated_passages(documents(spark, texts)).collect()
    assert {i for r in found for i in (r["doc_id"], r["other_id"])} == {0, 2, 3, 6, 7, 8, 9}
    for r in found:
        assert r["n_words"] >= 50 and r["similarity"] >= 0.8
    exact = next(r for r in found if (r["doc_id"], r["other_id"]) == (2, 0))
    assert words(texts[0])[exact["other_start"] :][: exact["n_words"]] == words(texts[2])[exact["start_word"] :][: exact["n_words"]]
    assert repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_passages_with_inserted_and_deleted_words(spark):
    rnd = random.Random(21)
    texts, fill = [], lambda: prose(rnd, 30)
    for every, size in ((40, 80), (40, 400), (50, 200)):
        w = prose(rnd, size).split()
        longer = [x for k, v in enumerate(w) for x in ((v, "extra") if k % every == every - 1 and k < size - 1 else (v,))]
        shorter = [v for k, v in enumerate(w) if k % every != every - 1 or k == size - 1]
        texts += [f"{fill()} {' '.join(v)} {fill()}" for v in (w, longer)] + [f"{fill()} {' '.join(v)} {fill()}" for v in (w[::-1], shorter[::-1])]
    found = {(r["other_id"], r["doc_id"]): r for r in repeated_passages(documents(spark, texts)).collect()}
    assert set(found) == {(k, k + 1) for k in range(0, 12, 2)}
    assert [found[k, k + 1]["n_words"] for k in (0, 4, 8)] == [81, 409, 203]


def test_passages_that_the_first_holder_of_their_words_lacks(spark):
    rnd = random.Random(22)
    line, texts = prose(rnd, 40), []
    texts = [f"{prose(rnd, 40)} {line} {prose(rnd, 40)}" for _ in range(6)]  # the line alone is too short
    drift = [prose(rnd, 70).split()]
    for k in range(5):  # similar to the copies before and after, not to the first
        drift.append([*drift[-1][: 12 * k + 6], f"step{k}", *drift[-1][12 * k + 7 :]])
    shared = f"{line} {prose(rnd, 12)}"
    texts += [" ".join(w) for w in drift] + [f"{prose(rnd, 40)} {shared} {prose(rnd, 40)}" for _ in range(2)]
    found = repeated_passages(documents(spark, texts)).collect()
    assert {i for r in found for i in (r["doc_id"], r["other_id"])} == set(range(6, 14))


def test_documents_that_share_a_passage_are_of_one_class(spark):
    rnd = random.Random(24)
    shared = prose(rnd, 50).split()
    texts = [f"{prose(rnd, 30)} {' '.join(part)} {prose(rnd, 30)}" for part in (shared[:40], shared[10:])]  # too short to count
    frames = [(prose(rnd, 300), prose(rnd, 300)) for _ in range(2)]
    texts += [f"{start} {prose(rnd, 50)} {end}" for start, end in frames]
    texts += [f"{start} {' '.join(shared)} {end}" for start, end in frames]  # the shared words lie within longer passages
    found = repeated_passages(documents(spark, texts)).collect()
    assert {(r["other_id"], r["doc_id"]) for r in found} == {(2, 4), (3, 5), (4, 5)}
    assert {r["class_id"] for r in found} == {2}


def test_near_repeats_are_found_whatever_word_changed(spark):
    rnd, texts = random.Random(23), []
    for k in range(400):
        w = prose(rnd, 50).split()
        changed = [*w[: 5 + k % 40], "changed", *w[6 + k % 40 :]]
        texts += [f"{prose(rnd, 30)} {' '.join(v)} {prose(rnd, 30)}" for v in (w, changed)]
    found = repeated_passages(documents(spark, texts)).collect()
    assert {(r["other_id"], r["doc_id"]) for r in found} == {(k, k + 1) for k in range(0, 800, 2)}


def test_benchmark_passages(spark):
    rnd = random.Random(3)
    items = [prose(rnd, n) for n in (15, 30, 45)]
    near = items[2].split()
    near[0] = "changed"
    texts = [prose(rnd, 80), f"{prose(rnd, 30)} {items[0].upper()} {prose(rnd, 9)}", items[1], f"{prose(rnd, 5)} {' '.join(near)}", " ".join(items[1].split()[:12]), None, "", f"{items[0]} {items[1]}"]
    bench = spark.createDataFrame([*enumerate(items), (9, "too short"), (10, None)], "item_id long, text string")
    docs = documents(spark, texts)
    found = benchmark_passages(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1), (3, 2), (7, 0), (7, 1)}
    clean = benchmark_passages(docs, bench, keep_rows=True)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {0, 4, 5, 6}
    assert benchmark_passages(docs, bench.limit(0)).count() == 0
    assert benchmark_passages(docs.limit(0), bench).count() == 0


def test_items_near_the_threshold_are_all_found(spark):
    rnd = random.Random(12)
    items, texts = [prose(rnd, 50) for _ in range(400)], []
    for text in items:
        w = text.split()
        w[rnd.randrange(5, 45)] = "changed"  # leaves 41 of 46 shingles: similarity 41 / 51
        texts.append(f"{prose(rnd, 20)} {' '.join(w)} {prose(rnd, 20)}")
    found = benchmark_passages(documents(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start_word"]) for r in found) == [(k, k, 20) for k in range(400)]


def test_a_document_shorter_than_the_item_is_compared_whole(spark):
    rnd = random.Random(13)
    item = prose(rnd, 59).split()
    texts = [" ".join(item[:-1]), " ".join(item[4:]), " ".join(item[:30]), " ".join(item[:3])]
    found = benchmark_passages(documents(spark, texts), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["start_word"], r["n_words"], round(r["similarity"], 6)) for r in found) == [(0, 0, 58, round(54 / 55, 6)), (1, 0, 55, round(51 / 55, 6))]


def test_short_phrases_of_many_documents_bring_few_together(spark, monkeypatch):
    rnd = random.Random(31)
    line = prose(rnd, 12)
    texts = [" ".join(f"{prose(rnd, 20)} {line}" for _ in range(4)) for _ in range(120)]
    compared, whole = [], repeated._compared
    monkeypatch.setattr(repeated, "_compared", lambda docs, pairs, least: compared.append(pairs.count()) or whole(docs, pairs, least))
    assert repeated_passages(documents(spark, texts)).count() == 0 and sum(compared) == 0
    # copies are listed against the first of them, which alone meets other documents
    texts += [texts[0], f"{texts[0]} more", texts[0]]
    found = {(r["doc_id"], r["other_id"]) for r in repeated_passages(documents(spark, texts)).collect()}
    assert found == {(120, 0), (121, 0), (122, 0)} and sum(compared) == 1


def test_a_phrase_just_too_short_to_count_is_not_compared_pair_by_pair(spark, monkeypatch):
    rnd = random.Random(44)
    compared, whole = [], repeated._compared
    monkeypatch.setattr(repeated, "_compared", lambda docs, pairs, least: compared.append(pairs.count()) or whole(docs, pairs, least))
    phrase = prose(rnd, 45).split()
    texts = [" ".join([prose(rnd, 60), f"a{k}", *phrase[:44], f"b{k}", prose(rnd, 60)]) for k in range(12)]
    assert repeated_passages(documents(spark, texts)).count() == 0 and sum(compared) < len(texts)
    texts = [" ".join([prose(rnd, 60), f"a{k}", *phrase, f"b{k}", prose(rnd, 60)]) for k in range(12)]  # one word more, and it counts
    assert {(r["doc_id"], r["class_id"]) for r in repeated_passages(documents(spark, texts)).collect()} == {(k, 0) for k in range(1, 12)}


def test_common_words_in_a_row_share_a_key():
    rnd = np.random.default_rng(4)
    for _ in range(200):
        run = rnd.integers(1, 2**63, 25).astype(str)
        texts = [" ".join([*rnd.integers(1, 2**63, rnd.integers(30, 50)).astype(str), *run, *rnd.integers(1, 2**63, 30).astype(str)]) for _ in range(2)]
        owner, value = shingles(hashed_words(pa.array(texts)), repeated.RUN)
        at = repeated.window_keys(owner, value)
        assert set(value[at[owner[at] == 0]]) & set(value[at[owner[at] == 1]])
