"""The conversation trie against a plain Python version, with small bands and blocks so that every step is used."""

import random

import pytest
from pyspark.sql import functions as F

from changelake.llm.jobs import conversation_trie
from changelake.llm.prefix_trie import conversation_paths, ending_digests, prefix_trie
from tests.llm.tries import expected_trie, trie_rows

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string, words string, block string"


def made_up_turns(seed=3, longest=40):
    """Invented chat turns: a common first turn, shared openings of any length, copies, nulls and one long conversation."""
    rnd, rows = random.Random(seed), []
    known = [[("user", "hello there"), ("assistant", "hi")]]
    for conv in range(120):
        base = rnd.choice(known)
        turns = base[: rnd.randint(0, len(base))] + [
            (rnd.choice(["user", "assistant", None]), rnd.choice(["yes", "no and no", "", None, f"other {rnd.randint(0, 9)}"]))
            for _ in range(rnd.choice([0, 0, 1, 2, longest if conv % 40 == 7 else 3]))
        ]
        known.append(turns)
        start = rnd.choice([None, 0, -3, 50])
        rows += [(conv * 700, None if start is None and k == 0 else (start or 0) + 2 * k, *t) for k, t in enumerate(turns)]
    return rows


def as_conversations(rows, ids=()):
    found = {c: [] for c in ids}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def frame(spark, rows):
    return spark.createDataFrame([(*r, "n", "d", "w", "b") for r in rows], SCHEMA)


@pytest.mark.parametrize(("height", "block"), [(32, 4096), (3, 7), (2, 5)])
def test_trie_matches_a_plain_version(spark, height, block):
    rows = made_up_turns()
    random.Random(1).shuffle(rows)
    ids = spark.range(0, 84000, 700).withColumnRenamed("id", "conv_id")
    nodes, ends = prefix_trie(frame(spark, rows), ids, height, block)
    found = nodes.join(ending_digests(ends), "node", "left").fillna({"ends_sha256": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"})
    assert trie_rows(found) == expected_trie(as_conversations(rows, range(0, 84000, 700)))


def test_trie_of_copies_of_one_conversation(spark):
    turns = spark.range(5000).select(F.col("id").alias("conv_id"), F.explode(F.sequence(F.lit(0), F.lit(2))).alias("turn"))
    turns = turns.select("conv_id", "turn", F.lit("user").alias("role"), F.lit("same words").alias("text"))
    assert trie_rows(conversation_trie(turns)) == expected_trie({c: [("user", "same words")] * 3 for c in range(5000)})


def test_trie_of_repeated_rows_missing_ids_and_nothing(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "a")]
    assert trie_rows(conversation_trie(frame(spark, rows))) == expected_trie(as_conversations(rows[:3]))
    empty = frame(spark, rows).limit(0)
    assert conversation_trie(empty).count() == 0
    only_ids = spark.createDataFrame([(5,), (4,), (5,), (None,)], "conv_id long")
    assert trie_rows(conversation_trie(empty, only_ids)) == expected_trie({4: [], 5: []})


def test_equal_turn_numbers_have_a_fixed_order(spark):
    rows = [(c, 0, "user", t) for c in (1, 2) for t in ("x", "y", "z")]
    paths = lambda rs: {(r["conv_id"], r["depth"]): r["node"] for r in conversation_paths(frame(spark, rs)).collect()}
    found = paths(rows)
    assert found == paths(rows[::-1]) and all(found[1, d] == found[2, d] for d in range(4))
