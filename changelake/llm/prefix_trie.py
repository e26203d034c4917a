"""A trie of conversations: which openings they share, and what sharing them would save.

A node is a distinct sequence of first turns. It is named by two exclusive-or sums of hashes of its
turns, each hashed with its place, so every conversation's nodes come from running sums and
no text is compared or moved. Running sums go block by block, so a very long conversation
spreads over many tasks.

Subtree totals are rolled up by depth bands. Each node adds its value only to its ancestors within its band of
``height`` levels. Between bands, only band roots count: they form a trie of their own, ``height``
times as flat, whose totals are found in the same way and then enter the band above as finished sums.
A node is exploded to at most ``height`` rows, and the number of rounds grows with the
logarithm of the greatest depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.llm.scratch import saved

HEIGHT = 32
BLOCK = 4096
IDS_PER_CHUNK = 1024
FIRST_BLOCK = -(2**62)


def _root() -> Column:
    return F.struct(*(F.lit(0).cast("long").alias(c) for c in "ab"))


def _blocks(block: int) -> tuple[Window, Window]:
    """A conversation's rows within a block, and its blocks before a block."""
    return Window.partitionBy("conv_id", "block"), Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def numbered_turns(turns: DataFrame, ties: list[str], block: int = BLOCK) -> DataFrame:
    """Add ``position``, counted from 1 in each conversation by ``turn`` (null first), then `ties`, and ``last``."""
    within, earlier = _blocks(block)
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / block).cast("long"), F.lit(FIRST_BLOCK)))
    sizes = turns.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("size"))
    later = F.lead("block").over(Window.partitionBy("conv_id").orderBy("block")).isNotNull()
    sizes = sizes.select("conv_id", "block", F.sum("size").over(earlier).alias("before"), later.alias("more"))
    # most conversations are one block and need nothing carried over
    sizes = sizes.where(F.col("before").isNotNull() | F.col("more"))
    order = within.orderBy("turn", *ties)
    turns = turns.withColumns({"here": F.row_number().over(order), "ends": F.lead(F.lit(1)).over(order).isNull()})
    return turns.join(sizes, ["conv_id", "block"], "left").withColumns(
        {"position": F.col("here") + F.coalesce("before", F.lit(0)), "last": F.col("ends") & ~F.coalesce("more", F.lit(False))}
    ).drop("block", "here", "ends", "before", "more")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """The nodes that each conversation passes, from the root on: ``conv_id``, ``depth``, ``node``, ``parent``, ``words``, ``last``."""
    said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*said).alias("s"), F.xxhash64(F.lit(1), *said).alias("t"), words.alias("words")
    )
    steps = numbered_turns(turns, ["s", "t"], block).select(
        "conv_id", F.col("position").alias("depth"), "words", "last",
        F.xxhash64("position", "s", "t").alias("x"), F.xxhash64("t", "s", "position").alias("y"),
        F.floor(F.col("position") / block).alias("block"),
    )
    steps = saved(steps, "conversation-steps")
    within, earlier = _blocks(block)
    sums = steps.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    sums = sums.select("conv_id", "block", *(F.bit_xor(c).over(earlier).alias(f"{c}_before") for c in "xy")).where("x_before is not null")
    so_far = within.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumns({f"{c}_here": F.bit_xor(c).over(so_far) for c in "xy"}).join(sums, ["conv_id", "block"], "left")
    a, b = (F.col(f"{c}_here").bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))) for c in "xy")
    steps = steps.select(
        "conv_id", "depth", F.struct(a.alias("a"), b.alias("b")).alias("node"),
        F.when(F.col("depth") > 1, F.struct(a.bitwiseXOR(F.col("x")).alias("a"), b.bitwiseXOR(F.col("y")).alias("b"))).otherwise(_root()).alias("parent"),
        "words", "last",
    )
    spoken = turns.select("conv_id", F.lit(1).alias("turns"))
    every = spoken if conversations is None else spoken.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(0).alias("turns")))
    roots = every.groupBy("conv_id").agg(F.max("turns").alias("turns")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), _root().alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
        F.lit(0).cast("long").alias("words"), (F.col("turns") == 0).alias("last"),
    )
    return steps.withColumn("depth", F.col("depth").cast("long")).unionByName(roots)


def subtree_sums(rows: DataFrame, values: list[str], height: int = HEIGHT) -> DataFrame:
    """Sums of `values` over the subtree of every node below the root: ``node`` and the sums.

    `rows` are the nodes that each conversation passes (``conv_id``, ``depth`` from 1, ``node``, ``parent``).
    `values` are set in one of a node's rows and null in the others.
    """
    path = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    banded = rows.withColumn("band", F.ceil(F.col("depth") / height)).withColumns(
        {"line": F.collect_list("node").over(path), "root": F.first("parent").over(path)}
    )
    counted = F.col(values[0]).isNotNull()
    if (rows.agg(F.max("depth")).first()[0] or 0) > height:
        is_root = F.col("depth") % height == 0
        # what a band root has in the band below it, without the roots at that band's end
        below = banded.where(counted & ~is_root).groupBy(F.col("root").alias("node")).agg(*(F.sum(v).alias(f"{v}_below") for v in values))
        roots = banded.where(is_root).select("conv_id", (F.col("depth") / height).cast("long").alias("depth"), "node", F.col("root").alias("parent"), *values)
        full = roots.where(counted).join(below, "node", "left")
        full = full.select("conv_id", "depth", "node", "parent", *((F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values))
        finished = subtree_sums(saved(full.unionByName(roots.where(~counted)), "band-roots"), values, height)
        own = banded.where(counted).select("node", "line", "depth", *values)
        totals = finished.select("node", *(F.col(v).alias(f"{v}_total") for v in values))
        banded = own.where(is_root).join(totals, "node").select("line", *(F.col(f"{v}_total").alias(v) for v in values)).unionByName(
            own.where(~is_root).select("line", *values)
        )
    added = banded.where(counted).select(F.explode("line").alias("node"), *values)
    return added.groupBy("node").agg(*(F.sum(v).alias(v) for v in values))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node in which each conversation ends.

    `turns` has ``conv_id``, ``turn``, ``role`` and ``text``; `conversations` may add ids without any turn. Turns are
    ordered by ``turn``, null first; equal ones follow in a fixed order of their content, and repeated rows are
    turns of their own. A null role or text is empty. Rows without a conversation id are left out. Other columns are not read.

    Nodes: ``node``, ``conv_id`` (smallest conversation that passes), ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that pass),
    ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included) and ``saved_tokens``: the words that
    need not be read again in the subtree when every shared turn is read once. The root has depth 0 and
    exists as soon as there is a conversation. Ends: ``conv_id`` and ``node``.
    """
    paths = saved(conversation_paths(turns, conversations, block), "conversation-paths")
    nodes = paths.groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends")
    )
    # a node has no children exactly if all its conversations end in it
    nodes = saved(nodes.withColumns(
        {"n_leaves": (F.col("n_ends") == F.col("n_convs")).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    ), "trie-nodes")
    values = ["n_leaves", "saved_tokens"]
    # each node's values stand in the row of its smallest conversation
    rows = paths.where("depth > 0").join(nodes.select("conv_id", "depth", *values), ["conv_id", "depth"], "left")
    sums = subtree_sums(rows.select("conv_id", "depth", "node", "parent", *values), values, height)
    whole = nodes.groupBy().agg(*(F.sum(v).alias(v) for v in values)).where("n_leaves is not null").select(_root().alias("node"), *values)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop(*values).join(sums.unionByName(whole), "node").join(children, "node", "left").join(parents, "parent", "left")
    found = found.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), *values)
    return found, paths.where("last").select("conv_id", "node")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node from its chunks, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(chunk.encode())
            else:
                digest.update(b"," + chunk.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list) -> pa.RecordBatch:
    key = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.record_batch([pa.array([r[0] for r in rows], key), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def ending_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end in it, ascending and comma-joined.

    Ids are first joined in chunks of an id range, so a node where very many conversations end sends a few long rows
    to the task that hashes them, which holds one chunk at a time.
    """
    chunk: Column = F.floor(F.col("conv_id") / IDS_PER_CHUNK)
    chunks = ends.groupBy("node", chunk.alias("chunk")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(_digests, "node struct<a:long,b:long>, ends_sha256 string")
