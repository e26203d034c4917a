"""Mix documents of several sources to target weights, in blocks of equally many words.

Every source has a target in words. Documents are dealt to shards by a seeded
hash; inside a shard each source's documents stand end to end in seeded order and
are cut into blocks of about ``BLOCK_WORDS`` words. The shard's blocks are
apportioned to its sources by the highest quotients claim / (2 * seats + 1)
(Sainte-Laguë), which gives every source an integer quota. The quota is then
filled with blocks spread evenly from a seeded start; a source with more quota
than blocks takes its blocks again.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 128
#: Words of a shard; bounds what one task orders, also for a source that holds most documents.
SHARD_WORDS = 4_000_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources by code point, null last, weigh `weights` in turn and share
    `share` times all sizes. No target exceeds `most` times its source's size; what is
    cut off goes to the others by weight, until none exceeds it.
    """
    one = Window.partitionBy()  # a row per source
    turn = (F.row_number().over(one.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    df = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1))
    df = df.withColumn("cap", F.col("source_size") * float(most)).withColumn("full_at", F.col("cap") / F.col("w"))
    by_level = one.orderBy("full_at", F.asc_nulls_last("source"))
    below = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("w").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(one) * float(share)
    df = df.withColumn("level", (total - below) / weight_left)
    return df.select("source", "source_size", F.least("cap", F.col("w") * F.max("level").over(one)).alias("target"))


def apportion(claims: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Seats for claims by highest quotients; as many seats as the claims add up to, and never over `most`."""
    house = min(int(np.floor(claims.sum() + 0.5)), int(most.sum()))
    divisor, seats = 1.0, np.minimum(np.floor(claims + 0.5).astype(np.int64), most)
    while seats.sum() > house:
        divisor *= 1 + 0.5 / max(house, 1)
        seats = np.minimum(np.floor(claims / divisor + 0.5).astype(np.int64), most)
    line = [(-c / (2 * s + 1), k) for k, (c, s, m) in enumerate(zip(claims, seats, most, strict=True)) if s < m]
    heapq.heapify(line)
    for _ in range(house - int(seats.sum())):
        _, k = heapq.heappop(line)
        seats[k] += 1
        if seats[k] < most[k]:
            heapq.heappush(line, (-claims[k] / (2 * seats[k] + 1), k))
    return seats


def _quotas(groups: DataFrame, most: float) -> DataFrame:
    """Blocks and quota of every (shard, source); a call sees one shard's sources."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("source", na_position="last")
        blocks = np.maximum(1, np.floor(part["words"] / BLOCK_WORDS + 0.5)).astype(np.int64).to_numpy()
        claims = (part["claim"] * blocks / part["words"]).to_numpy()
        return part.assign(blocks=blocks, quota=apportion(claims, np.floor(most * blocks).astype(np.int64)))

    schema = f"shard long, source {groups.schema['source'].dataType.simpleString()}, words long, claim double, blocks long, quota long"
    return groups.groupBy("shard").applyInPandas(run, schema)


def _taken(start: Column, size: Column, group: Column) -> Column:
    """Words of [start, start + size) in the chosen blocks, repeats counted."""
    words, blocks, quota = group["words"], group["blocks"], group["quota"]
    block_of = lambda place: F.floor(((place + 1) * blocks - 1) / words)
    edge = lambda k: F.floor(k * words / blocks)
    extra = quota % blocks

    def times(k: Column) -> Column:
        at = k + group["turn"]
        return F.floor(quota / blocks) + F.floor((at + 1) * extra / blocks) - F.floor(at * extra / blocks)

    def add(total: Column, k: Column) -> Column:
        part = F.least(edge(k + 1), start + size) - F.greatest(edge(k), start)
        return total + times(k) * F.greatest(part, F.lit(0))

    over = F.sequence(block_of(start), block_of(start + size - 1))
    return F.when(size > 0, F.aggregate(over, F.lit(0).cast("long"), lambda t, k: add(t, k).cast("long"))).otherwise(F.lit(0).cast("long"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    seed: int = 17,
    keep_rows: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Per document: id, ``size``, ``source_size``, ``target`` (its source's) and ``taken``.

    Sizes are in words (runs of anything but ASCII white space); a null or blank text
    has none and none is taken. A null source counts as a source of its own. Rows that
    repeat an id are documents of their own. `keep_rows` adds ``row``, the whole
    input row as a struct, for callers that go on with the documents themselves.
    The result depends on the rows and the seed only.
    """
    row = [F.struct("*").alias("row")] if keep_rows else []
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    docs = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), *row)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, -(-total // SHARD_WORDS))
    docs = docs.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(shards)).cast("long"))

    targets = source_targets(sizes, weights, share, most)
    claim = F.col("words") * F.col("target") / F.col("source_size")
    groups = docs.groupBy("shard", "source").agg(F.sum("size").alias("words")).where("words > 0")
    groups = groups.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    quotas = _quotas(groups.select("shard", "source", "words", claim.alias("claim")), most)
    quotas = quotas.withColumn("turn", F.pmod(F.xxhash64(F.lit(seed), "shard", "source"), F.col("blocks")))
    plan = quotas.select(F.col("shard").alias("h"), F.col("source").alias("s"), F.struct("words", "blocks", "quota", "turn").alias("group"))

    order = Window.partitionBy("shard", "source").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size")
    placed = docs.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = placed.join(plan, (F.col("shard") == F.col("h")) & F.col("source").eqNullSafe(F.col("s")), "left").drop("h", "s")
    named = targets.withColumnRenamed("source", "s")
    placed = placed.join(named, F.col("source").eqNullSafe(F.col("s")), "left")
    taken = F.coalesce(_taken(F.col("start"), F.col("size"), F.col("group")), F.lit(0).cast("long"))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"), *(["row"] if keep_rows else []))


def mixed_documents(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The documents of the mix, with the columns of `docs`.

    A document of which t of s words are taken stands t // s times in the mix, and once more
    with probability (t % s) / s, drawn from the seed and its id.
    """
    mixed = mix_sources(docs, seed=seed, keep_rows=True, **settings)
    id_col = settings.get("id_col", "doc_id")
    draw = F.pmod(F.xxhash64(F.lit(seed + 2), id_col), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("taken") / F.col("size") + draw).cast("int")
    return mixed.where("taken > 0").withColumn("n", times).where("n > 0").select(F.explode(F.array_repeat("row", F.col("n"))).alias("row")).select("row.*")
