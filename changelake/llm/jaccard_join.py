"""Exact n-gram Jaccard join by prefix filters under several token orders.

Two texts link when the Jaccard similarity of their word-shingle sets reaches
a threshold t. If sets x and y link, y lacks at most ``slack(x) = |x| - ceil(t|x|)``
of x's shingles. So under any global order of shingles, both sets hold a common
one among their first ``slack + 1``. Each step applies this under another order
and passes only what survives to the next:

1. *Sampled shingles first* (a quarter of the hash space), rarest first. A set
   whose first ``slack + 1`` occur in no other set has no partner. This reads
   every text but moves a quarter of its shingles.
2. *All shingles, rarest first*, over the sets that are left. What still has no
   partner goes; pairs of the others form only within the posting list of a
   shared prefix shingle.
3. *Plain hash order*: checked for each pair, before its exact intersection.

Equal sets are merged first and stand as one. Inside a long posting list every
set is compared with the list's most typical member; sets already connected
that way are not compared again, so a large group of near copies costs a
comparison per member, while sets of different components are still compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.components import connected_components
from changelake.llm.scratch import saved
from changelake.llm.text_kernel import chunks, distinct, mix, shingles, words

#: Part of the hash space whose shingles the first order puts in front, in 1/64.
SAMPLE_64THS = 16
#: Up to so many document ids (8 bytes each) are sent to every executor as a filter; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _lists(owner: np.ndarray, value: np.ndarray, rows: int) -> pa.Array:
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64)))


def _sets(docs: DataFrame, width: int, full: bool) -> DataFrame:
    """id, n, two set fingerprints, and the set's hashes (all, or only the sampled ones), ascending."""
    fields = [T.StructField("id", docs.schema["id"].dataType)] + [T.StructField(c, T.LongType()) for c in ("n", "f1", "f2")]
    schema = T.StructType([*fields, T.StructField("tokens", T.ArrayType(T.LongType()))])
    top = np.uint64((SAMPLE_64THS << 58) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            owner, value = distinct(*shingles(words(part.column("text")), width))
            rows = part.num_rows
            n = np.bincount(owner, minlength=rows)
            ends = np.concatenate([[0], np.cumsum(n)])
            prints = []
            for seed in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(value + np.uint64(seed)), dtype=np.uint64)])
                prints.append(pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)))
            if not full:
                keep = value <= top
                owner, value = owner[keep], value[keep]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n), *prints, _lists(owner, value, rows)], names=["id", "n", "f1", "f2", "tokens"]
            )

    return docs.mapInArrow(run, schema)


def _overlaps(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold."""
    left = sets.select(F.col("id").alias("a"), F.col("tokens").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("tokens").alias("y"))
    kind = sets.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            return column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)

        for batch in batches:
            (xo, xv), (yo, yv) = lists(batch.column("x")), lists(batch.column("y"))
            good = np.zeros(batch.num_rows, bool)
            for k in range(batch.num_rows):
                x, y = xv[xo[k] : xo[k + 1]], yv[yo[k] : yo[k + 1]]
                first = lambda s: s[: len(s) - (percent * len(s) + 99) // 100 + 1]
                p, q = first(x), first(y)
                if not (q[np.minimum(np.searchsorted(q, p), len(q) - 1)] == p).any():
                    continue
                both = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                good[k] = 100 * both >= percent * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(good)), batch.column("b").filter(pa.array(good))], names=["a", "b"])

    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return joined.mapInArrow(run, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def _without_partner(sets: DataFrame, slack: F.Column) -> DataFrame:
    """Adds `shared`, the shingles of each set that another set holds too; drops sets with too few for any partner."""
    alone = (
        sets.select("id", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("c"), F.min("id").alias("id"))
        .where("c = 1")
        .groupBy("id")
        .agg(F.count("*").alias("alone"))
    )
    return sets.join(alone, "id", "left").withColumn("alone", F.coalesce("alone", F.lit(0))).where(F.col("alone") <= slack)


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85) -> DataFrame:
    """Per row of `docs`: its id, ``n_shingles``, ``component_id`` and ``set_id``.

    Texts are lower-cased (A-Z) and cut at ASCII white space; a text with fewer
    than `width` words has its whole sequence as the only shingle. Documents link
    at ``100 * |x & y| >= percent * |x | y|``; the component is the smallest id
    reachable over links, the set id the smallest id with an equal set. A null,
    empty or blank text has no shingles and links with nothing. A row without an
    id gets a null component. Rows that repeat an id count as one document.
    Other columns of `docs` are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    slack = F.col("n") - F.ceil(F.col("n") * percent / 100)
    marks = saved(_sets(docs, width, full=False), "set-marks")
    known = marks.where("id is not null and n > 0")
    sets = known.groupBy("n", "f1", "f2").agg(F.min("id").alias("set_id"))

    left = _without_partner(known.select("id", "n", "tokens"), slack).select("id")
    left = saved(left.join(sets.select(F.col("set_id").alias("id")), "id", "left_semi").distinct(), "candidate-sets")
    few = left.count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(left) if few else left, "id", "left_semi")
    full = saved(_sets(texts, width, full=True).select("id", "n", "tokens"), "full-sets")
    full = saved(_without_partner(full, slack), "joinable-sets")

    links = _links(full, slack, percent)
    parts = connected_components(links)
    labels = sets.join(parts, sets.set_id == parts.node, "left").select("n", "f1", "f2", "set_id", F.coalesce("component", "set_id").alias("component_id"))
    named = known.select("id", "n", "f1", "f2").join(labels, ["n", "f1", "f2"]).select("id", "n", "component_id", "set_id")
    rest = marks.where("id is null or n = 0").select("id", "n", F.col("id").alias("component_id"), F.col("id").alias("set_id"))
    return named.unionByName(rest).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", "set_id")


def _links(full: DataFrame, slack: F.Column, percent: int) -> DataFrame:
    """Enough of the links between sets to connect every component."""
    rows = full.select("id", "n", "alone", F.explode("tokens").alias("token"))
    often = rows.groupBy("token").agg(F.count("*").alias("c")).where("c > 1")
    back = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("c"), F.desc("token")))
    posts = rows.join(often, "token").withColumn("place", F.col("n") - back).where(F.col("place") <= slack)
    posts = saved(posts.select("token", "id", "n", "alone", "place"), "postings")

    def could_link(x: str, y: str) -> F.Column:
        c = lambda side, name: F.col(f"{side}.{name}")
        most = F.least(
            c(x, "n") - F.greatest(c(x, "alone"), c(x, "place")), c(y, "n") - F.greatest(c(y, "alone"), c(y, "place"))
        )
        return (100 + percent) * most >= percent * (c(x, "n") + c(y, "n"))

    pair = lambda df: df.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    typical = posts.groupBy("token").agg(F.min(F.struct("alone", "id", "n", "place")).alias("t")).select("token", "t.*")
    near = pair(posts.alias("x").join(typical.alias("y"), "token").where((F.col("x.id") != F.col("y.id")) & could_link("x", "y")))
    first = saved(_overlaps(near, full, percent), "links-to-typical")

    parts = connected_components(first)
    posts = posts.join(parts, posts.id == parts.node, "left").withColumn("part", F.coalesce("component", "id")).drop("node", "component")
    mixed = posts.groupBy("token").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("token")
    posts = saved(posts.join(mixed, "token", "left_semi"), "open-postings")
    apart = (F.col("x.part") < F.col("y.part")) & could_link("x", "y")
    across = pair(posts.alias("x").join(posts.alias("y"), (F.col("x.token") == F.col("y.token")) & apart)).join(near, ["a", "b"], "left_anti")
    return first.unionByName(_overlaps(across, full, percent))
