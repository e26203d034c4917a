"""Find long passages that near-duplicate each other across documents.

Every run of 16 words is hashed, and of each ten neighbouring runs the least hash is kept: the
stretches that one hash stands for are compact windows, and equal windows share it. A passage of 50 words that
is similar enough has at most one changed place, so 25 words in a row are common, which is one such window.
Phrases shorter than 16 words, which very many documents use, never bring documents together.

Documents that hold the same key are compared with the first of them. Passages link documents to classes, so
only keys that several classes hold can still hide a link. Such a key is mostly a phrase that is too short to count, which very many documents may use. Around these keys
only the stretches stay that can be a passage: at similarity 0.8 at least 80 % of their shingles stand in documents of other classes too, and
89 % on the shorter side of each pair. What shares less with all other classes together shares less with each of their documents,
so these are not compared one by one. In the stretches that stay, the rarest shingles bring documents together, and all documents of
different classes that meet so are compared, until no two classes are left to compare. Compared texts are aligned: runs of common shingles are chained over changed,
inserted and deleted words, and chains that pass the similarity threshold are returned.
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
from changelake.llm.text_kernel import chunks, shingles, words

WIDTH = 5
#: Shingles of the shortest passage that is looked for: 50 words.
LEAST = 46
#: Words of a hashed run, and neighbouring runs of which the least hash is kept.
RUN, NEAR = 16, 10
#: Shingles around a key that the shortest similar part of any passage lies in, to either side: two runs of at most 40 and what differs between them.
REACH = 96
#: Shingles of ``LEAST`` in a row that may differ within a passage.
SPARE = 6
#: Up to so many document ids (8 bytes each) are sent to every executor as a filter; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def window_keys(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Places of the hashes that are least among some ``NEAR`` neighbours of their text; of equal neighbours the first."""
    if len(value) < NEAR:
        return np.zeros(0, np.int64)
    slide = np.lib.stride_tricks.sliding_window_view
    least = slide(value, NEAR).min(axis=1)
    least[owner[: len(least)] != owner[NEAR - 1 :]] = 0  # no window reaches into the next text
    edge = np.zeros(NEAR - 1, np.uint64)
    chosen = slide(np.concatenate([edge, least, edge]), NEAR).max(axis=1) == value
    again = np.concatenate([[False], (value[1:] == value[:-1]) & (owner[1:] == owner[:-1])])
    return np.flatnonzero(chosen & ~again & (np.bincount(owner)[owner] > LEAST + WIDTH - 1 - RUN))


def common_runs(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """(start in x, start in y, length) of runs of common shingles, each place of x in its longest run."""
    order = np.argsort(y, kind="stable")
    points = []
    ordered = y[order]
    for side in ("left", "right"):  # the first and the last place of a repeated shingle
        at = np.clip(np.searchsorted(ordered, x, side) - (side == "right"), 0, len(y) - 1)
        hit = np.flatnonzero(ordered[at] == x)
        points.append(np.stack([order[at[hit]] - hit, hit]))
    shifts, counts = np.unique(np.concatenate(points, axis=1)[0], return_counts=True)
    for shift in shifts[np.argsort(-counts, kind="stable")[:8]].tolist():  # and the places between
        low, high = max(0, -shift), min(len(x), len(y) - shift)
        hit = low + np.flatnonzero(x[low:high] == y[low + shift : high + shift])
        points.append(np.stack([np.full(len(hit), shift), hit]))

    def runs(shift: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.concatenate([[True], (np.diff(shift) != 0) | (np.diff(at) != 1)]))
        return first, np.diff(np.append(first, len(at)))

    shift, at = np.concatenate(points, axis=1)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    packed = np.unique(shift << 32 | at)  # far quicker than unique columns; places are below 2**32
    shift, at = packed >> 32, packed & 0xFFFFFFFF
    size = np.repeat(*(lambda first, n: (n, n))(*runs(shift, at)))
    order = np.lexsort((shift, -size, at))
    order = order[np.concatenate([[True], np.diff(at[order]) != 0])]
    shift, at = shift[order], at[order]
    first, n = runs(shift, at)
    return np.stack([at[first], at[first] + shift[first], n], axis=1)


def _most_common(x: np.ndarray, y: np.ndarray) -> int:
    """Most shingles of y in a window of x, or 1."""
    total = np.concatenate([[0], np.cumsum(np.isin(x, y))])
    return max(1, int((total[LEAST:] - total[:-LEAST]).max()))


def out_of_reach(x: np.ndarray, y: np.ndarray, least: float) -> bool:
    """Whether no two passages of the texts can be similar enough.

    If c shingles of nx and ny are common, nx / c + ny / c = 1 + 1 / similarity, and some window of each
    side holds at least as large a part of common shingles as the passage.
    """
    return LEAST / _most_common(x, y) + LEAST / _most_common(y, x) > 1 + 1 / least + 1e-9


def in_dense_stretch(covered: np.ndarray, least: float) -> np.ndarray:
    """Which places lie in a stretch of ``LEAST`` or more of which the part `least` is covered."""
    size = len(covered)
    place = np.arange(size + 1)
    excess = np.concatenate([[0], np.cumsum(covered - least)])
    later = np.maximum.accumulate(excess[::-1])[::-1]
    last = np.searchsorted(-later, 1e-6 - excess, "right") - 1  # where the longest such stretch from each place ends
    good = last - place >= LEAST
    return np.cumsum(np.bincount(place[good], minlength=size + 1) - np.bincount(last[good], minlength=size + 1))[:-1] > 0


def dense_runs(runs: np.ndarray, side: int, size: int, least: float) -> np.ndarray:
    """The runs that touch a stretch of one text (0: x, 1: y) of which runs cover the part `least`, as they do with every passage."""
    start, end = runs[:, side], runs[:, side] + runs[:, 2]
    covered = np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:-1] > 0
    total = np.concatenate([[0], np.cumsum(in_dense_stretch(covered, least))])
    return runs[total[end] > total[start]]


def aligned_passages(x: np.ndarray, y: np.ndarray, least: float) -> list[tuple[int, int, int, int, float]]:
    """(start in x, start in y, shingles in x, shingles in y, similarity) of passages that both texts hold."""
    out: list[tuple[int, int, int, int, float]] = []
    if min(len(x), len(y)) < LEAST or out_of_reach(x, y, least):
        return out
    runs = common_runs(x, y)
    while len(runs := dense_runs(dense_runs(runs, 0, len(x), least), 1, len(y), least)):
        a, b, n = runs.T
        value, before, lost = n.astype(float), np.full(len(n), -1), np.zeros(len(n), np.int64)
        for k in range(1, len(n)):  # the chain with most common shingles that ends with each run; of equal ones the closest
            over = np.maximum(0, np.maximum(a[:k] + n[:k] - a[k], b[:k] + n[:k] - b[k]))
            gaps = a[k] + b[k] + 2 * over - (a[:k] + b[:k] + 2 * n[:k])
            gain = np.where(over < n[k], value[:k] - over - gaps / 100, -np.inf)
            best = int(np.argmax(gain))
            if gain[best] > 0:
                value[k], before[k], lost[k] = value[k] + gain[best], best, over[best]
        used, known, taken = np.zeros(len(n), bool), len(out), np.zeros(len(n), bool)
        for end in np.argsort(-value, kind="stable").tolist():
            if used[end]:
                continue
            chain = []
            while end >= 0 and not used[end]:
                chain.append(end)
                used[end], end = True, int(before[end])
            if n[chain].sum() < 2 * least / (1 + least) * LEAST:
                continue
            chain = np.array(chain[::-1])
            s, t, size = a[chain], b[chain], n[chain]
            total = np.cumsum(size - lost[chain])
            common = total[None, :] - total[:, None] + size[:, None]
            nx, ny = (np.maximum(LEAST, (v + size)[None, :] - v[:, None]) for v in (s, t))
            score = common / (nx + ny - common)
            good = np.triu(score >= least)
            if good.any():  # the longest part of the chain that is similar enough
                p, q = np.unravel_index(np.argmax(np.where(good, common, -1)), good.shape)
                out.append((min(int(s[p]), len(x) - int(nx[p, q])), min(int(t[p]), len(y) - int(ny[p, q])), int(nx[p, q]), int(ny[p, q]), float(score[p, q])))
                used[chain[:p]] = used[chain[q + 1 :]] = False
                taken[chain[p : q + 1]] = True
        if len(out) == known:
            break
        runs = runs[~taken]
    return sorted(out)


def repeated_passages(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of 50 words or more that also stand in another document.

    One row per passage of a document and the document it is compared with: ``doc_id``,
    ``start_word``, ``n_words``, ``other_id``, ``other_start``, ``similarity`` (Jaccard of the
    aligned shingles) and ``class_id``, the smallest id that a document reaches over shared passages. Any two
    documents that share a passage are of one class. Within a class not every two are listed
    against each other, but each document is against at least one, mostly the smallest id that holds the same words. Of documents
    with equal texts only the smallest id is compared with others; the rest are listed against it as a whole.
    Words are compared in lower case (A-Z). Null and short texts
    and rows without an id have no passage; rows that repeat an id are one document.
    Other columns of `docs` are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    copies = _copies(docs)
    docs = docs.join(copies.select("id"), "id", "left_anti")
    posts = _postings(docs)
    ends = posts.groupBy("token").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    pairs = saved(posts.join(ends, "token").where("id != b").select(F.col("id").alias("a"), "b").distinct(), "passage-pairs")
    found = saved(_compared(docs, pairs, least), "passages")

    classes = connected_components(found, "doc_id", "other_id")

    # around keys that several classes hold, rare shingles lead to the links between these
    open_keys = saved(_parted(posts, classes).select("token").distinct(), "open-keys")
    near = saved(_near_shingles(docs, posts.join(open_keys, "token", "left_semi")).withColumn("short", F.lit(True)), "near-shingles")
    near = _open_stretches(near, classes, least)
    holders = _parted(_rarest_shingles(near).groupBy("token", "id").agg(F.max("usual").alias("usual")), classes).drop("class")
    # first those whose words around the shingle most documents share: they are the likeliest to be similar to any other
    order = Window.partitionBy("token").orderBy(F.desc("usual"), "id")
    holders = saved(holders.select("token", "id", F.row_number().over(order).alias("nth")), "shingle-holders")
    low = 1
    while True:
        rest = saved(_parted(holders.join(near, ["token", "id"], "left_semi"), classes), "open-shingles")
        if low > (rest.agg(F.max("nth")).first()[0] or 0):
            break
        others = rest.where(F.col("nth").between(low, 4 * low - 1)).select("token", F.col("id").alias("other"), F.col("class").alias("other_class"))
        new = rest.join(others, "token").where("class != other_class").select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b"))
        new = saved(new.distinct().join(pairs, ["a", "b"], "left_anti"), "passage-pairs")
        more = saved(_compared(docs, saved(_close(new, near, least), "close-pairs"), least), "passages")
        pairs, found, low = pairs.unionByName(new), found.unionByName(more), 4 * low
        if not more.isEmpty():
            links = more.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b"))
            classes = connected_components(links.unionByName(classes.select(F.col("node").alias("a"), F.col("component").alias("b"))))
            near = _open_stretches(near, classes, least)
    whole = copies.where(F.col("size") >= LEAST + WIDTH - 1).select(
        F.col("id").alias("doc_id"), F.lit(0).cast("long").alias("start_word"), F.col("size").alias("n_words"), F.col("first").alias("other_id"),
        F.lit(0).cast("long").alias("other_start"), F.lit(1.0).alias("similarity"),
    )
    rows = found.drop("other_words").unionByName(whole)
    return rows.join(classes, F.col("other_id") == F.col("node"), "left").select(*rows.columns, F.coalesce("component", "other_id").alias("class_id"))


def _copies(docs: DataFrame) -> DataFrame:
    """Documents whose text a smaller id has too: id, that first id and the text's number of words."""
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size")
    texts = saved(docs.select("id", F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("k"), size), "text-hashes")
    first = texts.groupBy("h", "k").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    # an id with several texts stays, as its other texts may be no copies
    several = texts.groupBy("id").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low < high")
    return saved(texts.join(first, ["h", "k"]).where("id != first").join(several, "id", "left_anti").select("id", "first", "size").distinct(), "copies")


def _postings(docs: DataFrame) -> DataFrame:
    """token, id and place of the keys of all texts that are long enough; only keys that several documents have."""
    fields = [T.StructField("token", T.LongType()), T.StructField("id", docs.schema["id"].dataType), T.StructField("place", T.IntegerType())]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            owner, value = shingles(words(part.column("text")), RUN)
            at = window_keys(owner, value)
            place = at - np.searchsorted(owner, owner[at])
            columns = [pa.array(value[at].view(np.int64)), part.column("id").take(pa.array(owner[at])), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["token", "id", "place"])

    posts = saved(docs.mapInArrow(keys, T.StructType(fields)), "window-keys")
    shared = posts.groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("token")
    return saved(posts.join(shared, "token", "left_semi"), "shared-keys")


def rarest(rank: np.ndarray) -> np.ndarray:
    """Which of a text's ranks are among the ``SPARE`` + 1 least of some ``LEAST`` in a row."""
    if len(rank) <= LEAST:
        return np.ones(len(rank), bool)
    slide = np.lib.stride_tricks.sliding_window_view
    rows = slide(rank, LEAST)
    limits = np.concatenate([np.partition(rows[k : k + 4096], SPARE, axis=1)[:, SPARE] for k in range(0, len(rows), 4096)])
    edge = np.zeros(LEAST - 1, rank.dtype)
    return rank <= slide(np.concatenate([edge, limits, edge]), LEAST).max(axis=1)


def _near_shingles(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """token, id and place of the shingles around the keys."""
    near = docs.join(keys.groupBy("id").agg(F.collect_set("place").alias("places")), "id").dropDuplicates(["id"])
    kind = docs.schema["id"].dataType
    fields = [T.StructField("token", T.LongType()), T.StructField("id", kind), T.StructField("place", T.IntegerType())]

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            owner, value = shingles(words(part.column("text")), WIDTH)
            first = np.searchsorted(owner, np.arange(part.num_rows + 1))
            places = part.column("places")
            text = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
            at = places.flatten().to_numpy() + first[text]
            # every REACH shingles in a row that hold all shingles of the key's run
            edges = np.bincount(np.maximum(at + RUN - WIDTH + 1 - REACH, first[text]), minlength=len(value) + 1)
            edges = edges - np.bincount(np.minimum(at + REACH, first[text + 1]), minlength=len(value) + 1)
            held = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
            columns = [pa.array(value[held].view(np.int64)), part.column("id").take(pa.array(owner[held])), pa.array((held - first[owner[held]]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["token", "id", "place"])

    return near.select("id", "text", "places").mapInArrow(around, T.StructType(fields))


def _open_stretches(near: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """The shingles of `near` in stretches that can still be a passage with a document of another class.

    Of such a passage the part `least` is common, and on the shorter side `least` of the mean length of both. Once a stretch is dropped, its shingles
    no longer support others, so this is repeated while it drops much.
    """
    fields = T.StructType([*(near.schema[n] for n in ("token", "id", "place")), T.StructField("short", T.BooleanType())])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, ident in enumerate(batch.column("id")):
                place, token, shared = (c.to_numpy(zero_copy_only=False) for c in batch.column("near")[k].values.flatten())
                covered = np.zeros(place[-1] - place[0] + 1, bool)
                covered[place - place[0]] = shared
                keep = in_dense_stretch(covered, least)[place - place[0]]
                if keep.any():
                    short = in_dense_stretch(covered, 2 * least / (1 + least))[place - place[0]]
                    ids = pa.array([ident.as_py()] * int(keep.sum()), batch.schema.field("id").type)
                    yield pa.RecordBatch.from_arrays([pa.array(token[keep]), ids, pa.array(place[keep]), pa.array(short[keep])], names=fields.names)

    left = near.count()
    while left:
        held = near.join(classes, F.col("id") == F.col("node"), "left").select("token", "short", F.coalesce("component", "id").alias("class"))
        shared = held.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.max("short").alias("any")).where("low < high and any")
        marked = near.join(shared.select("token", F.lit(True).alias("shared")), "token", "left")
        rows = marked.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "token", F.coalesce("shared", F.lit(False)).alias("shared")))).alias("near"))
        near, before = saved(rows.mapInArrow(stretches, fields), "near-shingles"), left
        left = near.count()
        if left > 0.9 * before:
            break
    return near


def _close(pairs: DataFrame, near: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) that have enough shingles around their keys in common for a passage."""
    counts = near.groupBy("id", "token").agg(F.count("*").alias("n"))
    x = pairs.join(counts.select(F.col("id").alias("a"), "token", F.col("n").alias("x")), "a")
    both = x.join(counts.select(F.col("id").alias("b"), "token", F.col("n").alias("y")), ["b", "token"])
    return both.groupBy("a", "b").agg(F.least(F.sum("x"), F.sum("y")).alias("n")).where(F.col("n") >= 2 * least / (1 + least) * LEAST - 1e-6).select("a", "b")


def _rarest_shingles(found: DataFrame) -> DataFrame:
    """The rarest of the shingles around the keys; only those that several documents have there.

    ``usual`` tells how many documents share the shingles next to each.
    """
    held = found.groupBy("token").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = found.join(held.select("token", "n"), "token", "left")
    rows = shared.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "token", F.coalesce("n", F.lit(0)).alias("n")))).alias("near"))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, ident in enumerate(batch.column("id")):
                place, token, n = (c.to_numpy() for c in batch.column("near")[k].values.flatten())
                keep = rarest(n.astype(np.uint64) << np.uint64(24) | token.view(np.uint64) >> np.uint64(40)) & (n > 0)
                if keep.any():
                    total, at = np.concatenate([[0], np.cumsum(n)]), np.flatnonzero(keep)
                    usual = total[np.minimum(at + LEAST, len(n))] - total[np.maximum(at + 1 - LEAST, 0)]
                    ids = pa.array([ident.as_py()] * len(at), batch.schema.field("id").type)
                    yield pa.RecordBatch.from_arrays([pa.array(token[at]), ids, pa.array(usual)], names=["token", "id", "usual"])

    return rows.mapInArrow(rare, found.select("token", "id").schema.add("usual", T.LongType()))


def _parted(keys: DataFrame, classes: DataFrame) -> DataFrame:
    """The keys that documents of several classes hold, with each document's class."""
    held = keys.join(classes, F.col("id") == F.col("node"), "left").select(*keys.columns, F.coalesce("component", "id").alias("class"))
    several = held.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return held.join(several.select("token"), "token", "left_semi")


def _compared(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The common passages of each pair (a, b) of documents."""
    kind = docs.schema["id"].dataType
    held = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.join(F.broadcast(held) if pairs.count() <= BROADCAST_IDS // 2 else held, "id", "left_semi").dropDuplicates(["id"])
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b")
    names = ["doc_id", "start_word", "n_words", "other_id", "other_start", "other_words", "similarity"]
    kinds = [kind, T.LongType(), T.LongType(), kind, T.LongType(), T.LongType(), T.DoubleType()]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "x"):
            rows, cut = [], np.arange(1, part.num_rows)
            x, y = (shingles(words(part.column(c)), WIDTH) for c in ("x", "y"))
            both = zip(np.split(x[1], np.searchsorted(x[0], cut)), np.split(y[1], np.searchsorted(y[0], cut)), strict=True)
            for k, (a, b) in enumerate(both):
                rows += [(k, s, n + WIDTH - 1, o, m + WIDTH - 1, v) for s, o, n, m, v in aligned_passages(a, b, least)]
            if rows:
                k, start, size, other, other_size, score = zip(*rows, strict=True)
                at = pa.array(k)
                columns = [part.column("a").take(at), pa.array(start), pa.array(size), part.column("b").take(at), pa.array(other), pa.array(other_size), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    # aligning costs far more than moving the texts, and one document may be in very many pairs
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.select("a", "b", "x", "y").repartition(tasks, "a", "b").mapInArrow(verify, T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)]))
