"""Find passages of benchmark items in documents.

Every window of a document that is as long as an item is compared with it by the
weighted similarity of the two shingle multisets; a document shorter than the item
is one window. A shingle that occurs in k items
weighs 1 / k, so phrases that many items share count little.

Only windows that can match are compared. An item's rarest shingles are indexed, just
so many that the others together weigh less than the threshold asks for: a window
without any of them is not similar enough. Around those that a document holds, the
weight of the common shingles bounds each window's similarity from above. Both tests
are exact, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.llm.text_kernel import chunks, shingles, words

WIDTH = 5
#: Items that one pass over the documents looks for (about 1 kB of index each); more take further passes.
ITEMS_PER_PASS = 5_000


class ItemIndex:
    """Shingles, weights and rarest shingles of up to ``ITEMS_PER_PASS`` items."""

    def __init__(self, ids: list, texts: list[str], known: np.ndarray, weights: np.ndarray, least: float):
        found = words(pa.array(texts, pa.string()))
        owner, value = shingles(found, WIDTH)
        self.ids, self.sizes, self.least = ids, found.counts(), least
        self.known, self.weights = known, weights
        self.parts = np.split(value, np.searchsorted(owner, np.arange(1, len(ids))))
        rare = []
        for item, part in enumerate(self.parts):
            w = self.weight(part)
            order = np.lexsort((part, -w))
            left = w.sum() - np.cumsum(w[order]) + w[order]  # of this shingle and all after it
            first = np.unique(part[order[left >= least * w.sum() - 1e-9]])
            rare.append(np.stack([first, np.full(len(first), item, np.uint64)]))
        value, item = np.concatenate(rare, axis=1)
        order = np.argsort(value, kind="stable")
        self.rare, self.holders = value[order], item[order].astype(np.int64)

    def weight(self, values: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)
        return np.where(self.known[at] == values, self.weights[at], 1.0)

    def similarity(self, values: np.ndarray, item: int) -> float:
        """Weight of the common shingles over the weight of all, repeats counted."""
        both, group = np.unique(np.concatenate([values, self.parts[item]]), return_inverse=True)
        a, b = np.bincount(group[: len(values)], minlength=len(both)), np.bincount(group[len(values) :], minlength=len(both))
        w = self.weight(both)
        return float((np.minimum(a, b) * w).sum() / (np.maximum(a, b) * w).sum())

    def matches(self, values: np.ndarray) -> list[tuple[int, int, float]]:
        """(item, first word, similarity): the best window for each item that one of them reaches."""
        first = np.searchsorted(self.rare, values)
        n = np.searchsorted(self.rare, values, "right") - first
        place = np.repeat(np.arange(len(values)), n)
        item = self.holders[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
        order = np.argsort(item, kind="stable")
        items, cuts = np.unique(item[order], return_index=True)
        weight, out = self.weight(values), []
        for item, places in zip(items.tolist(), np.split(place[order], cuts[1:]), strict=True):
            part = self.parts[item]
            n, best = min(len(part), len(values)), None
            for near in np.split(places, np.flatnonzero(np.diff(places) >= n) + 1):
                low, high = max(0, int(near[0]) - n + 1), min(len(values), int(near[-1]) + n)
                w = weight[low:high]
                total, common = (np.concatenate([[0], np.cumsum(x)]) for x in (w, w * np.isin(values[low:high], part)))
                whole = self.weight(part).sum()
                most = np.minimum(common[n:] - common[:-n], whole)
                most = np.round(most / (total[n:] - total[:-n] + whole - most), 9) + 1e-9
                for k in np.argsort(-most, kind="stable").tolist():
                    if most[k] < self.least or best and most[k] < -best[0]:
                        break
                    if best and most[k] <= 2e-9 - best[0] and low + k > best[1]:
                        continue
                    score = self.similarity(values[low + k : low + k + n], item)
                    if score >= self.least and (best is None or (-score, low + k) < best):
                        best = (-score, low + k)
            if best:
                out.append((item, best[1], -best[0]))
        return out


def benchmark_indexes(items: DataFrame, least: float, id_col: str = "item_id", text_col: str = "text") -> list[ItemIndex]:
    """Indexes over all items, ``ITEMS_PER_PASS`` each.

    An item of fewer than ``WIDTH`` words is one shingle as a whole, which only a document of
    the same few words has. Items without a word are left out.
    """
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    found = sorted((r["id"] is None, r["id"], r["text"]) for r in rows.toLocalIterator())
    counts = words(pa.array([t for *_, t in found], pa.string())).counts() if found else []
    found = [f for f, n in zip(found, counts, strict=True) if n]
    if not found:
        return []
    owner, value = shingles(words(pa.array([t for *_, t in found], pa.string())), WIDTH)
    each = np.unique(np.stack([value, owner.astype(np.uint64)], axis=1), axis=0)[:, 0]
    known, held = np.unique(each, return_counts=True)
    groups = [found[k : k + ITEMS_PER_PASS] for k in range(0, len(found), ITEMS_PER_PASS)]
    return [ItemIndex([i for _, i, _ in g], [t for *_, t in g], known, 1 / held, least) for g in groups]


def benchmark_passages(docs: DataFrame, items: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text", keep_rows: bool = False) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document row and item.

    Returns the document id, item_id, start_word, n_words and similarity of the item's best
    window. Words are compared in lower case (A-Z). A null text holds nothing. With `keep_rows`
    the result is instead the rows of `docs` that hold no passage, with all their columns.
    The benchmark is a bounded query set: it is indexed on the driver and sent to the tasks.
    """
    spark = docs.sparkSession
    columns = [F.struct("*").alias("row")] if keep_rows else [F.col(id_col).alias("row")]
    rows = docs.select(*columns, F.col(text_col).alias("text"))
    item_kind = items.schema[next(f.name for f in items.schema if f.name.lower() == "item_id")].dataType
    names = [id_col, "item_id", "start_word", "n_words", "similarity"]
    kinds = [rows.schema["row"].dataType, item_kind, T.LongType(), T.LongType(), T.DoubleType()]
    out = None
    for index in benchmark_indexes(items, least):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for part in chunks(batches, "text"):
                read = words(part.column("text"))
                counts, (owner, value) = read.counts(), shingles(read, WIDTH)
                edges = np.searchsorted(owner, np.arange(part.num_rows + 1))
                at = np.minimum(np.searchsorted(index.rare, value), len(index.rare) - 1)
                some = np.unique(owner[index.rare[at] == value])
                found = [(k, *m) for k in some.tolist() for m in index.matches(value[edges[k] : edges[k + 1]])]
                if keep_rows:
                    clean = np.setdiff1d(np.arange(part.num_rows), [k for k, *_ in found])
                    yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(clean, pa.int64())), part.column("text").take(pa.array(clean, pa.int64()))], names=["row", "text"])
                elif found:
                    rows, item, start, score = zip(*found, strict=True)
                    sizes = np.minimum(index.sizes[list(item)], counts[list(rows)])
                    columns = [[index.ids[i] for i in item], start, sizes, score]
                    yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(rows)), *map(pa.array, columns)], names=names)

        if keep_rows:
            rows = rows.mapInArrow(run, rows.schema)
        else:
            part = rows.mapInArrow(run, T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)]))
            out = part if out is None else out.unionByName(part)
    if keep_rows:
        return rows.select("row.*")
    return out if out is not None else spark.createDataFrame([], T.StructType([T.StructField(n, k) for n, k in zip(names, kinds, strict=True)]))
