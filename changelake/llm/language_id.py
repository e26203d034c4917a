"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a sample of its
labelled texts. A text is parsed greedily into the longest phrases that occur in
the sample; the language that needs the fewest phrases per character, each
weighted by log2 of the sample's length, explains the text best.

Texts are reduced to lower-case letters with single spaces between runs. The
parse runs over many pieces of text at once, one numpy step per character place.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from changelake.llm.text_kernel import chunks

#: Characters of labelled text per language that the automaton holds, and the texts they may come from.
SAMPLE_CHARS = 40_000
SAMPLE_TEXTS = 200
#: Characters that are parsed as one piece; a phrase ends where a piece ends.
PIECE = 512
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point -> code point of the lower-case letter; 0 for anything but a letter."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            table[point] = ord(char.lower()[0])
    return table


def _reduced(text: str) -> np.ndarray:
    """Letters of the text, with one 0 for each run of other characters."""
    points = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = points > 0
    keep[1:] |= points[:-1] > 0
    return points[keep]


@dataclass
class Model:
    """A suffix automaton's transitions as an open hash table of (state, letter) -> state."""

    name: str
    alphabet: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    phrase_bits: float

    def slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - len(self.keys).bit_length())).astype(np.int64)

    def step(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The next states; -1 where the longer phrase does not occur."""
        key = state * (len(self.alphabet) + 1) + letter
        at = self.slot(key)
        seen = self.keys[at]
        out = np.where(seen == key, self.values[at], -1)
        rest = np.flatnonzero((seen != key) & (seen >= 0))
        while len(rest):
            at[rest] = (at[rest] + 1) & (len(self.keys) - 1)
            seen = self.keys[at[rest]]
            hit = seen == key[rest]
            out[rest[hit]] = self.values[at[rest[hit]]]
            rest = rest[~hit & (seen >= 0)]
        return out


def suffix_automaton(letters: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for x in letters:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and x not in edges[at]:
            edges[at][x] = new
            at = link[at]
        if at >= 0:
            to = edges[at][x]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                twin = len(edges)
                edges.append(dict(edges[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = twin
                while at >= 0 and edges[at].get(x) == to:
                    edges[at][x] = twin
                    at = link[at]
        last = new
    return edges


def fit(name: str, texts: list[str]) -> Model | None:
    """The model of one language; null if its sample has no letter."""
    sample = np.concatenate([np.zeros(0, np.uint32), *(_reduced(t) for t in texts)])[:SAMPLE_CHARS]
    if not sample.any():
        return None
    alphabet, letters = np.unique(sample, return_inverse=True)
    entries = [(s * (len(alphabet) + 1) + x, to) for s, e in enumerate(suffix_automaton(letters.tolist())) for x, to in e.items()]
    size = 1 << (4 * len(entries)).bit_length()
    model = Model(name, alphabet, np.full(size, -1, np.int64), np.zeros(size, np.int64), float(np.log2(len(sample) + 1)))
    home = model.slot(np.array([k for k, _ in entries]))
    for at, (key, to) in zip(home.tolist(), entries, strict=True):
        while model.keys[at] >= 0:
            at = (at + 1) & (size - 1)
        model.keys[at], model.values[at] = key, to
    return model


def phrases(model: Model, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Phrases that each piece [start, end) of the reduced text needs."""
    at = np.minimum(np.searchsorted(model.alphabet, points), len(model.alphabet) - 1)
    letters = np.where(model.alphabet[at] == points, at, len(model.alphabet)).astype(np.int64)
    order = np.argsort(starts - ends, kind="stable")  # longest first, so that finished pieces are a tail
    starts, sizes = starts[order], (ends - starts)[order]
    first = model.step(np.zeros(len(model.alphabet) + 1, np.int64), np.arange(len(model.alphabet) + 1))
    first = np.maximum(first, 0)  # an unseen letter is a phrase of its own
    state, count = np.zeros(len(starts), np.int64), np.ones(len(starts), np.int64)
    for k in range(int(sizes[0]) if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -k))
        letter = letters[starts[:live] + k]
        to = model.step(state[:live], letter)
        ended = to < 0
        count[:live] += ended
        state[:live] = np.where(ended, first[letter], to)
    out = np.zeros(len(order), np.int64)
    out[order] = count
    return out


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[Model]:
    """A model per label, from a fixed sample of at most ``SAMPLE_TEXTS`` different texts and ``SAMPLE_CHARS`` letters each.

    The sample depends on texts and labels alone, not on ids, order or copies.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = rows.select("lang", "h").distinct().withColumn("r", rank).where(F.col("r") <= SAMPLE_TEXTS)
    part = F.substring("text", 1, SAMPLE_CHARS // 10)  # one long text must not be the whole sample
    sample = rows.join(F.broadcast(chosen), ["lang", "h"]).select("lang", "r", part.alias("text")).dropDuplicates(["lang", "r"]).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], r["r"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return [m for name, t in texts.items() if (m := fit(name, t))]


def identify_languages(docs: DataFrame, models: list[Model], text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to `docs`, replacing columns of these names.

    The score is 1 - best / second best phrase rate, between 0 (undecided) and 1; with a
    single model it is 1. A text that is null or has no letter, and every text if there
    is no model, gets ``und`` and score 0. Equal rates go to the first label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    packed = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([packed.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", 1 << 22):
            texts = [_reduced(t or "") for t in part.column("text").to_pylist()]
            sizes = np.array([len(t) for t in texts])
            some = np.array([bool(t.any()) for t in texts])
            pieces = -(-sizes // PIECE)
            owner = np.repeat(np.arange(len(texts)), pieces)
            begin = np.concatenate([[0], np.cumsum(sizes)])
            starts = begin[owner] + PIECE * (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner])
            ends = np.minimum(starts + PIECE, begin[owner + 1])
            points = np.concatenate(texts)
            rates = np.full((max(2, len(shared.value)), len(texts)), np.inf)
            for k, model in enumerate(shared.value):
                found = np.bincount(owner, phrases(model, points, starts, ends), len(texts))
                rates[k] = found * model.phrase_bits / np.maximum(sizes, 1)
            best, second = np.partition(rates, 1, axis=0)[:2]
            some &= np.isfinite(best)
            names = np.array([m.name for m in shared.value] or [UNKNOWN], object)
            lang = np.where(some, names[np.minimum(rates.argmin(axis=0), len(names) - 1)], UNKNOWN)
            score = np.where(some, 1 - np.divide(best, second, out=np.zeros_like(best), where=some), 0.0)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(lang, pa.string()), pa.array(score)], names=schema.names)

    return packed.mapInArrow(run, schema).select("row.*", "lang_pred", "score")
