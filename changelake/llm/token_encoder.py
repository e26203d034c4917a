"""Tokenize texts in batches, encoding each different word once per worker process."""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from changelake.llm.text_kernel import words

#: Different words whose ids a worker keeps; beyond it, the memory is emptied and fills anew.
KEPT_WORDS = 500_000
#: Stands between words that are encoded together, so that their ids can be told apart.
_MARK = "\x01"
#: Words in one string for the tokenizer; much longer strings take it more time a word.
_TOGETHER = 512


def _after_letters(data: np.ndarray) -> np.ndarray:
    """Where ASCII punctuation other than an apostrophe follows an ASCII letter."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    sign = (data > 32) & (data < 127) & ~letter & ~((data >= 48) & (data <= 57)) & (data != 39)
    return np.flatnonzero(letter[:-1] & sign[1:]) + 1


class WordEncoder:
    """Token ids of texts, for tokenizers of which no token spans a word end.

    Such a tokenizer drops white space and splits letters from punctuation, so
    a text's ids are those of its words in a row, and case does not matter.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.mark = self._ids(_MARK)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.sizes = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.ids, self.used = np.zeros(4096, np.uint32), 0

    def _learn(self, hashes: list[int], new: list[str]) -> None:
        found: list[np.ndarray] = []
        groups = [new[k : k + _TOGETHER] for k in range(0, len(new), _TOGETHER)]
        encoded = self.tokenizer.encode_batch_fast([f" {_MARK} ".join(part) for part in groups], add_special_tokens=False)
        for part, text in zip(groups, encoded, strict=True):
            ids = np.array(text.ids, np.uint32)
            cuts = np.flatnonzero(ids == self.mark[0]) if len(self.mark) == 1 else []
            if len(cuts) != len(part) - 1:  # a word holds the mark itself
                found += [np.array(self._ids(x), np.uint32) for x in part]
                continue
            edges = [-1, *cuts.tolist(), len(ids)]
            found += [ids[a + 1 : b] for a, b in zip(edges, edges[1:], strict=False)]
        sizes = np.array([len(x) for x in found])
        n, total = len(self.known), int(sizes.sum())
        while n + len(new) > len(self.starts):
            self.starts, self.sizes = np.concatenate([self.starts, self.starts * 0]), np.concatenate([self.sizes, self.sizes * 0])
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, self.ids * 0])
        self.sizes[n : n + len(new)] = sizes
        self.starts[n : n + len(new)] = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used : self.used + total] = np.concatenate(found)
        self.used += total
        self.known.update(zip(hashes, range(n, n + len(new)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's first place in them (one more at the end).

        Texts that spell out a special token are encoded whole, as the tokenizer
        gives such a string its own id wherever it stands.
        """
        ids, ends = self._by_word(texts)
        held = [pc.match_substring(texts, t).fill_null(False).to_numpy(zero_copy_only=False) for t in self.special]
        whole = np.flatnonzero(np.any(held, axis=0)) if held else []
        if len(whole):
            parts = np.split(ids, ends[1:-1])
            for k in whole:
                parts[k] = np.array(self._ids(texts[int(k)].as_py()), np.uint32)
            ids, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return ids, ends

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = words(texts, extra_cuts=_after_letters)
        if not len(found.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        inverse, unique = pd.factorize(found.hashes)
        first = np.zeros(len(unique), np.int64)
        first[inverse[::-1]] = np.arange(len(inverse))[::-1]
        keys = unique.tolist()
        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if new:
            at = first[new]
            spans = zip(found.starts[at].tolist(), found.ends[at].tolist(), strict=True)
            raw = found.data.tobytes()
            self._learn([keys[k] for k in new], [raw[a:b].decode() for a, b in spans])
        entry = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
        sizes = self.sizes[entry]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        place = np.repeat(self.starts[entry] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[place], ends[found.first]


class TextEncoder:
    """Token ids of texts, for any tokenizer: every text is encoded whole."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
        return np.fromiter((i for x in found for i in x), np.uint32, ends[-1]), ends


@functools.lru_cache(maxsize=2)
def encoder(model: str, by_word: bool) -> WordEncoder | TextEncoder:
    """One encoder per worker process and tokenizer, kept over its tasks."""
    return (WordEncoder if by_word else TextEncoder)(model)
