"""Encoding each different word once: ids of known words are looked up by the word's hash."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from registry_engine.llm.words import gather, hash_spans, sorted_distinct

KNOWN_WORDS = 1_500_000      # words remembered by a task (about 60 MB); all are forgotten beyond


class KnownWords:
    """Ids of the words met so far.

    ``encode(flat, begin, end)`` gives the ids of new words, end to end, and
    each word's number of ids; a word is a byte range of ``flat``.
    """

    def __init__(self, encode: Callable, limit: int = KNOWN_WORDS):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)     # in order
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def ids_of(self, flat: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: ids of all words end to end, and for each count of words, of ids so far."""
        word = hash_spans(flat, begin, end)
        here = sorted_distinct(word)
        number = np.searchsorted(here, word)
        if len(self.hashes) > self.limit:
            self._forget()
        at = np.searchsorted(self.hashes, here)
        new = np.ones(len(here), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != here[inside]
        if new.any():
            place = np.zeros(len(here), np.int64)
            place[number] = np.arange(len(number))   # some place where each word stands
            ids, size = self.encode(flat, begin[place[new]], end[place[new]])
            order = np.argsort(np.concatenate([self.hashes, here[new]]), kind="stable")
            start = len(self.ids) + np.cumsum(size) - size
            self.hashes = np.concatenate([self.hashes, here[new]])[order]
            self.start = np.concatenate([self.start, start])[order]
            self.size = np.concatenate([self.size, size])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        at = np.searchsorted(self.hashes, here)[number]
        return (self.ids[gather(self.start[at], self.size[at])],
                np.concatenate([[0], np.cumsum(self.size[at])]))
