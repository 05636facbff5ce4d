"""Benchmark decontamination: word-pair seeds, then local alignment.

A document is aligned with a test item by the Smith-Waterman algorithm over
words; the score is the share of the best one, in which every word of the item
matches in order.  Every pair of neighbouring words of an item is a seed.  It
is met where a document has the two words in order, with at most one other word
between them.

Places with too few seeds for ``LEAST_SCORE`` are not aligned, and no copy is
lost by that.  A changed or missing word costs 3 of an item's 2 n points and
undoes two pairs; an added word costs 1, and it takes two to undo a pair; a word
beyond the copy's ends costs 2 and undoes one.  No edit undoes more than two
pairs for 3 points, so a copy with half of the points keeps n / 3 - 1 pairs.

All this happens inside one scan of the documents: items go to the tasks in
blocks of at most ``BLOCK_BYTES`` of text, and only the matches come out.

Items of fewer than ``ALIGNED_WORDS`` words say too little once edited: they match
where a text has exactly their words in a row, with score 1.

Defined results: null and wordless texts and items match nothing; repeated items
each match; extra columns take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.llm.samples import filter_by_text
from registry_engine.llm.words import Words, gather, hash_words, mix, ngrams, sorted_distinct, text_blocks
from registry_engine.session import read_table

ALIGNED_WORDS = 8
LEAST_SCORE = 0.5
BLOCK_BYTES = 16_000_000
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_CELLS = 2_000_000          # cells of alignment rows held at once


def word_pairs(words: Words, step: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, index of first word)`` of every two words of one text that are ``step`` apart."""
    index = np.flatnonzero(words.doc[step:] == words.doc[:-step])
    with np.errstate(over="ignore"):
        return mix(words.hash[index] * np.uint64(3) + words.hash[index + step]), index


@dataclass
class TestItems:
    """Word hashes of a block of test items, and their pairs of neighbouring words."""

    item_id: np.ndarray
    word: np.ndarray         # of all items end to end
    first: np.ndarray        # index of an item's first word; one entry more than items
    pair: np.ndarray         # hashes of word pairs in order
    pair_at: np.ndarray      # index of a pair's first word
    pair_item: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]     # per number of words: hashes in order, items

    @classmethod
    def of(cls, item_ids: list[int], texts: list[str]) -> TestItems:
        words = hash_words(pa.array(texts, pa.string()))
        pair, index = word_pairs(words, 1)
        long = np.diff(words.first)[words.doc[index]] >= ALIGNED_WORDS
        order = np.argsort(pair[long], kind="stable")
        index = index[long][order]
        short = {}
        for size in range(1, ALIGNED_WORDS):
            item, gram, _ = ngrams(words, size)
            whole = np.diff(words.first)[item] == size
            if whole.any():
                by_hash = np.argsort(gram[whole], kind="stable")
                short[size] = gram[whole][by_hash], item[whole][by_hash]
        return cls(np.array(item_ids), words.hash, words.first, pair[long][order], index, words.doc[index], short)


def _found(grams: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of ``grams`` are in the ordered array ``among``."""
    at = np.minimum(np.searchsorted(among, grams), max(0, len(among) - 1))
    return among[at] == grams if len(among) else np.zeros(len(grams), bool)


def alignment_scores(item: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Smith-Waterman score of every pair of rows; both are word hashes padded with 0.

    Gaps cost the same for every word, so a row of the table needs no loop: the
    best gap to the left is a running maximum.
    """
    slope = np.arange(window.shape[1], dtype=np.int32) * -_GAP
    above = np.zeros((len(window), window.shape[1] + 1), np.int32)
    best = np.zeros(len(window), np.int32)
    for word in item.T:
        same = (window == word[:, None]) & (word != 0)[:, None]
        row = np.maximum(above[:, :-1] + np.where(same, _MATCH, _MISMATCH), above[:, 1:] + _GAP)
        row = np.maximum.accumulate(np.maximum(row, 0) + slope, axis=1) - slope
        above[:, 1:] = row
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _places(words: Words, items: TestItems) -> np.ndarray:
    """Rows ``(item, text, part)`` of the places that hold enough of an item's pairs.

    A copy of n words spans at most ``reach`` words of the text.  Parts begin every
    ``reach`` words and are twice as long, so one of them holds the whole copy.
    """
    size = np.diff(items.first)
    reach = _reach(size)
    most = len(items.word) + 1
    keys = []
    for step in (1, 2):
        pair, index = word_pairs(words, step)
        hit = _found(pair, items.pair)
        pair, index = pair[hit], index[hit]
        low, high = (np.searchsorted(items.pair, pair, side) for side in ("left", "right"))
        seed, index = gather(low, high - low), np.repeat(index, high - low)
        doc = words.doc[index]
        part = (index - words.first[doc]) // reach[items.pair_item[seed]]
        for before in (0, 1):
            inside = part >= before
            # The text's first word index makes parts of different texts differ.
            at = words.first[doc[inside]] + doc[inside] + part[inside] - before
            keys.append(at * most + items.pair_at[seed[inside]])
    at, place = np.divmod(sorted_distinct(np.concatenate(keys)), most)
    item = np.searchsorted(items.first, place, side="right") - 1
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (item[1:] != item[:-1])])[:len(at)])
    held = np.diff(np.append(new, len(at)))
    at, item = at[new], item[new]
    lost = 2 * size[item] * (1 - LEAST_SCORE) * 2 / 3
    enough = held >= np.maximum(np.ceil(size[item] - 1 - lost - 1e-6), 1)
    at, item = at[enough], item[enough]
    start = words.first + np.arange(len(words.first))
    doc = np.searchsorted(start, at, side="right") - 1
    return np.stack([item, doc, at - start[doc]], 1)


def _reach(size: np.ndarray) -> np.ndarray:
    """Words that a copy of an item can span: its own, and as many more as the score allows."""
    return np.maximum(size + np.ceil(2 * size * (1 - LEAST_SCORE)).astype(np.int64), 1)


def find_copies(texts: pa.Array, items: TestItems) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, item, score)`` of the texts that hold an item, the best place of each."""
    words = hash_words(texts)
    place = _places(words, items)
    size = np.diff(items.first)[place[:, 0]]
    order = np.argsort(size, kind="stable")
    place, size = place[order], size[order]
    reach = _reach(size)
    score = np.zeros(len(place))
    at = 0
    while at < len(place):
        stop = at + 1
        while stop < len(place) and (stop - at) * 2 * reach[stop] < _CELLS:
            stop += 1
        part, length = place[at:stop], size[at:stop]
        own = _window(items.word, items.first[part[:, 0]], length, int(length[-1]))
        begin = words.first[part[:, 1]] + part[:, 2] * reach[at:stop]
        end = np.minimum(begin + 2 * reach[at:stop], words.first[part[:, 1] + 1])
        score[at:stop] = alignment_scores(own, _window(words.hash, begin, end - begin, int((end - begin).max())))
        at = stop
    score /= np.maximum(size * _MATCH, 1)
    order = np.lexsort((-score, place[:, 0], place[:, 1]))
    place, score = place[order], score[order]
    keep = (score >= LEAST_SCORE) & np.concatenate([[True], (place[1:, :2] != place[:-1, :2]).any(1)])[:len(place)]
    exact = _short_copies(words, items)
    return (np.append(place[keep, 1], exact[:, 0]), np.append(place[keep, 0], exact[:, 1]),
            np.append(score[keep], np.ones(len(exact))))


def _short_copies(words: Words, items: TestItems) -> np.ndarray:
    """Distinct rows ``(text, item)`` of the short items whose words a text has in a row."""
    found = [np.zeros(0, np.int64)]
    for size, (whole, item) in items.short.items():
        doc, gram, _ = ngrams(words, size)
        hit = _found(gram, whole)
        doc, gram = doc[hit], gram[hit]
        low, high = (np.searchsorted(whole, gram, side) for side in ("left", "right"))
        found.append(sorted_distinct(np.repeat(doc, high - low) * len(items.first) + item[gather(low, high - low)]))
    return np.stack(np.divmod(np.concatenate(found), len(items.first)), 1)


def _window(values: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``width`` values from ``start``, 0 beyond ``size``."""
    step = np.arange(width)
    inside = step < size[:, None]
    return np.where(inside, values[np.minimum(start[:, None] + step, len(values) - 1)], np.uint64(0))


def _item_blocks(benchmark: DataFrame) -> Iterator[TestItems]:
    """All test items, in blocks of bounded size."""
    tests = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = (tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .orderBy("item_id", "text").collect())
        yield TestItems.of([r["item_id"] for r in rows], [r["text"] for r in rows])


def benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score)``: every document that holds a test item, whole or edited."""
    return reduce(DataFrame.unionByName, [_matches(docs, items) for items in _item_blocks(benchmark)])


def _matches(docs: DataFrame, items: TestItems) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for at, texts in text_blocks(batch.column("text")):
                row, item, score = find_copies(texts, items)
                ids = [items.item_id[i] for i in item]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + at)), pa.array(ids, pa.int64()), pa.array(score)],
                    ["doc_id", "item_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, item_id long, score double")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of ``benchmark``, with the item and the score."""
    return benchmark_copies(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no item of ``benchmark``, columns unchanged."""
    def clean(items: TestItems) -> Callable[[pa.Array], np.ndarray]:
        def kept(texts: pa.Array) -> np.ndarray:
            mask = np.ones(len(texts), bool)
            for at, block in text_blocks(texts):
                mask[find_copies(block, items)[0] + at] = False
            return mask
        return kept

    for items in _item_blocks(read_table(spark, data_dir, "benchmark")):
        docs = filter_by_text(docs, clean(items))
    return docs
