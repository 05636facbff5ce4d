"""Word and n-gram hashes of whole texts, computed a block of rows at a time with numpy.

A word is a maximal run of letters, digits and non-ASCII bytes, in lower case
unless the caller asks otherwise.  Hashes are 64-bit and depend on the word
alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000  # text hashed at once: about 24 bytes of memory per byte
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """The words of a block of texts, in reading order."""

    doc: np.ndarray      # row of the block that holds the word
    hash: np.ndarray     # uint64
    begin: np.ndarray    # byte range of the word within the block's bytes
    end: np.ndarray
    first: np.ndarray    # per row: index of its first word; one entry more than rows


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, rows)`` slices that hold about ``block_bytes`` each; a longer text is alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + block_bytes, side="right")))
        yield at, texts.slice(at, stop - at)
        at = stop


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array end to end, and each row's offset in them (nulls are empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def _class_table(marks: bool) -> np.ndarray:
    """Per byte: 0 separates words, 1 belongs to a word, 2 is a mark (where marks count)."""
    kinds = np.zeros(256, np.uint8)
    for low, high in ((48, 57), (65, 90), (97, 122), (128, 255)):
        kinds[low:high + 1] = 1
    if marks:
        kinds[33:127] = np.where(kinds[33:127] == 0, 2, kinds[33:127])
    return kinds


def hash_spans(flat: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte range ``[begin, end)``."""
    with np.errstate(over="ignore"):
        power = np.full(len(flat) + 1, _BASE, np.uint64)
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
        # A range's sum still carries the power of its position; the inverse power removes it.
        power[1:] = _BASE_INVERSE
        power[0] = 1
        np.multiply.accumulate(power, out=power)
        return mix((sums[end] - sums[begin]) * power[begin])


def hash_words(texts: pa.Array, lower: bool = True, marks: bool = False) -> Words:
    """Hash every word of the texts; ``marks`` adds runs of punctuation as words of their own."""
    flat, offsets = raw_bytes(pc.utf8_lower(texts) if lower else texts)
    kind = _class_table(marks)[flat]
    new = np.ones(len(flat) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    bounds = np.flatnonzero(new)
    begin, end = bounds[:-1], bounds[1:]
    inside = kind[begin] > 0 if len(begin) else np.zeros(0, bool)
    begin, end = begin[inside], end[inside]
    value = hash_spans(flat, begin, end)
    doc = np.searchsorted(offsets, begin, side="right") - 1
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    return Words(doc, value, begin, end, first)


def ngrams(words: Words, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, hash, index of first word)`` of every run of ``n`` words within one text.

    With ``short``, a text of fewer than ``n`` words gives one gram of all its words.
    """
    count = len(words.hash)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(min(n, count)):
            factor = np.uint64((2 * k + 3) * 0xD6E8FEB86659FD93 & (1 << 64) - 1)
            part = mix(words.hash[k:] * factor + np.uint64(k))
            same = words.doc[k:] == words.doc[:count - k]
            total[:count - k] += np.where(same, part, 0)
        total = mix(total)
    index = np.arange(count)
    whole = index + n <= words.first[words.doc + 1] if count else np.zeros(0, bool)
    if short:
        whole |= (index == words.first[words.doc]) if count else whole
    index = index[whole]
    return words.doc[index], total[index], index


def gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of the ranges that begin at ``start`` and hold ``size`` entries, end to end."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order, by sorting: much faster here than ``np.unique``'s hashing."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def distinct_terms(doc: np.ndarray, bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, bucket)`` pairs in row order."""
    keys = sorted_distinct(doc.astype(np.int64) * buckets + bucket.astype(np.int64))
    return keys // buckets, keys % buckets
