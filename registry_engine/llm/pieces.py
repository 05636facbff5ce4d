"""Sentence-piece encoding and decoding with vectorised merge rounds.

The subword model merges, within a word, the pair of neighbouring symbols with
the best rank until no pair is left.  Here all new words of a block of texts
lie in flat numpy arrays; a round finds every word's best pair at once, merges
it at its leftmost place in all words together, and closes the gaps.  Words
that came up before are looked up, so only new ones are merged.  Ids and
decoded text equal those of the ``sentencepiece`` library for models of the
byte-pair kind without text normalisation (checked when a model is loaded).

Defined results: a null text encodes like an empty one, to no ids; decoding
gives back the text, with U+2581 read as a blank, as the library does.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from registry_engine.llm.known_words import KnownWords
from registry_engine.llm.words import gather, raw_bytes, text_blocks
from registry_engine.session import read_table

SPACE = "▁"
MERGED_WORDS = 10_000        # new words merged together: their arrays stay in the processor's cache
_NORMAL, _BYTE = 1, 6


class PieceModel:
    """Merge table and piece texts of a byte-pair ``sentencepiece`` model."""

    def __init__(self, serialized: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(serialized)
        spec, normal = proto.trainer_spec, proto.normalizer_spec
        kinds = np.array([p.type for p in proto.pieces])
        texts = [p.piece for p in proto.pieces]
        usable = {t: i for i, t in enumerate(texts) if kinds[i] == _NORMAL}
        if (spec.model_type != 2 or not spec.byte_fallback or spec.treat_whitespace_as_suffix
                or normal.precompiled_charsmap or normal.remove_extra_whitespaces
                or not normal.add_dummy_prefix or not normal.escape_whitespaces
                or not set(kinds.tolist()) <= {1, 2, 3, _BYTE}
                or any(re.search(f"[^{SPACE}]{SPACE}", t) for t in usable)):
            raise ValueError("only byte-pair models with byte fallback and no normalisation are read")
        # Per character: its piece, or a negative number that keeps the character.
        self.single = -1 - np.arange(0x110000, dtype=np.int32)
        for t, i in usable.items():
            if len(t) == 1:
                self.single[ord(t)] = i
        self.single[ord(" ")] = self.single[ord(SPACE)]
        self.byte_ids = np.zeros(256, np.int64)
        for i in np.flatnonzero(kinds == _BYTE):
            self.byte_ids[int(texts[i][3:5], 16)] = i
        scores = np.array([p.score for p in proto.pieces])
        rank = np.searchsorted(np.unique(-scores), -scores)   # equal scores share a rank
        pairs = [(usable[t[:k]] << 32 | usable[t[k:]], i) for t, i in usable.items()
                 for k in range(1, len(t)) if t[:k] in usable and t[k:] in usable]
        pairs.sort()
        self.pair_key = np.array([k for k, _ in pairs] + [1 << 62], np.int64)
        self.pair_piece = np.array([i for _, i in pairs] + [0], np.int32)
        self.pair_rank = np.append(rank[self.pair_piece[:-1]], NO_RANK).astype(np.int32)
        # What every id adds to the decoded text, and to the list of decimal ids.
        raw = [t.replace(SPACE, " ").encode() if k == _NORMAL else bytes([int(t[3:5], 16)]) if k == _BYTE
               else b"" for t, k in zip(texts, kinds)]
        self.piece_text = Strings(raw)
        self.piece_id = Strings([b"%d," % i for i in range(len(texts))])

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(rank, merged piece)`` of symbol pairs; pairs that do not merge have the last rank."""
        key = np.where((left >= 0) & (right >= 0), left.astype(np.int64) << 32 | right, -1)
        at = np.searchsorted(self.pair_key, key)
        found = self.pair_key[at] == key
        return np.where(found, self.pair_rank[at], NO_RANK), self.pair_piece[at]

    def merge_words(self, text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that ``text`` holds end to end, and the number of ids of each.

        ``sizes`` are the words' lengths in characters.
        """
        words = len(sizes)
        symbol = self.single[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(words, dtype=np.int32), sizes)
        place = np.arange(len(symbol), dtype=np.int32)
        done_word, done_symbol, done_place = [], [], []
        rank, merged = np.full(len(symbol), NO_RANK, np.int32), np.zeros(len(symbol), np.int32)
        fresh = np.arange(len(symbol))      # symbols whose pair with the next one must be ranked
        while len(symbol):
            fresh = fresh[fresh + 1 < len(symbol)]
            rank[fresh], merged[fresh] = self.rank(symbol[fresh], symbol[fresh + 1])
            rank[fresh[word[fresh] != word[fresh + 1]]] = NO_RANK
            rank[-1] = NO_RANK
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            going = best < NO_RANK
            if 4 * going.sum() < 3 * len(going):   # words without a pair left are finished
                still = np.repeat(going, sizes)
                for kept, values in ((done_word, word), (done_symbol, symbol), (done_place, place)):
                    kept.append(values[~still])
                symbol, word, place, rank, merged = (x[still] for x in (symbol, word, place, rank, merged))
                sizes, best, going = sizes[going], best[going], going[going]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(np.where(going, best, -1), sizes))
            take = self._safe_hits(hit, symbol, word, rank, merged)
            symbol[take] = merged[take]
            keep = np.ones(len(symbol), bool)
            keep[take + 1] = False
            moved = take - np.arange(len(take))
            fresh = np.concatenate([moved, moved[moved > 0] - 1])
            symbol, word, place, rank, merged = (x[keep] for x in (symbol, word, place, rank, merged))
        if not done_word:
            return np.zeros(0, np.int64), np.zeros(words, np.int64)
        order = np.argsort(np.concatenate(done_place), kind="stable")
        symbol, word = np.concatenate(done_symbol)[order], np.concatenate(done_word)[order]
        if (symbol < 0).any():          # characters outside the vocabulary become their bytes
            parts = [self.byte_ids[np.frombuffer(chr(-1 - s).encode(), np.uint8)] if s < 0 else [s]
                     for s in symbol.tolist()]
            word = np.repeat(word, [len(p) for p in parts])
            symbol = np.concatenate(parts)
        return symbol, np.bincount(word, minlength=words)

    def _safe_hits(self, hit, symbol, word, rank, merged) -> np.ndarray:
        """Which of the words' best pairs to merge in this round.

        The leftmost one always; the further ones of the same pair only if no
        merge of it can open a pair of the same or a better rank beside it,
        as merging one at a time would then go on there first.
        """
        leading = np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])
        if leading.all():
            return hit
        several = ~leading | np.append(~leading[1:], False)
        return np.sort(np.concatenate([hit[~several], self._safe_groups(
            hit[several], leading[several], symbol, word, rank, merged)]))

    def _safe_groups(self, hit, leading, symbol, word, rank, merged) -> np.ndarray:
        """``_safe_hits`` for the words whose best pair stands in several places."""
        group = np.cumsum(leading) - 1
        piece = merged[hit]
        before, after = np.maximum(hit - 1, 0), np.minimum(hit + 2, len(symbol) - 1)
        opens = np.minimum.reduce([
            np.where((hit > 0) & (word[before] == word[hit]), self.rank(symbol[before], piece)[0], NO_RANK),
            np.where((hit + 2 < len(symbol)) & (word[after] == word[hit]),
                     self.rank(piece, symbol[after])[0], NO_RANK),
            self.rank(piece, piece)[0]])
        same = piece == piece[leading][group]
        touching = np.concatenate([[False], (hit[1:] - hit[:-1] == 1) & ~leading[1:]])
        risky = (opens <= rank[hit]) | ~same | touching
        alone = np.bincount(group, weights=risky)[group] > 0
        return hit[leading | ~alone]


NO_RANK = (1 << 31) - 1


class Strings:
    """Byte strings by number, joined many at a time."""

    def __init__(self, values: list[bytes]):
        self.size = np.array([len(v) for v in values], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer(b"".join(values), np.uint8)

    def join(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen strings end to end, and the end of each."""
        size = self.size[which]
        return self.flat[gather(self.start[which], size)], np.cumsum(size)


class PieceEncoder:
    """Encodes texts with a model, remembering the words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.words = KnownWords(self._merge)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one entry more).

        A word is a run of blanks with the text up to the next one: no piece
        of the model goes on into a blank after other text.
        """
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        blank = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
        flat, offsets = raw_bytes(pc.binary_join_element_wise(blank, texts, ""))
        opens = np.append(flat == 32, True)
        opens[1:-1] &= flat[:-1] != 32
        opens[offsets] = True
        bounds = np.flatnonzero(opens)
        ids, ends = self.words.ids_of(flat, bounds[:-1], bounds[1:])
        return ids, ends[np.searchsorted(bounds[:-1], offsets)]

    def _merge(self, flat, begin, end) -> tuple[np.ndarray, np.ndarray]:
        chars = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])
        parts = []
        for i in range(0, len(begin), MERGED_WORDS):
            a, b = begin[i:i + MERGED_WORDS], end[i:i + MERGED_WORDS]
            parts.append(self.model.merge_words(flat[gather(a, b - a)].tobytes().decode(),
                                                chars[b] - chars[a]))
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([size for _, size in parts])

    def decode(self, ids: np.ndarray, start: np.ndarray) -> list[bytes]:
        """UTF-8 text of each run of ids, without the blank that encoding puts first."""
        flat, ends = self.model.piece_text.join(ids)
        cut = np.concatenate([[0], ends])[start].tolist()
        data = flat.tobytes()
        return [data[a + (data[a:a + 1] == b" "):b] for a, b in zip(cut[:-1], cut[1:])]


def encode_documents(docs: DataFrame, model_file: str, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids, decoded)``: every text's ids and, if asked for, the text they decode to.

    The model file is sent to the executors, which need no path of their own.
    """
    return _encoded(docs, model_file, "doc_id long, ids array<int>, decoded string", lambda ids, start, texts: [
        pa.ListArray.from_arrays(pa.array(start, pa.int32()), pa.array(ids, pa.int32())),
        pa.array([t.decode() for t in texts()] if decoded else [None] * (len(start) - 1), pa.string())])


def document_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every text's ids and decoded text."""
    def digests(ids, start, texts):
        flat, ends = shared_ids(ids)
        cut = np.concatenate([[0], ends])[start].tolist()
        data = flat.tobytes()
        return [pa.array(np.diff(start)),
                pa.array([hashlib.sha256(data[a:max(a, b - 1)]).hexdigest() for a, b in zip(cut[:-1], cut[1:])]),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts()])]

    with open(model_file, "rb") as f:
        shared_ids = PieceModel(f.read()).piece_id.join
    return _encoded(docs, model_file,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _encoded(docs: DataFrame, model_file: str, schema: str, columns) -> DataFrame:
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [part.split()[0] for part in schema.split(", ")]

    def rows(batches):
        encoder = PieceEncoder(PieceModel(shared.value))
        for batch in batches:
            for at, texts in text_blocks(batch.column("text")):
                ids, start = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)),
                     *columns(ids, start, lambda: encoder.decode(ids, start))], names)

    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return document_digests(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def add_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of the documents that are left."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), decoded=True)
