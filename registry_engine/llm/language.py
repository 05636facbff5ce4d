"""Language identification by compression.

Every language gets a zstandard dictionary made of raw text in it.  A text is
cut into pieces, each piece is compressed with every dictionary, and the
language whose dictionary gives the smallest total wins; a text written in a
language repeats that language's words and endings, which the dictionary
already holds.  A narrow margin between the best two means that the text is
in none of the known languages, or in several at once.

The dictionaries are built from at most ``PER_LANGUAGE`` documents of every
labelled language; every text is scored as a whole.  Compressors take far more
memory than dictionaries, so a task holds those of ``LANGUAGE_BLOCK`` languages
at a time.

Defined results: a null text, or one without a letter, is ``und`` with score
0; so is every text if nothing could be learned.  Ties go to the language
first in alphabetical order.  Extra columns pass through.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.llm.samples import filter_by_text, fold, sample_ids
from registry_engine.llm.words import text_blocks
from registry_engine.session import read_table

PER_LANGUAGE = 200          # documents whose text makes a language's dictionary, at most
EXCERPT_CHARS = 2_000       # text that one such document gives, from anywhere in it
DICTIONARY_BYTES = 32_000
LANGUAGE_BLOCK = 200        # languages whose compressors are held at once
PIECE_BYTES = 1_500         # longer pieces would become their own dictionary
NARROW = 0.05               # relative margins below this are measured again, more thoroughly
SHARPNESS = 60.0            # turns the relative margin into a score: 1 % gives 0.65
REJECT_BELOW = 0.003        # margins that name no language clearly enough to keep the text
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_OTHER = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> bytes:
    """The text's words in lower case, one blank between them: marks and digits tell no language."""
    return _OTHER.sub(" ", text.lower()).encode()


def _compressor(sample: bytes, strategy: int, min_match: int) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=min_match,
        target_length=32, strategy=strategy, write_content_size=False, write_dict_id=False)
    held = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)


class LanguageModel:
    """Languages with their dictionaries, and the compressors of a block of them (made on first use)."""

    def __init__(self, samples: dict[str, bytes]):
        self.samples = dict(sorted(samples.items()))
        self.languages = list(self.samples)
        self._made = {}

    def __getstate__(self):
        return self.samples

    def __setstate__(self, samples):
        self.__init__(samples)

    def _compressors(self, start: int, thorough: bool) -> list[zstandard.ZstdCompressor]:
        if (start, thorough) not in self._made:
            # With one block both kinds are kept; with more, those of the last block go.
            self._made = {k: v for k, v in self._made.items() if k[0] == start}
            how = (zstandard.STRATEGY_BTLAZY2, 3) if thorough else (zstandard.STRATEGY_LAZY, 4)
            self._made[start, thorough] = [
                _compressor(self.samples[x], *how) for x in self.languages[start:start + LANGUAGE_BLOCK]]
        return self._made[start, thorough]

    def _best_two(self, texts: list[bytes], thorough: bool) -> np.ndarray:
        """Per text: the best language's place, the bytes that it takes, and those of the second best."""
        out = np.tile([0.0, np.inf, np.inf], (len(texts), 1))
        for start in range(0, len(self.languages), LANGUAGE_BLOCK):
            compressors = self._compressors(start, thorough)
            for row, data in zip(out, texts):
                pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(c.compress(x)) for x in pieces) for c in compressors], float)
                at = int(sizes.argmin())
                second = np.delete(sizes, at).min(initial=np.inf)
                if sizes[at] < row[1]:
                    row[:] = start + at, sizes[at], min(row[1], second)
                else:
                    row[2] = min(row[2], sizes[at])
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, int]]:
        """``(language, margin, size)``: by how much more the second best dictionary takes, and what the best takes."""
        found = [(UNKNOWN, 0.0, 0)] * len(texts)
        left = [i for i, t in enumerate(texts) if self.languages and t is not None and _LETTER.search(t)]
        if len(self.languages) == 1:
            for i in left:
                found[i] = self.languages[0], 1.0, 0
            return found
        for thorough in (False, True):
            best = self._best_two([letters_of(texts[i]) for i in left], thorough)
            for i, (at, size, second) in zip(left, best.tolist()):
                found[i] = self.languages[int(at)], (second - size) / size, int(size)
            left = [i for i in left if found[i][1] < NARROW]
        return found


def _dictionaries(batches):
    """``(label, sample)`` for rows of a label and its excerpts in order."""
    for batch in batches:
        labels, samples = batch.column("label").to_pylist(), []
        for excerpts in batch.column("excerpts"):
            held = bytearray()
            for excerpt in excerpts:
                if len(held) < DICTIONARY_BYTES:
                    held += letters_of(excerpt["text"].as_py()) + b" "
            samples.append(bytes(held[:DICTIONARY_BYTES]))
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.string()), pa.array(samples, pa.binary())], ["label", "sample"])


def fit_languages(docs: DataFrame, label: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Build dictionaries from ``docs (doc_id, text, label)``; rows without text or label are left out."""
    chosen = sample_ids(docs.where(F.col("text").isNotNull()), label, per_language)
    starts = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    excerpt = F.substr("text", F.pmod(F.xxhash64("text"), starts).cast("int") + 1, F.lit(EXCERPT_CHARS))
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
            .groupBy("label").agg(F.array_sort(F.collect_set(F.struct(
                F.xxhash64(excerpt).alias("order"), excerpt.alias("text")))).alias("excerpts"))
            .mapInArrow(_dictionaries, "label string, sample binary").collect())
    return LanguageModel({r["label"]: bytes(r["sample"]) for r in rows if len(r["sample"]) >= 8})


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``margin``, ``packed_bytes`` and ``score`` (replaced where they exist)."""
    added = ("lang_pred", "margin", "packed_bytes", "score")
    keep = [c for c in docs.columns if c not in added]
    at = keep.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in batches:
            found = [x for _, texts in text_blocks(batch.column(at)) for x in shared.value.predict(texts.to_pylist())]
            margin = np.array([m for _, m, _ in found], np.float64)
            known = np.array([x != UNKNOWN for x, _, _ in found], bool)
            score = np.where(known, 1 / (1 + np.exp(-np.minimum(SHARPNESS * margin, 30))), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _, _ in found], pa.string()),
                 pa.array(margin), pa.array([n for _, _, n in found], pa.int64()), pa.array(score)], [*keep, *added])

    schema = (docs.select(*keep).schema.add("lang_pred", "string").add("margin", "double")
              .add("packed_bytes", "long").add("score", "double"))
    return docs.select(*keep).mapInArrow(rows, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every document; every fifth fold is held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold("doc_id", 5) != 0))
    return (predict_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in a known language, columns unchanged.

    Sizes are whole bytes, so a text must take ``1 / REJECT_BELOW`` of them before a narrow
    margin says anything; shorter texts stay if they have a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(docs))

    def known(texts: pa.Array) -> np.ndarray:
        found = [x for _, block in text_blocks(texts) for x in shared.value.predict(block.to_pylist())]
        return np.array([language != UNKNOWN and (margin >= REJECT_BELOW or packed * REJECT_BELOW < 1)
                         for language, margin, packed in found], bool)

    return filter_by_text(docs, known)
