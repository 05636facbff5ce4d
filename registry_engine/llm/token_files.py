"""Token ids as Arrow files of equal-length sequences, for training jobs to map into memory.

Documents are encoded, closed with an end id and laid end to end in ascending
``doc_id`` order.  Every partition of that order becomes two Arrow IPC files
in shared storage:

* ``<part>.tokens.arrow``: fixed-size lists ``ids`` and ``mask``, one row per
  sequence, in batches of ``BATCH_ROWS`` rows.  Row ``i`` is found by its
  number alone and read without a copy.  The mask is false where the last
  sequence is padded.
* ``<part>.documents.arrow``: ``doc_id``, ``start`` within the part and
  ``n_tokens``.

A file is written under a name of its own for each attempt of a task, and the
manifest, which Spark commits, lists those of successful attempts alone; a
lost executor leaves at most an unlisted file.

Defined results: a null or empty text is its end id alone; no documents give
no files.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_engine.llm.known_words import KnownWords
from registry_engine.llm.pieces import tokenizer_file
from registry_engine.llm.words import gather, raw_bytes, text_blocks
from registry_engine.session import fresh_dir, read_table

SEQUENCE_LENGTH = 2_048
BATCH_ROWS = 256
END_ID = 0

# White space other than blanks and line ends joins the next token in ways of its own.
_OTHER_SPACE = r"[\t\v\f\r\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


# The character that stands for every byte in a byte-level vocabulary: printable bytes stand for
# themselves, the others for the characters from U+0100 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = np.zeros(256, np.uint32)
_BYTE_CHARS[_PRINTABLE] = _PRINTABLE
_BYTE_CHARS[_BYTE_CHARS == 0] = 256 + np.arange(256 - len(_PRINTABLE))


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low:high + 1] = True
    return found


_ASCII_WORD = _bytes_in((48, 57), (65, 90), (97, 122))
_MARK = _bytes_in((33, 38), (40, 47), (58, 64), (91, 96), (123, 126))     # no apostrophe
# Bytes of Latin letters up to U+00FF; 0x97 and 0xB7 end the two signs among them.
_LETTER = _bytes_in((65, 90), (97, 122), (0xC3, 0xC3), (0x80, 0x96), (0x98, 0xB6), (0xB8, 0xBF))


def _splits_like_ours(serialized: str) -> bool:
    """Whether the tokenizer only splits by the byte-level pattern before it merges."""
    settings = json.loads(serialized)
    split = settings.get("pre_tokenizer") or {}
    return (settings.get("normalizer") is None and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space") and split.get("use_regex", True))


class TokenEncoder:
    """Encodes texts exactly as a ``tokenizers`` file of the byte-level kind does, each word once.

    A word is white space with the text up to the next white space, without
    the marks after it.  The tokenizer's own split always parts text there, so
    words encode alike alone and in a text.  Texts with rarer white space or
    with the name of a special token are left to the library as a whole.
    """

    def __init__(self, serialized: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(serialized)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_OTHER_SPACE, *map(re.escape, special)])
        self.plain = _splits_like_ours(serialized)
        self.words = KnownWords(self._encode)

    def _encode(self, flat, begin, end) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words; words of Latin letters alone are one unit of the split and only merge."""
        size = end - begin
        data = flat[gather(begin, size)]
        ends = np.cumsum(size)
        other = np.concatenate([[0], np.cumsum(~_LETTER[data])])
        first = ends - size
        plain = self.plain & (other[ends] - other[first] - (data[first] == 32) == 0) & (
            size > (data[first] == 32))
        chars, raw = _BYTE_CHARS[data].tobytes().decode("utf-32-le"), data.tobytes()
        merge, encode = self.tokenizer.model.tokenize, self.tokenizer.encode
        ids, count = [], []
        for a, b, simple in zip(first.tolist(), ends.tolist(), plain.tolist()):
            found = ([t.id for t in merge(chars[a:b])] if simple
                     else encode(raw[a:b].decode(), add_special_tokens=False).ids)
            ids += found
            count.append(len(found))
        return np.array(ids, np.int32), np.array(count, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids begin (one entry more)."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole)
        flat, offsets = raw_bytes(pc.if_else(whole, "", texts))
        space = (flat == 32) | (flat == 10)
        opens = np.append(space, True)
        opens[1:-1] &= ~space[:-1]
        if self.plain:   # marks after a word, and text after a lone line end, are units of their own
            opens[1:-1] |= _ASCII_WORD[flat[:-1]] & _MARK[flat[1:]]
            opens[2:-1] |= (flat[1:-1] == 10) & ~space[:-2] & ~space[2:]
        opens[offsets] = True
        bounds = np.flatnonzero(opens)
        ids, ends = self.words.ids_of(flat, bounds[:-1], bounds[1:])
        start = ends[np.searchsorted(bounds[:-1], offsets)]
        if not pc.any(whole).as_py():
            return ids, start
        parts = np.split(ids, start[1:-1])
        for i in np.flatnonzero(whole):
            parts[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def with_end(ids: np.ndarray, start: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same runs of ids, each followed by ``end_id``."""
    rows = len(start) - 1
    out = np.full(len(ids) + rows, end_id, ids.dtype)
    out[np.arange(len(ids)) + np.repeat(np.arange(rows), np.diff(start))] = ids
    return out, start + np.arange(rows + 1)


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a folder that Spark names (``file:``, ``hdfs:``, ``s3a:``, ...)."""
    if "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


class SequenceWriter:
    """One part: collects ids and writes them as batches of equal-length sequences."""

    def __init__(self, folder: str, length: int, kind: pa.DataType):
        self.store, folder = storage(folder)
        self.store.create_dir(folder)
        self.name = f"{uuid.uuid4().hex}"
        self.folder, self.length, self.kind = folder, length, kind
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = self.store.open_output_stream(f"{folder}/{self.name}.tokens.arrow")
        self.file = pa.ipc.new_file(self.stream, self.schema)
        self.held, self.held_size, self.docs, self.total = [], 0, [], 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, start: np.ndarray) -> None:
        self.docs.append((doc_ids, start[:-1] + self.total, np.diff(start)))
        self.total += len(ids)
        self.held.append(ids.astype(self.kind.to_pandas_dtype()))
        self.held_size += len(ids)
        if self.held_size >= self.length * BATCH_ROWS:
            # Only the last batch may be short: a row's number then names its batch.
            self._write(self.held_size // (self.length * BATCH_ROWS) * self.length * BATCH_ROWS)

    def _write(self, size: int) -> None:
        ids = np.concatenate(self.held)
        self.held, self.held_size = [ids[size:]], len(ids) - size
        for at in range(0, size, self.length * BATCH_ROWS):
            part = ids[at:min(size, at + self.length * BATCH_ROWS)]
            padded = np.zeros(-(-len(part) // self.length) * self.length, part.dtype)
            padded[:len(part)] = part
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(part)), self.length)],
                schema=self.schema))

    def close(self) -> None:
        self._write(self.held_size)
        self.file.close()
        self.stream.close()
        table = pa.table({"doc_id": pa.concat_arrays([d for d, _, _ in self.docs]),
                          "start": np.concatenate([s for _, s, _ in self.docs]),
                          "n_tokens": np.concatenate([n for _, _, n in self.docs])})
        with (self.store.open_output_stream(f"{self.folder}/{self.name}.documents.arrow") as out,
              pa.ipc.new_file(out, table.schema) as file):
            file.write_table(table, max_chunksize=100_000)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE_LENGTH,
                      end_id: int = END_ID) -> DataFrame:
    """Write ``docs (doc_id, text)`` below ``folder``; returns the manifest ``(part, first_id, total)``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file.  Ids take two
    bytes where the vocabulary allows it and four otherwise.
    """
    from tokenizers import Tokenizer

    with open(tokenizer, encoding="utf-8") as f:
        serialized = f.read()
    largest = max(Tokenizer.from_str(serialized).get_vocab(with_added_tokens=True).values())
    kind = pa.uint16() if max(largest, end_id) < 1 << 16 else pa.uint32()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(serialized)

    def rows(batches):
        encoder = writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                encoder = TokenEncoder(shared.value)
                writer = SequenceWriter(folder, length, kind)
                first = batch.column("doc_id")[0].as_py()
            for at, texts in text_blocks(batch.column("text")):
                writer.add(batch.column("doc_id").slice(at, len(texts)),
                           *with_end(*encoder.encode(texts), end_id))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays([pa.array([writer.name]), pa.array([first], pa.int64()),
                                              pa.array([writer.total], pa.int64())],
                                             ["part", "first_id", "total"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = f"{folder}/manifest"
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(rows, "part string, first_id long, total long").write.parquet(manifest))
    return spark.read.parquet(manifest)


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the files alone.

    ``start`` counts the ids of all documents before it in the whole order.
    """
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = manifest.withColumn("before", F.coalesce(F.sum("total").over(before), F.lit(0)))

    def rows(batches):
        for batch in batches:
            for part, first in zip(batch.column("part").to_pylist(), batch.column("before").to_pylist()):
                yield from part_documents(folder, part, first)

    # A fixed number of partitions: rows this small would all go to one task otherwise.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (parts.select("part", "before").repartition(tasks, "part")
            .mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def part_documents(folder: str, part: str, first: int):
    """Batches of a part's documents; ids are read batch by batch, masked places left out."""
    store, folder = storage(folder)
    with (store.open_input_file(f"{folder}/{part}.documents.arrow") as index,
          store.open_input_file(f"{folder}/{part}.tokens.arrow") as tokens):
        sequences = pa.ipc.open_file(tokens)
        batch, held, held_at = 0, np.zeros(0, np.uint32), 0
        index = pa.ipc.open_file(index)
        for i in range(index.num_record_batches):
            docs = index.get_batch(i)
            start, size = (docs.column(c).to_numpy() for c in ("start", "n_tokens"))
            sums = np.zeros(len(start), np.int64)
            for k, (a, n) in enumerate(zip(start.tolist(), size.tolist())):
                got = []
                while held_at + len(held) < a + n:
                    got.append(held[max(0, a - held_at):])
                    held_at += len(held)
                    ids, mask = sequences.get_batch(batch).columns
                    held = ids.flatten().to_numpy()[mask.flatten().to_numpy(zero_copy_only=False)]
                    held = held.astype("<u4")
                    batch += 1
                got.append(held[max(0, a - held_at):a + n - held_at])
                for piece in got:
                    sums[k] = zlib.crc32(piece, int(sums[k]))
            yield pa.RecordBatch.from_arrays(
                [docs.column("doc_id"), pa.array(start + first), docs.column("n_tokens"), pa.array(sums)],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place and checksum from them."""
    folder = fresh_dir(spark, "tokens")
    manifest = write_token_files(read_table(spark, data_dir, "documents"),
                                 tokenizer_file("byte_bpe_50k.json"), folder)
    return read_documents(manifest, folder)
