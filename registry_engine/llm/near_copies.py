"""Near-copies of documents by probability-Jaccard signatures.

A text is the set of its five-word shingles, weighted by how often they occur.
Every shingle is an exponential arrival process whose rate is its weight; an
arrival falls into one of the signature's places and stays there if it is the
earliest.  A shingle's process ends as soon as its next arrival comes too late
for every place.  Two signatures agree in a place with a chance equal to the
texts' probability Jaccard similarity (Ertl, "ProbMinHash", 2020).

Signatures are cut into bands; texts that agree in a band are candidates.  In
every band's bucket each text is first compared with the bucket's centre, the
text with most candidates, so a group of n copies costs n comparisons, not n
squared.  Texts outside their centre's class are then held against all others
that share a bucket with them.  For this every text lies once in a cell of
bounded size, near the centre that most of its copies know, and texts with open
questions visit the cells of their candidates.  A cell passes over texts that it
has already linked, so it returns fewer links than it has texts.  Links take the
exact similarity of the whole texts.  Linked texts form classes.

Defined results: every document is in one class, named by its smallest
``doc_id``; equal texts share a class, as do null and empty ones; a text of
fewer than five words is one shingle; one without words only equals exact
copies.  Extra columns take no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.llm.words import gather, hash_words, mix, ngrams, sorted_distinct, text_blocks
from registry_engine.operators.graph import connected_components
from registry_engine.session import fresh_dir, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_PLACES = 24, 5      # texts with similarity 0.8 miss every band once in 14,000
_PLACES = BANDS * BAND_PLACES
CELL_ROWS, CELL_BYTES = 2_000, 4_000_000    # texts that lie in one cell; about as many where hashes spread unevenly
VISITORS = 20_000               # texts that one task compares with a cell
_TURN = 256                     # texts of a cell that visitors meet at once
_PAIRS = 200_000                # signature comparisons held at once
_SHIFT = 44                     # bits of a shingle's hash beside the row number
_ROUNDING = 1e-9                # a similarity of exactly the wanted value may come out a little below it


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row << 44 | shingle, weight)`` of every text's distinct shingles, in order."""
    doc, gram, _ = ngrams(hash_words(texts), SHINGLE_WORDS, short=True)
    key = np.sort(doc.astype(np.uint64) << np.uint64(_SHIFT) | gram >> np.uint64(64 - _SHIFT))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return key[first], np.diff(np.append(first, len(key))).astype(np.float64)


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of shingles for every text; texts without words have only zeros."""
    key, weight = weighted_shingles(texts)
    row = (key >> np.uint64(_SHIFT)).astype(np.int64)
    shingle = key & np.uint64((1 << _SHIFT) - 1)
    earliest = np.full(len(texts) * _PLACES, np.inf)
    kept = np.zeros(len(texts) * _PLACES, np.uint64)
    time, turn = np.zeros(len(key)), 0
    while len(row):
        with np.errstate(over="ignore"):
            chance = mix(shingle + np.uint64(2 * turn + 1) * np.uint64(0x9E3779B97F4A7C15))
            place = mix(chance + shingle) % np.uint64(_PLACES)
        time = time - np.log(((chance >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weight
        at = row * _PLACES + place.astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        kept[at[won]] = shingle[won]
        latest = earliest.reshape(-1, _PLACES).max(axis=1)
        going = time < latest[row]
        row, shingle, weight, time = row[going], shingle[going], weight[going], time[going]
        turn += 1
    return kept.reshape(len(texts), _PLACES)


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact probability Jaccard similarity of every pair of texts.

    A shared shingle d adds 1 / sum over all shingles i of max(a_i / a_d, b_i / b_d).
    In order of a_i / (a_i + b_i) the first form is the larger up to d, the second after it.
    """
    return _similarities(*weighted_shingles(left), *weighted_shingles(right), len(left))


def _similarities(ka: np.ndarray, wa: np.ndarray, kb: np.ndarray, wb: np.ndarray, pairs: int) -> np.ndarray:
    key = np.sort(np.concatenate([ka, kb]))
    key = key[np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]]
    a, b = np.zeros(len(key)), np.zeros(len(key))
    a[np.searchsorted(key, ka)], b[np.searchsorted(key, kb)] = wa, wb
    row = (key >> np.uint64(_SHIFT)).astype(np.int64)
    order = np.lexsort((-a / (a + b), row))
    a, b, row = a[order], b[order], row[order]
    sum_a, sum_b = np.cumsum(a), np.cumsum(b)
    end = np.searchsorted(row, np.arange(pairs), side="right")
    before_a = np.concatenate([[0], sum_a])[np.searchsorted(row, np.arange(pairs))]
    total_b = np.concatenate([[0], sum_b])[end]
    both = (a > 0) & (b > 0)
    a, b, row, sum_a, sum_b = (x[both] for x in (a, b, row, sum_a, sum_b))
    share = 1 / ((sum_a - before_a[row]) / a + (total_b[row] - sum_b) / b)
    return np.bincount(row, weights=share, minlength=pairs)


def _buckets(docs: DataFrame) -> DataFrame:
    """``(id, buckets, sketch)`` for every text with words: a hash per band, a byte per place."""
    def rows(batches):
        for batch in batches:
            for at, texts in text_blocks(batch.column("text"), 4_000_000):
                found = signatures(texts)
                some = np.flatnonzero(found.any(axis=1))
                bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
                with np.errstate(over="ignore"):
                    for k in range(BAND_PLACES):
                        bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + found[some, k::BAND_PLACES])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)).take(pa.array(some)),
                     _lists(bucket.view(np.int64)), _lists(found[some].astype(np.uint8).view(np.int64))],
                    ["id", "buckets", "sketch"])

    return docs.mapInArrow(rows, "id long, buckets array<long>, sketch array<long>")


def _lists(values: np.ndarray) -> pa.ListArray:
    """One list per row of a table of numbers."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()),
                                    pa.array(values.ravel()))


@dataclass
class _Texts:
    """Texts of a cell, or visitors to it."""

    id: np.ndarray
    own: np.ndarray          # class so far
    sketch: np.ndarray
    key: np.ndarray          # shingles and their weights, see ``weighted_shingles``
    weight: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Texts:
        rows = rows.combine_chunks()
        sketch = rows.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint8).reshape(len(rows), _PLACES)
        return cls(rows.column("id").to_numpy(), rows.column("own").to_numpy().copy(), sketch,
                   *weighted_shingles(rows.column("text").combine_chunks()))

    def shingles(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(place in rows, shingle, weight)`` of the given rows."""
        low, high = (np.searchsorted(self.key, (rows + k).astype(np.uint64) << np.uint64(_SHIFT)) for k in (0, 1))
        at = gather(low, high - low)
        return np.repeat(np.arange(len(rows)), high - low), self.key[at] & np.uint64((1 << _SHIFT) - 1), self.weight[at]


def _shared_weights(a: tuple, b: tuple, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of texts, the weight that each of the two gives to their common shingles."""
    common = np.intersect1d(sorted_distinct(a[1]), sorted_distinct(b[1]), assume_unique=True)
    plain = (a[2] == 1).all() and (b[2] == 1).all()
    sides = []
    for row, shingle, weight in (a, b):
        at = np.searchsorted(common, shingle)
        held = at < len(common)
        held[held] = common[at[held]] == shingle[held]
        order = np.argsort(at[held], kind="stable")
        sides.append((row[held][order], at[held][order], weight[held][order]))
    of_a, of_b = np.zeros(shape), np.zeros(shape)
    width = max(1, 8_000_000 // sum(shape))
    for start in range(0, len(common), width):
        stop = min(start + width, len(common))
        tables = []
        for (row, at, weight), rows in zip(sides, shape):
            low, high = np.searchsorted(at, (start, stop))
            for value in (1, weight[low:high]):
                tables.append(np.zeros((rows, stop - start), np.float32))
                tables[-1][row[low:high], at[low:high] - start] = value
                if plain:
                    tables.append(tables[-1])
                    break
        has_a, weight_a, has_b, weight_b = tables
        shared = weight_a @ has_b.T
        of_a += shared
        of_b += shared if plain else has_a @ weight_b.T
    return of_a, of_b


def _near_pairs(home: _Texts, visitors: _Texts, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of rows ``a`` of ``home`` and ``b`` of ``visitors`` have the wanted similarity.

    Without repeated shingles, common ones decide.  With them, no pair is more alike than the smaller
    share of its two texts that lies in common shingles; what passes that is computed in full.
    """
    (rows_a, at_a), (rows_b, at_b) = (np.unique(x, return_inverse=True) for x in (a, b))
    own, other = home.shingles(rows_a), visitors.shingles(rows_b)
    of_a, of_b = (x[at_a, at_b] for x in _shared_weights(own, other, (len(rows_a), len(rows_b))))
    total_a, total_b = (np.bincount(row, weight, size) for (row, _, weight), size in ((own, len(rows_a)), (other, len(rows_b))))
    plain_a, plain_b = (np.bincount(row, weight > 1, size) == 0 for (row, _, weight), size in ((own, len(rows_a)), (other, len(rows_b))))
    near = of_a / (total_a[at_a] + total_b[at_b] - of_a) >= least - _ROUNDING
    rest = ~(plain_a[at_a] & plain_b[at_b])
    near[rest] = np.minimum(of_a / total_a[at_a], of_b / total_b[at_b])[rest] >= least - _ROUNDING
    rest = np.flatnonzero(rest & near)
    step = max(1, 2_000_000 // max(1, len(own[0]) // len(rows_a) + len(other[0]) // len(rows_b)))
    for start in range(0, len(rest), step):
        some = rest[start:start + step]
        sides = []
        for texts, rows in ((home, a[some]), (visitors, b[some])):
            place, shingle, weight = texts.shingles(rows)
            sides += [place.astype(np.uint64) << np.uint64(_SHIFT) | shingle, weight]
        near[some] = _similarities(*sides, len(some)) >= least - _ROUNDING
    return near


def links_in_cell(home: _Texts, visitors: _Texts, similarity: float) -> list[tuple[int, int]]:
    """Links that join the classes of a cell's texts and its visitors; none joins the same two again."""
    # Four standard deviations below the places in which texts of the wanted similarity agree.
    alike = int(_PLACES * similarity - 4 * (_PLACES * similarity * (1 - similarity)) ** 0.5)
    links = []
    for start in range(0, len(home.id), _TURN):
        for first in range(0, len(visitors.id), _PAIRS // _TURN):
            apart = home.own[start:start + _TURN, None] != visitors.own[None, first:first + _PAIRS // _TURN]
            a, b = (x + at for x, at in zip(np.nonzero(apart), (start, first)))
            near = (home.sketch[a] == visitors.sketch[b]).sum(axis=1) >= alike
            a, b = a[near], b[near]
            if not len(a):
                continue
            near = _near_pairs(home, visitors, a, b, similarity)
            a, b = a[near], b[near]
            _, once = np.unique(np.stack([home.own[a], visitors.own[b]], 1), axis=0, return_index=True)
            for i, j in zip(a[once], b[once]):
                old, new = visitors.own[j], home.own[i]
                if old != new:
                    links.append((int(home.id[i]), int(visitors.id[j])))
                    home.own[home.own == old] = new
                    visitors.own[visitors.own == old] = new
    return links


def _links_in_cells(rows: DataFrame, similarity: float) -> DataFrame:
    """Links ``(id, other)`` among ``rows (cell, visits, id, own, sketch, text)``."""
    def links(batches):
        cell, lying, home = None, [], None
        for batch in batches:
            key, visits = batch.column("cell").to_numpy(), batch.column("visits").to_numpy(zero_copy_only=False)
            new = np.flatnonzero((key[1:] != key[:-1]) | (visits[1:] != visits[:-1])) + 1
            found = []
            for low, high in zip([0, *new], [*new, len(key)]):
                part = pa.Table.from_batches([batch.slice(low, high - low)])
                if not visits[low]:     # a cell's own texts come before its visitors
                    if key[low] != cell:
                        cell, lying, home = key[low], [], None
                    lying.append(part)
                    continue
                home = home or _Texts.of(pa.concat_tables(lying))
                for at, texts in text_blocks(part.column("text").combine_chunks(), 2_000_000):
                    found += links_in_cell(home, _Texts.of(part.slice(at, len(texts))), similarity)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["id", "other"])

    return (rows.select("cell", "visits", "id", "own", "sketch", "text").repartition("cell")
            .sortWithinPartitions("cell", "visits").mapInArrow(links, "id long, other long").distinct())


def _alike(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs ``(id, other)`` whose texts have at least the wanted similarity."""
    def rows(batches):
        for batch in batches:
            for at, texts in text_blocks(batch.column("text"), 1_000_000):
                score = similarities(texts, batch.column("other_text").slice(at, len(texts)))
                yield batch.select(["id", "other"]).slice(at, len(texts)).filter(pa.array(score >= least - _ROUNDING))

    own = docs.select(F.col("doc_id").alias("id"), "text")
    other = docs.select(F.col("doc_id").alias("other"), F.col("text").alias("other_text"))
    return pairs.join(own, "id").join(other, "other").select("id", "other", "text", "other_text").mapInArrow(
        rows, "id long, other long")


def _join_classes(found: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """The classes ``found (node, component)`` after further links between their texts."""
    def named(column: str) -> DataFrame:
        return found.select(F.col("node").alias(column), F.col("component").alias(f"{column}_class"))

    between = (links.join(named("id"), "id", "left").join(named("other"), "other", "left")
               .select(F.coalesce("id_class", "id").alias("id"), F.coalesce("other_class", "other").alias("other")))
    joined = connected_components(between, "id", "other", work_dir=work_dir)
    moved = joined.select(F.col("node").alias("component"), F.col("component").alias("to"))
    new = joined.join(found.select("node"), "node", "left_anti")
    return (found.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            .unionByName(new.select("node", "component")))


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs (doc_id, text)``."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-copies")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    digest = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"))
    # Groups are saved before rows are joined to them: Spark can then split a very large one.
    same = save(digest.groupBy("digest").agg(F.min("doc_id").alias("copy_of")), "digests")
    copies = save(digest.join(same, "digest").select("doc_id", "copy_of"), "copies")
    different = copies.where("doc_id = copy_of").select("doc_id")
    signed = save(_buckets(docs).join(different.withColumnRenamed("doc_id", "id"), "id", "left_semi"), "signatures")
    bands = signed.select("id", F.explode("buckets").alias("bucket"))
    shared = save(bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    members = save(bands.join(shared, "bucket"), "members")
    weight = save(members.groupBy("id").agg(F.sum("n").alias("weight")), "weights")
    # Only texts with a candidate are compared; the rest are not moved again.
    texts = save(docs.join(weight.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), "texts")
    # Per bucket the text with most candidates; the smaller id wins ties.
    centre = save(members.join(weight, "id").groupBy("bucket")
                  .agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("best"))
                  .select("bucket", (-F.col("best.id")).alias("other"), F.col("best.weight").alias("known")), "centres")
    links = save(_alike(members.join(centre, "bucket").where("id != other").select("id", "other").distinct(),
                        texts, similarity), "links")
    found = connected_components(links, "id", "other", work_dir=f"{folder}/classes")
    classes = found.select(F.col("node").alias("id"), F.col("component").alias("own"))
    core = save(centre.withColumnRenamed("other", "id").join(classes, "id", "left")
                .select("bucket", F.coalesce("own", "id").alias("core")), "cores")
    open_questions = save(members.join(classes, "id", "left").join(core, "bucket")
                          .where(F.coalesce("own", "id") != F.col("core")).select("bucket", "id"), "open-questions")
    if not open_questions.isEmpty():
        # A text lies with others that know the same best centre, in as many cells as their number and size ask for.
        home = save(members.join(centre, "bucket").groupBy("id")
                    .agg(F.max(F.struct("known", (-F.col("other")).alias("centre"))).alias("best"))
                    .select("id", F.col("best.centre").alias("centre"))
                    .join(texts.select(F.col("doc_id").alias("id"), F.octet_length("text").alias("size")), "id"), "homes")
        cells = save(home.groupBy("centre").agg(F.ceil(F.greatest(
            F.count(F.lit(1)) / CELL_ROWS, F.sum("size") / CELL_BYTES)).alias("cells")), "cells")
        lying = save(home.join(cells, "centre").select(
            "id", F.xxhash64("centre", F.pmod(F.xxhash64("id"), F.col("cells"))).alias("cell")).distinct(), "lying")
        near = save(members.join(open_questions.select("bucket").distinct(), "bucket", "left_semi").join(lying, "id")
                    .select("bucket", "cell").distinct(), "bucket-cells")
        visits = save(open_questions.join(near, "bucket").select("cell", "id").distinct(), "visits")
        turns = save(visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / VISITORS).alias("turns")), "turns")
        places = (lying.join(turns, "cell").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
                  .select("cell", "turn", "id", F.lit(False).alias("visits"))
                  .unionByName(visits.join(turns, "cell").select(
                      "cell", F.pmod(F.xxhash64("id"), F.col("turns")).alias("turn"), "id", F.lit(True).alias("visits"))))
        rows = (places.select(F.xxhash64("cell", "turn").alias("cell"), "visits", "id").join(classes, "id", "left")
                .withColumn("own", F.coalesce("own", "id")).join(signed.select("id", "sketch"), "id")
                .join(texts.withColumnRenamed("doc_id", "id"), "id"))
        more = save(_links_in_cells(rows, similarity), "more-links")
        if not more.isEmpty():
            found = _join_classes(found, more, f"{folder}/joined-classes")
    return (copies.join(found.withColumnRenamed("node", "copy_of"), "copy_of", "left")
            .select("doc_id", F.coalesce("component", "copy_of").alias("class_id")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, class_id)`` for every document."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near-copies, columns unchanged.

    Of equal rows one stays.  Rows without an id stay, as no id is smaller or larger than theirs.
    """
    first = F.bool_or(F.col("doc_id") == F.col("class_id"))
    copies = near_copy_classes(docs).groupBy("doc_id").agg(first.alias("first")).where("not first").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    # Ids that repeat are looked for among ids alone; only their rows are compared.
    twice = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    if twice.isEmpty():
        return kept
    return (kept.join(twice, "doc_id", "left_anti").select(*docs.columns)
            .unionByName(kept.join(twice, "doc_id", "left_semi").select(*docs.columns).dropDuplicates()))
