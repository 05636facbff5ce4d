"""Text quality scores by Naive Bayes support vectors.

Features are the distinct one- and two-word n-grams of a text (runs of
punctuation count as words, case is kept), hashed into buckets; every
two-word n-gram that repeats one word also counts as one shared feature.  Every
indicator is scaled by its class log-count ratio and a linear model with
hinge loss is fitted to them by dual coordinate descent (Wang and Manning,
"Baselines and Bigrams", 2012; Hsieh et al., 2008).  The model is fitted on
at most ``PER_LABEL`` documents of each label and scores every whole text.

Defined results: a null text scores like an empty one; a text without
features gets the model's base score; one label only (or none) in training
gives every text the smoothed share of label 1.  Extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.llm.linear_fit import SparseRows, fit_probability, row_sums, sigmoid
from registry_engine.llm.samples import fold, sample_ids
from registry_engine.llm.words import distinct_terms, hash_words, ngrams, text_blocks
from registry_engine.session import read_table

PER_LABEL = 6_000     # documents of each label that the model is fitted on, at most
BUCKETS = 1 << 18
THRESHOLD = 0.3       # scores from here on count as label 1


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block of rows: first row, row count, and distinct ``(row, bucket)`` features."""
    for at, block in text_blocks(texts):
        words = hash_words(block, lower=False, marks=True)
        pairs = [ngrams(words, n)[:2] for n in (1, 2)]
        again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1]))
        doc = np.concatenate([d for d, _ in pairs] + [words.doc[again]])
        bucket = np.concatenate([h % np.uint64(BUCKETS - 1) for _, h in pairs]
                                + [np.full(len(again), BUCKETS - 1, np.uint64)])
        yield at, len(block), *distinct_terms(doc, bucket, BUCKETS)


@dataclass
class QualityModel:
    weights: np.ndarray   # per bucket: log-count ratio times support-vector weight
    ratios: np.ndarray    # per bucket: log-count ratio, for a text's length
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text."""
        out = np.zeros(len(texts))
        squares = self.ratios ** 2
        for at, rows, row, bucket in features(texts):
            norm = np.sqrt(row_sums(row, squares[bucket], rows))
            out[at:at + rows] = row_sums(row, self.weights[bucket], rows) / np.maximum(norm, 1e-9)
        return sigmoid(self.slope * out + self.offset)


def log_count_ratios(rows: SparseRows, label: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket: log of its smoothed share among label-1 features over that among label-0 ones."""
    of = np.repeat(label, np.diff(rows.start))
    one, zero = (smoothing + np.bincount(rows.bucket[of == k], minlength=BUCKETS) for k in (1, 0))
    return np.log(one / one.sum()) - np.log(zero / zero.sum())


def dual_coordinate_descent(rows: SparseRows, values: np.ndarray, label: np.ndarray,
                            cost: np.ndarray, sweeps: int = 12) -> np.ndarray:
    """Weights of the linear hinge-loss model, one dual variable at a time.

    ``values`` are the rows' feature values and ``cost`` bounds each row's dual variable.
    """
    sign = np.where(label == 1, 1.0, -1.0)
    weights, alpha = np.zeros(BUCKETS), np.zeros(len(rows))
    square = row_sums(np.repeat(np.arange(len(rows)), np.diff(rows.start)), values ** 2, len(rows))
    order = np.random.default_rng(7)
    for _ in range(sweeps):
        moved = 0.0
        for i in order.permutation(np.flatnonzero(square)):
            part = slice(rows.start[i], rows.start[i + 1])
            bucket, value = rows.bucket[part], values[part]
            gradient = sign[i] * (weights[bucket] @ value) - 1
            new = min(max(alpha[i] - gradient / square[i], 0.0), cost[i])
            if new != alpha[i]:
                weights[bucket] += (new - alpha[i]) * sign[i] * value
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def fit_model(lists: list[np.ndarray], label: np.ndarray, share_of_one: float) -> QualityModel:
    """Fit on feature lists; ``share_of_one`` is the share of label 1 among all labelled rows."""
    if len(set(label.tolist())) < 2:
        share = np.clip(share_of_one, 1e-3, 1 - 1e-3)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 1.0,
                            float(np.log(share / (1 - share))))
    rows = SparseRows.of(lists)
    row = np.repeat(np.arange(len(rows)), np.diff(rows.start))
    # Every second row fits the weights, the others fit the probabilities, and then all fit again.
    prior = np.where(label == 1, share_of_one / (label == 1).mean(),
                     (1 - share_of_one) / (label == 0).mean())

    def weights_of(use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = SparseRows.of([lists[i] for i in use])
        ratios = log_count_ratios(chosen, label[use])
        of = np.repeat(np.arange(len(chosen)), np.diff(chosen.start))
        norm = np.sqrt(row_sums(of, ratios[chosen.bucket] ** 2, len(chosen)))
        values = ratios[chosen.bucket] / np.maximum(norm, 1e-9)[of]
        return ratios, ratios * dual_coordinate_descent(chosen, values, label[use],
                                                        np.full(len(use), 1.0))

    def margins(ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
        norm = np.sqrt(row_sums(row, ratios[rows.bucket] ** 2, len(rows)))
        return rows.sums(weights) / np.maximum(norm, 1e-9)

    index = np.arange(len(rows))
    unseen = np.zeros(len(rows))
    for part in (0, 1):
        unseen[index % 2 != part] = margins(*weights_of(index[index % 2 == part]))[index % 2 != part]
    slope, offset = fit_probability(unseen, label, prior)
    ratios, weights = weights_of(index)
    return QualityModel(weights, ratios, slope, offset)


def collect_features(docs: DataFrame, sample: DataFrame, extract) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature lists and labels of the sampled documents, repeated texts once, in a fixed order."""
    def rows(batches):
        for batch in batches:
            for at, count, row, bucket in extract(batch.column("text")):
                cuts = np.searchsorted(row, np.arange(count + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(at, count), batch.column("mark").slice(at, count),
                     pa.array([bucket[a:b].astype(np.int32).tobytes()
                               for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                    ["label", "mark", "terms"])

    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("text", F.col("label").cast("int"), F.xxhash64("text").alias("mark"))
             .mapInArrow(rows, "label int, mark long, terms binary").toPandas()
             .drop_duplicates("mark").sort_values("mark"))
    return [np.frombuffer(x, np.int32) for x in found["terms"]], found["label"].to_numpy()


def fit_quality(docs: DataFrame, labelled: DataFrame, label: str = "quality",
                per_label: int = PER_LABEL) -> QualityModel:
    """Fit on ``docs (doc_id, text)`` and ``labelled (doc_id, label 0 or 1)``."""
    known = labelled.where(F.col(label).isin(0, 1))
    share = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    lists, labels = collect_features(docs, sample_ids(known, label, per_label), features)
    return fit_model(lists, labels, 0.5 if share is None else share)


def score_texts(docs: DataFrame, model, keep: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """``keep`` columns plus ``score`` and ``predicted`` (replaced where kept), by a model with ``score``."""
    keep = [c for c in keep if c not in ("score", "predicted")]

    def rows(batches):
        for batch in batches:
            score = model.score(batch.column(len(keep)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                [*keep, "score", "predicted"])

    schema = docs.select(*keep).schema.add("score", "double").add("predicted", "integer")
    return docs.select(*keep, "text").mapInArrow(rows, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document; every fifth fold is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = score_texts(docs, fit_quality(docs, labels), ["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
