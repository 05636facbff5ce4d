"""Toxicity scores by a factorization machine over hashed terms.

Next to a weight, every term has a short vector; the product of two terms'
vectors is the weight of their meeting in one text, so that an insult beside
a group's name can count for more than both alone (Rendle, 2010).  The model
keeps up to ``TERMS`` buckets whose presence tells most about the label among
at most ``PER_LABEL`` training documents of each label, alone or together with
another bucket, and scores every whole text by the distinct terms it holds.

Defined results: a null text scores like an empty one; a text without known
terms gets the model's base score; one label only (or none) in training gives
every text the smoothed share of label 1.  Extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.llm.linear_fit import SparseRows, row_sums, sigmoid
from registry_engine.llm.quality import collect_features, score_texts
from registry_engine.llm.samples import fold, sample_ids
from registry_engine.llm.words import distinct_terms, hash_words, text_blocks
from registry_engine.session import read_table

PER_LABEL = 8_000     # documents of each label that the model is fitted on, at most
BUCKETS = 1 << 20
TERMS = 2_048         # buckets that the model keeps
SIGNIFICANT = 15.0    # least likelihood-ratio statistic of a kept bucket (chance: 1 in 10,000)
PAIRED_TERMS = 2_048  # commonest buckets of the training documents, whose pairs are looked at
SIGNIFICANT_PAIR = 45.0     # the same for a pair, beyond what its terms tell alone (2 million pairs)
FACTORS = 8           # length of a term's vector


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block of rows: first row, row count, and distinct ``(row, bucket)`` terms."""
    for at, block in text_blocks(texts):
        words = hash_words(block)
        yield at, len(block), *distinct_terms(words.doc, words.hash % np.uint64(BUCKETS), BUCKETS)


@dataclass
class ToxicityModel:
    place: np.ndarray     # per bucket: its place among the kept terms, or the last place
    weights: np.ndarray   # per kept term; the last is 0
    factors: np.ndarray   # per kept term: its vector; the last is 0
    base: float

    def margin(self, row: np.ndarray, bucket: np.ndarray, rows: int) -> np.ndarray:
        place = self.place[bucket]
        row, place = row[place < len(self.weights) - 1], place[place < len(self.weights) - 1]
        out = self.base + row_sums(row, self.weights[place], rows)
        for f in self.factors.T:
            out += 0.5 * (row_sums(row, f[place], rows) ** 2 - row_sums(row, f[place] ** 2, rows))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text."""
        out = np.zeros(len(texts))
        for at, rows, row, bucket in features(texts):
            out[at:at + rows] = self.margin(row, bucket, rows)
        return sigmoid(out)


def telling_terms(rows: SparseRows, label: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """The buckets whose presence, or meeting with another, shares most information with the label."""
    of = np.repeat(np.arange(len(rows)), np.diff(rows.start))
    total = weight.sum()
    held = np.bincount(rows.bucket, weights=weight[of], minlength=BUCKETS) / total
    both = np.bincount(rows.bucket, weights=(weight * label)[of], minlength=BUCKETS) / total
    one = (weight * label).sum() / total
    gain = 2 * len(rows) * _shared_information(held, both, one)
    gain[gain <= SIGNIFICANT] = 0
    common = np.argsort(-held, kind="stable")[:PAIRED_TERMS]
    common = common[held[common] > 0]
    pair_held, pair_both = _meetings(rows, common, weight / total, label)
    pair = 2 * len(rows) * _shared_information(pair_held, pair_both, one)
    alone = gain[common]
    pair[pair - np.maximum(alone[:, None], alone) <= SIGNIFICANT_PAIR] = 0
    np.fill_diagonal(pair, 0)
    gain[common] = np.maximum(alone, pair.max(axis=1, initial=0))
    best = np.argsort(-gain, kind="stable")[:count]
    return best[gain[best] > 0]


def _shared_information(held: np.ndarray, both: np.ndarray, one: float) -> np.ndarray:
    """Mutual information of a mark and the label, from the shares of texts with the mark, with both, and with label 1."""
    def part(joint, a, b):
        return np.where(joint > 0, joint * np.log(np.maximum(joint, 1e-300) / np.maximum(a * b, 1e-300)), 0)

    return (part(both, held, one) + part(held - both, held, 1 - one)
            + part(one - both, 1 - held, one) + part(1 - one - held + both, 1 - held, 1 - one))


def _meetings(rows: SparseRows, terms: np.ndarray, share: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of terms: the share of texts that hold both, and of those the part with label 1."""
    column = np.full(BUCKETS, -1)
    column[terms] = np.arange(len(terms))
    found = np.zeros((2, len(terms), len(terms)))
    for value in (0, 1):
        chosen = np.flatnonzero(label == value)
        for at in range(0, len(chosen), 2_000):
            some = chosen[at:at + 2_000]
            table = np.zeros((len(some), len(terms)), np.float32)
            for i, row in enumerate(some):
                place = column[rows.bucket[rows.start[row]:rows.start[row + 1]]]
                table[i, place[place >= 0]] = 1
            found[value] += share[some[0]] * (table.T @ table)     # texts of one label weigh the same
    return found.sum(axis=0), found[1]


def fit_model(lists: list[np.ndarray], label: np.ndarray, share_of_one: float, epochs: int = 80,
              batch: int = 256, rate: float = 0.1, decay: float = 2e-5) -> ToxicityModel:
    """Fit weights and vectors to the log loss by adaptive gradient steps."""
    share = float(np.clip(share_of_one, 1e-3, 1 - 1e-3))
    place = np.full(BUCKETS, TERMS, np.int64)
    rng = np.random.default_rng(11)
    model = ToxicityModel(place, np.zeros(TERMS + 1), rng.normal(0, 0.02, (TERMS + 1, FACTORS)),
                          float(np.log(share / (1 - share))))
    model.factors[-1] = 0
    if len(set(label.tolist())) < 2:
        return model
    rows = SparseRows.of(lists)
    weight = np.where(label == 1, share / (label == 1).mean(), (1 - share) / (label == 0).mean())
    chosen = telling_terms(rows, label, weight, TERMS)
    place[chosen] = np.arange(len(chosen))
    kept = place[rows.bucket] < TERMS
    of = np.repeat(np.arange(len(rows)), np.diff(rows.start))[kept]
    rows = SparseRows(np.searchsorted(of, np.arange(len(rows) + 1)), place[rows.bucket[kept]])
    steps_w, steps_v, step_b = np.full(TERMS + 1, 1e-6), np.full((TERMS + 1, FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = rows.start[chosen + 1] - rows.start[chosen]
            row = np.repeat(np.arange(len(chosen)), sizes)
            term = rows.bucket[np.repeat(rows.start[chosen] - np.cumsum(sizes) + sizes, sizes)
                               + np.arange(sizes.sum())]
            vectors = model.factors[term]
            sums = np.stack([row_sums(row, v, len(chosen)) for v in vectors.T], 1)
            squares = np.stack([row_sums(row, v ** 2, len(chosen)) for v in vectors.T], 1)
            margin = (model.base + row_sums(row, model.weights[term], len(chosen))
                      + 0.5 * (sums ** 2 - squares).sum(1))
            error = (sigmoid(margin) - label[chosen]) * weight[chosen] / len(chosen)
            grad_w = row_sums(term, error[row], TERMS + 1) + decay * model.weights
            pull = error[row][:, None] * (sums[row] - vectors)
            grad_v = np.stack([row_sums(term, p, TERMS + 1) for p in pull.T], 1)
            grad_v += decay * model.factors
            steps_w += grad_w ** 2
            steps_v += grad_v ** 2
            step_b += error.sum() ** 2
            model.weights -= rate * grad_w / np.sqrt(steps_w)
            model.factors -= rate * 0.3 * grad_v / np.sqrt(steps_v)
            model.base -= rate * error.sum() / np.sqrt(step_b)
    return model


def fit_toxicity(docs: DataFrame, labelled: DataFrame, label: str = "toxic",
                 per_label: int = PER_LABEL) -> ToxicityModel:
    """Fit on ``docs (doc_id, text)`` and ``labelled (doc_id, label 0 or 1)``."""
    known = labelled.where(F.col(label).isin(0, 1))
    share = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    lists, labels = collect_features(docs, sample_ids(known, label, per_label), features)
    return fit_model(lists, labels, 0.5 if share is None else share)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document; every fourth fold is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = score_texts(docs, fit_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
