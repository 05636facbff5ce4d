"""The main text of web pages, cut out of menus, adverts, notices and comments.

A page is a row of text blocks.  A classifier says how likely each one is main
text, from its length, links and punctuation.  Where the page names its parts
(``article``, ``nav``, ``class="sidebar"``), the name counts as well.  A block's
preference is its capacity towards one of two terminals, blocks that stand close
in the page or share an element are tied by further capacities, and the minimum
cut between the terminals parts main text from the rest.  So a short line
between two paragraphs stays, and one sentence among links goes.

The classifier learns from the pages themselves: blocks in parts that a sample of
pages names are its examples.  The sample only yields counts of alike blocks, so
its size does not matter to the driver.  Pages that name nothing fall back on a
plain start: long, unlinked, punctuated text is likelier main text.

Defined results: a null or empty page, or one without main text, gives an empty
text; white space is whatever Unicode calls so.  Repeated rows give repeated
results.  Extra columns take no part.  A page is held in memory whole.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_engine.llm.linear_fit import sigmoid
from registry_engine.llm.page_blocks import Block, page_blocks
from registry_engine.session import read_table

SAMPLE_PAGES = 2_000                # about so many pages teach the classifier
START = (-3.0, 0.5, -4.0, 1.0, 1.5, -0.5)   # weights of the features below, before learning
TRUST = 2.5                         # the most that a block's look can count
NAMED = 5.0                         # what the name of its part counts
TIE = 1.5                           # capacity between neighbours in one element
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
LEAST = 1e-9


def look(block: Block) -> tuple[float, ...]:
    """What the classifier sees, in few distinct values: size, links, ending, heading, list item."""
    return (1.0, float(round(math.log2(1 + len(block.text)))), round(2 * block.linked) / 2,
            float(block.text[-1] in ".!?…。！？\"”»"), float(block.tag in HEADINGS), float(block.tag == "li"))


def fit_looks(seen: np.ndarray, main: np.ndarray, rest: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic weights from counts of main and other blocks per look (Newton's method).

    Both kinds weigh the same; the weights stay near ``START`` where examples are few.
    """
    weights = start = np.array(START)
    if not len(seen) or not main.sum() or not rest.sum():
        return start
    size = min(main.sum(), rest.sum())
    main, rest = main * size / main.sum(), rest * size / rest.sum()
    for _ in range(steps):
        p = sigmoid(seen @ weights)
        slope = seen.T @ (p * (main + rest) - main) + weights - start
        bend = (seen * (np.maximum(p * (1 - p), 1e-6) * (main + rest))[:, None]).T @ seen + np.eye(len(start))
        step = np.linalg.solve(bend, slope)
        weights = weights - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def source_side(gain: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node with a positive ``gain`` has that capacity from the source, a negative one to
    the sink; ``ties`` are undirected edges.  Blocking flows are pushed along shortest paths.
    """
    left, edges, end, room = list(gain), [[] for _ in gain], [], []
    for a, b, capacity in ties:
        edges[a].append(len(end))
        edges[b].append(len(end) + 1)
        end += (b, a)
        room += (capacity, capacity)
    while True:
        level = [0 if g > LEAST else -1 for g in left]
        queue = [v for v, at in enumerate(level) if not at]
        sources, open_sink = list(queue), False
        for v in queue:
            for e in edges[v]:
                if room[e] > LEAST and level[end[e]] < 0:
                    level[end[e]] = level[v] + 1
                    queue.append(end[e])
                    open_sink |= left[end[e]] < -LEAST
        if not open_sink:
            return [at >= 0 for at in level]
        tried = [0] * len(left)
        for source in sources:
            path, v = [], source
            while left[source] > LEAST:
                if left[v] < -LEAST:
                    push = min([left[source], -left[v], *[room[e] for e in path]])
                    left[source] -= push
                    left[v] += push
                    for e in path:
                        room[e] -= push
                        room[e ^ 1] += push
                    path, v = [], source
                    continue
                while tried[v] < len(edges[v]):
                    e = edges[v][tried[v]]
                    if room[e] > LEAST and level[end[e]] == level[v] + 1:
                        break
                    tried[v] += 1
                else:
                    if not path:
                        break
                    v = end[path.pop() ^ 1]
                    tried[v] += 1
                    continue
                path.append(e)
                v = end[e]


def main_text(html: str | None, weights: np.ndarray) -> str:
    """The main text of one page, a line for every block."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    gain = (np.clip(np.array([look(b) for b in blocks]) @ weights, -TRUST, TRUST)
            + NAMED * np.array([b.hint for b in blocks])).tolist()
    ties, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            ties.append((i - 1, i, TIE / max(1, b.apart - 1) ** 2))
        if last.get(b.holder, i - 1) != i - 1:      # goes on after something of another element
            ties.append((last[b.holder], i, TIE))
        last[b.holder] = i
    return "\n".join(b.text for b, kept in zip(blocks, source_side(gain, ties)) if kept)


def _examples(batches):
    """Counts of main and other blocks per look, for blocks whose part is named."""
    for batch in batches:
        counts = {}
        for html in batch.column("html"):
            for b in page_blocks(html.as_py()):
                if b.hint:
                    counts.setdefault(look(b), [0, 0])[b.hint < 0] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.list_(pa.float64())), pa.array([c[0] for c in counts.values()], pa.int64()),
             pa.array([c[1] for c in counts.values()], pa.int64())], ["look", "main", "rest"])


def fit_pages(pages: DataFrame, sample: int = SAMPLE_PAGES) -> np.ndarray:
    """Weights of the classifier, learnt from about ``sample`` pages chosen by their hash."""
    share = min(1.0, sample / max(1, pages.count()))
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < share * (1 << 20))
    found = (chosen.select("html").mapInArrow(_examples, "look array<double>, main long, rest long")
             .groupBy("look").agg(F.sum("main"), F.sum("rest")).orderBy("look").collect())   # a few hundred looks
    return fit_looks(np.array([r[0] for r in found]).reshape(-1, len(START)),
                     *(np.array([r[k] for r in found], float) for k in (1, 2)))


def extract_main_text(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page; learns the classifier unless given."""
    if weights is None:
        weights = fit_pages(pages)

    def rows(batches):
        for batch in batches:
            text = [main_text(html.as_py(), weights) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()),
                 pa.array([len(t) for t in text], pa.int64())], ["page_id", "url", "text", "n_chars"])

    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return pages.select("page_id", "url", "html").mapInArrow(rows, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
