"""Small-model fitting shared by the text classifiers: sparse rows and a probability scale."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Distinct feature buckets of a list of texts, end to end."""

    start: np.ndarray    # one entry more than rows
    bucket: np.ndarray

    @classmethod
    def of(cls, lists: list[np.ndarray]) -> SparseRows:
        sizes = [len(x) for x in lists]
        return cls(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
                   np.concatenate(lists).astype(np.int64) if lists else np.zeros(0, np.int64))

    def __len__(self) -> int:
        return len(self.start) - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per row, the sum of the weights of its buckets."""
        return row_sums(np.repeat(np.arange(len(self)), np.diff(self.start)), weights[self.bucket],
                        len(self))


def row_sums(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Per row, the sum of its values."""
    return np.bincount(row, weights=values, minlength=rows)[:rows].astype(np.float64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_probability(margin: np.ndarray, label: np.ndarray, weight: np.ndarray,
                    steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities (Newton's method).

    ``weight`` gives every label its share among all documents.
    """
    a, b = 1.0, 0.0
    high, low = (weight[label == 1].sum() + 1) / (weight[label == 1].sum() + 2), 1 / (weight[label == 0].sum() + 2)
    target = np.where(label == 1, high, low)
    for _ in range(steps):
        p = sigmoid(a * margin + b)
        g, h = weight * (p - target), weight * np.maximum(p * (1 - p), 1e-9)
        hess = np.array([[(h * margin ** 2).sum() + 1e-3, (h * margin).sum()],
                         [(h * margin).sum(), h.sum() + 1e-3]])
        step = np.linalg.solve(hess, [(g * margin).sum() + 1e-3 * a, g.sum()])
        a, b = a - np.clip(step[0], -2, 2), b - np.clip(step[1], -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(a), float(b)
