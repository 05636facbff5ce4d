"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has the eigenvalue 1 above the shift and -1
below it, so it gives the projector onto the eigenvectors above.  The matrix is
split between that subspace and its complement, and both parts are split again
until every part is a single component.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix (dynamically weighted Halley steps by QR)."""
    size = len(a)
    x, low = a / np.linalg.norm(a), EPS / size      # every singular value of x that matters lies above low
    while True:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        first = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(size)]))[0]
        new = second / third * x + (first - second / third) / np.sqrt(third) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (first + second * square) / (1 + third * square))
        moved, x = np.linalg.norm(new - x), new
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            return x


def halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors of ``a`` above and below a shift amid its eigenvalues."""
    size, diagonal = len(a), np.diag(a)
    spread = np.linalg.norm(a - np.eye(size) * diagonal.mean()) / np.sqrt(size)
    # The mean parts any matrix that is not a multiple of one; a shift on an eigenvalue parts none.
    for shift in (np.median(diagonal), *(diagonal.mean() + spread * np.array((0, 1e-3, -1e-3, 1e-2, -1e-2, 0.1, -0.1)))):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(projector)))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis = projector @ np.random.default_rng(size).standard_normal((size, rank))
            for _ in range(2):
                whole = np.linalg.qr(basis, mode="complete")[0]
                basis = projector @ whole[:, :rank]
            whole = np.linalg.qr(basis, mode="complete")[0]
            return whole[:, :rank], whole[:, rank:]
    raise ArithmeticError("no shift parts the eigenvalues")


def eigen_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and their unit eigenvectors as columns."""
    least = 4 * EPS * np.linalg.norm(a)
    found, parts = [], [(a, np.eye(len(a)))]
    while parts:
        part, basis = parts.pop()
        if np.linalg.norm(part - np.diag(np.diag(part))) <= least:
            found += [(value, column) for value, column in zip(np.diag(part), basis.T)]
            continue
        for side in halves(part):
            inner = side.T @ part @ side
            parts.append(((inner + inner.T) / 2, basis @ side))
    found.sort(key=lambda f: -f[0])
    return np.array([f[0] for f in found]), np.array([f[1] for f in found]).reshape(len(found), -1).T
