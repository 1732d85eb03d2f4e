"""Leading principal components of vectors, and rows whitened by them.

Golub-Kahan-Lanczos bidiagonalisation of the centred rows X. Each step is one
pass over the stored rows: tasks form u = Xq and add up their share of Xᵀu.
Left vectors have an entry for each row, so they are never stored: all of them
lie in the range of X, and the driver keeps for each the short vector p with
u = Xp. That is enough to make every new left and right vector orthogonal to
all earlier ones. The singular values of the small bidiagonal matrix give the
deviations, its right vectors the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claustro.llm.common import stored

START_SEED = 7
# Part of the largest deviation below which what is left of a vector counts as rounding.
ROUNDING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was fitted: the number and per-dimension sums of the rows, and the leading components.

    directions has a column for each component, variances their variances (by
    falling size) and explained their share of the total. identity_error is the
    largest entry of the whitened rows' covariance minus the identity. There are
    fewer components than asked for where the rows vary in fewer directions.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def whiten(self, vector: Column) -> Column:
        """Array of the vector's whitened components."""
        mean, scaled = self.sums / max(self.n, 1), self.directions / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def projected(found: pd.Series) -> pd.Series:
            return pd.Series(list((as_rows(found, len(mean)) - mean) @ scaled))

        return projected(vector)


def as_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of doubles; a shorter one counts as ending in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _added_up(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all blocks of rows of what a function returns for one, an array of fixed length."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(of_block(np.frombuffer(block).reshape(-1, width)) for batch in batches for block in batch["block"])
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"part": [total.ravel()]})

    sums = (blocks.mapInPandas(partial, "part array<double>").select(F.posexplode("part"))
            .groupBy("pos").agg(F.sum("col")).collect())
    return np.array([value for _, value in sorted(sums)])


def _bidiagonalised(product: Callable[[np.ndarray], np.ndarray], width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Deviations (singular values) and components of X; product(q) is XᵀXq."""
    random = np.random.default_rng(START_SEED)
    right, left, back = np.empty((0, width)), np.empty((0, width)), np.empty((0, width))
    inner, beta, largest = np.empty((0, 0)), 0.0, 0.0

    def apart(v: np.ndarray) -> np.ndarray:
        """v without its share in the right vectors so far; twice, for rounding."""
        v = v - right.T @ (right @ v)
        return v - right.T @ (right @ v)

    start = None
    while len(right) < width:
        if start is None:
            # A vector that X maps from, not into its null space. Where nothing but rounding is left, all is found.
            reached = product(random.standard_normal(width))
            start = apart(reached)
            if np.linalg.norm(start) <= ROUNDING * np.linalg.norm(reached):
                break
        new = start / np.linalg.norm(start)
        ahead = new - beta * left[-1] if beta else new
        behind = product(ahead)
        for _ in range(2):
            overlap = left @ behind
            ahead, behind = ahead - left.T @ overlap, behind - back.T @ overlap
        alpha, size = np.sqrt(max(ahead @ behind, 0.0)), len(right)
        if alpha <= ROUNDING * largest:
            break
        inner, largest = np.pad(inner, (0, 1)), max(largest, alpha)
        inner[size, size] = alpha
        if size:
            inner[size - 1, size] = beta
        right, left, back = np.vstack([right, new]), np.vstack([left, ahead / alpha]), np.vstack([back, behind / alpha])
        start = apart(back[-1] - alpha * new)
        beta = np.linalg.norm(start)
        if beta <= ROUNDING * largest:
            # Nothing more is reached from here; equal deviations can have further components elsewhere.
            beta, start = 0.0, None
            continue
        ends = np.abs(np.linalg.svd(inner)[0][-1, :components + 1]) * beta
        if len(inner) > components + 1 and ends.max() <= ROUNDING * largest:
            break
    _, deviations, found = np.linalg.svd(inner)
    return deviations[:components], (found @ right)[:components].T


def fit_whitening(vectors: DataFrame, components: int = 4, vector: str = "vector") -> Whitening:
    """Fit the leading components over all rows of a table, each with equal weight.

    Vectors that are null or hold null or non-finite entries take no part.
    Repeated rows count each time. With no row, or rows that are all alike,
    there are no components.
    """
    rows = vectors.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).select(vector)
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"block": [as_rows(batch[vector], width).tobytes()], "n": [len(batch)]})

    blocks = stored(rows.mapInPandas(packed, "block binary, n bigint"), "vector-blocks") if width else None
    n = blocks.agg(F.sum("n")).first()[0] or 0 if width else 0
    if not n:
        return Whitening(0, np.zeros(width), np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    sums = _added_up(blocks, lambda x: x.sum(axis=0), width)
    mean = sums / n

    def product(q: np.ndarray) -> np.ndarray:
        return _added_up(blocks, lambda x: (x - mean).T @ ((x - mean) @ q), width)

    total = _added_up(blocks, lambda x: np.array([((x - mean) ** 2).sum()]), width)[0] / n
    if total <= (ROUNDING * np.abs(mean).max()) ** 2:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    deviations, directions = _bidiagonalised(product, width, components)
    variances = deviations ** 2 / n
    scaled = directions / np.sqrt(variances)
    covariance = _added_up(blocks, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), width) / n
    error = np.abs(covariance.reshape(len(variances), -1) - np.eye(len(variances))).max()
    return Whitening(n, sums, directions, variances, variances / total, float(error))
