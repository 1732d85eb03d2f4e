"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is described by the mean and covariance of transformed statistics
of its texts. Both covariances are shrunk towards their diagonal and towards
each other. A text's score comes from the difference of its two Mahalanobis
log densities, with the inverse Cholesky factors computed once per model.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claustro.llm.common import stored, utf8

STATISTICS = ("capitals", "digits", "marks", "symbols", "repeats", "variety", "word_length", "line_length")
# Character classes of a UTF-8 byte: 1 small letter or part of a wider
# character, 2 capital, 3 digit, 4 mark of ordinary prose, 5 other symbol.
_CLASS = np.full(256, 1, dtype=np.uint8)
_CLASS[:128] = 5
_CLASS[:33] = 0
for _group, _chars in ((1, b"abcdefghijklmnopqrstuvwxyz"), (2, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                       (3, b"0123456789"), (4, b".,;:'\"?!()-")):
    _CLASS[list(_chars)] = _group
BYTES_AT_ONCE = 1 << 20


def text_statistics(text: bytes | None) -> list[float]:
    """The transformed statistics of one text, in the order of STATISTICS.

    Shares are square roots, which evens out their spread. Every share is
    pulled towards a typical value by a few made-up characters or words, so
    that very short and empty texts are near the middle of ordinary prose.
    """
    text = text or b""
    counts = np.zeros(6, dtype=np.int64)
    for at in range(0, len(text), BYTES_AT_ONCE):
        counts += np.bincount(_CLASS[np.frombuffer(text, np.uint8, min(BYTES_AT_ONCE, len(text) - at), at)], minlength=6)
    small, capitals, digits, marks, symbols = (int(c) for c in counts[1:])
    seen, letters = small + capitals + digits + marks + symbols, small + capitals
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    # Distinct words against what a text of this length usually has.
    variety = np.log((len(set(words)) + 5) / (len(words) + 5)) / np.log(len(words) + 20)
    share = lambda n, total, typical, weight: float(np.sqrt((n + typical * weight) / (total + weight)))
    return [share(capitals, letters, 0.03, 60), share(digits, seen, 0.002, 60), share(marks, seen, 0.03, 60),
            share(symbols, seen, 0.0005, 60), share(repeats, len(words), 0.005, 20), float(variety),
            float(np.log((letters + 50) / (len(words) + 10))),
            float(np.log((len(words) + 60) / (text.count(b"\n") + 4)))]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    """text_statistics of a column of UTF-8 bytes."""
    return pd.Series([text_statistics(x) for x in texts], dtype="object")


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and offset of the two classes."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    offset: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for rows of statistics."""
        low, high = (((x - m) @ f.T) ** 2 for m, f in zip(self.means, self.factors))
        return self.offset + 0.5 * (low.sum(axis=1) - high.sum(axis=1))

    def score(self, statistics: Column) -> Column:
        """Probability of class 1 from a column of statistics."""

        @F.pandas_udf("double")
        def probability(rows: pd.Series) -> pd.Series:
            x = np.array(rows.tolist(), dtype=float).reshape(-1, len(STATISTICS))
            return pd.Series(1 / (1 + np.exp(-np.clip(self.log_odds(x), -700, 700))))

        return probability(statistics)


def fit_quality(labelled: DataFrame, label: str = "quality", shrinkage: float = 0.15) -> QualityModel:
    """Fit the model to a table of `statistics` and a 0/1 label; null labels are left out.

    Sums of products are gathered for all rows in one aggregation of fixed
    size. A class without rows takes the other's shape; without any rows the
    model scores every text 0.5.
    """
    size = len(STATISTICS)
    terms = [F.count("*")] + [F.coalesce(F.sum(F.col("statistics")[i]), F.lit(0.0)) for i in range(size)]
    terms += [F.coalesce(F.sum(F.col("statistics")[i] * F.col("statistics")[j]), F.lit(0.0))
              for i in range(size) for j in range(i + 1)]
    sums = {int(r[0]): np.array(r[1:], dtype=float)
            for r in labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(*terms).collect()}
    if not sums:
        return QualityModel((np.zeros(size),) * 2, (np.eye(size),) * 2, 0.0)
    moments = {k: _moments(v, size) for k, v in sums.items()}
    counts = [moments[k][0] if k in moments else 0.0 for k in (0, 1)]
    pooled = sum(n * cov for n, _, cov in moments.values()) / sum(counts)
    means, factors, density = [], [], []
    for k in (0, 1):
        _, mean, own = moments.get(k, next(iter(moments.values())))
        own = (1 - shrinkage) * own + shrinkage * pooled
        cov = (1 - shrinkage) * own + shrinkage * np.diag(np.diag(own)) + 1e-6 * np.eye(size)
        lower = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        density.append(-np.log(np.diag(lower)).sum() + np.log((counts[k] + 1) / (sum(counts) + 2)))
    return QualityModel(tuple(means), tuple(factors), float(density[1] - density[0]))


def _moments(sums: np.ndarray, size: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Rows, mean and covariance from a count, sums and lower-triangle sums of products."""
    count, mean = sums[0], sums[1:size + 1] / sums[0]
    products = np.zeros((size, size))
    products[np.tril_indices(size)] = sums[size + 1:] / count
    products += np.tril(products, -1).T
    return count, mean, products - np.outer(mean, mean)


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and statistics of every document, stored: a narrow table for fitting and scoring."""
    return stored(docs.select(key, statistics_of(utf8(text)).alias("statistics")), "quality-statistics")


def drop_low_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """Documents the model accepts, in one pass over their texts; all columns stay as they are."""
    return docs.where(model.score(statistics_of(utf8(text))) >= threshold)
