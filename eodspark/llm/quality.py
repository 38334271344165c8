"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of statistics, transformed so that good
text is roughly normal in each. Each class is a multivariate normal whose
covariance is shrunk towards the pooled one and towards its diagonal. A text's
score is the difference of the two log densities, from Mahalanobis distances
under Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Weight of the pooled covariance and of the diagonal in each class.
SHRINK_POOLED, SHRINK_DIAGONAL = 0.1, 0.05
# Added to every variance, so that constant statistics do no harm.
LEAST_VARIANCE = 1e-3
_MARKS = "#*$%&|<>{}[]=\\^~_@"
SIZE = 11


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one text; all zero-based shares enter as
    logarithms of share plus a small constant."""
    text = text or ""
    words = text.split()
    n, chars = len(words), max(1, len(text))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = [line for line in text.split("\n") if line.strip()]
    letters = sum(map(len, words))
    same = sum(map(str.__eq__, words, words[1:]))

    def share(part: float, whole: float) -> float:
        return float(np.log(part / max(1, whole) + 0.01))

    return [float(np.log1p(n)), float(np.log1p(letters / max(1, n))),
            share(len(counts), n) + 0.15 * float(np.log1p(n)), share(n - 1 - pairs if n else 0, n),
            share(max(counts.values(), default=0), n), share(same, n),
            share(sum(map(text.count, _MARKS)), chars), share(text.count("!") + text.count("?"), chars),
            share(sum(map(str.isupper, words)), n), share(len(lines) - len(set(lines)), len(lines)),
            share(sum(map(text.count, "0123456789")), chars)]


def text_statistics(text: Column) -> Column:
    @pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts], dtype=object)
    return of(text)


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log normalisers of classes 0, 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        logs = [offset - 0.5 * np.square((rows - mean) @ factor.T).sum(1)
                for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))

    def score(self, text: Column) -> Column:
        """Probability column; nulls score as empty texts."""
        @pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            rows = np.array([statistics(text) for text in texts]).reshape(-1, SIZE)
            return pd.Series(self.probability(rows))
        return of(text)


def discriminant(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> Discriminant:
    """Fit from each class's row count, sums and sums of products. A class
    without rows takes the other's mean and the pooled covariance, and weighs
    as one row."""
    total = max(1.0, counts.sum())
    means = np.where(counts[:, None] > 0, sums / np.maximum(1, counts)[:, None], sums.sum(0) / total)
    spread = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = spread.sum(0) / total
    factors, offsets = [], []
    for n, own in zip(counts, spread):
        own = own / n if n > 1 else pooled
        own = (1 - SHRINK_POOLED) * own + SHRINK_POOLED * pooled
        own = (1 - SHRINK_DIAGONAL) * own + np.diag(SHRINK_DIAGONAL * np.diag(own) + LEAST_VARIANCE)
        factor = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log(max(1.0, n)) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(factors), np.array(offsets))


def fit(sample: DataFrame) -> Discriminant:
    """Learn from ``text`` and ``label``. Only sums per class leave the
    executors; an empty sample gives a model that scores everything 0.5."""
    x = [F.col("x")[i] for i in range(SIZE)]
    pairs = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
    rows = (sample.select("label", text_statistics(F.col("text")).alias("x")).groupBy("label")
            .agg(F.count("*"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in pairs)).collect())
    counts, sums, squares = np.zeros(2), np.zeros((2, SIZE)), np.zeros((2, SIZE, SIZE))
    for label, n, *found in rows:
        counts[label], sums[label] = n, found[:SIZE]
        for (i, j), value in zip(pairs, found[SIZE:]):
            squares[label, i, j] = squares[label, j, i] = value
    return discriminant(counts, sums, squares)
