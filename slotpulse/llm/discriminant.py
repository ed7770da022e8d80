"""Document quality by regularised quadratic discriminant analysis.

Both classes get a Gaussian over transformed document statistics. A class
covariance is shrunk towards its own diagonal and kept from collapsing by the
pooled variance. The score compares the two log-densities, with
Mahalanobis distances taken through cached Cholesky factors. Means and
covariances come from sums over all labelled rows, and scoring is one column
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotpulse.llm.quality_rules import with_ledger

# Rates are taken to the square root, which spreads small values.
STATISTICS = {
    "length": "ln(1 + n_words)",
    "word_length": "ln(1 + word_chars / greatest(n_words, 1))",
    "symbols": "sqrt(least(n_symbols / greatest(n_words, 1), 2))",
    "repetition": "sqrt(n_repeat_words / greatest(n_words, 1))",
    "repeated_lines": "sqrt(n_dup_lines / greatest(n_lines, 1))",
    "words_without_letters": "sqrt(1 - n_letter_words / greatest(n_words, 1))",
    "capitals": "sqrt(n_capitals / greatest(n_letters, 1))",
}


@dataclass
class Gaussian:
    """One class: its share of the rows, mean, and inverse Cholesky factor of the covariance."""

    share: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, x: list[Column]) -> Column:
        away = [v - float(m) for v, m in zip(x, self.mean)]
        total = F.lit(float(np.log(self.share) + np.log(np.diag(self.whiten)).sum()))
        for row in self.whiten:
            part = sum((a * float(w) for a, w in zip(away, row) if w), F.lit(0.0))
            total = total - part * part / 2
        return total


def statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and each statistic. Null and blank texts have all rates zero."""
    return with_ledger(docs, text_column).select("row", *(F.expr(e).alias(n) for n, e in STATISTICS.items()))


def fit(labelled: DataFrame, label_column: str, shrinkage: float = 0.1, floor: float = 2.0) -> dict[int, Gaussian]:
    """The two classes' Gaussians from all rows of ``labelled`` whose label is 0 or 1.

    ``shrinkage`` scales the correlations down; each variance is at least
    ``floor`` times the pooled one. Clean texts vary so little in most rates
    that, without it, a few repeated lines would count as junk. Without rows of
    both labels there is nothing to tell apart, and no class is returned.
    """
    names = list(STATISTICS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = [F.sum(n) for n in names] + [F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]
    rows = labelled.where(F.col(label_column).isin(0, 1)).groupBy(label_column).agg(F.count("*"), *sums).collect()
    if len(rows) < 2:
        return {}
    total = sum(r[1] for r in rows)
    moments = {}
    for label, count, *values in rows:
        mean = np.array(values[: len(names)]) / count
        square = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, values[len(names) :]):
            square[i, j] = square[j, i] = value / count
        moments[int(label)] = (count, mean, square - np.outer(mean, mean))
    pooled = sum(c * np.diag(s) for c, _, s in moments.values()) / total + 1e-4
    classes = {}
    for label, (count, mean, covariance) in moments.items():
        shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance))
        shrunk += np.diag(np.maximum(floor * pooled - np.diag(covariance), 0) + 1e-6)
        classes[label] = Gaussian(count / total, mean, np.linalg.inv(np.linalg.cholesky(shrunk)))
    return classes


def score(classes: dict[int, Gaussian]) -> Column:
    """The probability of label 1, from the statistics' columns; 0.5 without classes."""
    if not classes:
        return F.lit(0.5)
    x = [F.col(n) for n in STATISTICS]
    difference = classes[1].log_density(x) - classes[0].log_density(x)
    return 1 / (1 + F.exp(-F.greatest(F.least(difference, F.lit(500.0)), F.lit(-500.0))))
