"""Quality classifier: a sparse ensemble of rules over text statistics.

Boosted trees fitted on labelled rows propose conjunctive rules (their root-to-node paths); a
logistic regression with a lasso penalty keeps the few rules that matter; the kept rules
become one Spark column expression, so scoring is a plain projection over whole texts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from hrlake.llm.text import bind, count_of, words
from hrlake.llm.trees import fit_boosted_trees, sigmoid

#: Labelled rows the model is fitted on, at most (those with the smallest hashed ids).
SAMPLE_ROWS = 20_000
KEEP_SCORE = 0.3
STATISTICS = ("words", "word_bytes", "symbols", "shouts", "upper", "digits", "non_ascii", "repeated_words",
              "repeated_lines", "words_a_line")


def statistics(text: Column) -> Column:
    """The statistics of one text as a struct of doubles, all 0 for NULL and empty texts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.split(text, "\n", -1)

    def body(found: Column) -> Column:
        n, size = F.greatest(F.size(found), F.lit(1)), F.greatest(F.octet_length(text), F.lit(1))
        values = (F.size(found), size / n, count_of(text, "[#*$%&|<>]") / n, count_of(text, "[!?]") / n,
                  count_of(text, "[A-Z]") / size, count_of(text, "[0-9]") / size,
                  (F.octet_length(text) - F.char_length(text)) / size,
                  1 - F.size(F.array_distinct(found)) / n, 1 - F.size(F.array_distinct(lines)) / F.size(lines),
                  n / F.size(lines))
        return F.struct(*(v.cast("double").alias(name) for name, v in zip(STATISTICS, values)))
    return bind(words(text), body)


class RuleEnsemble(NamedTuple):
    """Weighted rules; a rule is a tuple of (statistic index, above?, threshold) terms."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[int, bool, float], ...]], ...]

    def score(self, text: Column) -> Column:
        """Probability that a text is of good quality, as a column."""
        def odds(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for weight, rule in self.rules:
                met = F.lit(True)
                for f, above, cut in rule:
                    value = stats[STATISTICS[f]]
                    met = met & ((value > cut) if above else (value <= cut))
                total = total + F.when(met, weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))
        return bind(statistics(text), odds)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic weights under an L1 penalty by accelerated proximal gradient; the intercept is free."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = momentum = np.zeros(x.shape[1])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    for k in range(steps):
        new = momentum - rate * (x.T @ (sigmoid(x @ momentum) - y)) / len(x)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        w, momentum = new, new + k / (k + 3) * (new - w)
    return float(w[0]), w[1:]


def fit_quality(docs: DataFrame, labels: DataFrame, penalty: float = 1e-3, sample: int = SAMPLE_ROWS) -> RuleEnsemble:
    """Fit the ensemble on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    At most ``sample`` labelled ids are used; rows without id or label are not. Without any
    usable label every text scores one half; with one class only, near that class.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `sample` rows
            .groupBy("doc_id").agg(F.max(F.struct("quality", statistics(F.col("text")).alias("s"))).alias("r"))
            .select("r.quality", "r.s.*").orderBy(*STATISTICS, "quality").collect())
    if not rows:
        return RuleEnsemble(0.0, ())
    table = np.array(rows, float)
    y, x = table[:, 0], table[:, 1:]
    share = (y.sum() + 0.5) / (len(y) + 1)
    if len(set(y)) < 2:
        return RuleEnsemble(math.log(share / (1 - share)), ())
    rules = sorted({r for tree in fit_boosted_trees(x, y) for r in tree.rules()})
    if not rules:
        return RuleEnsemble(math.log(share / (1 - share)), ())
    met = np.stack([np.all([(x[:, f] > cut) == above for f, above, cut in r], 0) for r in rules], 1).astype(float)
    intercept, weights = lasso_logistic(met, y, penalty)
    return RuleEnsemble(intercept, tuple((float(w), r) for w, r in zip(weights, rules) if abs(w) > 1e-6))
