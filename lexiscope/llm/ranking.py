"""Document quality learned from preference pairs.

The Bradley-Terry model gives every text a strength, here a weighted sum of its
surface features, and says that a text with strength a is preferred to one with
strength b with probability ``sigmoid(a - b)``.  Pairing texts labelled good
with texts labelled bad and minimising the logistic loss on the differences of
their features yields the weights.  The share of bad texts sets the quantile of
the strengths below which a text is called bad.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.texts import spread, surface
from lexiscope.sources.stores import stored

# Expected number of labelled texts that the weights are learned from, and the pairs drawn.
TRAINING_TEXTS = 6000
TRAINING_PAIRS = 60_000
# The score at which a text's strength equals the quantile that separates good from bad.
THRESHOLD = 0.3
# The quantile's rank is at most one in this many labelled texts off.
QUANTILE_ACCURACY = 100_000


def features(text: str | None) -> list[float]:
    s = surface(text)
    n, chars, lines = max(1, s.n_words), max(1, s.word_chars), max(1, s.n_lines)
    shares = (
        s.n_symbols / n, s.n_capitals / chars, s.n_exclaims / n, s.n_digits / chars,
        s.n_dup_lines / lines, s.n_repeat_words / n, s.n_distinct_words / n,
    )
    return [math.log1p(s.n_words), s.word_chars / n / 10, *shares, *(math.sqrt(x) for x in shares)]


class Strength(NamedTuple):
    """Standardised weights of the features, and the strength scored as THRESHOLD."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def of(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0..1, and at least THRESHOLD exactly when the strength reaches the cut."""
        odds = THRESHOLD / (1 - THRESHOLD) * np.exp(np.clip(self.of(rows) - self.cut, -30, 30))
        return np.where(self.of(rows) >= self.cut, np.maximum(odds / (1 + odds), THRESHOLD), odds / (1 + odds))


def fit(rows: np.ndarray, good: np.ndarray, pairs: int = TRAINING_PAIRS, steps: int = 400) -> Strength:
    """Weights by gradient descent on the pair loss; all zero if only one label occurs."""
    width = rows.shape[1] if rows.ndim == 2 else len(features(None))
    if not len(rows) or good.all() or not good.any():
        return Strength(np.zeros(width), np.ones(width), np.zeros(width), -1.0)
    mean, scale = rows.mean(0), rows.std(0) + 1e-6
    x = np.clip((rows - mean) / scale, -8, 8)
    draw = np.random.default_rng(7)
    better = draw.choice(np.flatnonzero(good), pairs)
    worse = draw.choice(np.flatnonzero(~good), pairs)
    apart, weights, speed = x[better] - x[worse], np.zeros(width), np.zeros(width)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        speed = 0.9 * speed + miss @ apart / pairs - 1e-3 * weights
        weights = weights + 0.3 * speed
    model = Strength(mean, scale, weights, 0.0)
    return model._replace(cut=float(np.quantile(model.of(rows), 1 - good.mean())))


def strength(text: Column, model: Strength) -> Column:
    """Strength of each text; a null text is measured like an empty one."""

    @F.pandas_udf("double")
    def measure(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.of(np.array([features(t) for t in texts])))

    return measure(text)


def with_cut(model: Strength, docs: DataFrame, labels: DataFrame) -> Strength:
    """``model`` with the cut taken from all labelled texts.

    It lies half-way between the weakest of the upper texts and the strongest of
    the lower ones, where the lower ones are as many as are labelled bad.  The cut
    stays as it is where no text, or only one kind of text, is labelled.
    """
    strengths = docs.select("doc_id", strength(F.col("text"), model).alias("strength"))
    known = stored(strengths.join(labels.select("doc_id", "quality"), "doc_id"), "strengths")
    bad = known.agg(F.avg((F.col("quality") != 1).cast("int"))).first()[0]
    if not bad or bad == 1:
        return model
    lower = known.agg(F.percentile_approx("strength", F.lit(bad), F.lit(QUANTILE_ACCURACY))).first()[0]
    upper = known.where(F.col("strength") > lower).agg(F.min("strength")).first()[0]
    return model._replace(cut=lower if upper is None else (lower + upper) / 2)


def learn_strength(
    docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS
) -> Strength:
    """Fits the weights on a bounded spread of the labelled texts, and the cut on all of them.

    ``labels`` has doc_id and quality (1 good, 0 bad); null qualities are ignored.
    """
    known = labels.where("quality is not null").select("doc_id", "quality")
    share = training_texts / max(1, known.count())
    chosen = known.where(spread(F.col("doc_id"), min(1.0, share))).distinct()

    def described(frames):
        for frame in frames:
            yield pd.DataFrame(
                {"good": frame.quality == 1, "x": [features(t) for t in frame.text]}
            )

    # The chosen labels are bounded by training_texts, so their side is broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.select("text", "quality").mapInPandas(described, "good boolean, x array<double>")
    rows = sorted(rows.collect())
    model = fit(np.array([r.x for r in rows]), np.array([r.good for r in rows], bool))
    return with_cut(model, docs, known)


def quality_score(text: Column, model: Strength) -> Column:
    """Score in 0..1 for each text; a null text is scored like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.array([features(t) for t in texts])))

    return score(text)
