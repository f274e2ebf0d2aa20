"""Score texts for quality with support vectors over naive Bayes features.

Features are indicators of hashed character n-grams and of how much a text
repeats itself. Each is scaled by the log ratio of its frequencies in good and
bad texts, and a linear hinge-loss model is fitted on the scaled indicators by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 18
GRAM_BYTES = 3
SPREAD = 2654435761
EPOCHS = 10
COST = 1.0
CALIBRATION_FOLDS = 3


def _share_features(counts: np.ndarray, total: int, kind: int) -> np.ndarray:
    """One feature for every power of two that a count's share of the total falls into."""
    powers = np.unique(np.floor(-np.log2(counts / total)).astype(np.uint32))
    return (powers + np.uint32(1000 * kind)) * np.uint32(SPREAD) >> np.uint32(32 - FEATURE_BITS)


def text_features(text: str | None) -> np.ndarray:
    """Numbers of the features that a text has, ascending.

    They are its n-grams of UTF-8 bytes, the shares that single n-grams take
    of the text, and the share of words that repeat the word before them.
    """
    data = (text or "").encode()
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < GRAM_BYTES:
        return np.empty(0, np.uint32)
    grams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    grams, counts = np.unique(grams * np.uint32(SPREAD) >> np.uint32(32 - FEATURE_BITS), return_counts=True)
    words = data.split()
    repeats = sum(map(eq, words, words[1:]))
    own = [grams, _share_features(counts, len(codes), 1)]
    if repeats:
        own.append(_share_features(np.array([repeats]), len(words), 2))
    return np.unique(np.concatenate(own))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Weights, the last being the bias, of the linear hinge-loss model of sparse ``(places, values)`` rows."""
    weights, alphas = np.zeros(size + 1), np.zeros(len(rows))
    squares = [float(values @ values) + 1 for _, values in rows]
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for row in order.permutation(len(rows)):
            places, values = rows[row]
            slope = signs[row] * (weights[places] @ values + weights[-1]) - 1
            alpha = min(max(alphas[row] - slope / squares[row], 0.0), COST)
            if alpha != alphas[row]:
                step = (alpha - alphas[row]) * signs[row]
                weights[places] += step * values
                weights[-1] += step
                alphas[row] = alpha
    return weights


def fit_sigmoid(margins: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method with smoothed targets and weighted rows."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs, fitted = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        curve = inputs.T @ (inputs * (weights * chance * (1 - chance))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, inputs.T @ (weights * (chance - target)) + 1e-3 * (fitted - [1.0, 0.0]))
        fitted = fitted - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(fitted[0]), float(fitted[1])


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios, weights and calibration; a model without features gives every text ``constant``."""

    ratios: np.ndarray | None = None
    weights: np.ndarray | None = None
    sigmoid: tuple[float, float] = (1.0, 0.0)
    constant: float = 1.0

    def scaled(self, features: np.ndarray) -> np.ndarray:
        values = self.ratios[features]
        return values / np.sqrt(values @ values + np.float32(1e-9))

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features] @ self.scaled(features) + self.weights[-1])

    def probability(self, text: str | None) -> float:
        if self.weights is None:
            return self.constant
        slope, offset = self.sigmoid
        return float(1 / (1 + np.exp(-np.clip(slope * self.margin(text_features(text)) + offset, -30, 30))))


def _learned(features: list[np.ndarray], good: np.ndarray, rows: np.ndarray) -> QualityModel:
    """Ratios and weights from the given rows, not calibrated."""
    size = 1 << FEATURE_BITS
    counts = [np.ones(size), np.ones(size)]
    for row in rows:
        counts[int(good[row])][features[row]] += 1
    bad, best = counts
    model = QualityModel(ratios=(np.log(best / best.sum()) - np.log(bad / bad.sum())).astype(np.float32))
    scaled = [(features[row], model.scaled(features[row])) for row in rows]
    weights = dual_coordinate_descent(scaled, np.where(good[rows], 1.0, -1.0), size)
    return QualityModel(model.ratios, weights.astype(np.float32))


def fit_model(features: list[np.ndarray], good: np.ndarray, true_odds: float | None = None) -> QualityModel:
    """Fit on all texts, and calibrate on margins from models that did not see the text.

    ``true_odds`` is the number of good texts for each bad one where the sample
    was drawn, by default that of the sample. The only text of a class is seen
    by every model. Without texts of both classes there is nothing to learn:
    every text then scores the share of good ones, or 1 without any labelled text.
    """
    n_good, n_bad = int(good.sum()), int((~good).sum())
    if not n_good or not n_bad:
        return QualityModel(constant=float(good.mean()) if len(good) else 1.0)
    model = _learned(features, good, np.arange(len(good)))
    fold = np.where(good, np.cumsum(good), np.cumsum(~good)) % CALIBRATION_FOLDS
    fold[np.where(good, n_good, n_bad) == 1] = -1
    margins = np.array([model.margin(f) if number < 0 else 0.0 for f, number in zip(features, fold)])
    for number in np.unique(fold[fold >= 0]):
        unseen = _learned(features, good, np.flatnonzero(fold != number))
        for row in np.flatnonzero(fold == number):
            margins[row] = unseen.margin(features[row])
    odds = true_odds or n_good / n_bad
    weights = len(good) / (1 + odds) * np.where(good, odds / n_good, 1 / n_bad)
    return QualityModel(model.ratios, model.weights, fit_sigmoid(margins, good, weights))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 8_000
) -> QualityModel:
    """Fit on up to ``max_rows`` labelled documents, chosen by a hash of the id.

    Each class fills half of them, or leaves what it can't fill to the other,
    so that a rare class is learned too. Scores follow the classes' true shares.
    Rows with a null id, a null label or no document are left out; null texts
    count as empty. Only the numbers of the sample's features reach the driver.
    """
    labelled = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("labelled"), (F.col(label_col) > 0).alias("good")
    )
    sizes = {row["good"]: row["count"] for row in labelled.groupBy("good").count().collect()}
    n_good, n_bad = sizes.get(True, 0), sizes.get(False, 0)
    first = lambda rows, others: rows.orderBy(F.xxhash64("labelled"), "labelled").limit(max(max_rows // 2, max_rows - others))
    chosen = first(labelled.where("good"), n_bad).union(first(labelled.where("not good"), n_good))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text).astype(np.int32) for text in texts], dtype=object)

    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("sample_text"))
    sample = (
        texts.join(F.broadcast(chosen), "labelled").select("labelled", "good", features("sample_text").alias("features")).toPandas()
    ).sort_values("labelled", kind="stable")
    return fit_model([np.asarray(f, dtype=np.int32) for f in sample["features"]], sample["good"].to_numpy(dtype=bool), n_good / n_bad if n_good and n_bad else None)


def quality_score(model: QualityModel) -> Callable[[Column], Column]:
    """A function of a text column that gives the probability, from 0 to 1, that a text is good.

    Null and empty texts have no features and get a score like any other.
    """

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probability(text) for text in texts], dtype="float64")

    return of
