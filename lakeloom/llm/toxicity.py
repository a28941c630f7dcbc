"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only toxic examples are confirmed; the rest of the corpus is unlabelled and
holds toxic texts too. The classifier minimizes the non-negative
positive-unlabelled risk: with ``prior`` as the share of toxic texts in the
corpus, the loss of clean texts is estimated as the loss of the unlabelled
texts minus ``prior`` times that of the toxic ones, and steps that would push
this estimate below zero (over-fitting) are turned around.

A text's features are the beginnings of its words (4, 5 and 8 bytes, lower
case), present or not, so that inflected forms share features. The
``n_features`` that most set toxic examples apart, by more than chance explains,
are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.arrow import map_texts
from lakeloom.llm.storage import stored

WORD_STARTS = (4, 5, 8)
FEATURE_BITS = 20
# ASCII characters other than letters and digits separate words.
SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Feature numbers in ascending order, their weights, and the constant term."""

    features: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, text: str) -> float:
        """Between 0 and 1; higher means more likely toxic. Empty texts get the constant's score."""
        if self.constant == -np.inf:
            return 0.0
        found = word_features(text)
        at = np.searchsorted(self.features, found)
        at[at == len(self.features)] = 0
        known = at[self.features[at] == found] if len(self.features) else at[:0]
        return float(_sigmoid(self.constant + self.weights[known].sum()))


def word_features(text: str) -> np.ndarray:
    """The distinct feature numbers of the whole text, ascending."""
    longest = max(WORD_STARTS)
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" " * longest, np.uint8)
    gap = SEPARATOR[raw]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    start, inside, found = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), []
    for k in range(longest):
        inside &= ~gap[starts + k]
        start |= np.where(inside, raw[starts + k], 0).astype(np.uint64) << np.uint64(8 * k)
        if k + 1 in WORD_STARTS:
            mixed = (start ^ np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15)
            found.append(mixed >> np.uint64(64 - FEATURE_BITS))
    return np.unique(np.concatenate(found)).astype(np.int64)


def fit_toxicity(
    docs: DataFrame,
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_toxic: int = 4_000,
    max_unlabelled: int = 8_000,
    n_features: int = 512,
) -> ToxicityModel:
    """Train on at most ``max_toxic`` and ``max_unlabelled`` whole texts.

    ``toxic`` and ``unlabelled`` hold ids of ``docs`` in ``id_col``. The texts
    are those whose ids have the smallest hashes, so a run repeats.
    ``prior`` is the share of toxic texts in the corpus. Without toxic examples
    the model scores every text 0.
    """
    parts = []
    for marked, kind, most in ((toxic, 1, max_toxic), (unlabelled, 0, max_unlabelled)):
        order = F.xxhash64(id_col)
        ids = marked.select(id_col).where(f"{id_col} is not null").distinct().orderBy(order, id_col).limit(most)
        chosen = docs.join(F.broadcast(ids), id_col, "left_semi")  # at most ``most`` ids
        marks = map_texts(
            chosen, id_col, text_col, "found array<int>", lambda: lambda t: (word_features(t).tolist(),)
        )
        parts.append(marks.select("found", F.lit(kind).alias("toxic")))
    sample = stored(parts[0].union(parts[1]), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    in_toxic = F.sum("toxic") / sizes[1]
    in_rest = F.sum(1 - F.col("toxic")) / max(1, sizes.get(0, 0))
    gain = (in_toxic - in_rest) * F.log((in_toxic + 1e-3) / (in_rest + 1e-3))
    best = (
        sample.select("toxic", F.explode("found").alias("feature"))
        .groupBy("feature")
        .agg(in_toxic.alias("p"), in_rest.alias("u"), gain.alias("gain"))
        .where(F.col("p") - F.col("u") > 3 * F.sqrt(F.col("p") / sizes[1] + F.col("u") / max(1, sizes.get(0, 0))))
        .orderBy(F.desc("gain"), "feature")
        .limit(n_features)
    )
    features = np.array(sorted(r["feature"] for r in best.collect()), np.int64)
    kept = F.array_intersect("found", F.lit(features.tolist()).cast("array<int>"))
    rows = sample.select("toxic", kept.alias("found")).toPandas()
    table = np.zeros((len(rows), len(features) + 1), np.float32)
    table[:, -1] = 1
    for i, found in enumerate(rows["found"]):
        table[i, np.searchsorted(features, np.asarray(found, np.int64))] = 1
    is_toxic = rows["toxic"].to_numpy() == 1
    weights = minimize_pu_risk(table[is_toxic], table[~is_toxic], prior)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def minimize_pu_risk(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05
) -> np.ndarray:
    """Weights of a linear classifier with the least non-negative risk (Adam steps).

    The loss of a text is the sigmoid of its score's wrong side. It is bounded, so
    a ``prior`` that is somewhat too high or low shifts clean texts' scores little.
    """
    n_rest = max(1, len(unlabelled))
    w = np.zeros(toxic.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        on_toxic, on_rest = _sigmoid(toxic @ w), _sigmoid(unlabelled @ w)
        clean_risk = on_rest.sum() / n_rest - prior * on_toxic.mean()
        toxic_slope = prior * ((on_toxic * (1 - on_toxic)) @ toxic) / len(toxic)
        clean_slope = (on_rest * (1 - on_rest)) @ unlabelled / n_rest - toxic_slope
        slope = clean_slope - toxic_slope if clean_risk >= 0 else -clean_slope
        slope = slope + 1e-5 * w
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``; a null text counts as empty."""
    return map_texts(docs, id_col, text_col, "score double", lambda: lambda t: (model.score(t),))
