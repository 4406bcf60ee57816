"""Toxicity of texts from character n-grams scaled by naive Bayes ratios.

A text's features are the distinct character n-grams of its lower-cased
words, with marks at word starts and ends.  Each feature has the logarithm of
its odds between toxic and clean training texts as its value (zero when
absent), and a logistic regression weighs these values.  Texts that repeat a
phrase are therefore not scored higher than texts that hold it once.

Training reads a bounded sample of labelled texts (``sample`` rows of at most
``longest`` characters, chosen by a hash of the id) on the Spark driver;
scoring reads every whole text in tasks.

Null and empty texts have no features: their score is the model's intercept.
Without labels of both kinds every score is the share of toxic labels (0 when
there are none).  Repeated rows get equal scores, one output row each.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.texts import from_texts, labelled_texts

PUNCTUATION = string.punctuation
LENGTHS = range(3, 9)
CACHED_WORDS = 200_000
LONGEST_CACHED = 50


def words_of(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text, with the punctuation they touch."""
    return set((text or "").lower().split())


def word_grams(word: str) -> Iterator[str]:
    """Character n-grams of a word, without outer punctuation, between a start and an end mark."""
    marked = f"<{word.strip(PUNCTUATION)}>"
    return (marked[i : i + n] for n in LENGTHS for i in range(len(marked) - n + 1))


class NgramModel:
    """A weight per n-gram and an intercept."""

    def __init__(self, weights: dict[str, float], intercept: float):
        self.weights = weights
        self.intercept = intercept
        self._words: dict[str, dict[str, float]] = {}

    def score(self, text: str | None) -> float:
        found: dict[str, float] = {}
        for word in words_of(text):
            grams = self._words.get(word)
            if grams is None:
                grams = {g: self.weights[g] for g in word_grams(word) if g in self.weights}
                if len(self._words) >= CACHED_WORDS:
                    self._words.clear()
                if len(word) <= LONGEST_CACHED:
                    self._words[word] = grams
            if grams:
                found.update(grams)
        z = self.intercept + math.fsum(found.values())
        return 1 / (1 + math.exp(-z)) if z > -700 else 0.0


def train(texts: list[str | None], toxic: list[int], features: int = 3_000, least: int = 3, ridge: float = 0.1) -> NgramModel:
    """Fit the classifier on labelled texts.

    Keeps the ``features`` n-grams, of those found in ``least`` texts or more,
    whose counts in the two classes differ most surely.
    """
    y = np.array(toxic, dtype=float)
    if len(set(toxic)) < 2:
        share = float(y.mean()) if len(y) else 0.0
        return NgramModel({}, 700.0 if share == 1 else -701.0)
    words = [words_of(t) for t in texts]
    common = Counter(w for ws in words for w in ws)
    ids: dict[str, int] = {}
    grams = {w: np.array([ids.setdefault(g, len(ids)) for g in sorted(set(word_grams(w)))], dtype=np.int32) for w in sorted(common)}
    counts = np.zeros((2, len(ids)))
    for ws, label in zip(words, toxic, strict=True):
        counts[int(label), _union(grams, ws)] += 1
    n1, n0 = y.sum(), len(y) - y.sum()
    ratio = np.log((counts[1] + 1) / (n1 + 2)) - np.log((counts[0] + 1) / (n0 + 2))
    surety = np.abs(ratio) * np.sqrt(counts.sum(0)) * (counts.sum(0) >= least)
    chosen = np.sort(np.argsort(-surety, kind="stable")[: min(features, int((surety > 0).sum()))])
    place = np.full(len(ids), -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen))
    grams = {w: place[g][place[g] >= 0] for w, g in grams.items()}
    rows = [_union(grams, ws) for ws in words]
    weights, intercept = _logistic(rows, y, ratio[chosen], ridge)
    names = list(ids)
    return NgramModel({names[k]: w for k, w in zip(chosen, (weights * ratio[chosen]).tolist(), strict=True) if w}, intercept)


def _union(grams: dict[str, np.ndarray], words: set[str]) -> np.ndarray:
    return np.unique(np.concatenate([np.empty(0, np.int32), *(grams[w] for w in words)]))


def _logistic(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, ridge: float, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on scaled binary features (and an intercept) by accelerated gradient descent."""
    at = np.concatenate([np.append(r, len(scale)) for r in rows])
    of = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    value = np.append(scale, 1.0)[at]
    forward = lambda w: np.bincount(of, value * w[at], minlength=len(rows))
    back = lambda e: np.bincount(at, value * e[of], minlength=len(scale) + 1)
    top = np.ones(len(scale) + 1)
    for _ in range(30):  # the largest curvature bounds the step
        top = back(forward(top / np.linalg.norm(top)))
    step = 1 / (0.26 * np.linalg.norm(top) + ridge)
    w = v = np.zeros(len(scale) + 1)
    shrink = np.append(np.full(len(scale), ridge), 0)
    for k in range(steps):
        new = v - step * (back(1 / (1 + np.exp(-np.clip(forward(v), -60, 60))) - y) + shrink * v)
        v = new + k / (k + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 4_000, longest: int = 20_000) -> NgramModel:
    """Train on texts of ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id and ``label``)."""
    rows = labelled_texts(docs.select("doc_id", "text"), labels, label, sample, longest)
    rows = rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").cast("int").alias("label")).collect()  # one row per id
    rows.sort(key=lambda r: (r.label, r.text or ""))
    return train([r.text for r in rows], [r.label for r in rows])


def score_toxicity(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``score`` (0 to 1)."""
    return from_texts(docs, lambda texts: [[model.score(t) for t in texts]], "score double")
