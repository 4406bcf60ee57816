"""Quality of texts by a generalised additive model with pairwise interactions.

A text is described by a few shares and averages (``FEATURES``).  Boosting
visits the features in turn and adds to each feature's lookup table what a
shallow tree on that feature alone learns from the current errors; then it
does the same for pairs of features on coarser grids.  A score is the sum of
one table entry per feature and per pair, so each feature's effect can be
read, plotted and corrected by hand.

Training reads the features of a bounded sample of labelled texts (``sample``)
on the Spark driver; scoring reads every whole text in tasks.

Null and empty texts have zero for every feature.  Without labels of both
kinds all scores are equal: near 1 if all labels are 1, else near 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.texts import from_texts, labelled_texts

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_next", "upper", "digits",
    "symbols", "bars", "exclamations", "stops", "lines", "repeated_lines",
)
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&<>{}[]\\^~_=+@"
BINS = 32
GRID = 8


def describe(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one text."""
    data = (text or "").encode()
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    lines = [line for line in data.split(b"\n") if line.strip()]
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    return [
        float(np.log1p(len(words))),
        len(data) / n,
        # Long texts use fewer distinct words for each word; the root levels that out.
        len(set(words)) / n**0.9,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        share(UPPER),
        share(DIGITS),
        share(SYMBOLS),
        data.count(b"|") / n,
        data.count(b"!") / n,
        data.count(b".") / n,
        len(lines) / n,
        1 - len(set(lines)) / max(1, len(lines)),
    ]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and pairs of features."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        bins = binned(x, self.edges)
        z = np.full(len(x), self.intercept)
        for table, b in zip(self.tables, bins, strict=True):
            z += table[b]
        for (i, j), table in self.pairs.items():
            z += table[coarse(bins[i], self.edges[i]), coarse(bins[j], self.edges[j])]
        return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def binned(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(edges)]


def coarse(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Places on the pair grid; a feature with few values keeps a place for each."""
    used = len(edges) + 1
    return bins if used <= GRID else bins * GRID // used


def split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and position of the best cut of consecutive bins with gradient sums ``g`` and weights ``h``."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + 1) + (g.sum() - gl) ** 2 / (h.sum() - hl + 1) - g.sum() ** 2 / (h.sum() + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def shallow_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Values per bin of a tree of two levels."""
    out = np.empty(len(g))
    _, cut = split(g, h)
    for part in (slice(0, cut), slice(cut, len(g))):
        inner = split(g[part], h[part])[1] if part.stop - part.start > 1 else 1
        for leaf in (slice(part.start, part.start + inner), slice(part.start + inner, part.stop)):
            out[leaf] = g[leaf].sum() / (h[leaf].sum() + 1)
    return out


def pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values on a grid of a tree that cuts the first feature, then each side by the second; and its gain."""
    cut = max(range(1, len(g)), key=lambda c: split(g[:c].sum(0), h[:c].sum(0))[0] + split(g[c:].sum(0), h[c:].sum(0))[0])
    out, gain = np.empty_like(g), 0.0
    for rows in (slice(0, cut), slice(cut, len(g))):
        more, at = split(g[rows].sum(0), h[rows].sum(0))
        gain += more
        for columns in (slice(0, at), slice(at, g.shape[1])):
            out[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + 1)
    return out, gain


def train(x: np.ndarray, y: np.ndarray, rounds: int = 200, pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fit lookup tables for the features, then for the ``pairs`` pairs that explain most of what is left."""
    if len(set(y.tolist())) < 2:
        return AdditiveModel(60.0 if len(y) and y[0] else -60.0)
    edges = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) for c in x.T]
    bins = binned(x, edges)
    start = float(np.log(y.mean() / (1 - y.mean())))
    model = AdditiveModel(start, edges, [np.zeros(BINS) for _ in edges])
    z = np.full(len(y), start)

    def sums(b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-z))
        return np.bincount(b, y - p, minlength=size), np.bincount(b, p * (1 - p), minlength=size)

    for _ in range(rounds):
        for k, b in enumerate(bins):
            step = rate * shallow_tree(*sums(b, BINS))
            model.tables[k] += step
            z += step[b]
    cells = {(i, j): coarse(bins[i], edges[i]) * GRID + coarse(bins[j], edges[j]) for i, j in combinations(range(len(bins)), 2)}
    grid = lambda b: [s.reshape(GRID, GRID) for s in sums(b, GRID * GRID)]
    best = sorted(cells, key=lambda ij: -pair_tree(*grid(cells[ij]))[1])[:pairs]
    model.pairs = {ij: np.zeros((GRID, GRID)) for ij in best}
    for _ in range(rounds // 4):
        for ij in best:
            step = rate * pair_tree(*grid(cells[ij]))[0]
            model.pairs[ij] += step
            z += step.ravel()[cells[ij]]
    return model


def described(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    return np.array([describe(t) for t in texts]).reshape(len(texts), -1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000) -> AdditiveModel:
    """Train on texts of ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id and ``label``)."""
    rows = labelled_texts(docs.select("doc_id", "text"), labels, label, sample)
    rows = from_texts(rows, lambda texts: [[describe(t) for t in texts]], "features array<double>")
    rows = rows.groupBy("doc_id").agg(F.min("label").cast("int").alias("label"), F.min("features").alias("features")).collect()  # one row per id
    rows.sort()
    return train(np.array([r.features for r in rows]).reshape(len(rows), -1), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``score`` (0 to 1)."""
    return from_texts(docs, lambda texts: [model.score(described(texts))], "score double")
