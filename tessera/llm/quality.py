"""Document quality from line labels: a linear-chain conditional random field over text lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = UPPER + UPPER.lower() + bytes(range(128, 256))
DIGITS = b"0123456789"
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
OWN = 10
#: Per line: its own features, those of the line before and after it, and a constant.
FEATURES = 3 * OWN + 1


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and byte lengths of the lines of a text that aren't blank."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, count = len(line), len(words)
        share = lambda kind: (n - len(line.translate(None, kind))) / n
        upper, letters = share(UPPER), share(LETTERS)
        rows.append((upper, letters, share(SYMBOLS), share(DIGITS), 1 - len(set(words)) / count,
                     sum(map(eq, words, words[1:])) / count, line in seen, min(1.0, 5 / count),
                     min(2.0, n / count / 10), upper > 0.5))
        seen.add(line)
        sizes.append(n)
    if not rows:
        return np.zeros((0, FEATURES)), np.zeros(0)
    own = np.array(rows, float)
    out = np.zeros((len(own), FEATURES))
    out[:, :OWN], out[:, -1] = own, 1
    out[1:, OWN:2 * OWN], out[:-1, 2 * OWN:-1] = own[:-1], own[1:]
    return out, np.array(sizes, float)


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` holds each line's score for being bad (good scores 0), chain after chain; ``moves`` the
    2 x 2 scores of label pairs. Returns each line's probability of being bad and the expected number
    of each label pair.
    """
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(int)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    steps = [starts[:np.searchsorted(-lengths, -t, "left")] + t for t in range(lengths[0] if len(lengths) else 0)]
    weight = np.exp(np.column_stack([np.minimum(0, -scores), np.minimum(0, scores)]))
    pair = np.exp(moves - moves.max())
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    for t, at in enumerate(steps):
        now = weight[at] * (ahead[at - 1] @ pair if t else 1.0)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for at in reversed(steps[1:]):
        ready = weight[at] * behind[at]
        both = ahead[at - 1][:, :, None] * pair * ready[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ready @ pair.T
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), expected


@dataclass(frozen=True)
class QualityModel:
    """Line weights, label-pair scores, and the curve from a text's share of bad lines to its score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per text its score and its lines' probabilities of being bad, blank lines left out."""
        found = [line_features(t or b"") for t in texts]
        lengths = np.array([len(s) for _, s in found], int)
        bad, _ = marginals(np.concatenate([x for x, _ in found]) @ self.weights, lengths, self.moves)
        lines = np.split(bad, np.cumsum(lengths)[:-1])
        share = np.array([np.average(p, weights=s) if len(s) else 1.0 for p, (_, s) in zip(lines, found)])
        return (lengths > 0) / (1 + np.exp(np.clip(self.slope * share - self.offset, -700, 700))), lines


def _descend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam: gradient steps scaled by running means."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def _fit(features: list[np.ndarray], sizes: list[np.ndarray], good: np.ndarray, steps: int) -> QualityModel:
    lengths = np.array([len(s) for s in sizes])
    x, size = np.concatenate(features), np.concatenate(sizes)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    bad_doc = good[doc] == 0
    bad, theta = bad_doc.copy(), np.zeros(FEATURES + 4)
    inner = doc[1:] == doc[:-1]
    for _ in range(3):
        # Only whole texts are labelled: lines of a bad text stay bad while the model agrees, or if
        # they are the worst of their text.
        seen = np.bincount(2 * bad[:-1][inner] + bad[1:][inner], minlength=4)

        def gradient(theta: np.ndarray) -> np.ndarray:
            p, pairs = marginals(x @ theta[:-4], lengths, theta[-4:].reshape(2, 2))
            return np.concatenate([(p - bad) @ x, pairs.ravel() - seen]) / len(x) + 1e-4 * theta

        theta = _descend(gradient, theta, steps, 0.1)
        p, _ = marginals(x @ theta[:-4], lengths, theta[-4:].reshape(2, 2))
        worst = np.zeros(len(lengths))
        np.maximum.at(worst, doc, p)
        bad = bad_doc & ((p >= 0.5) | (p == worst[doc]))
    share = np.bincount(doc, p * size, len(lengths)) / np.bincount(doc, size, len(lengths))

    def slope(ab: np.ndarray) -> np.ndarray:
        off = good - 1 / (1 + np.exp(np.clip(ab[0] * share - ab[1], -700, 700)))
        return np.array([(off * share).mean(), -off.mean()]) + 1e-4 * ab

    a, b = _descend(slope, np.array([8.0, 2.0]), 1000, 0.05)
    return QualityModel(theta[:-4], theta[-4:].reshape(2, 2), float(a), float(b))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, max_lines: int = 400, steps: int = 120,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ids with a label of 1 for good and 0 for bad; other labels are ignored, and of
    documents over ``max_lines`` lines none is used for training. Of texts that share an id the smallest
    is used. Only line features reach the Spark driver. Without a document of either label the model calls everything good.
    """
    picked = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_features(t) for t in batch["text"]]
            yield pd.DataFrame({"good": batch["good"], "x": [x.ravel() for x, _ in found], "size": [s for _, s in found]})

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .where(F.size(F.split(F.col("text").cast("string"), "\n")) <= max_lines)
            .join(F.broadcast(picked), "id").groupBy("id", "good").agg(F.min("text").alias("text")).select("good", "text")
            .mapInPandas(features, "good int, x array<double>, size array<double>").where(F.size("size") > 0).collect())
    rows = sorted(rows, key=lambda r: (r["good"], r["size"], r["x"]))
    good = np.array([r["good"] for r in rows], float)
    if len(set(good)) < 2:
        return QualityModel(np.zeros(FEATURES), np.zeros((2, 2)), 0.0, 4.0)
    return _fit([np.reshape(r["x"], (-1, FEATURES)) for r in rows], [np.array(r["size"]) for r in rows], good, steps)


def quality_of(text: Column | str, model: QualityModel) -> Column:
    """A text's quality from 0 to 1 and its number of bad lines, as a struct ``score, bad_lines``.

    Every line that isn't blank is labelled good or bad from its own features and its neighbours';
    the text's score falls with the share of its length that is probably bad. Null, empty and blank
    texts score 0.
    """
    @F.pandas_udf("score double, bad_lines int")
    def scored(texts: pd.Series) -> pd.DataFrame:
        parts = [model.score(texts.iloc[i:i + 500].tolist()) for i in range(0, len(texts), 500)]
        return pd.DataFrame({"score": np.concatenate([s for s, _ in parts]) if parts else np.zeros(0),
                             "bad_lines": [int((p >= 0.5).sum()) for _, lines in parts for p in lines]})

    return scored((F.col(text) if isinstance(text, str) else text).cast("binary"))
