"""Document quality learned from preferences (Bradley-Terry).

A labelled good document is preferred to a labelled bad one. The model gives a
document the score ``w . x`` of its text's features and learns ``w`` by logistic
loss on the feature differences of all pairs of a good and a bad document. The
pairs are never formed: documents of nearly equal score are summed up, and the
loss is that of the sums. A quantile of the training scores, the share of bad
labels, is the threshold; the returned score is the logistic function of the
distance from it, so 0.5 lies exactly on it.

Only the text is looked at. It is measured word by word: symbols, capitals,
repeated words. Rates over the whole text and over its worst stretch of
``STRETCH`` words both count, so junk inside an otherwise good text shows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmill.llm.textscan import parts, text_bytes, word_hashes
from postmill.operators.ranking import global_rank
from postmill.session import materialize

STRETCH = 24
# Classes of nearly equal score: near the middle an eighth wide.
CLASSES = 128
STEPS = 30
MERGERS = 8

_SENTENCE = b".,;:'\"?-()"
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[33:127] = 1  # a symbol, unless set below
_CLASS[list(_SENTENCE)] = 2
_CLASS[48:58] = 3
_CLASS[65:91] = 4
_CLASS[97:123] = 0
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def features(column: pa.Array) -> np.ndarray:
    """One row of measures per text; an empty text has zeros only."""
    raw, offsets = text_bytes(column)
    hashes, counts = word_hashes(raw, offsets)
    n, words = len(counts), np.maximum(counts, 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    size = np.maximum(np.diff(offsets), 1)
    kinds = _CLASS[raw]
    totals = []
    flags = []
    at = np.empty(0, dtype=np.int64)
    if len(hashes):
        inside = ~_SPACE[raw]
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        cuts = offsets[(offsets > 0) & (offsets < len(raw))]
        start[cuts] = inside[cuts]
        at = np.flatnonzero(start)
    for kind in (1, 2, 3, 4):
        per_word = np.add.reduceat(kinds == kind, at, dtype=np.int32) if len(at) else at
        sums = np.concatenate([[0], np.cumsum(per_word)])
        totals.append((sums[first[1:]] - sums[first[:-1]]) / size)
        if kind in (1, 4):
            flags.append(per_word > (kind == 4))
    own = np.repeat(np.arange(n), counts)
    for back in (1, 2):
        same = np.zeros(len(hashes), dtype=bool)
        same[back:] = (hashes[back:] == hashes[:-back]) & (own[back:] == own[:-back])
        flags.append(same)
    rates, worst = [], []
    for flag in flags:
        sums = np.concatenate([[0], np.cumsum(flag)])
        rates.append((sums[first[1:]] - sums[first[:-1]]) / words)
        low = np.maximum(np.arange(len(hashes)) + 1 - STRETCH, first[:-1][own] if len(hashes) else 0)
        stretch = sums[1:] - sums[low]
        most = np.zeros(n)
        np.maximum.at(most, own, stretch)
        worst.append(most / STRETCH)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])]) / words
    lengths = size / words
    columns = [*totals, *rates, *worst, np.where(counts > 0, 1 - distinct, 0), np.log(lengths), np.abs(np.log(lengths / 6)), 1 / words]
    out = np.stack(columns, axis=1)
    out[counts == 0] = 0
    return out


@dataclass(frozen=True)
class Model:
    """Weights on standardized features and the threshold between good and bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = ((x - self.mean) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def tally(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Documents by label and class of score: their number, and the sums of their
    standardized features and of the products of these."""
    width = x.shape[1]
    total = np.zeros((2 * CLASSES, 1 + width + width * width))
    for at in range(0, len(x), 2048):
        z = x[at : at + 2048]
        place = (CLASSES / (1 + np.exp(-np.clip(z @ weights / 4, -30, 30)))).astype(np.int64)
        own = np.minimum(place, CLASSES - 1) + CLASSES * good[at : at + 2048]
        order = np.argsort(own, kind="stable")
        z, own = z[order], own[order]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        products = (z[:, :, None] * z[:, None, :]).reshape(len(z), -1)
        total[own[first]] += np.add.reduceat(np.hstack([np.ones((len(z), 1)), z, products]), first)
    return total


def total_tally(known: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The :func:`tally` of all documents; tasks add up their own, then ``MERGERS`` tasks add up these."""

    def one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                own = tally((x - mean) / scale, batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), weights)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for own in (np.frombuffer(x.as_buffer()) for batch in batches for x in batch.column(0)):
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    merged = known.mapInArrow(one, "total binary").repartition(MERGERS).mapInArrow(merge, "total binary").collect()
    return sum(np.frombuffer(r.total) for r in merged).reshape(2, CLASSES, -1)


def newton_step(total: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One step of the regularized logistic loss over every pair of a good and a bad document.

    A document counts in its pairs at the mean score of its class.
    """
    width = len(weights)
    (n_bad, n_good), (bad, good) = total[:, :, 0], total[:, :, 1 : 1 + width]
    squares_bad, squares_good = total[:, :, 1 + width :].reshape(2, CLASSES, width, width)
    at_bad, at_good = bad @ weights / np.maximum(n_bad, 1), good @ weights / np.maximum(n_good, 1)
    pairs = n_bad.sum() * n_good.sum()
    p = 1 / (1 + np.exp(np.clip(at_good[:, None] - at_bad, -30, 30)))
    slope = ((p @ n_bad) @ good - (n_good @ p) @ bad) / pairs - 1e-3 * weights
    q = p * (1 - p)
    crossed = good.T @ q @ bad
    curve = np.tensordot(q @ n_bad, squares_good, 1) + np.tensordot(n_good @ q, squares_bad, 1) - crossed - crossed.T
    return np.linalg.solve(curve / pairs + 1e-3 * np.eye(width), slope)


def measured(texts: pa.Array) -> pa.Array:
    """The features of a column of texts, as lists."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.array([x for part in parts(batch, 0) for x in features(part.column(0))], pa.list_(pa.float64()))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """Learn from all documents with a 0 or 1 in ``label``; without both kinds every score is 0.5.

    Texts are measured before they meet their labels, so only measures are shuffled.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_good"))
    measure = F.arrow_udf(measured, "array<double>")
    rows = docs.filter(F.col(key).isNotNull()).select(key, measure(text).alias("x"))
    known = materialize(rows.join(known, key).select("x", (F.col("_good") == 1).alias("good")))
    width = features(pa.array([""])).shape[1]
    x = [F.col("x")[i] for i in range(width)]
    n, n_bad, *moments = known.agg(F.count("x"), F.count_if(~F.col("good")), *map(F.avg, x), *map(F.stddev_pop, x)).first()
    if not 0 < n_bad < n:
        return Model(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, scale = np.array(moments[:width]), np.array(moments[width:]) + 1e-6
    weights = np.zeros(width)
    for _ in range(STEPS):
        step = newton_step(total_tally(known, mean, scale, weights), weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    # As many documents lie below the threshold as are labelled bad. It is halfway
    # over the gap, so that neither side's outermost document lies on the edge.
    margin = sum(((v - m) / s * w for v, m, s, w in zip(x, mean.tolist(), scale.tolist(), weights.tolist())), F.lit(0.0))
    edge = global_rank(known.select(margin.alias("margin")), ["margin"]).filter(F.col("rank").isin(n_bad, n_bad + 1))
    return Model(mean, scale, weights, edge.agg(F.avg("margin")).first()[0])


def score(text: str, model: Model) -> Column:
    """The score of a text column, from 0 (bad) to 1 (good); a null is an empty text."""

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        scores = [model.score(features(part.column(0))) for part in parts(batch, 0)]
        return pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())

    return F.arrow_udf(run, "double")(text)
