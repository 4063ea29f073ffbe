"""A quality classifier: a factorisation machine over hashed words, text structure and size.

Besides a weight, every feature has a short vector, and two features that occur
together add the product of their vectors. All pairs are summed in linear time, as
half of (sum of v x)^2 less the sum of (v x)^2. The machine is fitted on a bounded
sample of labelled documents and scores whole texts in Arrow batches.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickforge.llm.pretokens import Remembered

WORD_BUCKETS = 512
FACTORS = 8
GOOD = 0.3  # documents with this score or more are kept
ROWS_AT_ONCE = 512  # documents whose features are in memory together
SAMPLE_ROWS = 20_000  # labelled documents that are gathered to fit the machine

# Classes of UTF-8 bytes: other, a-z, A-Z, 0-9, space, line feed, full stop or comma, other marks, not ASCII.
_CLASS = np.zeros(256, np.int64)
for _k, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" ", b"\n", b".,"), 1):
    _CLASS[list(_bytes)] = _k
_CLASS[[b for b in range(33, 127) if not _CLASS[b]]] = 7
_CLASS[128:] = 8

_bucket = Remembered(lambda word: zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % WORD_BUCKETS,
                     limit=8 << 20)


def features(text: str | None) -> np.ndarray:
    """Hashed word frequencies, scaled to length one, then structure and size; null and empty texts have zeros."""
    words = (text or "").split()
    if not words:
        return np.zeros(WORD_BUCKETS + 17, np.float32)
    hashed = np.bincount(np.fromiter(map(_bucket.__getitem__, words), np.int64, len(words)), minlength=WORD_BUCKETS)
    hashed = np.sqrt(hashed / len(words))
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    classes = np.bincount(_CLASS[data], minlength=9) / len(data)
    lines = [x for x in text.split("\n") if x]
    line_copies = len(lines) - len(set(lines))
    ends = Counter(w[-1] for w in words)
    structure = [np.log1p(len(data)), np.log1p(len(words)), len(data) / len(words) / 10, np.log1p(len(lines)),
                 len(set(words)) / len(words), line_copies / max(len(lines), 1),
                 sum(n for c, n in ends.items() if not c.isalnum()) / len(words), max(ends.values()) / len(words)]
    return np.concatenate([hashed, classes, structure]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """Binary classifier; `shift` and `scale` standardise the features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors * self.factors)
        return self.bias + x @ self.weights + 0.5 * pairs.sum(axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self.margin((x - self.shift) / self.scale), -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 2000, rows: int = 256, rate: float = 0.005,
            decay: float = 1e-3, seed: int = 1) -> FactorisationMachine:
        """Log loss by Adam over shuffled batches. Without rows every score is one half. `x` is standardised in place."""
        random = np.random.default_rng(seed)
        n, width = x.shape
        # Deviations of a few columns at a time, as each call copies what it is given.
        spread = lambda: np.concatenate([x[:, at:at + 64].std(axis=0) for at in range(0, width, 64)])
        shift, scale = (x.mean(axis=0), spread() + 1e-3) if n else (np.zeros(width), np.ones(width))
        scale[:WORD_BUCKETS] *= np.sqrt(WORD_BUCKETS) / 4  # all words together weigh as much as a few structure features
        x -= shift
        x /= scale
        np.clip(x, -10, 10, out=x)
        model = cls(0.0, np.zeros(width), random.normal(0, 0.01, (width, FACTORS)), shift, scale)
        means = [np.zeros(1 + width * (1 + FACTORS)) for _ in range(2)]
        order = np.zeros(0, np.int64)
        for step in range(1, steps + 1 if n else 1):
            if len(order) < min(rows, n):
                order = np.concatenate([order, random.permutation(n)])
            part, order = order[:rows], order[rows:]
            batch = x[part]
            error = 1 / (1 + np.exp(-np.clip(model.margin(batch), -30, 30))) - y[part]
            sums = batch @ model.factors
            slope = (batch * error[:, None]).T @ sums - ((batch * batch).T @ error)[:, None] * model.factors
            gradient = np.concatenate([[error.sum()], batch.T @ error, slope.ravel()]) / len(part)
            values = np.concatenate([[model.bias], model.weights, model.factors.ravel()])
            gradient[1:] += decay * values[1:]
            means[0] = 0.9 * means[0] + 0.1 * gradient
            means[1] = 0.999 * means[1] + 0.001 * gradient**2
            values -= rate * (means[0] / (1 - 0.9**step)) / (np.sqrt(means[1] / (1 - 0.999**step)) + 1e-8)
            model.bias, model.weights = values[0], values[1:1 + width]
            model.factors = values[1 + width:].reshape(width, FACTORS)
        return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting: one in five, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on up to `sample_rows` labelled documents (doc_id, quality 0 or 1) that are not held out, chosen by hash.

    Null or other labels are left out; a document labelled twice counts twice.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    row = pandas_udf(lambda texts: texts.map(lambda t: features(t).tobytes()), "binary")
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .select("doc_id", "quality", row("text").alias("features")).toPandas().sort_values(["doc_id", "quality"]))
    x = np.zeros((len(rows), len(features(""))))
    for at, found in enumerate(rows.pop("features")):
        x[at] = np.frombuffer(found, np.float32)
    return FactorisationMachine.fit(x, rows.quality.to_numpy(np.float64))


def quality_score(model: FactorisationMachine, text: Column) -> Column:
    """Chance that a text is good, 0 to 1, from the whole text; null and empty texts are scored alike."""
    def run(texts: pd.Series) -> pd.Series:
        parts = (texts[at:at + ROWS_AT_ONCE] for at in range(0, len(texts), ROWS_AT_ONCE))
        return pd.Series(np.concatenate([np.zeros(0), *(model.scores(np.stack([features(t) for t in part])) for part in parts)]))

    return pandas_udf(run, "double")(text.cast("string"))
