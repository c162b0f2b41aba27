"""Document quality by a factorisation machine.

A document's inputs are its hashed words, statistics of its structure and its
length. The machine adds to a linear model an interaction between every two
inputs, the product of their low-rank factors; the square of the factors' sum
less the sum of their squares gives all interactions in linear time.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import id_and_text, read_table, send_package

#: Buckets of hashed words.
BUCKETS = 2048
#: Labelled documents to learn from, chosen by a hash of their id. At most this many
#: feature vectors of BUCKETS values reach the Spark driver.
SAMPLE = 6000
RANK = 6
KEEP_FROM = 0.3

_BYTES = np.arange(256)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"!#$%&*|<>=_~^{}[]\\/@+", np.uint8))
_STOP = np.isin(_BYTES, np.frombuffer(b".,;:?", np.uint8))
_CLASSES = np.stack([_LOWER, _UPPER, _DIGIT, _SYMBOL, _STOP, _BYTES == 32, _BYTES == 10, _BYTES >= 128]).astype(float)
STATISTICS = len(_CLASSES) + 6


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Input numbers and values: word buckets first, then the statistics, which every text has."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = _CLASSES @ np.bincount(raw, minlength=256) / max(len(raw), 1)
    words = Counter(text.split())
    n = sum(words.values())
    lines = [x for x in text.split("\n") if x]
    stats = [*shares, np.log1p(len(raw)) / 10, len(words) / max(n, 1), max(words.values(), default=0) / max(n, 1),
             min(len(raw) / max(n, 1), 50) / 10, len(set(lines)) / max(len(lines), 1), np.log1p(len(lines)) / 5]
    hashed = np.fromiter((zlib.crc32(w.lower().encode("utf-8", "replace")) for w in words), np.int64, len(words)) % BUCKETS
    counts = np.bincount(hashed, np.fromiter(words.values(), float, len(words)), BUCKETS) if n else np.zeros(BUCKETS)
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used])
    values /= max(np.sqrt((values ** 2).sum()), 1e-9)
    return (np.concatenate([used, BUCKETS + np.arange(STATISTICS)]).astype(np.int32),
            np.concatenate([values, stats]).astype(np.float32))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The probability of good quality for each row of ``features``."""
        if not rows:
            return np.zeros(0)
        starts = np.cumsum([0] + [len(i) for i, _ in rows])[:-1]
        index = np.concatenate([i for i, _ in rows])
        value = np.clip((np.concatenate([v for _, v in rows]) - self.mean[index]) * self.scale[index], -5, 5)
        inner = self.factors[index] * value[:, None]
        total = np.add.reduceat(inner, starts)
        squares = np.add.reduceat(inner ** 2, starts)
        z = self.bias + np.add.reduceat(self.linear[index] * value, starts) + 0.5 * (total ** 2 - squares).sum(1)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 30, seed: int = 7) -> FactorisationMachine:
    """Learn by Adam on the logistic loss; without both labels, every score is their share."""
    width, rng = BUCKETS + STATISTICS, np.random.default_rng(seed)
    mean, scale = np.zeros(width, np.float32), np.ones(width, np.float32)
    y = np.asarray(labels, np.float32)
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    model = FactorisationMachine(np.log(share / (1 - share)), np.zeros(width, np.float32),
                                 np.zeros((width, RANK), np.float32), mean, scale)
    if len(set(y.tolist())) < 2:
        return model
    stats = np.stack([v[-STATISTICS:] for _, v in rows])
    mean[BUCKETS:], scale[BUCKETS:] = stats.mean(0), 1 / np.maximum(stats.std(0), 1e-3)
    x = np.zeros((len(rows), width), np.float32)
    for k, (i, v) in enumerate(rows):
        x[k, i] = np.clip((v - mean[i]) * scale[i], -5, 5)
    model.factors = rng.normal(0, 0.02, (width, RANK)).astype(np.float32)
    weights = [np.array([model.bias], np.float32), model.linear, model.factors]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 256):
            part = order[at:at + 256]
            a, squared = x[part], x[part] ** 2
            inner = a @ weights[2]
            z = weights[0] + a @ weights[1] + 0.5 * (inner ** 2 - squared @ weights[2] ** 2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[part]) / len(part)
            gradients = [error.sum(keepdims=True), a.T @ error + 1e-4 * weights[1],
                         a.T @ (error[:, None] * inner) - (squared.T @ error)[:, None] * weights[2] + 1e-4 * weights[2]]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g ** 2 - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.bias, model.linear, model.factors = float(weights[0][0]), weights[1], weights[2]
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from at most ``sample`` of the labelled documents; ``labels`` has doc_id and quality (0 or 1)."""
    chosen = (labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "i": [i.tobytes() for i, _ in found], "v": [v.tobytes() for _, v in found]})

    # The sample bounds what is broadcast.
    rows = (id_and_text(docs).join(F.broadcast(chosen), "doc_id")
            .mapInPandas(run, "doc_id long, quality int, i binary, v binary").collect())
    rows.sort(key=lambda r: (r.doc_id, r.quality, r.i))
    return fit([(np.frombuffer(r.i, np.int32), np.frombuffer(r.v, np.float32)) for r in rows],
               np.array([r.quality for r in rows]))


def quality_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and score of every row of ``docs``, from the text alone. Null and empty texts get a score too."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": model.scores([features(t) for t in part["text"]])})

    return id_and_text(docs).mapInPandas(run, "doc_id long, score double")


def good_documents(docs: DataFrame, model: FactorisationMachine, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores ``keep_from`` or more, with all columns."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([features(t or "") for t in texts]))

    send_package(docs.sparkSession)
    return docs.where(score(F.col("text")) >= keep_from)


def id_remainder(n: int):
    """The checksum of a document's id as text, modulo ``n``: splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_on_labels(docs, labels.where(id_remainder(5) != 0))
    return quality_scores(docs, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
