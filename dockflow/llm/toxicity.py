"""Toxicity of documents by a linear softmax over averaged subword embeddings.

A text is the bag of its words' character n-grams, each hashed to one of BUCKETS
embeddings. The embeddings' weighted average goes through a softmax over two
classes, and both are learned together. A misspelt or inflected word that no
training text holds shares most of its n-grams with one that does.

An average followed by a linear layer is the average of each n-gram's own share, so
a learned model is kept as one number per bucket, and scoring looks them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import id_and_text, read_table

#: Lengths of the n-grams, in characters; the first and last may be a word's edge.
LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 15
DIMENSIONS = 8
#: Labelled documents to learn from, chosen by a hash of their id: at most this many
#: toxic ones and this many others. Their n-gram counts reach the Spark driver, about 10 KB each.
TOXIC_SAMPLE, OTHER_SAMPLE = 1000, 3000
TOXIC_FROM = 0.5
#: How strongly embeddings are held near zero, against the loss of one text.
PRIOR = 3

#: Characters whose n-grams are hashed at a time.
_BLOCK = 1 << 20


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case texts as code points with word edges as spaces, and where each text starts."""
    lower = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join([*lower, " " * max(LENGTHS)]).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = ((points >= 97) & (points <= 122)) | (points >= 128)
    return np.where(letters, points, np.uint32(32)), np.cumsum([0] + [len(t) for t in lower])


def _ngrams(codes: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of the first ``size`` places and each length: the block's start, which places
    begin an n-gram, and those n-grams' buckets."""
    for at in range(0, size, _BLOCK):
        n = min(_BLOCK, size - at)
        part = codes[at:at + n + max(LENGTHS)]
        hashed, within = part[:n] * np.uint32(0x9E3779B1), np.ones(n, bool)
        for length in range(2, max(LENGTHS) + 1):
            if length > 2:  # all but the first and last characters are letters
                within = within & (part[length - 2:length - 2 + n] != 32)
            hashed = (hashed ^ part[length - 1:length - 1 + n]) * np.uint32(0x01000193)
            hashed ^= hashed >> np.uint32(15)
            if length in LENGTHS:
                yield at, within, (hashed[within] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams, and each one's share of them in percent."""
    codes, starts = _codes([text])
    counts = np.zeros(BUCKETS, np.int64)
    for _, _, buckets in _ngrams(codes, int(starts[-1])):
        counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used.astype(np.uint16), (100 * counts[used] / max(counts.sum(), 1)).astype(np.float16)


@dataclass
class SubwordModel:
    """What each n-gram adds to the average, and what the score of a text without any is."""

    shares: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        out, at = np.zeros(len(texts)), 0
        while at < len(texts):  # texts of about one block together, or one longer text
            end, size = at + 1, len(texts[at])
            while end < len(texts) and size + len(texts[end]) <= _BLOCK:
                size += len(texts[end])
                end += 1
            out[at:end] = self._averages(texts[at:end])
            at = end
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -30, 30)))

    def _averages(self, texts: list[str]) -> np.ndarray:
        codes, starts = _codes(texts)
        size = int(starts[-1])
        total, number = np.zeros(size, np.float32), np.zeros(size, np.uint8)
        for begin, places, buckets in _ngrams(codes, size):
            total[begin:begin + len(places)][places] += self.shares[buckets]
            number[begin:begin + len(places)] += places
        number = np.add.reduceat(number, starts[:-1], dtype=np.int64)
        return np.add.reduceat(total, starts[:-1], dtype=np.float64) / np.maximum(number, 1)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, share: float | None = None,
        steps: int = 320, seed: int = 1) -> SubwordModel:
    """Learn embeddings and softmax together by Adam; ``share`` is that of toxic texts outside the sample.

    N-grams count by how rare they are among the texts. With one class only,
    every score is its share.
    """
    y = np.asarray(toxic, np.float32)
    sampled = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    wanted = sampled if share is None else float(np.clip(share, 1e-3, 1 - 1e-3))
    if len(set(y.tolist())) < 2:
        return SubwordModel(np.zeros(BUCKETS, np.float32), float(np.log(wanted / (1 - wanted))))
    found_in = np.zeros(BUCKETS)
    for used, _ in bags:
        found_in[used] += 1
    rarity = np.log((len(bags) + 1) / (found_in + 1)).astype(np.float32)
    rng = np.random.default_rng(seed)
    # Embeddings start at zero: n-grams that no training text holds add nothing.
    weights = [np.zeros((BUCKETS, DIMENSIONS), np.float32), rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32),
               np.zeros(2, np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, decay = 0, PRIOR / len(bags)
    while step < steps:
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), 256):
            part = order[at:at + 256]
            x = np.zeros((len(part), BUCKETS), np.float32)
            for row, k in enumerate(part):
                x[row, bags[k][0]] = bags[k][1]
            x *= rarity
            average = x @ weights[0]
            z = average @ weights[1] + weights[2]
            chance = np.exp(z - z.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            error = (chance - np.stack([1 - y[part], y[part]], 1)) / len(part)
            gradients = [x.T @ (error @ weights[1].T) + decay * weights[0], average.T @ error, error.sum(0)]
            step += 1
            for w, g, m, v in zip(weights, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g ** 2 - v)
                w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    embeddings, softmax, bias = weights
    shares = 100 * rarity * (embeddings @ (softmax[:, 1] - softmax[:, 0]))
    shift = np.log(wanted / (1 - wanted)) - np.log(sampled / (1 - sampled))
    return SubwordModel(shares.astype(np.float32), float(bias[1] - bias[0] + shift))


def _sample(labels: DataFrame, toxic: int, total: int, most: int) -> DataFrame:
    """At most ``most`` of the ``total`` ids of one class; the hash bound keeps each task's share small."""
    span = 1 << 20
    bound = span if total <= 2 * most else 2 * most * span // total
    rank = F.xxhash64("doc_id")
    return labels.where((F.col("toxic") == toxic) & (F.pmod(rank, F.lit(span)) < bound)).orderBy(rank, "doc_id").limit(most)


def fit_on_labels(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
                  other_sample: int = OTHER_SAMPLE) -> SubwordModel:
    """Learn from whole texts of a bounded sample; ``labels`` has doc_id and toxic (0 or 1).

    Rows without a label are ignored, an id with several labels is toxic if one of
    them says so, and of an id with several texts one is used.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = _sample(known, 1, totals.get(1, 0), toxic_sample).unionByName(
        _sample(known, 0, totals.get(0, 0), other_sample))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [bag(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "buckets": [b.tobytes() for b, _ in bags],
                                "shares": [s.tobytes() for _, s in bags]})

    # The sample bounds what is broadcast, and the texts that are gathered by id.
    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = texts.select("toxic", "text").mapInPandas(run, "toxic int, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r["toxic"], r["buckets"], r["shares"]))
    return fit([(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float16)) for r in rows],
               np.array([r["toxic"] for r in rows]), totals.get(1, 0) / max(sum(totals.values()), 1))


def toxicity(docs: DataFrame, model: SubwordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``, from its whole text alone.

    Null and empty texts, and those without letters, score by the classes' shares
    alone. Repeated rows are scored each for itself, an empty table gives no rows,
    and other columns of ``docs``, whatever their names, are ignored.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return id_and_text(docs, id_col, text_col).select("doc_id", score("text").alias("score"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_on_labels(docs, labels.where(~held_out))
    return toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
