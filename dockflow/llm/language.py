"""Language of a text by a bidirectional gated recurrent network over its bytes.

Every position gets language probabilities from what stands before and after it
in a window; a document's probabilities are the mean over its positions. The
network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import id_and_text, read_table
from dockflow.llm.quality import id_remainder

WINDOW = 48
HIDDEN = 8
#: Documents to learn from, chosen by a hash of their id, and the bytes taken from each.
SAMPLE = 4000
SAMPLE_BYTES = 4 * WINDOW
#: Windows that run through the network together.
TOGETHER = 4096
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Per direction: ``inputs`` (3 gates x hidden, by byte) and ``recurrent`` (3 gates x hidden, by hidden); then ``labels``."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.languages = languages
        self.weights = [w.astype(np.float32) for _ in range(2) for w in (rng.normal(0, 0.3, (3 * h, 256)), rng.normal(0, 0.3, (3 * h, h)))]
        self.weights += [rng.normal(0, 0.3, (len(languages), 2 * h)).astype(np.float32), np.zeros((len(languages), 1), np.float32)]

    def states(self, data: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """Hidden states (position, hidden, window) of ``data`` (position, window)."""
        table, recurrent = self.weights[2 * direction:2 * direction + 2]
        h, steps = HIDDEN, range(len(data))
        out = np.empty((len(data), h, data.shape[1]), np.float32)
        state = np.zeros((h, data.shape[1]), np.float32)
        for t in steps if direction == 0 else reversed(steps):
            given, own = np.take(table, data[t], axis=1), recurrent @ state
            gates = _sigmoid(given[:2 * h] + own[:2 * h])
            reset, update = gates[:h], gates[h:]
            new = np.tanh(given[2 * h:] + reset * own[2 * h:])
            if keep is not None:
                keep.append((t, state, reset, update, new, own[2 * h:]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def probabilities(self, data: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities (position, language, window), and the states they come from."""
        both = np.concatenate([self.states(data, d, keep and keep[d]) for d in (0, 1)], axis=1)
        z = self.weights[4] @ both + self.weights[5]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True), both

    def gradients(self, data: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions; ``target`` has each window's language."""
        h, keep = HIDDEN, ([], [])
        p, both = self.probabilities(data, keep)
        p[:, target, np.arange(data.shape[1])] -= 1
        p /= data.size
        grads = [np.zeros_like(w) for w in self.weights]
        grads[4] = np.einsum("tlb,thb->lh", p, both, optimize=True)
        grads[5] = p.sum(axis=(0, 2))[:, None]
        back = self.weights[4].T @ p
        for d in (0, 1):
            recurrent, carried = self.weights[2 * d + 1], np.zeros((h, data.shape[1]), np.float32)
            for t, before, reset, update, new, own in reversed(keep[d]):
                carried = carried + back[t, d * h:(d + 1) * h]
                d_new = carried * (1 - update) * (1 - new ** 2)
                d_update = carried * (before - new) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                d_in = np.concatenate([d_reset, d_update, d_new])
                d_own = np.concatenate([d_reset, d_update, d_new * reset])
                grads[2 * d + 1] += d_own @ before.T
                order = np.argsort(data[t], kind="stable")
                seen, first = np.unique(data[t][order], return_index=True)
                grads[2 * d][:, seen] += np.add.reduceat(d_in[:, order], first, axis=1)
                carried = carried * update + recurrent.T @ d_own
        return grads

    def train(self, data: np.ndarray, target: np.ndarray, steps: int = 500, batch: int = 256, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            part = rng.integers(0, len(target), min(batch, len(target)))
            rate = 0.02 * (1 - (step - 1) / steps)
            for w, g, m, v in zip(self.weights, self.gradients(data[:, part], target[part]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g ** 2 - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities (text, language) over all positions of each text, none of them empty."""
        lengths = np.array([len(t) for t in texts])
        windows = -(-lengths // WINDOW)
        data = np.full(int(windows.sum()) * WINDOW, 32, np.uint8)
        first = np.cumsum(windows) - windows
        for at, text in zip((first * WINDOW).tolist(), texts, strict=True):
            data[at:at + len(text)] = np.frombuffer(text, np.uint8)
        data = data.reshape(-1, WINDOW)
        sums = np.empty((len(data), len(self.languages)), np.float32)
        used = np.full(len(data), WINDOW)
        used[first + windows - 1] = lengths - (windows - 1) * WINDOW
        for at in range(0, len(data), TOGETHER):
            p, _ = self.probabilities(np.ascontiguousarray(data[at:at + TOGETHER].T))
            short = np.flatnonzero(used[at:at + TOGETHER] < WINDOW)
            for k in short:
                p[used[at + k]:, :, k] = 0
            sums[at:at + TOGETHER] = p.sum(axis=0).T
        return np.add.reduceat(sums, first) / lengths[:, None]


def fit_language_network(docs: DataFrame, sample: int = SAMPLE) -> ByteNetwork:
    """Learn from stretches of at most ``sample`` texts whose ``lang`` is known."""
    size = SAMPLE_BYTES
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - size, F.lit(1)))
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    # Half as many rows again as are needed get past this bound, however many there are, so tasks send the driver few.
    share = min(1.0, (1.5 * sample + 100) / max(known.count(), 1))
    rows = (known.where(F.xxhash64("doc_id") / 2.0 ** 63 <= 2 * share - 1)
            .select("doc_id", "lang", F.substring("text", start.cast("int"), F.lit(size)).alias("text"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample).collect())
    network = ByteNetwork(sorted({r.lang for r in rows}))
    data, target = [], []
    for r in rows:
        raw = r.text.encode("utf-8", "replace")
        for at in range(0, max(len(raw) - WINDOW, 0) + 1, WINDOW):
            data.append(raw[at:at + WINDOW].ljust(WINDOW))
            target.append(network.languages.index(r.lang))
    if len(network.languages) > 1:
        network.train(np.frombuffer(b"".join(data), np.uint8).reshape(-1, WINDOW).T.copy(), np.array(target))
    return network


def languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, lang_pred and score of every row's whole text; ``und`` with score 0 where it is null or has no letter.

    Repeated rows return repeated rows, an empty table returns none, and other columns are not read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                out = pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": UNKNOWN, "score": 0.0}).reset_index(drop=True)
                known = [k for k, t in enumerate(part["text"]) if any(map(str.isalpha, t))]
                if known and network.languages:
                    p = network.pooled([part["text"].iloc[k].encode("utf-8", "replace") for k in known])
                    out.loc[known, "lang_pred"] = np.array(network.languages, object)[p.argmax(axis=1)]
                    out.loc[known, "score"] = p.max(axis=1).clip(0, 1).astype(float)
                yield out

    return id_and_text(docs).mapInPandas(run, "doc_id long, lang_pred string, score double")


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    network = fit_language_network(docs.where(id_remainder(4) != 2))
    return languages(docs, network).select("doc_id", (id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")
