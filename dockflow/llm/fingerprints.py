"""Document fingerprints by consistent weighted sampling.

A text's terms are its runs of WORDS words, weighted by how often they occur. For
each of SAMPLES draws, every term gets gamma-distributed random numbers that only
depend on the term and the draw; they turn its weight into a step and a rank, and
the term of the least rank is drawn together with its step. Two texts draw the
same with a chance equal to the sum of the lesser weights over the sum of the
greater ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import send_package
from dockflow.llm.near_duplicates import shingle_hashes

WORDS = 5
SAMPLES = 64
#: Random numbers are drawn from tables of this many rows; a term picks one row of each of the three.
ROWS = 4096

_random = np.random.default_rng(23)
_SCALE = _random.gamma(2, 1, (ROWS, SAMPLES)).astype(np.float32)
_RANK = np.log(_random.gamma(2, 1, (ROWS, SAMPLES))).astype(np.float32)
_SHIFT = _random.random((ROWS, SAMPLES)).astype(np.float32)
_DRAW = _random.integers(0, 2 ** 63, SAMPLES, dtype=np.uint64)


def fingerprint(text: str, words: int = WORDS) -> str:
    """Four hexadecimal digits per draw; the same for equal texts, and zeros for a text without words."""
    terms, counts = np.unique(shingle_hashes(text, words), return_counts=True)
    if not len(terms):
        return "0000" * SAMPLES
    best = np.full(SAMPLES, np.inf, np.float32)
    drawn, draws = np.zeros(SAMPLES, np.uint64), np.arange(SAMPLES)
    for at in range(0, len(terms), 2048):
        part = terms[at:at + 2048]
        low, middle, high = (((part >> np.uint64(bits)) % np.uint64(ROWS)).astype(np.int64) for bits in (0, 16, 32))
        scale = _SCALE[low]
        weight = np.log(counts[at:at + 2048]).astype(np.float32)[:, None]
        shift = _SHIFT[middle]
        step = np.floor(weight / scale + shift)
        rank = _RANK[high] - scale * (step - shift + 1)
        least = rank.argmin(axis=0)
        better = rank[least, draws] < best
        best = np.where(better, rank[least, draws], best)
        code = part[least] + step[least, draws].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        drawn = np.where(better, code, drawn)
    drawn = (drawn ^ _DRAW) * np.uint64(0xD6E8FEB86659FD93)
    return (drawn >> np.uint64(48)).astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column, in place of that column, under its new name.

    A null text counts as empty. Whole texts are read; other columns pass through.
    """
    kept = [c for c in docs.columns if c not in columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[kept].copy()
            for text, name in columns.items():
                out[name] = [fingerprint(t or "") for t in batch[text]]
            yield out

    send_package(docs.sparkSession)
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), *(f"`{n}` string" for n in columns.values())])
    return docs.mapInPandas(run, schema)


def likeness(a: str, b: str) -> Column:
    """The share of draws in which two fingerprints agree, 0 to 1: their texts' generalised Jaccard similarity."""

    @F.pandas_udf("double")
    def agreeing(x: pd.Series, y: pd.Series) -> pd.Series:
        left, right = (np.frombuffer("".join(s).encode(), "S4").reshape(-1, SAMPLES) for s in (x, y))
        return pd.Series((left == right).mean(axis=1))

    return agreeing(F.col(a), F.col(b))
