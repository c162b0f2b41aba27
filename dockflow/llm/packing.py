"""Pack documents into fixed-length training windows by best-fit decreasing.

A document longer than a window is first cut into full windows. The remainders,
longest first, each go to the open window with the least room that still holds
them; a segment tree over the remaining capacities finds it. What room is left at
the end is filled with pieces cut from the emptiest windows, so that only one
window per block stays open, and that one is cut into lengths that are powers of
two, which need no padding.

Documents are packed in blocks of bounded size within each input partition, so
nothing is shuffled and a task's memory does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import tokens
from dockflow.llm.common import id_and_text, read_table

WINDOW = 1024
SEPARATOR = 0
#: Ids packed together, at 4 bytes each.
BLOCK_IDS = 6_000_000
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class RoomTree:
    """Segment tree over capacities 0..size: the least capacity of at least ``need`` that has an open window."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, n: int) -> None:
        i = room + self.leaves
        while i:
            self.open[i] += n
            i >>= 1

    def put(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest fit."""
        i = need + self.leaves
        if not self.open[i]:
            while i > 1 and (i & 1 or not self.open[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.open[2 * i] else 2 * i + 1
        room = i - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def pack(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document index, start in the document, length), gapless from offset 0."""
    full, rest = [], []
    for d, n in enumerate(lengths):
        whole = n - n % window
        full += [[(d, s, window)] for s in range(0, whole, window)]
        if n > whole:
            rest.append((d, whole, n - whole))
    rest.sort(key=lambda p: -p[2])
    tree, packed = RoomTree(window), []
    for piece in rest:
        found = tree.take(piece[2])
        if found is None:
            found = window, len(packed)
            packed.append([])
        packed[found[1]].append(piece)
        tree.put(found[0] - piece[2], found[1])
    used = [sum(p[2] for p in w) for w in packed]
    order = sorted((i for i, u in enumerate(used) if u < window), key=lambda i: -used[i])
    lo, hi = 0, len(order) - 1
    while lo < hi:  # fill the fullest open window from the emptiest one
        to, source = packed[order[lo]], packed[order[hi]]
        d, s, n = source.pop()
        cut = min(n, window - used[order[lo]])
        to.append((d, s, cut))
        if cut < n:
            source.append((d, s + cut, n - cut))
        used[order[lo]] += cut
        used[order[hi]] -= cut
        lo += used[order[lo]] == window
        hi -= not used[order[hi]]
    if lo == hi and used[order[lo]] & (used[order[lo]] - 1):
        last, left = packed[order[lo]], used[order[lo]]
        packed[order[lo]] = []
        while left:
            size = 1 << (left.bit_length() - 1)
            part, left = [], left - size
            while size:
                d, s, n = last.pop()
                cut = min(n, size)
                part.append((d, s, cut))
                if cut < n:
                    last.append((d, s + cut, n - cut))
                size -= cut
            packed.append(part)
    return full + [w for w in packed if w]


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: its ids, its place in the document and in its sequence.

    A document is its ids followed by a separator, so an empty or null text is one
    separator. Every id lies in exactly one piece. ``ids`` are little-endian
    unsigned 32-bit values. Repeated documents are packed each for itself, an
    empty table gives no rows, and other columns of ``docs`` are ignored.
    """
    spec = tokens.tokenizer_json(tokenizer)
    end = np.array([SEPARATOR], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sequence = tokens.encoder(spec), TaskContext.get().partitionId() << 32
        keys: list = []
        ids: list[bytes] = []
        size = 0

        def flush() -> pd.DataFrame:
            nonlocal sequence, size
            rows = []
            for w in pack([len(x) // 4 for x in ids], window):
                offset = 0
                for d, s, n in w:
                    rows.append((keys[d], s, n, ids[d][4 * s:4 * (s + n)], len(ids[d]) // 4, sequence, offset))
                    offset += n
                sequence += 1
            keys.clear()
            ids.clear()
            size = 0
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                keys += part["doc_id"].tolist()
                found = encoder.encode(part["text"].tolist())
                ids += [x + end for x in found]
                size += sum(map(len, found)) // 4
                if size >= BLOCK_IDS:
                    yield flush()
        if ids:
            yield flush()

    return id_and_text(docs, id_col, text_col).mapInPandas(run, SCHEMA)


def pack_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 ids, with a checksum of each piece's ids."""
    pieces = packed_sequences(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
