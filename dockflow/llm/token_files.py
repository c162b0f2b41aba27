"""Token ids as word-aligned Simple-8b files.

A 64-bit word holds a 4-bit selector and as many ids as fit into 60 bits at one
width. Selector 0 is an escape: the next word is one value of more than 60 bits,
as it is. Every ``BLOCK`` values begin a new word, and the position of that word
is kept, so that blocks can be decoded alone and all words of a selector at once.

A file is Parquet with one row per run of consecutive documents, in ascending
``doc_id``; files follow one another in the same order (``shard``). Each row has
the documents' ids and lengths, the block offsets and the words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm import tokens
from dockflow.llm.common import id_and_text, read_table, shuffles_cleaned
from dockflow.session import scratch_dir

#: Values per word and bits per value, by selector; selector 0 is the escape.
COUNTS = (1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK = 1024
END = 2
#: Ids per row of a file, except where one document has more.
ROW_IDS = 1_000_000
SCHEMA = ("shard int, start long, doc_ids array<long>, doc_tokens array<long>, n_ids long, "
          "block_offsets array<int>, words binary")


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``values`` (unsigned 64-bit) and the word at which each block begins."""
    values = np.asarray(values, dtype=np.uint64)
    n, blocks, most = len(values), -(-len(values) // BLOCK), max(COUNTS)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    # A float of the next power of two only makes a value seem one bit wider.
    bits = np.zeros(blocks * BLOCK, np.uint8)
    bits[:n] = np.frexp(values.astype(np.float64))[1]
    widest, have = np.zeros((blocks, BLOCK + most), np.uint8), 1  # the most bits among the next ``have`` values
    widest[:, :BLOCK] = bits.reshape(blocks, BLOCK)
    selector = np.zeros((blocks, BLOCK), np.uint8)
    for s in range(len(COUNTS) - 1, 0, -1):
        while have < COUNTS[s]:
            by = min(have, COUNTS[s] - have)
            widest[:, :-by] = np.maximum(widest[:, :-by], widest[:, by:])
            have += by
        np.copyto(selector, s, where=widest[:, :BLOCK] <= WIDTHS[s])
    selector, counts = selector.ravel(), np.asarray(COUNTS)
    # Step through all blocks at once, from word to word.
    begins, at = np.zeros(n, bool), np.arange(blocks) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        begins[at] = True
        at = at + counts[selector[at]]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    starts = np.flatnonzero(begins)
    chosen = selector[starts]
    escaped = chosen == 0
    place = np.arange(len(starts)) + np.cumsum(escaped) - escaped
    words = np.zeros(len(starts) + int(escaped.sum()), np.uint64)
    until = np.minimum((starts // BLOCK + 1) * BLOCK, n)
    padded = np.append(values, np.zeros(most, np.uint64))
    for s in np.unique(chosen).tolist():
        here = np.flatnonzero(chosen == s)
        first = starts[here]
        if s == 0:
            words[place[here] + 1] = values[first]
            continue
        word = np.full(len(first), s, np.uint64)
        for k in range(COUNTS[s]):
            word |= padded[first + k] << np.uint64(4 + k * WIDTHS[s])
        partly = np.flatnonzero(until[here] - first < COUNTS[s])  # the last word of a block
        used = (until[here] - first)[partly].astype(np.uint64) * np.uint64(WIDTHS[s]) + np.uint64(4)
        word[partly] &= (np.uint64(1) << used) - np.uint64(1)
        words[place[here]] = word
    return words, place[np.searchsorted(starts, np.arange(0, n, BLOCK))].astype(np.int32)


def decode(words: np.ndarray, block_offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``encode`` was given."""
    out = np.zeros(n, np.uint64)
    selectors = (words & np.uint64(15)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (selectors == 0).any():  # the word after an escape is a value and has no selector
        i = 0
        escapes = np.flatnonzero(selectors == 0).tolist()
        for e in escapes:
            if e >= i:
                raw[e + 1] = True
                i = e + 2
    counts = np.where(raw, 0, np.asarray(COUNTS)[np.minimum(selectors, len(COUNTS) - 1)])
    before = np.concatenate([[0], np.cumsum(counts)])[:-1]
    block = np.searchsorted(block_offsets, np.arange(len(words)), side="right") - 1
    first = before - before[np.asarray(block_offsets, np.int64)][block] + block * BLOCK if n else before
    end = np.minimum((block + 1) * BLOCK, n)
    for s in range(len(COUNTS)):
        here = np.flatnonzero((selectors == s) & ~raw)
        if s == 0:
            out[first[here]] = words[here + 1]
            continue
        mask, to, last = np.uint64((1 << WIDTHS[s]) - 1), first[here], end[here]
        for k in range(COUNTS[s]):
            value = (words[here] >> np.uint64(4 + k * WIDTHS[s])) & mask
            inside = to + k < last
            out[to[inside] + k] = value[inside]
    return out


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END) -> DataFrame:
    """Encode every text, append ``end_id``, write the ids in ascending ``doc_id`` and return the files' rows.

    Null text is empty, repeated rows are written each, an empty table gives files
    without rows, and other columns are ignored.
    """
    spec = tokens.tokenizer_json(tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard, start = tokens.encoder(spec), TaskContext.get().partitionId(), 0
        keys: list = []
        ids: list[bytes] = []
        size = 0

        def row() -> pd.DataFrame:
            nonlocal start, size
            values = np.frombuffer(b"".join(ids), "<u4")
            words, offsets = encode(values)
            out = pd.DataFrame({"shard": [shard], "start": [start], "doc_ids": [list(keys)],
                                "doc_tokens": [[len(x) // 4 for x in ids]], "n_ids": [len(values)],
                                "block_offsets": [offsets], "words": [words.astype("<u8").tobytes()]})
            start, size = start + len(values), 0
            keys.clear()
            ids.clear()
            return out

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                for key, x in zip(part["doc_id"].tolist(), encoder.encode(part["text"].tolist()), strict=True):
                    keys.append(key)
                    ids.append(x + end)
                    size += len(x) // 4 + 1
                    if size >= ROW_IDS:
                        yield row()
        if ids:
            yield row()

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with shuffles_cleaned(docs.sparkSession):
        ordered.mapInPandas(run, SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(SCHEMA).parquet(folder)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document: its ids (little-endian unsigned 32-bit) and how many ids all documents before it have."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                data = decode(np.frombuffer(r.words, "<u8"), np.asarray(r.block_offsets), r.n_ids).astype("<u4").tobytes()
                lengths = np.asarray(r.doc_tokens, np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pd.DataFrame({"doc_id": r.doc_ids, "start": starts + r.start, "n_tokens": lengths, "shard": r.shard,
                                    "ids": [data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]})

    # One row per file meets in the window, never one per document.
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    bases = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    found = files.mapInPandas(run, "doc_id long, start long, n_tokens long, shard int, ids binary")
    # Two numbers per file are broadcast, so that no ids are moved.
    return found.join(F.broadcast(bases), "shard").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as Simple-8b files, read them back, and return where each document lies in them."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), scratch_dir(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
