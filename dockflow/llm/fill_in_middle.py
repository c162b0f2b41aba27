"""Rearrange documents so that a model learns to fill in the middle of a text.

A text is cut into prefix, middle and suffix between units, and written in another
order with markers. Both cuts are found with a wavelet matrix over the classes of
the text's characters: ranks of the classes that open a unit add up to the number
of units before any position, and bisection on those counts gives the position of
a wanted unit. One matrix serves many texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import id_and_text, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Classes of characters: letters A to Z of either case that continue or begin a word, white space, and all others.
CONTINUES, BEGINS, SPACE, OTHER = range(4)
#: The classes that open a unit. A token is a word or any single other character.
UNITS = {"tokens": (BEGINS, SPACE, OTHER), "words": (BEGINS,)}
#: Characters that share a matrix; a longer text has one of its own.
BLOCK = 1 << 21

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"


class WaveletMatrix:
    """How often each of 2**bits symbols occurs before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.levels = bits, []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(symbols) // 64 + 1, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before each position."""
        at = np.concatenate([[0], positions]).astype(np.int64)  # the first follows where the symbol's own run starts
        for level, (words, before, zeros) in enumerate(self.levels):
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at >> 6] + np.bitwise_count(words[at >> 6] & below)
            at = zeros + ones if symbol >> (self.bits - 1 - level) & 1 else at - ones
        return at[1:] - at[0]


class Boundaries:
    """The units of many texts, counted and located through one wavelet matrix."""

    def __init__(self, texts: list[str], units: str = "tokens"):
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = self.ends - [len(t) for t in texts]
        letters = ((points | 32) >= 97) & ((points | 32) <= 122)
        classes = np.where(letters, BEGINS, np.where((points == 32) | ((points >= 9) & (points <= 13)), SPACE, OTHER)).astype(np.uint8)
        continues = letters[1:] & letters[:-1]
        inner = self.starts[(self.starts > 0) & (self.starts < len(points))]
        continues[inner - 1] = False
        classes[1:][continues] = CONTINUES
        self.matrix, self.opening = WaveletMatrix(classes, 2), UNITS[units]
        self.before = self.count(self.starts)
        self.units = self.count(self.ends) - self.before

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Units that open before each position, over all texts."""
        return sum(self.matrix.rank(c, positions) for c in self.opening)

    def cut_after(self, units: np.ndarray) -> np.ndarray:
        """Per text, the characters before its unit number ``units``, counted from 0; all of them if it has no more."""
        low, high = self.starts.copy(), self.ends.copy()  # the greatest position with at most ``units`` units before it
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.count(middle) - self.before <= units
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return np.where(units == 0, 0, low - self.starts)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four random numbers below 2**32 that only depend on the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(ids: list, texts: list[str], seed: int = 1, units: str = "tokens", percent: int = 90,
              suffix_first_percent: int = 20) -> list[tuple]:
    """(units, form, prefix length, middle length, output) of each text."""
    bounds = Boundaries(texts, units)
    drawn = np.array([draws(seed, i) for i in ids], np.int64).reshape(-1, 4)
    cuts = np.sort(drawn[:, :2] % (bounds.units[:, None] + 1), axis=1)
    first, second = bounds.cut_after(cuts[:, 0]), bounds.cut_after(cuts[:, 1])
    out = []
    for text, n, a, b, (_, _, h3, h4) in zip(texts, bounds.units.tolist(), first.tolist(), second.tolist(), drawn.tolist(), strict=True):
        if not text or h3 % 100 >= percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
            out.append((n, "plain", None, None, text))
        elif h4 % 100 < suffix_first_percent:
            out.append((n, "spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"))
        else:
            out.append((n, "psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"))
    return out


def fill_in_middle(docs: DataFrame, seed: int = 1, units: str = "tokens", percent: int = 90,
                   suffix_first_percent: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's whole text with its middle moved to the end.

    ``form`` says how ``text`` is written: ``psm`` as prefix, suffix, middle and
    ``spm`` as suffix, prefix, middle, each part after its marker, or ``plain`` as it
    was. About ``percent`` of the documents are rearranged, and of those
    ``suffix_first_percent`` as ``spm``. ``units`` is where cuts may lie: between
    ``tokens``, or only before ``words``. ``n`` counts the text's units.

    Empty texts and texts that hold a marker stay plain, and a null text is empty.
    All random choices depend on ``seed`` and the id alone, so repeated rows give
    equal results, and rows with a null id share their choices. An empty table gives
    no rows, and other columns of ``docs``, whatever their names, are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
        for batch in batches:
            ids, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
            at = 0
            while at < len(texts):
                end, size = at + 1, len(texts[at])
                while end < len(texts) and size + len(texts[end]) <= BLOCK:
                    size += len(texts[end])
                    end += 1
                found = zip(*rearrange(ids[at:end], texts[at:end], seed, units, percent, suffix_first_percent), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([ids[at:end], *found], kinds, strict=True)], names)
                at = end

    return id_and_text(docs, id_col, text_col).mapInArrow(run, SCHEMA)


def original_text(text: str | Column = "text", form: str | Column = "form") -> Column:
    """The text that ``fill_in_middle`` rearranged, rebuilt from its output and form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    first, second, third = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, third, second))
            .when(form == "spm", F.concat(second, third, first)).otherwise(text))


def fill_in_middle_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's rearranged text, and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"))
