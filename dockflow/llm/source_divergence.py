"""How the sources of a language differ in what they write about.

Each source's text is a distribution over the language's terms. Two sources are
compared by a chi-square sum over all terms, and each source is also given the terms
it uses more than its language does.

Terms are dealt to blocks, and each block's counts form one segment tree per source.
Terms with alike counts are neighbours there, and equal subtrees are one shared node,
within a tree and across sources. Walking two trees together therefore meets few
different pairs of nodes, and each pair is priced once. Sums over blocks are Spark
aggregations, so no task holds a language's vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.common import read_table, send_package, stored

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are whole numbers of this part of a source's text.
UNIT = 1_000_000_000
#: Terms in a block, about.
BLOCK = 8192
#: Different terms a task counts before it hands them on.
HELD_TERMS = 400_000

#: Letters A to Z in lower case and every byte of other alphabets; all else parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_COUNTS = {"lang": pa.string(), "source": pa.string(), "term": pa.binary(), "n": pa.int64(), "docs": pa.int64()}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each (lang, source), summed within the task."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> pa.RecordBatch:
        rows = [(*group, term, k, docs[term]) for group, (n, docs) in found.items() for term, k in n.items()]
        found.clear()
        columns = zip(*rows, strict=True) if rows else [[]] * len(_COUNTS)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _COUNTS.values(), strict=True)], list(_COUNTS))

    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for group, text in zip(groups, batch.column("text"), strict=True):
            words = Counter(text.as_buffer().to_pybytes().translate(_TERM_BYTES).split())
            n, docs = found.setdefault(group, (Counter(), Counter()))
            n.update(words)
            docs.update(words.keys())
            if sum(len(x) for x, _ in found.values()) >= HELD_TERMS:
                yield flush()
    yield flush()


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, term, source, n, lang_n and first: how often each source has each kept term.

    A row stands for an occurring (term, source); ``first`` is true for one row of each term.
    """
    parts = docs.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    by_source = (parts.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
                 .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    return (by_source.withColumns({"lang_n": F.sum("n").over(term), "lang_docs": F.sum("docs").over(term),
                                   "least": F.min("source").over(term)})
            .where(F.col("lang_docs") >= least_documents)
            .select("lang", "term", "source", "n", "lang_n", (F.col("source") == F.col("least")).alias("first")))


def group_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per (lang, source) that occurs: its total, its language's total and number of kept terms."""
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts"))
    lang = Window.partitionBy("lang")
    return (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
            .fillna(0, ["total", "firsts"])
            .select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"),
                    F.sum("firsts").over(lang).alias("terms")))


def _share(count: str, total: str) -> F.Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), exact beyond the range of a long."""
    scaled = (F.col(count) + 1).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", scaled, (F.col(total) + F.col("terms")).cast("decimal(28,0)")) + 1


def frequent_terms(terms: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per source, the ``top`` terms it uses more than its language does, by how much they add to the sum."""
    p, q = F.col("p"), F.col("q")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (terms.join(groups, ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"),
                    _share("lang_n", "lang_total").alias("q"))
            .where(p > q)
            .select("lang", "source", "item", F.call_function("div", (p - q) * (p - q), q).alias("value"))
            .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
            .select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


class SharedTrees:
    """Segment trees over the same leaves, one for each row of ``counts``, in which equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        counts = counts[:, np.lexsort(counts)]
        depth = max(counts.shape[1] - 1, 0).bit_length()
        padded = np.full((len(counts), 1 << depth), -1, np.int64)
        padded[:, :counts.shape[1]] = counts
        #: The different counts; -1 fills a tree up.
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        #: From the leaves up, the left and right child of each node of a level.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(depth):
            width = int(nodes.max()) + 1
            pairs, joined = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // width, pairs % width))
            nodes = joined.reshape(len(nodes), -1)
        self.roots = nodes[:, 0]

    def divergences(self, a: int, b: int, shares: np.ndarray) -> tuple[int, int]:
        """Trees a and b priced by ``shares`` (a row per tree, a column per leaf): a against b, and b against a."""
        x, y, joined = self.roots[a:a + 1], self.roots[b:b + 1], []
        for left, right in reversed(self.levels):
            x, y = np.concatenate([left[x], right[x]]), np.concatenate([left[y], right[y]])
            width = int(y.max()) + 1
            pairs, where = np.unique(x * width + y, return_inverse=True)
            joined.append(where)
            x, y = pairs // width, pairs % width
        p, q = shares[a, x], shares[b, y]
        squares = (p - q) ** 2
        prices = np.stack([squares // q, squares // p])
        for where in reversed(joined):
            left, right = np.split(prices[:, where], 2, axis=1)
            prices = left + right
        return int(prices[0, 0]), int(prices[1, 0])


def _block_divergences(block: pd.DataFrame) -> pd.DataFrame:
    """What a block of terms adds to the divergence of every two sources of a language.

    Rows without a term name every source of the language.
    """
    named = block["term"].isna()
    sources = block[named].sort_values("source").reset_index(drop=True)
    cells = block[~named]
    column, terms = pd.factorize(cells["term"])
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[np.searchsorted(sources["source"].to_numpy(object), cells["source"].to_numpy(object)), column] = cells["n"]
    out = []
    if len(terms):
        trees = SharedTrees(counts)
        shares = np.array([[1 if c < 0 else 1 + UNIT * (c + 1) // (total + every) for c in trees.leaves.tolist()]
                           for total, every in zip(sources["n"].tolist(), sources["terms"].tolist(), strict=True)])
    for a in range(len(sources)):
        for b in range(a + 1, len(sources)):
            one, other = trees.divergences(a, b, shares) if len(terms) else (0, 0)
            out += [(sources["source"][a], sources["source"][b], one), (sources["source"][b], sources["source"][a], other)]
    found = pd.DataFrame(out, columns=["source", "item", "value"])
    found.insert(0, "lang", block["lang"].iloc[0])
    return found


def pair_divergences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each source from every other one of its language, greatest first."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK)).cast("int")
    cells = terms.join(groups, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "n", "terms")
    named = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source",
                          F.lit(None).cast("string").alias("term"), F.col("total").alias("n"), "terms")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (cells.unionByName(named).groupBy("lang", "block")
            .applyInPandas(_block_divergences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank")))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, from every whole text of ``docs``.

    ``docs`` has text, lang and source; nulls count as empty strings, and other columns
    are ignored. Part ``pair`` holds a row for each source and each other source of its
    language, also if it has no terms; part ``term`` a source's ``top`` terms. Equal
    values rank by item. A repeated row counts as another document. An empty table
    gives no rows.
    """
    send_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(kept_terms(docs, least_documents), "source-terms")
    groups = stored(group_totals(docs, terms), "source-totals")
    return pair_divergences(terms, groups).unionByName(frequent_terms(terms, groups, top))


def source_divergence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of every language in the documents differ."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
