"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import stored

#: Links that a task holds at a time, 16 bytes each.
TOGETHER = 1_000_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links' components as links from each node to the least one; least nodes have none."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        apart = root[x] != root[y]
        if not apart.any():
            break
        x, y = root[x[apart]], root[y[apart]]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def _forests(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: those that lie together in a task become stars."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.to_numpy())
            size += len(batch)
            if size >= TOGETHER:
                a, b = forest(*np.concatenate(held).T)
                held, size = [np.stack([a, b], axis=1)], len(a)
                if size > TOGETHER // 2:
                    yield pd.DataFrame({"a": a, "b": b})
                    held, size = [], 0
        if size:
            a, b = forest(*np.concatenate(held).T)
            yield pd.DataFrame({"a": a, "b": b})

    return stored(links.mapInPandas(run, "a long, b long"), "links")


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), unless all its links lead to itself; the component is its least node.

    Tasks first turn the links they hold into stars, without a shuffle, for as long
    as that leaves fewer files and so brings more links together. Then two steps
    alternate with this until every node knows one root: each node hands its larger,
    then its smaller neighbours to the least node it knows. The number of links never
    grows, and no node's neighbours are gathered in one place.
    """
    now = stored(links.where("a != b").select("a", "b").distinct(), "links")
    while True:
        files = len(now.inputFiles())
        while files > 1:
            now, before = _forests(now), files
            files = len(now.inputFiles())
            if files >= before:
                break
        known = now.toDF("node", "component").union(now.select("b", "b"))
        if known.groupBy("node").agg(F.min("component").alias("m"), F.max("component").alias("n")).where("m != n").isEmpty():
            return known.distinct()
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
