"""Find benchmark passages in documents, also where words were replaced.

A mask is a fixed pattern of word positions that count; the others are ignored.
Hashes of the words under each mask, at every position, are joined between
benchmark and documents. Where they meet, the words around both places are laid over
each other, and a leak is confirmed when enough of them agree within a stretch. Texts
are taken apart into short parts, and within a run of one word only its ends are
searched, so neither long texts nor texts that repeat a word cost more than others.

Everything is DataFrame functions. The benchmark's hashes are broadcast in blocks
of bounded size, so the documents are read once per block and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table, stored

#: Words that are compared around a hit, and how many of them have to agree, in hundredths.
STRETCH = 13
AGREEING = 80
#: The positions that count. Wherever two words of a stretch are replaced, one of these fits beside them.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: The same for items of 10 words up to a stretch.
SHORTER_MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 4, 6, 7))
#: Words on either side of a place that a stretch around it can reach.
REACH = STRETCH - 1
#: Words of a part, besides those around it.
PART_WORDS = 512
#: Benchmark words whose hashes are broadcast together, about 100 bytes each.
BLOCK_WORDS = 400_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case. Null text has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def masks(n: int) -> tuple[tuple[int, ...], ...]:
    """Masks of which one fits an item of ``n`` words, whichever words are replaced, as far as AGREEING allows it."""
    if n >= STRETCH:
        return MASKS
    if n >= 10:
        return SHORTER_MASKS
    if n < 5:  # no word may differ
        return (tuple(range(n)),)
    left = [[k for k in range(n) if k % 3 != out] for out in range(3)]
    return tuple({tuple(k - kept[0] for k in kept) for kept in left})


def _near(at: Column) -> Column:
    """The word at place ``at`` of ``part`` in the middle of REACH words on either side, null beyond the text."""
    return F.slice("part", at, 2 * REACH + 1)


def _places(texts: DataFrame, words: str) -> DataFrame:
    """``texts`` with a row for each word: its place ``at`` in a ``part`` of ``words``, which are dropped.

    A place with the same words around it as the one before is left out.
    """
    beyond = F.array_repeat(F.lit(None).cast("long"), REACH)
    padded = F.concat(beyond, F.col(words), beyond)
    parts = texts.where(F.size(words) > 0).withColumn("part", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(words), F.lit(PART_WORDS)), lambda i: F.slice(padded, i, PART_WORDS + 2 * REACH)))).drop(words)
    at = F.col("at")
    repeats = (at > 1) & F.get("part", at + REACH - 1).eqNullSafe(F.get("part", at + REACH - 2)) & (
        _near(at) == _near(F.greatest(at - 1, F.lit(1))))
    return parts.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("part") - 2 * REACH))).where(~repeats)


def _keys(places: DataFrame, shapes: dict[tuple[int, ...], Column]) -> DataFrame:
    """``places`` with a row per mask that fits there: the hash under the mask as ``key``, and its ``span``.

    ``shapes`` has the masks and which rows each is for.
    """
    def word(k: int) -> Column:
        return F.get("part", F.col("at") + (REACH - 1 + k))

    keys = [F.when(wanted & word(mask[-1]).isNotNull(), F.struct(
        F.xxhash64(F.lit(number), *[word(k) for k in mask]).alias("key"), F.lit(mask[-1] + 1).alias("span")))
        for number, (mask, wanted) in enumerate(shapes.items())]
    return places.select("*", F.explode(F.array(*keys)).alias("found")).select("*", "found.key", "found.span").drop("found")


def _best_stretch() -> Column:
    """The most words of ``item_near`` that agree with ``near`` in a stretch around the hit.

    A stretch holds all words under the mask, and lies within the item.
    """
    places = F.sequence(REACH + F.col("span") - F.col("stretch"), REACH + F.col("stretch") - 1)
    within = F.filter(places, lambda k: F.get("item_near", k).isNotNull())
    equal = F.transform(within, lambda k: F.when(F.get("item_near", k) == F.get("near", k), 1).otherwise(0))
    sums = F.transform(F.sequence(F.lit(1), F.size(equal) + 1 - F.col("stretch")), lambda k: F.aggregate(
        F.slice(equal, k, F.col("stretch")), F.lit(0), lambda total, x: total + x))
    return F.array_max(sums)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, agreeing, stretch) of each document that holds a passage of a benchmark item.

    ``agreeing`` of ``stretch`` words agree where they do so best; an item shorter than
    a stretch is compared whole. Texts without words have no leaks; repeated rows count once.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("item_words")).distinct()
    items = stored(items.withColumn("n", F.size("item_words")).where("n > 0"), "benchmark")
    total, lengths = items.agg(F.coalesce(F.sum("n"), F.lit(0)), F.collect_set(F.least("n", F.lit(STRETCH)))).first()
    # Documents are only searched under masks that some item needs.
    fitting: dict[tuple[int, ...], list[int]] = {mask: [] for mask in MASKS}
    for n in sorted(lengths):
        for mask in masks(n):
            fitting.setdefault(mask, []).append(n)
    blocks = max(math.ceil(total / BLOCK_WORDS), 1)
    texts = docs.select(F.col("doc_id"), word_hashes(F.col("text")).alias("words"))
    placed = _keys(_places(texts, "words"), dict.fromkeys(fitting, F.lit(True))).drop("span")
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        part = part.select("item_id", F.least("n", F.lit(STRETCH)).alias("stretch"), "item_words")
        seeds = _keys(_places(part, "item_words"), {mask: F.col("stretch").isin(own) for mask, own in fitting.items()})
        seeds = seeds.where("key IS NOT NULL").select("key", "item_id", "stretch", "span", _near(F.col("at")).alias("item_near")).distinct()
        hits = (placed.join(F.broadcast(seeds), "key").withColumn("near", _near(F.col("at")))
                .select("doc_id", "item_id", "stretch", _best_stretch().alias("agreeing")))
        found = hits if found is None else found.union(hits)
    return (found.where(F.col("agreeing") * 100 >= F.col("stretch") * AGREEING)
            .groupBy("doc_id", "item_id").agg(F.max("agreeing").cast("long").alias("agreeing"),
                                              F.max("stretch").cast("long").alias("stretch")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay."""
    leaking = stored(leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
