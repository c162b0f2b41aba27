"""Groups of near-duplicate documents by an inverted join of MinHash signatures.

Each distinct set of word shingles gets a signature of COORDINATES values. Sets
are posted under their (coordinate, value) pairs. Two sets as alike as asked for
agree in at least ``least_matches`` coordinates, so it is enough to post each
under its rarest pairs, as many as leave fewer than that out; pairs that nobody
shares are skipped. What a common line puts into many documents is then hardly
ever posted.

Where sets meet under a pair, the coordinates in which they agree are counted, and
only sets that agree in enough of them are linked. In a large corpus nearly every
text shares some coordinate with another by chance, so without the count all would
hang together. Linked sets form neighbourhoods, in which the full sets are compared.
A search from each found set over those not yet reached gives the components without
listing all pairs. Neighbourhoods above BLOCK sets are split; see ``_split``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import id_and_text, read_table, stored
from dockflow.llm.components import connected, forest

COORDINATES = 32
#: The chance that two sets just alike enough agree in too few coordinates.
MISSED = 1e-6
#: Sets compared in one place.
BLOCK = 4000

_RANDOM = np.random.default_rng(11)
_FLIP = _RANDOM.integers(0, 2 ** 63, COORDINATES, dtype=np.uint64)
_TIMES = _RANDOM.integers(0, 2 ** 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Hashes of the runs of ``words`` words in a text's order; a shorter text is one run.

    Words are split at ASCII white space, and A-Z are lower-cased.
    """
    found = [xxhash.xxh3_64_intdigest(w) for w in text.encode("utf-8", "replace").lower().split()]
    hashes = np.array(found, dtype=np.uint64)
    width = min(words, len(hashes))
    if not width:
        return hashes
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - width + 1 + k])
    return out


def shingles(text: str, words: int) -> np.ndarray:
    """The distinct ``shingle_hashes``, ascending."""
    return np.unique(shingle_hashes(text, words))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate its number (5 bits) and the least of the set's values in its order."""
    least = _mixed((hashes[:, None] ^ _FLIP) * _TIMES).min(axis=0)
    return ((least >> np.uint64(5)) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(59))).view(np.int64)


def least_matches(percent: int) -> int:
    """The most coordinates that sets of this likeness fail to agree in with a chance of at most MISSED."""
    p, below = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        below += math.comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if below > MISSED:
            return max(n, 1)
    return COORDINATES


def sketch(signature: np.ndarray) -> bytes:
    """One byte of each coordinate: sets that agree in a coordinate agree in its byte."""
    return signature.astype(np.uint8).tobytes()


def agreeing(keys: np.ndarray, sketches: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows with equal keys whose sketches agree in ``least`` bytes.

    Equal keys follow one another. Rows that agree with the first of their key are
    linked to it and not to each other.
    """
    firsts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    sizes = np.diff(np.append(firsts, len(keys)))
    first, end = np.repeat(firsts, sizes), np.repeat(firsts + sizes, sizes)

    def alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.count_nonzero(sketches[x] == sketches[y], axis=1) >= least

    at = np.arange(len(keys))
    with_first = alike(at, first)
    a, b = [at[with_first]], [first[with_first]]
    by = 1
    while len(at := at[at + by < end[at]]):
        open_ = at[~(with_first[at] & with_first[at + by])]
        found = open_[alike(open_, open_ + by)]
        a.append(found)
        b.append(found + by)
        by += 1
    return np.concatenate(a), np.concatenate(b)


def reached(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set of its component, among those alike by ``percent``."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    root, left = np.full(len(sets), -1), np.arange(len(sets))
    marked = np.zeros(flat.max() + 1, np.int32)
    values, bounds = flat, starts
    while len(left):
        first, queue = left[0], [left[0]]
        root[first] = first
        while queue:
            at = queue.pop()
            still = root[left] < 0
            if not still.any():
                break
            if still.mean() < 0.8:  # forget those that were reached
                values = values[np.repeat(still, sizes[left])]
                left = left[still]
                bounds = np.cumsum(sizes[left]) - sizes[left]
                still = np.ones(len(left), bool)
            own = flat[starts[at]:starts[at] + sizes[at]]
            marked[own] = 1
            common = np.add.reduceat(marked[values], bounds)
            marked[own] = 0
            alike = still & (100 * common >= percent * (sizes[left] + sizes[at] - common))
            root[left[alike]] = first
            queue += left[alike].tolist()
        still = root[left] < 0
        values = values[np.repeat(still, sizes[left])]
        left = left[still]
        bounds = np.cumsum(sizes[left]) - sizes[left]
    return root


def grouped(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches in which equal keys follow one another."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            part = batch.iloc[a:b]
            if rest and rest[0][key].iloc[0] != keys[a]:
                yield pd.concat(rest)
                rest = []
            rest.append(part)
    if rest:
        yield pd.concat(rest)


def _candidates(postings: DataFrame, least: int) -> DataFrame:
    """(a, b): links that join all sets which share a posting and agree in ``least`` coordinates.

    ``postings`` has pair, set and sketch. Under a pair that more than BLOCK sets
    share, all are linked without a count.
    """
    crowded = stored(postings.groupBy("pair").agg(F.min("set").alias("head"), F.count("*").alias("n"))
                     .where(F.col("n") > BLOCK).select("pair", "head"), "crowded")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            sets = rows["set"].to_numpy()
            sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, COORDINATES)
            a, b = agreeing(rows["pair"].to_numpy(), sketches, least)
            a, b = forest(sets[a], sets[b])
            return pd.DataFrame({"a": a, "b": b})

        rest: list[pd.DataFrame] = []
        for batch in batches:
            rest.append(batch)
            if sum(map(len, rest)) >= 10 * BLOCK:
                rows = pd.concat(rest)
                # The last pair may go on in the next batch.
                last = (rows["pair"] == rows["pair"].iloc[-1]).to_numpy()
                if not last.all():
                    yield links(rows[~last])
                rest = [rows[last]]
        if sum(map(len, rest)):
            yield links(pd.concat(rest))

    counted = (postings.join(crowded, "pair", "left_anti").select("pair", "set", "sketch").repartition("pair")
               .sortWithinPartitions("pair").mapInPandas(run, "a long, b long"))
    return counted.union(postings.join(crowded, "pair").select("set", "head"))


def _full_sets(near: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``near`` with each set's hashes, from one reading of the texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                found = [shingles(t, words) for t in part["text"]]
                # A document id that stands for several texts finds its own here.
                same = [xxhash.xxh3_64_intdigest(h.tobytes()) == s % 2 ** 64 for h, s in zip(found, part["set"], strict=True)]
                yield pd.DataFrame({"component": part["component"], "set": part["set"], "hashes": [h.tobytes() for h in found]})[same]

    # Texts are moved once and not sorted, at every size.
    return stored(near.hint("shuffle_hash").join(texts, "doc_id").select("component", "set", "text")
                  .mapInPandas(run, "component long, set long, hashes binary"), "full-sets")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): each set linked to the first of its component within its block.

    ``members`` has block, set and hashes, and may have ``typical``, the set that comes first in its block.
    """
    later = F.col("set") != F.col("typical") if "typical" in members.columns else F.lit(True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = [], []
        for group in grouped(batches, "block"):
            group = group.drop_duplicates("set")
            if len(group) > 1:
                keys = group["set"].to_numpy()
                root = reached([np.frombuffer(h, np.uint64) for h in group["hashes"]], percent)
                a += keys.tolist()
                b += keys[root].tolist()
            if len(a) > 50_000:
                yield pd.DataFrame({"a": a, "b": b})
                a, b = [], []
        yield pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return (members.select("block", later.alias("later"), "set", "hashes").repartition("block").sortWithinPartitions("block", "later")
            .mapInPandas(run, "a long, b long"))


def _split(full: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links within neighbourhoods of more than BLOCK sets.

    Each block also gets the neighbourhood's most typical set, the one whose pairs
    are the most shared, so what is like it is joined across blocks. The others
    then visit every block, in parties of bounded size, and miss no link.
    """
    large = full.join(sizes.withColumn("blocks", F.ceil(F.col("n") * 2 / BLOCK)), "component")
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    numbers = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    places = F.when(F.col("set") == F.col("typical"), numbers("blocks")).otherwise(F.array(own))
    first = stored(_links(large.withColumn("at", F.explode(places)).withColumn("block", F.xxhash64("component", "at")), percent), "links")
    apart = stored(large.select("component", "set", "typical").join(first, F.col("set") == F.col("a"))
                   .where("b != typical").select("component", "set"), "apart")
    parties = apart.groupBy("component").agg(F.ceil(F.count("*") * 2 / BLOCK).alias("parties"))
    meeting = large.join(parties, "component")
    visitors = (meeting.join(apart, ["component", "set"], "left_semi").withColumn("at", F.explode(numbers("blocks")))
                .withColumn("party", F.pmod(F.xxhash64("set", F.lit(1)), F.col("parties"))))
    hosts = meeting.withColumn("at", own).withColumn("party", F.explode(numbers("parties")))
    both = visitors.select("component", "at", "party", "set", "hashes").union(hosts.select("component", "at", "party", "set", "hashes"))
    return first.union(_links(both.withColumn("block", F.xxhash64("component", "at", "party")), percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Documents are linked when their shingle sets' intersection is at least
    ``percent`` hundredths of their union, and a component's id is its least
    doc_id. Texts without words (null, empty, blank) have no shingles and stay
    alone; equal texts are always together; repeated rows return repeated rows; an
    empty table returns none.
    """
    texts = id_and_text(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                found = [shingles(t, words) for t in part["text"]]
                digests = np.array([xxhash.xxh3_64_intdigest(h.tobytes()) for h in found], np.uint64).view(np.int64)
                signatures = [signature(h) if len(h) else None for h in found]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": [len(h) for h in found], "set": digests, "signature": signatures,
                                    "sketch": [None if s is None else sketch(s) for s in signatures]})

    signed = stored(texts.mapInPandas(run, "doc_id long, n_shingles long, set long, signature array<long>, sketch binary"), "signatures")
    some = signed.where("n_shingles > 0")
    sets = some.groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    # Equal sets have equal signatures.
    posted = some.groupBy("set").agg(F.first("signature").alias("signature")).select("set", F.explode("signature").alias("pair"))
    shared = posted.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    least = least_matches(percent)
    ranked = posted.join(shared, "pair").groupBy("set").agg(
        F.sum(F.log("n")).alias("shared"), F.array_sort(F.collect_list(F.struct("n", "pair"))).alias("pairs"))
    # Pairs that nobody shares are the rarest and count first.
    length = F.lit(1 - least) + F.size("pairs")
    ranked = ranked.where(length > 0).select("set", "shared", F.slice("pairs.pair", F.lit(1), length).alias("pairs"))
    known = some.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    ranked = stored(ranked.join(known, "set"), "postings")
    near = connected(_candidates(ranked.select("set", "sketch", F.explode("pairs").alias("pair")), least))
    near = stored(near.withColumnRenamed("node", "set").join(ranked.select("set", "doc_id", "shared"), "set"), "neighbourhoods")
    sizes = near.groupBy("component").agg(F.count("*").alias("n"), F.max_by("set", F.struct("shared", "set")).alias("typical"))
    large = stored(sizes.where(F.col("n") > BLOCK), "large")
    full = _full_sets(near, texts, words)
    links = _links(full.join(large, "component", "left_anti").withColumnRenamed("component", "block"), percent)
    if large.isEmpty():  # a block is then a whole neighbourhood, and its links are final
        linked = stored(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "links")
    else:
        linked = connected(links.union(_split(full, large, percent)))
    least = (linked.join(sets.withColumnRenamed("set", "node"), "node").groupBy("component").agg(F.min("doc_id").alias("component_id")))
    known = linked.join(least, "component").select(F.col("node").alias("set"), "component_id")
    of_set = sets.join(known, "set", "left").select("set", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.join(of_set, "set").select("doc_id", "n_shingles", "component_id").union(alone)


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group, that of the least doc_id; all columns stay.

    Rows are told apart by a key of their own, so doc_ids may be repeated or null.
    Texts without words stay.
    """
    # The key is written once, since another reading could number the rows differently.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")), "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), words, percent)
    order = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    first = (groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", order.alias("order")), "row")
             .groupBy("component_id").agg(F.min("order").alias("first")).select("first.row"))
    return rows.join(first.hint("shuffle_hash"), "row", "left_semi").select("document.*")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, over runs of three words and a likeness of 85 hundredths."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
