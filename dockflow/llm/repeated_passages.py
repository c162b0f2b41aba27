"""Remove byte strings that also stand elsewhere in the corpus, by a column-wise suffix construction.

Every window of LENGTH bytes has an anchor, the run of ANCHOR bytes in it with the
least hash, so equal windows have equal anchors at the same place. Consecutive
windows with one anchor form a stretch. Stretches are counted by anchor and
content: one that occurs again is repeated as a whole, and one whose anchor stands
nowhere else is unique. Only different stretches around the same anchor are
compared byte by byte.

For that they are aligned at the anchor, and a collection's Burrows-Wheeler order
is built one column at a time: each round inserts the next byte of every stretch,
re-sorts the order by it, and updates how long each stretch agrees with its
neighbour. A window is repeated when that common part reaches LENGTH.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import id_and_text, read_table, stored

LENGTH = 400
ANCHOR = 32
#: Bytes of text whose anchors are sought together.
TOGETHER = 2_000_000
#: Stretches that share an anchor and are compared in one place; more are divided first.
GROUP = 20_000
#: Stretches whose order is built together.
COLLECTION = 8_000


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each position on."""
    h, width, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < ANCHOR:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % 2 ** 64, 2 * width
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def stretches(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows of ``data``: the stretches' starts, numbers of windows, anchors' positions and anchors' hashes."""
    hashes, windows = _hashes(data), len(data) - length + 1
    # The leftmost of equal anchors counts: positions fill the low bits.
    least = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - ANCHOR + 1, 1
    while width < span:
        by = min(width, span - width)
        least = np.minimum(least[:-by], least[by:])
        width += by
    anchor = (least[:windows] & np.uint64(0xFFFFFF)).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    at = anchor[starts]
    return starts, np.diff(np.append(starts, windows)), at, hashes[at]


def repeated_windows(group: np.ndarray, left: np.ndarray, data: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each stretch, which of its windows also stand in another stretch of its group.

    ``group`` is ascending, and ``left`` says how many bytes stand before the anchor.
    """
    m = len(data)
    sizes = np.array([len(x) for x in data])
    before = int(left.max())
    first, width = before - left, int((before - left + sizes).max())
    # One column per place relative to the anchor; 256 where a stretch has no byte.
    columns = np.full((width, m), 256, np.int16)
    for k, x in enumerate(data):
        columns[first[k]:first[k] + len(x), k] = np.frombuffer(x, np.uint8)
    found = np.zeros((width, m), bool)
    order = np.arange(m)
    since = np.zeros(m, np.int64)  # the column from which on each agrees with the one before it in the order
    base = group.astype(np.int64) * 512
    for c in range(width):
        key = (base + columns[c])[order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        same = np.concatenate([[False], (key[1:] == key[:-1]) & (key[1:] % 512 != 256)])
        new = np.full(m, c + 1)
        if same.any():
            at = np.flatnonzero(same)
            pairs = np.stack([moved[at - 1] + 1, moved[at] + 1], axis=1).ravel()
            new[at] = np.maximum.reduceat(np.append(since, 0), pairs)[::2]
        order, since = order[moved], new
        if c >= length - 1:
            long = (c + 1 - since >= length) & same
            long[:-1] |= long[1:]
            found[c - length + 1, order[long]] = True
    return [found[first[k]:first[k] + sizes[k] - length + 1, k] for k in range(m)]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _occurrences(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of all texts; one that a text repeats is one row that counts its copies and lists their starts."""
    names = ["doc_id", "anchor", "content", "start", "windows", "lead", "copies", "starts"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist(), strict=True):
                raw = text.encode("utf-8", "replace")
                known: dict[tuple[int, int], list] = {}
                # Parts of a very long text overlap by a window less one byte, so no window is lost.
                for at in range(0, len(raw) - length + 1, TOGETHER):
                    part = memoryview(raw)[at:at + TOGETHER + length - 1]
                    found = stretches(np.frombuffer(part, np.uint8), length)
                    for s, n, a, h in zip(found[0].tolist(), found[1].tolist(), found[2].tolist(),
                                          found[3].view(np.int64).tolist(), strict=True):
                        content = xxhash.xxh3_64_intdigest(part[s:s + n + length - 1]) - 2 ** 63
                        seen = known.get((h, content))
                        if seen is None:
                            known[h, content] = [s + at, n, a - s, None]
                        elif seen[3] is None:
                            seen[3] = [seen[0], s + at]
                        else:
                            seen[3].append(s + at)
                rows += [(doc_id, h, c, s, n, lead, len(all_) if all_ else 1, all_) for (h, c), (s, n, lead, all_) in known.items()]
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    return texts.mapInPandas(run, "doc_id long, anchor long, content long, start int, windows int, lead int, "
                                  "copies int, starts array<int>")


def _pieces(texts: DataFrame, classes: DataFrame, length: int) -> DataFrame:
    """The bytes of one stretch per anchor and content, for anchors with several contents."""
    several = classes.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = (classes.join(several, "anchor").select("place.*", "anchor", (F.col("copies") == 1).alias("sole"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "lead", "anchor", "sole")).alias("wanted")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                raw = r.text.encode("utf-8", "replace")
                yield pd.DataFrame([(w["anchor"], r.doc_id, w["start"], w["lead"], length, w["sole"],
                                     raw[w["start"]:w["start"] + w["windows"] + length - 1]) for w in r.wanted],
                                   columns=["anchor", "doc_id", "start", "lead", "span", "sole", "data"])

    return stored(texts.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "wanted").mapInPandas(
        cut, "anchor long, doc_id long, start int, lead int, span int, sole boolean, data binary"), "stretches")


def _crowded(pieces: DataFrame) -> DataFrame:
    return stored(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > GROUP).select("anchor"), "crowded")


def _halved(pieces: DataFrame, length: int) -> DataFrame:
    """Divide stretches by where their windows start relative to the anchor.

    The windows of a half have more bytes in common than all of them. Those bytes'
    hash becomes the anchor, which tells a frequent line apart by what surrounds it.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                half, windows, at = r.span // 2, len(r.data) - length + 1, 0
                while at < windows:
                    place = (at - r.lead) // half
                    until = min((place + 1) * half + r.lead, windows)
                    common = r.data[(place + 1) * half - 1 + r.lead:place * half + r.lead + length]
                    anchor = xxhash.xxh3_64_intdigest(common, seed=(r.anchor + place) % 2 ** 64) - 2 ** 63
                    rows.append((anchor, r.doc_id, r.start + at, r.lead - at, half, r.sole, r.data[at:until + length - 1]))
                    at = until
            yield pd.DataFrame(rows, columns=list(batch.columns))

    return stored(pieces.mapInPandas(run, pieces.schema), "stretches")


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, until) of the repeated windows of stretches that occur once."""
    names = ["doc_id", "start", "until"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        held = 0

        def found(group: pd.DataFrame) -> pd.DataFrame:
            _, number, count = np.unique(group["anchor"].to_numpy(), return_inverse=True, return_counts=True)
            group, number = group[count[number] > 1], number[count[number] > 1]
            if not len(group):
                return pd.DataFrame(columns=names)
            flags = repeated_windows(number, group["lead"].to_numpy(), group["data"].tolist(), length)
            return pd.DataFrame([(d, s + a, s + b) for d, s, sole, f in zip(
                group["doc_id"].tolist(), group["start"].tolist(), group["sole"].tolist(), flags, strict=True)
                if sole for a, b in _runs(f)], columns=names)

        for batch in batches:
            rest.append(batch)
            held += len(batch)
            if held >= COLLECTION:
                group = pd.concat(rest)
                # The last anchor may go on in the next batch.
                last = group["anchor"] == group["anchor"].iloc[-1]
                yield found(group[~last])
                rest, held = [group[last]], int(last.sum())
        if held:
            yield found(pd.concat(rest))

    return (pieces.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(run, "doc_id long, start int, until int"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, until) of the windows, by their first byte, that also start anywhere else; spans may overlap."""
    seen = stored(_occurrences(texts, length), "occurrences")
    classes = stored(seen.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "start", "windows", "lead")).alias("place")), "contents")
    again = classes.where("copies > 1").select("anchor", "content")
    starts = F.explode(F.coalesce("starts", F.array("start")))
    spans = (seen.join(again, ["anchor", "content"]).select("doc_id", "windows", starts.alias("start"))
             .select("doc_id", "start", (F.col("start") + F.col("windows")).alias("until")))
    pieces = _pieces(texts, classes, length)
    while not (crowded := _crowded(pieces)).isEmpty():
        spans = spans.union(_compared(pieces.join(crowded, "anchor", "left_anti"), length))
        pieces = pieces.join(crowded, "anchor").select(pieces.columns)
        # Where a single window is left of each, all that share the anchor are equal.
        spans = spans.union(pieces.where("span = 1 and sole").select("doc_id", "start", F.expr("start + 1").alias("until")))
        pieces = _halved(pieces.where("span > 1"), length)
    return spans.union(_compared(pieces, length))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, removed (spans of bytes) and kept (the bytes left) of every row's text as UTF-8.

    A byte goes if a string of ``length`` bytes covers it that also starts anywhere
    else in ``docs``, in the same text or another; all copies go. Strings are judged
    on the input. Null text is empty; shorter texts stay whole; so do rows without
    an id. A repeated row repeats its text, so both lose it.
    """
    texts = id_and_text(docs)
    spans = stored(repeated_spans(texts, length), "spans").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "until")).alias("spans"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                for doc_id, text, found in batch.iloc[at:at + 1000][["doc_id", "text", "spans"]].itertuples(index=False):
                    raw, removed = text.encode("utf-8", "replace"), []
                    for a, b in sorted((x["start"], x["until"] + length - 1) for x in (found if found is not None else ())):
                        if removed and a <= removed[-1][1]:
                            removed[-1][1] = max(b, removed[-1][1])
                        else:
                            removed.append([a, b])
                    ends = [0, *(x for span in removed for x in span), len(raw)]
                    kept = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
                    rows.append((doc_id, len(raw), [{"start": a, "until": b} for a, b in removed], kept))
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInPandas(
        run, "doc_id long, n_bytes long, removed array<struct<start: int, until: int>>, kept binary")


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that stand anywhere else."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        # Characters that lost some of their bytes are replaced.
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))
