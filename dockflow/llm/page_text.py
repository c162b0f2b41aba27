"""The main text of web pages, by their structure and by what a site repeats.

Pages are cut into blocks of text. Markup that says more is believed: what it marks
as a menu, footer, advert and the like never stays, and an article stays whole, even
if other pages quote it. All other blocks are open: they stay unless the site repeats
them. For that, the runs of words in open blocks are counted over all pages of a site,
however many it has.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table, send_package, stored
from dockflow.llm.near_duplicates import shingle_hashes

#: Words of a run that counts as long. In shorter blocks the borders around them count as words.
RUN = 8
#: The part of a longer block's words that such runs have to cover.
COVERED = 0.5
#: Stand for the border of a block and for what lies beyond a row of open blocks.
BORDER, BEYOND = "\x02", "\x01"

ARTICLE, FRAME, MAIN, OTHER = 0, 1, 2, 3
OPEN = (MAIN, OTHER)

#: A comment's beginning, a tag, or a declaration. A quote that is never closed counts as any other character, so
#: in text that ends with ">" whatever begins like a tag is one, and no part of a page is read again and again.
MARKUP = re.compile(
    r"<(?:(?P<comment>!--)"
    r"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|[/!?][^>]*>)", re.I)
#: What ends a comment, and elements whose content is no text of the page.
ENDS = {"!--": re.compile("-->")} | {
    tag: re.compile(rf"</{tag}\s*>", re.I)
    for tag in ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe")}
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|\Z)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
FRAMES = frozenset("nav footer aside form button select dialog menu head".split())
#: Words in an element's class, id or role that mark it as not part of the text.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disclaimer footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())


def blocks(page: str) -> list[tuple[int, str]]:
    """(ARTICLE, FRAME, MAIN or OTHER, text) of each block in page order; white space is single, references are decoded."""
    found: list[tuple[int, str]] = []
    open_: list[tuple[str, int, int]] = []  # elements, what their text counts as, and the place of the block they are in
    opened: Counter[str] = Counter()
    state, parts, at = OTHER, [], 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((state, text))
        parts.clear()

    def close_element(k: int) -> None:
        for name, _, _ in open_[k:]:
            opened[name] -= 1
        del open_[k:]

    last = page.rfind(">") + 1
    while m := MARKUP.search(page, at, last):
        parts.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        skipped = ENDS.get(m["comment"] or ("" if m["end"] else tag))
        if skipped:
            end = skipped.search(page, at)
            at = end.end() if end else len(page)
            continue
        if not tag:
            continue
        if tag in VOID:
            if tag == "br":
                parts.append(" ")
            elif tag == "hr":
                close()
            continue
        if tag not in INLINE:
            close()
        if m["end"]:
            if opened[tag]:
                close_element(next(k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == tag))
        else:
            if tag not in INLINE and open_ and open_[-1][2] >= 0:  # a new block ends an open paragraph, and an item the one before it
                name = open_[open_[-1][2]][0]
                if name == "p" or name == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    close_element(open_[-1][2])
            now = open_[-1][1] if open_ else OTHER
            rest = m["rest"]
            if now != FRAME:
                names = {w for x in NAMED.findall(rest) for w in re.split(r"[^a-z]+", "".join(x).lower())} if "=" in rest else set()
                if tag in FRAMES or tag == "header" and now == OTHER or names & FRAME_NAMES or HIDDEN.search(rest):
                    now = FRAME
                elif tag == "article":
                    now = ARTICLE
                elif now == OTHER and (tag == "main" or "main" in names):
                    now = MAIN
            if not rest.endswith("/"):
                block = len(open_) if tag not in INLINE else open_[-1][2] if open_ else -1
                open_.append((tag, now, block))
                opened[tag] += 1
        # Text counts as what its block is, unless an element within the line is set apart.
        now = open_[-1][1] if open_ else OTHER
        if now != state:
            close()
            state = now
    parts.append(page[at:].partition("<!--")[0])
    close()
    return found


def open_runs(found: list[tuple[int, str]], site: str) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Hashes of all runs of a page's open blocks, and (block, start, end) of each such block's words among them."""
    words, places = [], []
    for is_open, row in groupby(enumerate(found), lambda b: b[1][0] in OPEN):
        if is_open:
            words += [BEYOND] * RUN + [BORDER]
            for k, (_, text) in row:
                own = text.split()
                places.append((k, len(words), len(words) + len(own)))
                words += [*own, BORDER]
            words += [BEYOND] * RUN
    return shingle_hashes(" ".join(words), RUN) ^ np.uint64(xxhash.xxh3_64_intdigest(site.encode())), places


def holding(start: int, end: int) -> slice:
    """The runs that tell whether a block is repeated: those within it, or those that hold a shorter one with its borders."""
    if end - start >= RUN:
        return slice(start, end - RUN + 1)
    first, last = sorted((end + 1 - RUN, start - 1))
    return slice(first, last + 1)


def own_text(text: str, runs: np.ndarray) -> str:
    """What is left of a block, from which of its ``holding`` runs are repeated.

    A short block goes as a whole. Of a longer one that is mostly repeated, the words outside such runs stay.
    """
    words = text.split()
    if len(words) < RUN:
        return "" if runs.any() else text
    covered = np.convolve(runs, np.ones(RUN, int)) > 0
    return text if covered.mean() < COVERED else " ".join(w for w, gone in zip(words, covered, strict=True) if not gone)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Null and empty pages give an empty text. Pages without a host form one site.
    Pages of equal text count as one, so a page with two addresses keeps its text.
    Repeated rows return repeated rows, an empty table returns none, and other columns are not read.
    """
    send_package(pages.sparkSession)
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                out = []
                for row, page_id, url, page, site in batch.iloc[at:at + 1000].itertuples(index=False):
                    found = blocks(page)
                    text = "\n".join(t for kind, t in found if kind != FRAME)
                    if any(kind in OPEN for kind, _ in found):
                        hashes, places = open_runs(found, site)
                        runs = np.unique(np.concatenate([hashes[holding(a, b)] for _, a, b in places])).view(np.int64)
                        kinds, texts = [kind for kind, _ in found], ["" if kind == FRAME else t for kind, t in found]
                        out.append((row, page_id, url, site, None, xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1, runs, kinds, texts))
                    else:
                        out.append((row, page_id, url, site, text, None, None, None, None))
                names = ["row", "page_id", "url", "host", "text", "digest", "runs", "kinds", "texts"]
                yield pd.DataFrame(out, columns=names).astype({"page_id": "Int64", "digest": "Int64"})

    parsed = stored(rows.mapInPandas(parse, "row long, page_id long, url string, host string, text string, digest long, "
                                            "runs array<long>, kinds array<int>, texts array<string>"), "parsed-pages")
    undecided = parsed.where("runs IS NOT NULL")
    runs = undecided.select("row", "digest", F.explode("runs").alias("run"))
    repeated = runs.groupBy("run").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a != b").select("run")
    of_page = runs.select("row", "run").join(repeated, "run").groupBy("row").agg(F.collect_list("run").alias("repeated"))

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for site, kinds, own, several in zip(batch["host"], batch["kinds"], batch["texts"], batch["repeated"], strict=True):
                found = list(zip(kinds, own, strict=True))
                hashes, places = open_runs(found, site)
                again = np.isin(hashes.view(np.int64), np.array([] if several is None else several, np.int64))
                left = {k: own_text(found[k][1], again[holding(a, b)]) for k, a, b in places}
                texts.append("\n".join(t for k, (kind, own) in enumerate(found) if kind != FRAME and (t := left.get(k, own))))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    decided = (undecided.join(of_page, "row", "left").select("page_id", "url", "host", "kinds", "texts", "repeated")
               .mapInPandas(decide, "page_id long, url string, text string"))
    return parsed.where("runs IS NULL").select("page_id", "url", "text").union(decided)


def page_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    return page_texts(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
