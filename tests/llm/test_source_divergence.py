"""Differences between sources, against a plain computation with Python's whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from llm.corpus_samples import session

from dockflow.llm import source_divergence as sd

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, top=200):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = []
    for lang in held.keys() | {g[0] for g in groups}:
        kept = [w for w, k in held[lang].items() if k >= 3]
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10 ** 9 * (count[w] + 1) // (total + len(kept)) for w in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o) for o in own if o != s]
            terms = [((p[s][w] - q[w]) ** 2 // q[w], w) for w in kept if own[s][w] and p[s][w] > q[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(out)


def documents():
    rng, rows = random.Random(5), []
    vocabulary = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)] + ["Élan", "ñandú", "ß", "日本", "🙂"]
    for k in range(240):
        text = "1 ".join(rng.choices(vocabulary, [1 / (i + 1 + k % 5) for i in range(len(vocabulary))], k=rng.randint(0, 60)))
        rows.append((text, ["en", "de", None][k % 3], f"s{rng.randrange(5)}" if k % 11 else None))
    return [*rows, (None, "en", "silent"), ("", "xx", "a"), ("once", "xx", "b"), ("THE the The", "yy", "alone"), rows[0], rows[0]]


def frame(rows):
    """With columns whose names clash with those used within."""
    return session().createDataFrame([(*r, 7, "x") for r in rows], "text string, lang string, source string, terms int, n string")


def test_equals_plain_computation(monkeypatch):
    rows = documents()
    found = sd.source_divergence(frame(rows).repartition(3)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_blocks_and_task_limits_change_nothing(monkeypatch):
    monkeypatch.setattr(sd, "BLOCK", 16)  # planned in this process
    rows = documents()
    assert sorted(map(tuple, sd.source_divergence(frame(rows), top=7).collect())) == expected(rows, 7)


def test_trees_share_equal_subtrees():
    counts = np.zeros((3, 1000), np.int64)
    counts[0, 5] = counts[1, 5] = counts[2, 900] = 4
    trees = sd.SharedTrees(counts)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2]
    assert sum(len(left) for left, _ in trees.levels) < 50


def test_empty_table():
    assert sd.source_divergence(frame([("x", "y", "z")]).where("false")).count() == 0
