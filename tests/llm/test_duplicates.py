"""Near duplicates, repeated passages and benchmark leaks against brute-force versions."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from llm.corpus_samples import COLUMNS, docs, documents, near, session, words

from dockflow.llm import benchmark_leaks, components as graph, near_duplicates, repeated_passages


def components(rows, width, percent):
    sets, label = {}, {}
    for k, text, *_ in rows:
        w = (text or "").encode().lower().split()
        n = min(width, len(w))
        sets[k] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        label[k] = k
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {k: (len(sets[k]), label[k]) for k in sets}


@pytest.mark.parametrize("block", [4000, 8])
def test_near_duplicates(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # 8: neighbourhoods are split
    found = near_duplicates.near_duplicates(docs, words=3, percent=85).collect()
    expected = components(documents(), 3, 85)
    assert len(found) == len(documents())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len({c for _, c in expected.values()}) < len(expected) - 5


def test_texts_that_share_only_a_passage_form_no_neighbourhood(docs, monkeypatch):
    compared = []
    full_sets = near_duplicates._full_sets

    def counted(near, *rest):
        compared.append(near.count())
        return full_sets(near, *rest)

    monkeypatch.setattr(near_duplicates, "_full_sets", counted)
    # Each text ends with the passage that the next one begins with; one has a near copy.
    rows = [(k, f"{words(100 + k, 60)} {words(101 + k, 60)}") for k in range(60)]
    rows.append((60, near(rows[7][1], 1, 1)))
    found = near_duplicates.near_duplicates(docs.sparkSession.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: k for k in range(60)} | {60: 7}
    assert compared[0] <= 12


def test_agreeing_sets_hang_together():
    random = np.random.default_rng(3)
    keys = np.repeat(np.arange(60), random.integers(1, 30, 60))
    kinds = random.integers(0, 256, (4, near_duplicates.COORDINATES), dtype=np.uint8)
    sketches = kinds[random.integers(0, 4, len(keys))]
    changed = random.random(sketches.shape) < 0.3
    sketches[changed] = random.integers(0, 256, changed.sum(), dtype=np.uint8)
    pairs = [(a, b) for a, b in combinations(range(len(keys)), 2) if keys[a] == keys[b] and (sketches[a] == sketches[b]).sum() >= 16]
    a, b = near_duplicates.agreeing(keys, sketches, 16)
    assert {(min(x), max(x)) for x in zip(a.tolist(), b.tolist(), strict=True) if x[0] != x[1]} <= set(pairs)
    expected = graph.forest(*np.array(pairs).T)
    assert [x.tolist() for x in graph.forest(a, b)] == [x.tolist() for x in expected]


def test_one_row_of_each_group_stays():
    copied, own = words(20, 60), words(21, 60)
    rows = [(5, copied, "a"), (5, copied, "a"), (5, own, "b"), (3, near(copied, 1, 1), "c"), (None, copied, "d"),
            *[(None, words(22, 60), "e")] * 2, (8, None, "f"), (9, "", "g")]
    texts = session().createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    found = near_duplicates.without_near_duplicates(texts)
    assert found.columns == texts.columns
    assert sorted(r.row for r in found.collect()) == ["b", "c", "e", "f", "g"]


@pytest.mark.parametrize("together", [1_000_000, 4])
def test_connected(docs, monkeypatch, together):
    monkeypatch.setattr(graph, "TOGETHER", together)  # 4: no task can hold a component
    chain, star = [(k, k + 1) for k in range(100, 160)], [(9, k) for k in range(10, 40)]
    links = [*chain, *star, *star, (7, 7), (3, 2), (2, 3), (-5, 3)]
    found = graph.connected(docs.sparkSession.createDataFrame(links, "a long, b long").repartition(7)).collect()
    expected = {k: 100 for k in range(100, 161)} | {k: 9 for k in range(9, 40)} | {-5: -5, 2: -5, 3: -5}
    assert sorted(map(tuple, found)) == sorted(expected.items())
    assert graph.connected(docs.sparkSession.createDataFrame([], "a long, b long")).isEmpty()


def left_over(rows, length):
    seen = Counter()
    raw = [(k, (t or "").encode()) for k, t, *_ in rows]
    for _, b in raw:
        seen.update(b[i:i + length] for i in range(len(b) - length + 1))
    out = []
    for k, b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((k, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    return sorted(out)


@pytest.mark.parametrize("group", [20_000, 5])
def test_repeated_passages(docs, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)  # 5: stretches around one anchor are divided
    small = docs.where("coalesce(length(text), 0) < 20000")
    found = repeated_passages.without_repeats(small).collect()
    expected = left_over([r for r in documents() if len(r[1] or "") < 20_000], 400)
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == expected
    assert sum(len(b) for _, b in expected) < sum(len((r[1] or "").encode()) for r in documents())


def test_benchmark_leaks():
    item = words(50, 30)
    rows = [(1, f"{words(51, 40)} {item.upper()} {words(52, 9)}"), (2, f"{words(53, 5)} {near(item, 1, 3)}"), (3, words(54, 500)),
            (4, None), (5, ""), (6, " ".join(item.split()[:5])), (1, item)]
    texts = session().createDataFrame(rows, "doc_id long, text string")
    benchmark = session().createDataFrame([(7, item), (7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = benchmark_leaks.leaks(texts, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(texts, benchmark).collect()) == [3, 4, 5, 6]


def test_benchmark_leaks_wherever_words_are_replaced():
    rows, items, expected = [], [], set()
    for n in [*range(1, 15), 20]:
        item = [f"item{n}word{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        stretch = min(n, 13)
        most = stretch - -(-stretch * 80 // 100)
        for gone in [*combinations(range(stretch), most), *([range(0, stretch, 2)] if n > 2 else [])]:
            text = " ".join("other" if k in gone or k >= stretch else w for k, w in enumerate(item))
            if len(gone) == most:
                expected |= {(len(rows), n), (len(rows) + 1, n)}
            rows += [(len(rows), f"before it {text} after it"), (len(rows) + 1, text.removeprefix("other ").removesuffix(" other"))]
    texts = session().createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = benchmark_leaks.leaks(texts, session().createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_empty_tables():
    empty = session().createDataFrame([], COLUMNS)
    benchmark = session().createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_passages.without_repeats(empty).count() == 0
    assert benchmark_leaks.leaks(empty, benchmark).count() == 0


def test_benchmark_leaks_in_texts_that_repeat_words():
    passage = words(7, 40)
    texts = {1: "again " * 100_000, 2: "to and fro " * 3_000, 3: f"{'again ' * 9000}{passage} {'again ' * 9000}", 4: "again other " * 6,
             5: f"{words(8, 5000)} {passage}"}
    items = {1: "again " * 200, 2: "to and fro " * 20, 3: passage}
    spark = session()
    found = benchmark_leaks.leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                  spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 13, 13), (2, 2, 13, 13), (3, 1, 13, 13), (3, 3, 13, 13), (5, 3, 13, 13)]
