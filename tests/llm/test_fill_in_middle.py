"""Texts rearranged to fill in the middle, against a plain tokenisation."""

import hashlib
import re

import numpy as np
import pytest
from llm.corpus_samples import COLUMNS, docs, documents, session

from dockflow.llm import fill_in_middle as fim

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text):
    text = text or ""
    parts = TOKEN.findall(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(parts) + 1), h2 % (len(parts) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, len(parts), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    form = "spm" if h4 % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(parts), form, len(prefix), len(middle), sha(out), sha(text)


def test_query_equals_plain_tokenisation(tmp_path):
    odd = ["<P>", "a<S>b", "x < P > y", "<", "ab\r\n\x00cd", "Ünïcode 🙂🙂 wörter", "A1b2", "<<P", "  x"]
    rows = documents() + [(1000 + k, t, "en", 1, 1) for k, t in enumerate(odd * 30)]
    session().createDataFrame(rows, COLUMNS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in fim.fill_in_middle_query(session(), str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted((expected(r[0], r[1]) for r in rows), key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_wavelet_matrix_ranks_equal_counts():
    symbols = np.random.default_rng(3).integers(0, 8, 1000).astype(np.uint8)
    matrix = fim.WaveletMatrix(symbols, 3)
    positions = np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    for s in range(8):
        assert matrix.rank(s, positions).tolist() == [int((symbols[:p] == s).sum()) for p in positions]


def test_cuts_before_words_only(docs):
    texts = ["", "12 one, two;three", "...", "word", "a b"]
    bounds = fim.Boundaries(texts, "words")
    assert bounds.units.tolist() == [0, 3, 0, 1, 2]
    assert bounds.cut_after(np.array([0, 1, 0, 1, 1])).tolist() == [0, 8, 0, 4, 2]


def test_null_ids_and_empty_tables():
    spark = session()
    rows = fim.fill_in_middle(spark.createDataFrame([(None, "ab cd"), (None, "ab cd")], "doc_id long, text string")).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].doc_id is None
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent, forms", [(0, {"plain"}), (100, {"plain", "psm", "spm"})])
def test_share_of_rearranged_documents(docs, percent, forms):
    assert {r.form for r in fim.fill_in_middle(docs, percent=percent).collect()} == forms
