"""Toxicity learned from made-up insults, on held-out texts."""

import numpy as np
import pytest
from llm.corpus_samples import docs, session, words

from dockflow.llm import toxicity as tx

# Made up for the test; no real insults.
INSULTS = ["blorfugic", "snargleton", "quxibrand"]


def sample(k: int, insults: list[str]) -> str:
    text = words(k, 40 + k % 50).split()
    if k % 2:
        for i in range(2):
            text[(k * 7 + 20 * i) % len(text)] = insults[(k + i) % len(insults)].title() + ","
    return " ".join(text)


@pytest.fixture(scope="module")
def model():
    return tx.fit([tx.bag(sample(k, INSULTS)) for k in range(400)], np.arange(400) % 2)


def test_held_out_texts(model):
    scores = model.scores([sample(k, INSULTS) for k in range(1000, 1200)])
    assert ((scores >= 0.5) == np.arange(200) % 2).mean() > 0.97


def test_unseen_misspellings(model):
    misspelt = ["blorfugicc", "xsnargleton", "quxibrandt"]
    scores = model.scores([sample(k, misspelt) for k in range(1000, 1200)])
    assert ((scores >= 0.5) == np.arange(200) % 2).mean() > 0.9


def test_scores_do_not_depend_on_neighbours_or_blocks(model, monkeypatch):
    texts = [sample(k, INSULTS) for k in range(20)] + ["", "12 -", "x", "é" * 50, sample(21, INSULTS) * 30]
    alone = [float(model.scores([t])[0]) for t in texts]
    assert np.allclose(model.scores(texts), alone)
    monkeypatch.setattr(tx, "_BLOCK", 97)
    assert np.allclose(model.scores(texts), alone, atol=1e-5)


def test_averages_equal_those_of_the_bag(model):
    text = sample(5, INSULTS)
    used, shares = tx.bag(text)
    z = float((model.shares[used] * shares.astype(float)).sum() / 100 + model.bias)
    assert abs(1 / (1 + np.exp(-z)) - model.scores([text])[0]) < 0.01


def test_one_class_scores_its_share(docs):
    model = tx.fit([tx.bag("a b c")] * 3, np.zeros(3), share=0.25)
    scored = tx.toxicity(docs, model).collect()
    assert len(scored) == docs.count() and all(abs(r.score - 0.25) < 1e-6 for r in scored)


def test_query_learns_outside_the_held_out_fold(tmp_path):
    spark = session()
    rows = [(k, sample(k, INSULTS)) for k in range(600)] + [(None, None), (700, None), (3, sample(3, INSULTS))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, k % 2) for k in range(600)] + [(5, 1), (6, None), (None, 1), (9999, 0)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = tx.toxicity_query(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(held_out) > 80 and np.mean([r.predicted == r.doc_id % 2 for r in held_out]) > 0.95
