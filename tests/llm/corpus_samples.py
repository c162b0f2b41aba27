"""Small made-up documents for the corpus operators: odd rows, copies, near copies and shared passages."""

import random

import pytest

from dockflow.session import build_session

COLUMNS = "doc_id long, text string, lang string, start long, component long"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def near(text: str, seed: int, changes: int) -> str:
    rng, parts = random.Random(seed), text.split()
    for _ in range(changes):
        parts[rng.randrange(len(parts))] = f"new{rng.randrange(1000)}"
    return " ".join(parts)


def documents() -> list[tuple]:
    """(doc_id, text) and columns whose names clash with those of results."""
    base, passage = words(1, 200), words(2, 90)
    texts = [None, "", " \n\t ", "a", "One two", base, base, *(near(base, k, k % 7) for k in range(40)),
             *(f"{words(100 + k, 30 + k)} {passage} {words(200 + k, 20)}" for k in range(12)),
             "de " * 3000, "xyz " * 700 + passage, "é🙂 " * 300, words(3, 20_000), words(3, 20_000)[:-9] + "end", words(4, 50)]
    rows = [(k, t, "en", 1, 1) for k, t in enumerate(texts)]
    return [*rows, rows[5], rows[0]]  # repeated rows


def session():
    s = build_session("local[4]", **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="module")
def docs():
    return session().createDataFrame(documents(), COLUMNS).repartition(3)
