"""Find personal data in texts: patterns propose spans, checks confirm them, and the words around them set a score.

Mail addresses, network addresses, card numbers and telephone numbers are kept
whenever their check passes. Bank account numbers and identity numbers look like
much else, so they also need a checksum or a telling word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import id_and_text, read_table, send_package

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "id_number")
#: The first kinds are kept by pattern and check alone.
CERTAIN = 4

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
#: A whole chain of dotted numbers is taken at once, so long digit runs are read once.
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Words that make a kind likelier when they stand within NEARBY characters, and their weight.
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank", "transfer"), "id_number": ("ssn", "social", "security", "identity"),
}
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "id_number": 0.3}
CONTEXT_WEIGHT = 0.3
NEARBY = 40
LEAST_SCORE = 0.5


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """The check of an international bank account number: letters count from A = 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for chain in DOTTED.finditer(text):
        start, parts = chain.start(), chain[0].split(".")
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in four):
                yield start, end
            start = end + 1


def _digits(text: str, pattern: re.Pattern, least: int, most: int) -> Iterator[tuple[int, int, str]]:
    for m in pattern.finditer(text):
        if m.end() - m.start() >= least:
            digits = "".join(DIGIT.findall(m[0]))
            if least <= len(digits) <= most:
                yield m.start(), m.end(), digits


def find(text: str) -> list[tuple[str, int, int, float]]:
    """Spans as (kind, start, end, score), in code points with the end exclusive, by start and then kind."""
    found = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", a, b) for a, b in _addresses(text)]
        found += [("card", a, b) for a, b, digits in _digits(text, CARD, 14, 19) if luhn(digits)]
        if "+" in text:
            found += [("phone", a, b) for a, b, _ in _digits(text, PHONE, 10, 15)]
        found += [("iban", m.start(), m.end()) for m in IBAN.finditer(text) if mod_97(m[0].replace(" ", ""))]
        found += [("id_number", m.start(), m.end()) for m in ID_NUMBER.finditer(text)]
    scored = []
    for kind, a, b in found:
        around = f"{text[max(a - NEARBY, 0):a]} {text[b:b + NEARBY]}".lower()
        near = any(re.search(rf"\b{w}", around) for w in CONTEXT[kind])
        score = min(PRIOR[kind] + CONTEXT_WEIGHT * near, 1.0)
        if score >= LEAST_SCORE or KINDS.index(kind) < CERTAIN:
            scored.append((kind, a, b, score))
    return sorted(scored, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str) -> str:
    """``text`` with each found span replaced by its kind; where spans overlap, the first names them all."""
    parts, end = [], 0
    for kind, a, b, _ in find(text):
        if a >= end:
            parts += [text[end:a], f"<{kind.upper()}>"]
        end = max(end, b)
    return "".join(parts) + text[end:] if parts else text


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end, score) of every row's whole text; null and empty texts have none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [{"kind": k, "start": a, "end": b, "score": s} for k, a, b, s in find(t)] for t in batch["text"]]})

    return id_and_text(docs).mapInPandas(
        run, "doc_id long, spans array<struct<kind: string, start: int, end: int, score: double>>")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, the spans in ``text`` replaced by their kind and ``n_chars`` counted anew; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact(t))

    send_package(docs.sparkSession)
    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _listed(spans):
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of the spans found in every document."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    certain = F.filter("spans", lambda s: s.kind.isin(*KINDS[:CERTAIN]))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:CERTAIN]]
    return found.select("doc_id", *counts, F.sha2(_listed(certain).cast("binary"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
