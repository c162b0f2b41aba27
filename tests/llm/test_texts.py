"""Packing, token files, models, personal data, fingerprints and page texts."""

import time
import zlib

import numpy as np
import pytest
from llm.corpus_samples import COLUMNS, docs, documents, near, session, words

from dockflow.llm import fingerprints, language, packing, page_text, personal_data, quality, token_files, tokens


def ids_of(text, end):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(tokens.tokenizer_path())
    return np.array([*t.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_packed_pieces_rebuild_every_document(docs):
    pieces = packing.packed_sequences(docs.dropDuplicates(["doc_id"])).toPandas()
    for doc_id, text in {r[0]: r[1] for r in documents()}.items():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert b"".join(map(bytes, own["ids"])) == ids_of(text, 0)
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    for _, w in pieces.sort_values("offset").groupby("sequence_id"):
        used = int(w["length"].sum())
        assert w["offset"].tolist() == [0, *w["length"].cumsum()[:-1]]
        assert used == 1024 or used < 1024 and used & (used - 1) == 0


@pytest.mark.parametrize("most", [2, 50_000, 2 ** 32, 2 ** 63])
@pytest.mark.parametrize("n", [0, 1, 61, 1024, 5000])
def test_simple_8b_round_trip(n, most):
    values = np.random.default_rng(n).integers(0, most, n, dtype=np.uint64)
    assert (token_files.decode(*token_files.encode(values), n) == values).all()


def test_token_files_round_trip(docs, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path / "ids"))
    found = {}
    for r in token_files.read_token_files(files).collect():
        found.setdefault(r.doc_id, []).append(r)
    start = 0
    for doc_id, text in sorted((r[:2] for r in documents()), key=lambda r: r[0]):
        row = min(found[doc_id], key=lambda r: r.start)
        found[doc_id].remove(row)
        assert row.start == start and zlib.crc32(row.ids) == zlib.crc32(ids_of(text, 2))
        start += row.n_tokens


def test_quality_on_held_out_texts():
    good, bad = [words(k, 80) for k in range(80)], [words(k, 80).upper().replace(" ", "!! ") for k in range(80)]
    rows = [quality.features(t) for t in good + bad]
    model = quality.fit(rows[:60] + rows[80:140], np.array([1] * 60 + [0] * 60))
    scores = model.scores(rows[60:80] + rows[140:])
    assert (scores[:20] > 0.5).all() and (scores[20:] < 0.5).all()
    assert 0 <= model.scores([quality.features("")])[0] <= 1


def test_factorisation_machine_equals_the_sum_over_all_pairs():
    rng, (i, v) = np.random.default_rng(1), quality.features("some words, some more")
    width = quality.BUCKETS + quality.STATISTICS
    m = quality.FactorisationMachine(0.1, rng.normal(size=width), rng.normal(0, 0.1, (width, 3)), np.zeros(width), np.ones(width))
    z = 0.1 + sum(m.linear[a] * x for a, x in zip(i, v, strict=True))
    z += sum(m.factors[i[a]] @ m.factors[i[b]] * v[a] * v[b] for a in range(len(i)) for b in range(a))
    assert m.scores([(i, v)])[0] == pytest.approx(1 / (1 + np.exp(-z)), rel=1e-4)


def test_gradients_of_the_byte_network():
    net = language.ByteNetwork(["a", "b"])
    net.weights = [w.astype(np.float64) for w in net.weights]
    rng = np.random.default_rng(2)
    data, target = rng.integers(97, 101, (6, 3)).astype(np.uint8), np.array([0, 1, 1])

    def loss():
        p, _ = net.probabilities(data)
        return -np.log(p[:, target, np.arange(3)]).mean()

    for w, g in zip(net.weights, net.gradients(data, target), strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-3
        up = loss()
        w[at] -= 2e-3
        down = loss()
        w[at] += 1e-3
        assert g[at] == pytest.approx((up - down) / 2e-3, rel=0.02, abs=1e-6)


def test_languages_of_odd_texts():
    rows = [(k, "oui le chat est la" if k % 2 else "with the thing that was", "fr" if k % 2 else "en") for k in range(60)]
    known = session().createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.fit_language_network(known)
    odd = session().createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "the thing was"), (5, "le chat est")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.languages(odd, net).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "fr"}


def test_personal_data():
    # All of it is made up: test card and account numbers, reserved addresses.
    text = ("Mail a.b@example.com, host 10.0.0.1.2 or 999.1.1.1, card 4111 1111 1111 1111, not 4111 1111 1111 1112. "
            "Call +1 (202) 555-0143; bank GB82 WEST 1234 5698 7654 32; social security 078-05-1120")
    found = [(k, text[a:b]) for k, a, b, _ in personal_data.find(text)]
    assert found == [("email", "a.b@example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("id_number", "078-05-1120")]
    assert "4111 1111 1111 1111" not in personal_data.redact(text) and personal_data.redact("clean") == "clean"
    assert personal_data.find("1" * 50_000 + "@" * 1000) == [] == personal_data.find("")


def test_fingerprints_estimate_the_likeness():
    a = words(9, 600)
    b = near(a, 1, 30)
    terms = [dict(zip(*np.unique(fingerprints.shingle_hashes(t, 5), return_counts=True), strict=True)) for t in (a, b)]
    true = sum(min(terms[0].get(t, 0), terms[1].get(t, 0)) for t in {**terms[0], **terms[1]}) / sum(
        max(terms[0].get(t, 0), terms[1].get(t, 0)) for t in {**terms[0], **terms[1]})
    rows = session().createDataFrame([(a, b), (a, a), (a, words(10, 600)), (None, "")], "x string, y string")
    found = fingerprints.with_fingerprints(rows, {"x": "p", "y": "q"}).select(fingerprints.likeness("p", "q").alias("s")).toPandas()["s"]
    assert abs(found[0] - true) < 0.2 and found[1] == 1 == found[3] and found[2] < 0.1


PAGE = """<html><head><title>T</title><script>var x = "</p>";</script></head><body><nav><li>Menu</nav>{before}
<article><h1>Head &amp; more</h1><p><b>One  two<br>three<p class="share">Tell a friend</p><p>{own}</article>
<div class="comments"><p>First!</div><footer>&copy; site</footer>"""


def test_page_texts():
    notice = "<div>this site would like you to read all of its other pages too</div>"
    rows = [(k, f"http://a.example/{k}", PAGE.format(before=notice + f"<div>{words(k, 12)}</div>", own=f"Body {k}")) for k in range(4)]
    pages = session().createDataFrame([*rows, (9, None, None), (10, "x", ""), (11, "x", "plain &lt;text")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert found[2] == f"{words(2, 12)}\nHead & more\nOne two three\nBody 2"
    assert found[9] == found[10] == "" and found[11] == "plain <text"


def test_pages_of_broken_markup_are_read_once():
    parts = ["<script ", "<a ", '<a ">"', "<!-- ", "<b>", "<b></i>", "<b><div>x</div>", "<p class='", "</script ", "<div>", "<"]
    pages = [part * (1_000_000 // len(part)) + end for part in parts for end in ("", "'", "'>")]
    start = time.process_time()
    for page in pages:
        page_text.blocks(page)
    assert time.process_time() - start < 3 * len(pages)
    assert page_text.blocks('<p title="a>b">one<p title=">two</p>three<!-- <p>four') == [
        (page_text.OTHER, "one"), (page_text.OTHER, "two"), (page_text.OTHER, "three")]


def test_a_block_that_is_mostly_repeated_keeps_its_own_words():
    rows = [(k, f"http://a.example/{k}", f"<div>{words(70, 20)} {words(k, 9)}</div>") for k in range(3)]
    found = page_text.page_texts(session().createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: words(k, 9) for k in range(3)}


def test_what_a_site_repeats_goes_from_every_page():
    menu = "<div>Home</div><div>About us</div><div>Contact</div>"
    rows = []
    for k in range(1600):  # each notice stands on two pages of a large site
        notice = f"<p>{words(5000 + k // 2, 12)}</p>" if k < 20 else ""
        rows.append((k, f"http://large.example/{k}", f"{menu}<main>{notice}<p>Chapter {k}</p><p>{words(k, 9)}</p></main><div>All rights reserved</div>"))
    copied = f"<main><p>{words(9000, 30)}</p></main>"
    rows += [(k, f"http://small.example/{k}", copied) for k in (2000, 2001)]
    pages = session().createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert found == {k: f"Chapter {k}\n{words(k, 9)}" for k in range(1600)} | dict.fromkeys((2000, 2001), words(9000, 30))


def test_empty_tables(tmp_path):
    empty = session().createDataFrame([], COLUMNS)
    assert packing.packed_sequences(empty).count() == 0 == personal_data.personal_data(empty).count()
    files = token_files.write_token_files(empty, str(tmp_path / "ids"))
    assert token_files.read_token_files(files).count() == 0
    assert page_text.page_texts(session().createDataFrame([], "page_id long, url string, html string")).count() == 0
    labels = session().createDataFrame([], "doc_id long, quality int")
    assert quality.quality_scores(empty, quality.fit_on_labels(empty, labels)).count() == 0
    assert language.languages(empty, language.fit_language_network(empty)).count() == 0
