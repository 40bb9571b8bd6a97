import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from hierforecast.llm.personal_data import KINDS, find_patterns, find_personal_data, fit_chain, labelled_sentences, scan_personal_data


def plain(text):
    """The patterns as they are defined, tried from every place."""
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    }
    return sorted((k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0]))


def test_patterns_match_their_definition():
    rng = random.Random(1)
    # Made-up numbers and addresses, and random strings of the characters that matter.
    texts = ["a@b.cc_d@e.f", "x@@y.z", "é a.b@c-d.e.f, 1.2.3.4.5.6.7.8 0300.1.2.3 00255.1.1.1 1.2.3.256", "4111 1111-1111 1111", "+49 (170) 123-4567. +1 2"]
    texts += ["".join(rng.choices("ab@.-_ +0123456789() ", k=rng.randint(5, 80))) for _ in range(3000)]
    for text in texts:
        assert sorted(find_patterns(text)) == plain(text), text


def test_long_words_take_linear_time():
    began = time.time()
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "@" * 300_000, "a@" * 300_000, "+1 " * 300_000):
        find_patterns(text)
    assert time.time() - began < 20


@pytest.fixture(scope="module")
def model():
    return fit_chain(labelled_sentences())


def test_held_out_accuracy(model):
    hits = total = false = 0
    for text, kinds in labelled_sentences(300, seed=9):
        (base, more), = find_personal_data(pa.array([text]), model)
        found = {k for k, _, _ in base + more}
        wanted = set(kinds) - {""}
        total, hits, false = total + len(wanted), hits + len(wanted & found), false + len(found - wanted)
    assert hits > 0.9 * total and false < 0.05 * 300


def test_decoding_finds_the_best_labels(model):
    rng = np.random.default_rng(1)
    lines = np.array([0, 4, 5, 8])
    scores = rng.normal(0, 3, (8, 5))
    got = model.decode(scores, lines)
    for a, b in itertools.pairwise(lines):
        value = lambda way: sum(scores[a + i, x] for i, x in enumerate(way)) + sum(model.moves[x, y] for x, y in itertools.pairwise(way))
        assert tuple(got[a:b]) == max(itertools.product(range(5), repeat=b - a), key=value)


def test_tables(spark, model):
    rows = [(1, "Write to anna at example dot com\nor a@b.de, ü", 1), (2, None, 1), (3, "", 1), (None, "1.2.3.4", 1), (1, "word " * 100_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = {(r.doc_id, r.n_email + r.n_ip): r for r in scan_personal_data(docs, model).collect()}
    assert "email:36:42" in got[1, 1].spans and got[1, 0].spans == got[2, 0].spans == got[3, 0].spans == ""
    assert got[None, 1].spans == "ip:0:7" and scan_personal_data(docs.limit(0), model).count() == 0 and KINDS[0] == "email"
