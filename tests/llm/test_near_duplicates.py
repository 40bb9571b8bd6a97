from collections import Counter

import numpy as np
import pytest

from hierforecast.llm.graph import connected_components
from hierforecast.llm.near_duplicates import drop_near_duplicates, near_duplicates, signatures


def bag(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / sum((a | b).values()) if a and b else 0


def classes(rows):
    """Smallest id of each row's connected group, by comparing all pairs."""
    bags, label = [bag(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similarity(bags[i], bags[j]) >= 0.8 and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    groups = {x: [rows[i][0] for i in range(len(rows)) if label[i] == x] for x in label}
    return sorted((str(r[0]), str(min([g for g in groups[x] if g is not None], default=None)), len(groups[x])) for r, x in zip(rows, label, strict=True))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    text = lambda n: [f"w{x}" for x in rng.integers(0, 5000, n)]
    out, base = [], text(150)
    for i in range(40):  # a large group of near copies, each with a word or two of its own
        copy = list(base)
        for at in rng.integers(0, 150, i % 4):
            copy[at] = f"own{i}"
        out.append(" ".join(copy))
    for n in (3, 20, 60, 400):
        words = text(n)
        out += [" ".join(words), " ".join(words[:-1] + ["last"]), " ".join(words[:n // 2] + text(n // 2))]
    out += ["a b c d e f " * 30, "a b c d e f " * 40, "a b c d e f " * 10, None, "", "...", None, "one", "One!", "two"]
    rows = [(i, t) for i, t in enumerate(out)]
    return rows + [rows[0], rows[-1], (None, "nobody else says this"), (None, out[41])]


def test_classes_match_all_pairs(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bag int").repartition(4)
    got = near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.class_size) for r in got) == classes([(i, (t or "").replace("!", "").replace("...", "")) for i, t in rows])


def test_links_away_from_the_middle_of_a_crowd(spark):
    """Copies too far from the typical text can still be linked to each other: by rare edits, or as parts of the text."""
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(150)]

    def edited(places, word):
        return " ".join(word if i in places else w for i, w in enumerate(base))

    rows = [edited(set(rng.integers(0, 150, i % 6).tolist()), f"x{i}") for i in range(70)]
    rows += [edited({10, 40, 70, 100, 130, *extra}, "same") for extra in ((), (20,), (21,), (120,))]
    rows += [" ".join(base[:n]) for n in (60, 70, 85, 100, 118)]
    rows = list(enumerate(rows))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.class_size) for r in got) == classes(rows)


def test_one_document_of_each_class_stays(spark, rows):
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, bag int").repartition(4)
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = {(c, n) for _, c, n in classes([(i, (t or "").replace("!", "").replace("...", "")) for i, t in rows])}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(c for c, _ in expected)


def test_classes_without_an_id_of_their_own_each_keep_a_document(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("a")), (None, text("b")), (None, text("b") + " end"), (1, text("c")), (2, text("c")), (1, text("d")), (3, text("d"))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((str(r.doc_id), r.text[0]) for r in kept) == [("1", "c"), ("1", "d"), ("None", "a"), ("None", "b")]


def test_registers_estimate_the_weighted_similarity():
    rng = np.random.default_rng(1)
    shingle = rng.integers(1, 1 << 60, 300).astype(np.uint64)
    one, two = rng.integers(0, 12, 300), rng.integers(0, 12, 300)
    text = np.repeat([0, 1], 300)
    keep = np.r_[one, two] > 0
    sig = signatures(text[keep], np.r_[shingle, shingle][keep], np.r_[one, two][keep], 2, 4000)
    assert abs((sig[0] == sig[1]).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.04


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 101), (101, 100), (7, 7), (50, 50), (None, 3)] + [(200, i) for i in range(201, 240)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 100, 101: 100} | {i: 200 for i in range(200, 240)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
