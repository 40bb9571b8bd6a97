import random

import pytest
from pyspark.sql import functions as F

from hierforecast.llm.packing import END, best_fit, pack_documents


def test_best_fit_places_everything_once():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 1000) for _ in range(3000)), reverse=True)
    packed = best_fit(sizes, (256, 512, 1024))
    assert sorted(p for _, held in packed for p in held) == list(range(3000))
    for length, held in packed:
        used = sum(sizes[p] for p in held)
        assert used <= length and not any(used <= n < length for n in (256, 512, 1024))
    assert sum(sizes) > 0.97 * sum(length for length, _ in packed)


def test_opens_the_cheapest_length():
    # With much left to pack, the largest length is cheapest for each token; for a last small piece the smallest is.
    assert [n for n, _ in best_fit([60] * 16, (64, 1024), 8)] == [1024]
    assert best_fit([1000, 60], (64, 1024), 8) == [(1024, [0]), (64, [1])]
    assert best_fit([], (64,)) == []


@pytest.mark.parametrize("task_chars", [1000, 10_000_000])
def test_texts_can_be_read_back(spark, task_chars):
    texts = {i: "äb€ " * (i * i % 97) for i in range(200)} | {200: None, 201: "", 202: "long " * 5000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, pieces string")
    rows = pack_documents(docs, (64, 256, 1024), task_chars).collect()
    found = {}
    for r in rows:
        assert len(r.text) == r.used <= r.length and r.length in (64, 256, 1024)
        at = 0
        for p in r.pieces:
            found.setdefault(p.doc_id, {})[p.start] = r.text[at:at + p.stop - p.start]
            at += p.stop - p.start
    assert {i: "".join(t for _, t in sorted(pieces.items())) for i, pieces in found.items()} == {i: (t or "") + END for i, t in texts.items()}
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert pack_documents(docs).agg(F.sum("used")).first()[0] == 6
    assert pack_documents(docs.limit(0)).count() == 0
