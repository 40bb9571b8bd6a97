import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hierforecast.llm.lattice import VOCABULARY, Pieces, refit, score_texts, word_log_probabilities
from hierforecast.llm.words import NON_SPACE, blocks


def make(weights):
    hashes = np.concatenate([b.hashes for b in blocks(pa.array(list(weights)), NON_SPACE)])
    order = np.argsort(hashes)
    logp = np.log(np.append(np.array(list(weights.values()))[order], np.full(256, 1e-3)))
    return Pieces(hashes[order], logp)


def plain(word, weights):
    """Sum over all segmentations, one byte string after another."""
    data = ("▁" + word).encode()
    table = {k.encode(): v for k, v in weights.items()}
    sums = [1.0] + [0.0] * len(data)
    for end in range(1, len(data) + 1):
        for start in range(end):
            part = data[start:end]
            sums[end] += sums[start] * table.get(part, 1e-3 if len(part) == 1 else 0)
    return math.log(sums[-1])


WEIGHTS = {"▁": 0.1, "a": 0.1, "b": 0.2, "ab": 0.1, "▁a": 0.05, "ba": 0.07, "abba": 0.01, "é": 0.02}


def test_sums_all_segmentations():
    words = ["a", "ab", "abba", "babab", "é", "xyz", "ab" * 30]
    got = word_log_probabilities(pa.array(words), make(WEIGHTS))
    assert np.allclose(got, [plain(w, WEIGHTS) for w in words])


def test_refitting_raises_the_likelihood(spark):
    counts = {"abab": 5, "ba": 3, "abba": 7}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    weights, last = make(WEIGHTS), -1e9
    weights.logp -= np.log(np.exp(weights.logp).sum())
    for _ in range(3):
        now = word_log_probabilities(pa.array(list(counts)), weights) @ list(counts.values())
        assert now > last
        weights, last = refit(weights, words), now


@pytest.mark.parametrize("common", [3, 500_000])
def test_scores(spark, monkeypatch, common):
    monkeypatch.setattr("hierforecast.llm.lattice.COMMON", common)
    texts = ["The cat and the dog", "the THE the", "a dog\x0band\na cat", None, "", "only held out words", "the cat"] + ["é" * 3000]
    rows = [(i, t, i in (5, 6), 1) for i, t in enumerate(texts)] + [(None, "the", False, 1), (0, texts[0], False, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, h boolean, n long")
    got = score_texts(docs, F.col("h"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).collect()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    seen = Counter(w for _, t, h, _ in rows if not h for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    expected = [(i, h, len(tokens(t)), sum(w in seen for w in tokens(t)), n, round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in tokens(t)), 6))
                for i, t, h, _ in rows]
    assert sorted([(*r[:5], round(r.base_score, 6)) for r in got], key=str) == sorted(expected, key=str)
    scores = {r.doc_id: r.score for r in got}
    assert scores[3] == scores[4] == 0 and scores[7] < scores[5] < scores[6] < 0
    assert score_texts(docs.limit(0), F.col("h"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).count() == 0
