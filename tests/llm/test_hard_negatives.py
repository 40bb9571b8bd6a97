"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hierforecast.llm import hard_negatives as hn


def brute_force(ids, labels, x, anchors, positives, negatives, window):
    out = set()
    for a in anchors:
        ranked = sorted((-int(s), int(i), int(label)) for s, i, label in zip(x @ x[a], ids, labels, strict=True))
        liked = [(-s, i) for s, i, label in ranked if label == labels[a] and i != ids[a]][:positives]
        for score, positive in liked:
            fits = [(i, -s) for s, i, label in ranked if label != labels[a] and window[0] * score <= -100 * s <= window[1] * score][:negatives]
            out.update((int(ids[a]), positive, rank + 1, i, score, s) for rank, (i, s) in enumerate(fits))
    return out


@pytest.mark.parametrize("n,width,labels,step", [(3000, 8, 4, 50), (700, 3, 3, 7), (400, 2, 1, 9)])
def test_equals_all_pairs(spark, monkeypatch, n, width, labels, step):
    rng = np.random.default_rng(n)
    x = rng.normal(0, 0.3, (n, width))
    x[: n // 3] = x[0]  # a third of the vectors are equal
    x[-20:] *= 0
    label = rng.integers(0, labels, n)
    rows = [(i, int(k), v.tolist(), "x", 1) for i, (k, v) in enumerate(zip(label, x, strict=True))]
    rows += [(n, None, [0.1] * width, "x", 1), (n + 1, 1, None, "x", 1), (n + 2, 1, [float("nan")] * width, "x", 1), (None, 1, [0.1] * width, "x", 1),
             (n + 3, 1, [None] * width, "x", 1), (n + 4, 1, [float("inf")] * width, "x", 1), (n + 5, 1, [], "x", 1)]
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 40)
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, x string, rank int")
    found = hn.hard_negatives(df, F.col("vec_id") % step == 0).collect()
    whole = np.floor(x * 256)
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(np.arange(n), label, whole, range(0, n, step), 5, 10, (30, 90))


def test_without_rows_or_anchors(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert hn.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(1, 1, [0.5])], schema), F.lit(False)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(1, 1, [0.5])], schema), F.lit(True)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_hundredth_embedding(spark, data_dir, name):
    found = hn.mined_embeddings(spark, f"{data_dir}/{name}")
    rows = spark.read.parquet(f"{data_dir}/{name}/embeddings.parquet").toPandas()
    rows = rows[rows["label"].notna() & rows["embedding"].map(lambda v: v is not None and np.isfinite(np.array(v, float)).all())]
    label = np.where(rows["vec_id"] % 7 == 0, (rows["label"] + 1) % 10, rows["label"]).astype(int)
    x = np.floor(np.stack(rows["embedding"]).astype(float) * 256)
    anchors = np.flatnonzero(rows["vec_id"] % 100 == 0)
    assert set(map(tuple, found.collect())) == brute_force(rows["vec_id"].to_numpy(), label, x, anchors, 5, 10, (30, 90))
