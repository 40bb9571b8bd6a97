import re
from hashlib import sha256

import pytest

from hierforecast.llm.positional_index import benchmark_contamination, drop_contaminated, find_contamination

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
DOCS = [(1, f"Intro. {PASSAGE.upper()} outro"), (2, None), (3, ""), (4, "the the the " * 40), (5, PASSAGE.replace("five", "5")),
        (6, "say tiny phrase, and TINY phrase again"), (7, "tiny"), (8, "phrase"), (1, f"Intro. {PASSAGE.upper()} outro"),
        (None, PASSAGE), (9, "one two three four five six seven eight x nine ten eleven"), (10, f"{PASSAGE} x {PASSAGE}")]
ITEMS = [(10, PASSAGE), (9, "tiny phrase"), (11, None), (12, "..."), (None, "tiny phrase"), (10, PASSAGE), (13, "the " * 12)]


def expected(docs, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for name, item in items:
            w = words(item)
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j:j + n] == w[i:i + n]:
                        hit |= set(range(j, j + n))
                        found |= {str(name)} if name is not None else set()
        out.append((doc_id, len(own), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, item string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(*i, 1) for i in ITEMS], "item_id long, text string, shard int").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_matches_a_plain_search(spark, folder):
    got = [tuple(r)[:6] for r in benchmark_contamination(spark, folder).collect()]
    assert sorted(got, key=str) == expected(DOCS, ITEMS)


def test_blocks_of_items_give_the_same(spark, folder, monkeypatch):
    monkeypatch.setattr("hierforecast.llm.positional_index.QUERY_WORDS", 1)
    got = [tuple(r)[:6] for r in benchmark_contamination(spark, folder).collect()]
    assert sorted(got, key=str) == expected(DOCS, ITEMS)


def test_near_matches_allow_inserted_words(spark, folder):
    near = {r.doc_id: r.n_near_items for r in benchmark_contamination(spark, folder).where("not contaminated").collect()}
    assert near[9] == 1 and near[5] == 0 and near[7] == 0


def test_drops_only_contaminated_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    clean = [d for d, e in zip(sorted(DOCS, key=str), sorted(DOCS, key=str), strict=True) if not expected([e], ITEMS)[0][5]]
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == clean


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_contamination(docs.limit(0), items, f"{scratch}/a").count() == 0
    assert find_contamination(docs, items.limit(0), f"{scratch}/b").where("n_hit > 0").count() == 0
