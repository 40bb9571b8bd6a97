import random

from hierforecast.llm.toxicity import document_toxicity, drop_toxic, fit_toxicity, swap_identity_terms

# Invented labelled sentences: "grub" and words beginning with "vrox" are what marks them as toxic.
RNG = random.Random(5)


def sentence(toxic, i, extra=""):
    words = [f"w{RNG.randint(0, 300)}" for _ in range(40)]
    if toxic:
        words[RNG.randint(0, 39)] = "grub" if i % 2 else f"vrox{RNG.randint(0, 10 ** 6)}"
    return " ".join([*words, extra])


def rows(n):
    return [(i, sentence(i % 5 == 0, i // 5), int(i % 5 == 0)) for i in range(n)]


def test_held_out_accuracy(spark, scratch):
    data = rows(1500)
    odd = [(10_000, None, None), (10_001, "", None), (10_002, "grub " * 50_000, None), (None, "quite clean", None)]
    spark.createDataFrame([(i, t, "x") for i, t, _ in data + odd], "doc_id long, text string, toxic string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, y, "x") for i, _, y in data + odd], "doc_id long, toxic int, text string").write.parquet(f"{scratch}/labels.parquet")
    got = {r.doc_id: r for r in document_toxicity(spark, scratch).collect()}
    held_out = [(got[i].predicted, y) for i, _, y in data if got[i].held_out]
    assert len(held_out) > 250 and sum(p == y for p, y in held_out) > 0.97 * len(held_out)
    assert got[10_000].score == got[10_001].score < 0.3 <= got[10_002].score and got[None].predicted == 0
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = drop_toxic(spark, docs, scratch)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.predicted}


def test_naming_a_group_counts_less_when_changes_are_penalised(spark):
    biased = [(sentence(i % 5 == 0, i, "Muslims" if i % 5 == 0 or i % 9 == 0 else "christians"), int(i % 5 == 0)) for i in range(1500)]
    labelled = spark.createDataFrame(biased, "text string, toxic int")
    probe = spark.createDataFrame([("some muslims came",), ("some christians came",)], "text string")

    def gap(fairness):
        one, two = (r[0] for r in probe.select(fit_toxicity(labelled, fairness).score(probe["text"])).collect())
        return abs(one - two)

    assert gap(10.0) < 0.5 * gap(0.0)


def test_swaps():
    assert swap_identity_terms("Muslims and women, Romans") == "jews and men, Romans"


def test_one_label_only_or_none(spark):
    labelled = spark.createDataFrame([("a b c", 0), ("d", 0), ("e", None)], "text string, toxic int")
    for rows in (labelled, labelled.limit(0)):
        assert 0 <= labelled.select(fit_toxicity(rows).score(labelled["text"])).first()[0] <= 1
