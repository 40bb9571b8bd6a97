"""Token counts against the tokenizer library itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from hierforecast.llm.token_counts import VOCABULARY, count_tokens, document_token_counts, token_counter

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
# All texts here are made up for the test.
TEXTS = ["", "  \n", "It's they'll 'sup !'s we've'd 'RE", "<|endoftext|> a<|startoftext|>b <|EndOfText|>", "İstanbul ΣΑΣ straße ՘՘ Ɤ",
         "12 345 ½", "a" * 5000, "ab" * 40_000, "é ́a", "\x00\x1f tab\tand lines "]


def expected(texts):
    return [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "aeinrst' ", "aé'ñ3 .<|>", "東京́한글🙂 x"])
def test_random_texts(letters):
    rng = random.Random(len(letters))
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(2000)]
    assert token_counter(PATH).count(texts).tolist() == expected(texts)


def test_odd_and_long_texts():
    rng = random.Random(5)
    long = ["".join(rng.choice("abcdefgh") for _ in range(300_000)), "word, " * 200_000, "a1" * 300_000]
    assert token_counter(PATH).count(TEXTS + long).tolist() == expected(TEXTS + long)


def test_nulls_repeats_and_clashing_columns(spark):
    schema = "doc_id long, text string, n_tokens string, n_bytes int"
    rows = [(1, "two words", "x", 1), (1, "two words", "x", 1), (None, "été", "x", 1), (3, None, "x", 1), (4, "", "x", 1)]
    found = count_tokens(spark.createDataFrame(rows, schema), PATH).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 9, 2), (1, 9, 2), (None, 5, expected(["été"])[0]), (3, 0, 0), (4, 0, 0)], key=str)
    assert count_tokens(spark.createDataFrame([], schema), PATH).count() == 0


def test_every_document(spark, sf0001):
    found = document_token_counts(spark, sf0001).toPandas().set_index("doc_id")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").toPandas().set_index("doc_id")
    texts = docs["text"].fillna("")
    assert found["n_tokens"].reindex(docs.index).tolist() == expected(texts.tolist())
    assert found["n_bytes"].reindex(docs.index).tolist() == [len(t.encode()) for t in texts]
    assert (found["over_limit"] == (found["n_tokens"] > 2048)).all()
