"""A toxicity classifier that doesn't hold the mere mention of a group against a text.

Logistic regression over the words of a text and their beginnings. Labelled
texts that name a group of people are also read with another group in its
place; fitting penalises every change that this makes to the score, so the
weights of group names stay small even where labels are biased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.stages import Stages, sample_rows
from hierforecast.llm.words import HashSet, blocks
from hierforecast.operators.joins import broadcast_if_small

# Terms of one row can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("frauen", "männer"), ("christen", "muslime", "juden"),
    ("femmes", "hommes"), ("chrétiens", "musulmans", "juifs"),
    ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"),
)
# About so many labelled texts are used for fitting at most.
MAX_TRAINING_TEXTS = 20_000
MAX_FEATURES = 2000
MIN_SCORE = 0.3

_BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
_SWAP = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_TERMS = re.compile(rf"\b(?:{'|'.join(_SWAP)})\b", re.IGNORECASE)


def swap_identity_terms(text: str) -> str:
    """The text with each group of people named in it replaced by the next one of its row."""
    return _TERMS.sub(lambda m: _SWAP.get(m[0].lower(), m[0]), text)


def _features(texts: pa.Array, keys: HashSet | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(texts in the block, text, feature) for each feature that a text has; with `keys`, features are places in them."""
    for b in blocks(texts):
        text, found = b.texts(), []
        for values in (b.hashes, *(b.prefix_hashes(size) for size in _BEGINNINGS)):
            at, key = keys.find(values) if keys else (np.flatnonzero(values), values[values != 0])
            found.append((text[at], key))
        text, feature = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((feature, text))
        text, feature = text[order], feature[order]
        new = np.r_[True, (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])][:len(text)]
        yield b.last - b.first, text[new], feature[new]


@dataclass
class ToxicityModel:
    """Weights of the features with these hashes."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is toxic; null texts are empty ones."""
        model = self

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            keys, out = HashSet(model.keys), []
            for n, row, feature in _features(texts, keys):
                out.append(1 / (1 + np.exp(-model.bias - np.bincount(row, model.weights[feature], n))))
            return pa.array(np.concatenate(out) if out else [], pa.float64())

        return toxicity(text)


def _select_features(labelled: DataFrame, n_toxic: int, n_clean: int, most: int) -> np.ndarray:
    """Features whose share of toxic texts differs most surely from their share of clean ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, at = batch["toxic"].to_numpy(zero_copy_only=False), 0
            for n, row, feature in _features(batch["text"]):
                keys, place = np.unique(feature, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"feature": keys.view(np.int64), "texts": np.bincount(place, minlength=len(keys)),
                                                  "toxic": np.bincount(place, toxic[at:at + n][row], len(keys)).astype(np.int64)})
                at += n

    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    sure = F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean) / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
    top = (labelled.mapInArrow(count, "feature long, texts long, toxic long").groupBy("feature")
           .agg(F.sum("toxic").alias("toxic"), (F.sum("texts") - F.sum("toxic")).alias("clean"))
           .where((F.col("toxic") + F.col("clean") >= 5) & (share < 1)).withColumn("sure", sure).where("sure > 4")
           .orderBy(F.desc("sure"), "feature").limit(most).select("feature"))
    return np.sort(np.array([r[0] for r in top.collect()], np.int64).view(np.uint64))


def _fit(toxic: np.ndarray, row: np.ndarray, feature: np.ndarray, pairs: list[np.ndarray], n_features: int,
         fairness: float, decay: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on the logistic loss, the size of the weights and the changes by swapped terms.

    pairs: (pair, feature, +1 or -1) of the features that differ between a text and its swapped form.
    """
    n, (pair, own, sign) = len(toxic), pairs
    n_pairs = int(pair.max()) + 1 if len(pair) else 0
    per_text, per_pair = np.bincount(row, minlength=n).max(initial=0) + 1, np.bincount(pair).max(initial=0)
    rate = 1 / (per_text / 4 + decay + fairness * per_pair)
    w = ahead = np.zeros(n_features + 1)
    w[-1] = ahead[-1] = np.log((toxic.sum() + 1) / (n - toxic.sum() + 1))
    for step in range(steps):
        off = 1 / (1 + np.exp(-ahead[-1] - np.bincount(row, ahead[feature], n))) - toxic
        gradient = np.append(np.bincount(feature, off[row], n_features), off.sum()) / n
        gradient[:-1] += decay * ahead[:-1]
        if n_pairs:
            change = np.bincount(pair, sign * ahead[own], n_pairs)
            gradient[:-1] += fairness * np.bincount(own, sign * change[pair], n_features) / n_pairs
        new = ahead - rate * gradient * (1 if step else 0)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w[:-1], float(w[-1])


def fit_toxicity(labelled: DataFrame, fairness: float = 1.0, max_texts: int = MAX_TRAINING_TEXTS, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit the model on `labelled` (text, toxic 0 or 1); rows without a label are ignored.

    About `max_texts` texts are used at most, picked by a hash of their content. If
    only one label occurs, every text gets that label's share as its score.
    """
    texts = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long").alias("toxic"))
    picked = Stages(labelled.sparkSession, "toxicity").keep(sample_rows(texts, "text", max_texts))
    n, n_toxic = picked.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((n_toxic + 1) / (n - n_toxic + 1))))
    keys = _select_features(picked, n_toxic, n - n_toxic, max_features)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The known features of each text, and of its swapped form if it names a group."""
        chosen = HashSet(keys)
        for batch in batches:
            swapped = pa.array([swap_identity_terms(t.as_py()) for t in batch["text"]], pa.string())
            lists = []
            for texts in (batch["text"], swapped):
                own = []
                for size, row, feature in _features(texts, chosen):
                    own += np.split(feature, np.cumsum(np.bincount(row, minlength=size))[:-1])
                lists.append(own)
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "own": pa.array(lists[0], pa.list_(pa.int64())),
                                              "swapped": pa.array(lists[1], pa.list_(pa.int64()))})

    rows = picked.mapInArrow(known, "toxic long, own array<long>, swapped array<long>").toArrow().combine_chunks()
    toxic, own, swapped = (rows[c].combine_chunks() for c in ("toxic", "own", "swapped"))
    pairs = [(i, f, sign) for i in np.flatnonzero([a != b for a, b in zip(own, swapped, strict=True)])
             for one, two, sign in ((own, swapped, 1), (swapped, own, -1)) for f in set(one[i].as_py()) - set(two[i].as_py())]
    pairs = np.array(pairs, np.int64).reshape(-1, 3).T
    pairs[0] = np.unique(pairs[0], return_inverse=True)[1]
    text_of = own.value_parent_indices().to_numpy()
    return ToxicityModel(keys, *_fit(toxic.to_numpy().astype(float), text_of, own.flatten().to_numpy(), pairs, len(keys), fairness))


def _fit_on_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out quarter."""
    labels = labels.where(~_held_out(F.col("doc_id"))).where("toxic is not null")
    # Labels are short rows; picking among them first leaves few texts to read.
    picked = sample_rows(labels.select(F.col("doc_id").alias("_id"), "toxic"), "_id", MAX_TRAINING_TEXTS)
    return fit_toxicity(docs.select("doc_id", "text").join(broadcast_if_small(picked), F.col("doc_id") == F.col("_id")))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out (not learned from), score and predicted (from a score of 0.3)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = _fit_on_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return (docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below 0.3, with their columns as they are."""
    model = _fit_on_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(docs["text"]) < MIN_SCORE)
