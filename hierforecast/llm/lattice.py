"""Log-likelihood of texts under a unigram subword model, summed over all segmentations.

The pieces come from an existing vocabulary. Its order gives them first
weights, which expectation maximisation over the training texts' word counts
refines. No piece crosses white space, so a text's probability is the product
of its words', and every distinct word of the corpus is worked out once: a
forward recursion over its bytes sums, in log space, the probabilities of all
ways to cut it. Any byte can also stand alone, so no word is impossible.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.stages import Stages
from hierforecast.llm.words import NON_SPACE, Block, HashSet, blocks, spread

VOCABULARY = "piece_bpe_32k.model"
MAX_PIECE_BYTES = 16
# Words with at least 1 / COMMON of all tokens, COMMON of them at most, are known to every task.
COMMON = 500_000
REFITS = 1

_START = "▁"  # stands for the white space before a word
_BLOCK_BYTES = 1 << 17


@dataclass
class Pieces:
    """Hashes of the pieces, in order, and log-probabilities of the pieces and then of the 256 bytes."""

    keys: np.ndarray
    logp: np.ndarray

    @staticmethod
    def load(path: str) -> Pieces:
        """The pieces of a sentencepiece model in lower case, weighted by 1 / rank; a lone byte weighs as the last of them."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = [n for n in names if n.encode().lower() == n.encode() and len(n.encode()) <= MAX_PIECE_BYTES and _START not in n[1:]]
        hashes = np.concatenate([b.hashes for b in blocks(pa.array(names), NON_SPACE)])
        order = np.argsort(hashes)
        weight = np.append(1 / (order + 1.0), np.full(256, 1 / len(names)))
        return Pieces(hashes[order], np.log(weight / weight.sum()))


def _edges(b: Block, vocabulary: HashSet) -> np.ndarray:
    """For each piece length and byte place the number of the piece that begins there, or -1."""
    out = np.full((MAX_PIECE_BYTES, len(b.data)), -1, np.int32)
    room = np.zeros(len(b.data), np.int64)  # bytes to the end of the word
    word, place = spread(b.starts, b.ends - b.starts)
    room[place] = b.ends[word] - place
    for size in range(1, MAX_PIECE_BYTES + 1):
        places = np.flatnonzero(room >= size)
        at, key = vocabulary.find(b.part_hashes(places, size))
        out[size - 1, places[at]] = key
    return out


def _log_sum(terms: np.ndarray) -> np.ndarray:
    most = terms.max(axis=0)
    most = np.where(np.isfinite(most), most, 0)
    with np.errstate(divide="ignore"):
        return most + np.log(np.exp(terms - most).sum(axis=0))


def _walk(b: Block, logp: np.ndarray, forward: bool) -> np.ndarray:
    """Log-probability of all ways to reach each byte edge of a word from its start, or its end from there.

    logp: for each piece length and place the log-probability of the step that begins there.
    """
    # A word's last edge can be the next word's first one, so each word has an edge more than bytes.
    shift = np.arange(len(b.starts))
    edges = np.full(len(b.data) + len(b.starts) + 1, -np.inf)
    first, last, sizes = b.starts + shift, b.ends + shift, b.ends - b.starts
    edges[first if forward else last] = 0
    order = np.argsort(-sizes, kind="stable")
    for step in range(1, int(sizes.max(initial=0)) + 1):
        words = order[:np.searchsorted(-sizes[order], -step, "right")]
        reach = min(step, MAX_PIECE_BYTES)
        size = np.arange(1, reach + 1)[:, None]
        if forward:
            to = first[words] + step
            edges[to] = _log_sum(edges[to - size] + logp[size - 1, b.starts[words] + step - size])
        else:
            to = last[words] - step
            edges[to] = _log_sum(edges[to + size] + logp[size - 1, b.ends[words] - step])
    return edges


def _lattices(words: pa.Array, pieces: Pieces, vocabulary: HashSet) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """(words with their start mark, steps' numbers, steps' log-probabilities, forward sums), block by block."""
    marked = pc.binary_join_element_wise(_START, words.cast(pa.string()), "")
    for b in blocks(marked, NON_SPACE, _BLOCK_BYTES):
        steps = _edges(b, vocabulary)
        logp = np.where(steps >= 0, pieces.logp[steps], -np.inf)
        alone = steps[0] < 0  # bytes that aren't a piece
        steps[0, alone] = len(pieces.keys) + b.data[alone].astype(np.int32)
        logp[0] = pieces.logp[steps[0]]
        yield b, steps, logp, _walk(b, logp, forward=True)


def word_log_probabilities(words: pa.Array, pieces: Pieces) -> np.ndarray:
    """Natural log-probability of each word, none of them empty or with white space, over all its segmentations."""
    vocabulary = HashSet(pieces.keys)
    out = [sums[b.ends + np.arange(len(b.ends))] for b, _, _, sums in _lattices(words, pieces, vocabulary)]
    return np.concatenate(out) if out else np.zeros(0)


def _expected_counts(words: pa.Array, counts: np.ndarray, pieces: Pieces, vocabulary: HashSet) -> np.ndarray:
    """How often each piece is used in the words, each segmentation weighted by its probability."""
    total = np.zeros(len(pieces.logp))
    for b, steps, logp, forward in _lattices(words, pieces, vocabulary):
        backward = _walk(b, logp, forward=False)
        size, place = np.nonzero(np.isfinite(logp))
        word = np.searchsorted(b.starts, place, "right") - 1
        share = forward[place + word] + logp[size, place] + backward[place + size + 1 + word] - forward[b.ends[word] + word]
        total += np.bincount(steps[size, place], np.exp(share) * counts[b.first:b.last][word], len(total))
    return total


def refit(pieces: Pieces, words: DataFrame) -> Pieces:
    """One step of expectation maximisation over `words` (word, n); a piece that isn't used keeps a little weight."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, total = HashSet(pieces.keys), np.zeros(len(pieces.logp))
        for batch in batches:
            total += _expected_counts(batch["word"], batch["n"].to_numpy(), pieces, vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": used, "n": total[used]})

    rows = words.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()  # a row a piece
    weight = np.full(len(pieces.logp), 0.1)
    weight[rows["piece"].to_numpy()] += rows["n"].to_numpy()
    return Pieces(pieces.keys, np.log(weight / weight.sum()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of a few megabytes of text at a time, and how often training texts have them."""
    for batch in batches:
        training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for b in blocks(batch["text"], NON_SPACE, 1 << 22):
            _, example, which = np.unique(b.hashes, return_index=True, return_inverse=True)
            n = np.bincount(which, training[b.first:b.last][b.texts()], len(example)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": b.strings(example), "n": n})


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str, refits: int = REFITS) -> DataFrame:
    """Score every row of `docs` (doc_id, text), learning from the rows that aren't `held_out`; one row each.

    vocabulary: path of a sentencepiece model. score is the log10 probability of
    the text's words in lower case. n_tokens counts the words and one end;
    n_known those seen in training texts, train_tokens all of those. base_score
    is the log10 probability of the tokens by their counts, plus one. A null or
    empty text is an end alone, with a score of 0.
    """
    stages = Stages(docs.sparkSession, "lattice")
    texts = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    counted = stages.keep(texts.select("text", "held_out").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    n_words, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    ends = texts.where("not held_out").count()
    total = n_words + ends  # the end is a token, too
    pieces = Pieces.load(vocabulary)
    for _ in range(refits if n_words else 0):
        pieces = refit(pieces, counted.where("n > 0"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes = np.concatenate([b.hashes for b in blocks(batch["word"], NON_SPACE)])
                yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "n": batch["n"],
                                                  "logp": word_log_probabilities(batch["word"], pieces) / np.log(10)})

    words = stages.keep(counted.mapInArrow(weigh, "hash long, n long, logp double"))
    common = words.where(F.col("n") * COMMON >= n_words).where("n > 0").toArrow()  # COMMON rows at most
    order = np.argsort(common["hash"].to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy()[order] for c in ("hash", "n", "logp")))

    def sum_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, logp = shared.value
        known, logs = HashSet(hashes.view(np.uint64)), np.log10(counts + 1.0)
        for batch in batches:
            for b in blocks(batch["text"], NON_SPACE):
                n, text = b.last - b.first, b.texts()
                at, key = known.find(b.hashes)
                rare = np.ones(len(text), bool)
                rare[at] = False
                rows = slice(b.first, b.last)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][rows], "held_out": batch["held_out"][rows], "n_words": np.diff(b.offsets),
                    "n_known": np.bincount(text[at], minlength=n), "base": np.bincount(text[at], logs[key], n).astype(float), "logp": np.bincount(text[at], logp[key], n).astype(float),
                    "rare": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(text[rare], minlength=n))], pa.int32()), b.hashes[rare].view(np.int64))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stages.keep(texts.mapInArrow(sum_common, f"doc_id {kind}, held_out boolean, n_words long, n_known long, base double, logp double, rare array<long>")
                       .withColumn("row", F.monotonically_increasing_id()))
    rare = (rows.select("row", F.explode("rare").alias("hash")).join(words.where(F.col("n") * COMMON < max(n_words, 1)), "hash").groupBy("row")
            .agg(F.sum((F.col("n") > 0).cast("long")).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_base"), F.sum("logp").alias("rare_logp")))
    plus = lambda one, two: F.col(one) + F.coalesce(two, F.lit(0))
    n_tokens = F.col("n_words") + 1
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), (plus("n_known", "rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (plus("base", "rare_base") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(total + distinct + int(ends > 0) + 1))).alias("base_score"),
        plus("logp", "rare_logp").alias("score"))


def document_likelihood(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The log-likelihood of every document, learnt from six sevenths of them.

    tokenizers: the folder of the vocabulary, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs, held_out, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
