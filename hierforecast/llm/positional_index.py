"""Exact phrase and proximity search over a positional inverted index of the training texts.

The index is partitioned by document: each of its rows is a shard holding all
postings of a few hundred texts, sorted by term and position. A benchmark item
is cut into windows of ten consecutive words. A window is looked up from its
rarest word in the whole corpus: every posting of that word gives one possible
start, and the postings of the other words, shifted back by their offset in the
window, are intersected with those starts from rare to frequent. No text is
shuffled, and a word that fills the corpus costs nothing unless a window holds
no rarer one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.words import blocks, place_in, spread
from hierforecast.session import fresh_dir

WINDOW_WORDS = 10
PROXIMITY_WORDS = 3
SHARD_BYTES = 1 << 21
# Benchmark words looked up in one search job; a larger benchmark takes several.
QUERY_WORDS = 2_000_000
# Unused positions between two texts of a shard, so that no match spans both.
_GAP = 16

INDEX_SCHEMA = ("shard long, doc_ids array<long>, doc_keys array<long>, n_words array<long>, text_starts binary, "
                "terms binary, term_starts binary, positions binary")
_MATCH_SCHEMA = "shard long, text int, item string, exact boolean, hit array<int>"


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in blocks(batch["text"], block_bytes=SHARD_BYTES):
            order = np.argsort(b.hashes, kind="stable")
            terms, first = np.unique(b.hashes[order], return_index=True)
            n_words, rows = np.diff(b.offsets), slice(b.first, b.last)
            yield pa.RecordBatch.from_pydict({
                "shard": [uuid.uuid4().int >> 65],
                "doc_ids": [batch["doc_id"][rows].to_pylist()],
                "doc_keys": [batch["doc_key"][rows].to_pylist()],
                "n_words": [n_words],
                "text_starts": [(b.offsets[:-1] + _GAP * np.arange(len(n_words))).astype("<i8").tobytes()],
                "terms": [terms.astype("<u8").tobytes()],
                "term_starts": [np.append(first, len(order)).astype("<i4").tobytes()],
                "positions": [(order + _GAP * b.texts()[order]).astype("<i4").tobytes()],
            }, pa.schema([("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_keys", pa.list_(pa.int64())),
                          ("n_words", pa.list_(pa.int64())), ("text_starts", pa.binary()), ("terms", pa.binary()),
                          ("term_starts", pa.binary()), ("positions", pa.binary())]))


def doc_key(docs: DataFrame):
    """Tells documents apart by id and text, also where ids are null or repeated."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of every word of `docs` (doc_id, text) to `path` and return it; a null text has no words."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"), doc_key(docs).alias("doc_key"))
    texts.mapInArrow(_index_batches, INDEX_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


@dataclass
class Windows:
    """Windows of one length: their words as places in the sorted terms, the item each comes from, and
    for each window the offsets of its words from the rarest to the most frequent."""

    words: np.ndarray
    items: np.ndarray
    order: np.ndarray | None = None


def _query_windows(texts: list[str], size: int) -> tuple[np.ndarray, list[Windows]]:
    """(sorted distinct words, windows by length) of the items; a text of fewer words than `size` is one window."""
    by_size: dict[int, tuple[list, list]] = {}
    for b in blocks(pa.array(texts, pa.string())):
        for r, (at, end) in enumerate(zip(b.offsets[:-1], b.offsets[1:], strict=True)):
            if n := min(size, end - at):
                words, items = by_size.setdefault(n, ([], []))
                words.append(np.lib.stride_tricks.sliding_window_view(b.hashes[at:end], n))
                items.append(np.full(end - at - n + 1, b.first + r))
    if not by_size:
        return np.zeros(0, np.uint64), []
    terms = np.unique(np.concatenate([w.ravel() for words, _ in by_size.values() for w in words]))
    return terms, [Windows(np.searchsorted(terms, np.concatenate(w)), np.concatenate(i)) for w, i in by_size.values()]


def _corpus_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the `terms` occurs in the corpus, read from the index's directory of terms alone."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for own, starts in zip(batch["terms"], batch["term_starts"], strict=True):
                at = place_in(np.frombuffer(own.as_buffer(), "<u8"), shared.value)
                n = np.diff(np.frombuffer(starts.as_buffer(), "<i4"))
                total[at >= 0] += n[at[at >= 0]]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": found, "n": total[found]})

    rows = (index.select("terms", "term_starts").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toArrow())  # one row for each term looked up at most
    counts = np.zeros(len(terms), np.int64)
    counts[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _intersect(windows: Windows, known: np.ndarray, starts: np.ndarray, positions: np.ndarray, slack: int):
    """(window, start) of every place where each word stands at most `slack` words from its place.

    known: for each term looked up its place in the shard's directory, or -1.
    starts, positions: the shard's postings. The windows' columns `order` run from rare to frequent words.
    """
    words, order = windows.words, windows.order
    alive = np.flatnonzero((known[words] >= 0).all(axis=1))
    rare = known[words[alive, order[alive, 0]]]
    which, place = spread(starts[rare].astype(np.int64), starts[rare + 1] - starts[rare])
    window = alive[which]
    start = positions[place].astype(np.int64) - order[window, 0]
    postings = None
    for k in range(1, words.shape[1]):
        if not len(window):
            break
        if postings is None:
            postings = (np.repeat(np.arange(len(starts) - 1), np.diff(starts)) << 32) + positions + _GAP
        offset = order[window, k]
        wanted = (known[words[window, offset]] << 32) + start + offset + _GAP
        at = np.minimum(np.searchsorted(postings, wanted - slack), len(postings) - 1)
        found = (postings[at] >= wanted - slack) & (postings[at] <= wanted + slack)
        window, start = window[found], start[found]
    return window, start


def _search(index: DataFrame, items: list[tuple[str, str]], size: int, slack: int) -> DataFrame:
    """Matches of a block of benchmark items: a row for each text and item, with the text's words hit."""
    terms, groups = _query_windows([text or "" for _, text in items], size)
    counts = _corpus_counts(index, terms)
    for g in groups:
        g.order = np.argsort(counts[g.words], axis=1, kind="stable")
    shared = index.sparkSession.sparkContext.broadcast((terms, groups, [name for name, _ in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, groups, names = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                own, starts, positions, texts = (np.frombuffer(batch[c][row].as_buffer(), kind) for c, kind in (
                    ("terms", "<u8"), ("term_starts", "<i4"), ("positions", "<i4"), ("text_starts", "<i8")))
                known = place_in(own, terms)
                found: dict[tuple[int, int], list] = {}
                for g in groups:
                    near = _intersect(g, known, starts, positions, slack)
                    exact = _intersect(g, known, starts, positions, 0) if len(near[0]) else near
                    for hit, (window, start) in ((False, near), (True, exact)):
                        # The first word's place may be before the text where a near match begins.
                        text = np.searchsorted(texts, start + slack * (not hit), "right") - 1
                        for t, item, s in zip(text.tolist(), g.items[window].tolist(), (start - texts[text]).tolist(), strict=True):
                            spans = found.setdefault((max(t, 0), item), [])
                            if hit:
                                spans.append((s, s + g.words.shape[1]))
                if found:
                    yield pa.RecordBatch.from_pydict({
                        "shard": pa.repeat(batch["shard"][row], len(found)),
                        "text": pa.array([t for t, _ in found], pa.int32()),
                        "item": pa.array([names[i] for _, i in found], pa.string()),
                        "exact": [bool(s) for s in found.values()],
                        "hit": pa.array([sorted({w for a, b in s for w in range(a, b)}) for s in found.values()], pa.list_(pa.int32())),
                    })

    return index.select("shard", "text_starts", "terms", "term_starts", "positions").mapInArrow(search, _MATCH_SCHEMA)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about QUERY_WORDS words."""
    block, words = [], 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((name, text))
        words += len(text or "") // 4
        if words >= QUERY_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, path: str, window_words: int = WINDOW_WORDS,
                       proximity_words: int = PROXIMITY_WORDS) -> DataFrame:
    """Index `docs` (doc_id, text) below `path` and find the `benchmark` (item_id, text) in them.

    One row for each document row: doc_id, doc_key, n_words, n_hit (words inside
    an exact occurrence of a window), item_ids (items that occur, as strings in
    order), near_item_ids (items with a window whose words all stand at most
    `proximity_words` from their place around its rarest word; exact ones too).
    Null and empty texts have no words and no hits; items without words never
    occur; an item without an id counts as a hit but isn't listed.
    """
    index = build_index(docs, f"{path}/index")
    texts = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "doc_keys", "n_words")).alias("text", "doc"))
    rows = [texts.select("shard", "text", "doc", F.lit(None).cast("string").alias("item"), F.lit(False).alias("exact"), F.lit(None).cast("array<int>").alias("hit"))]
    for block in _item_blocks(benchmark):
        found = _search(index, block, window_words, proximity_words)
        rows.append(found.select("shard", "text", F.lit(None).cast(texts.schema["doc"].dataType).alias("doc"), "item", "exact", "hit"))
    both = rows[0]
    for more in rows[1:]:
        both = both.unionByName(more)
    listed = lambda items: F.array_sort(F.collect_set(items))
    return (both.groupBy("shard", "text")
            .agg(F.max("doc").alias("doc"), F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
                 listed(F.when(F.col("exact"), F.col("item"))).alias("item_ids"), listed("item").alias("near_item_ids"))
            .select(F.col("doc.doc_ids").alias("doc_id"), F.col("doc.doc_keys").alias("doc_key"), F.col("doc.n_words").alias("n_words"),
                    "n_hit", "item_ids", "near_item_ids"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, ten words in a row.

    One row for each document: n_words, n_hit, n_items and items_sha256 of the
    items found, contaminated, and n_near_items, which counts near matches too.
    """
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"),
                               fresh_dir(spark, "contamination"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns as they are."""
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), fresh_dir(spark, "contamination"))
    leaks = found.where("n_hit > 0").select(F.col("doc_key").alias("_leak")).distinct()
    return docs.join(leaks, doc_key(docs) == leaks["_leak"], "left_anti")
