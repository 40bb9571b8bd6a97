"""Hard negatives for contrastive training, from an R-tree over embeddings.

A hard negative is a vector of another label that is nearly as like an anchor as
one of the anchor's positives. Vectors are packed into the boxes of an R-tree by
sort-tile-recursive order, one subtree for each task. The corners of a box bound,
coordinate by coordinate, every inner product with what is in it. Boxes are opened
in order of their upper bound, and only for anchors whose score window they reach
and whose worst match so far they can still beat.

The tree is searched for a bounded block of anchors at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hierforecast.llm.stages import Stages

# Entries are taken in steps of 1 / SCALE, so that scores are whole numbers and ties are ties.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative's score is between these percentages of the positive's.
WINDOW = (30, 90)

LEAF_ROWS = 256
FAN_OUT = 16
ANCHORS_AT_ONCE = 4096

_NONE = np.iinfo(np.int64).min
_ANY = 2.0 ** 62


@dataclass
class Queries:
    """What to look for: the `most` best vectors with scores in [low, high] and (not) the query's label."""

    vectors: np.ndarray
    anchor: np.ndarray  # the row of `vectors` that each query is about
    ids: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


def _tiles(x: np.ndarray, rows: np.ndarray, axis: int) -> Iterator[np.ndarray]:
    """Sort by one coordinate, cut into slabs, and go on with the next coordinate in each, down to leaves."""
    if len(rows) <= LEAF_ROWS:
        yield rows
        return
    leaves = -(-len(rows) // LEAF_ROWS)
    slabs = min(leaves, max(2, round(leaves ** 0.5)))
    rows = rows[np.argsort(x[rows, axis], kind="stable")]
    for slab in np.array_split(rows, slabs):
        yield from _tiles(x, slab, (axis + 1) % x.shape[1])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaves of one subtree."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    for leaf in _tiles(x, np.arange(len(ids)), 0):
        yield pa.RecordBatch.from_pydict({"ids": [ids[leaf]], "labels": [labels[leaf]], "x": [x[leaf].tobytes()]})


class _Found:
    """The best matches of every query so far."""

    def __init__(self, q: Queries) -> None:
        self.most = q.most
        self.scores = np.full((len(q.anchor), q.most), _NONE)
        self.ids = np.full((len(q.anchor), q.most), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        who = np.unique(query)
        query = np.concatenate([query, np.repeat(who, self.most)])
        score = np.concatenate([score, self.scores[who].ravel()])
        vec_id = np.concatenate([vec_id, self.ids[who].ravel()])
        order = np.lexsort((vec_id, -score.astype(np.float64), query))
        first = np.searchsorted(query[order], who)
        best = order[first[:, None] + np.arange(self.most)]
        self.scores[who], self.ids[who] = score[best], vec_id[best]


def search(boxes: list[tuple[np.ndarray, np.ndarray, np.ndarray]], q: Queries) -> _Found:
    """Best-first search of leaves (ids, labels, vectors) for all queries at once."""
    found = _Found(q)
    nodes = [(x.min(axis=0), x.max(axis=0), [i]) for i, (_, _, x) in enumerate(boxes)]
    groups = [nodes[i:i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]
    up, down = np.maximum(q.vectors, 0), np.minimum(q.vectors, 0)

    def reached(node) -> tuple[np.ndarray, float]:
        """The queries that may find something in a node, and the largest score that any of them can find."""
        low, high, _ = node
        most = (up @ high + down @ low)[q.anchor]
        least = (up @ low + down @ high)[q.anchor]
        who = np.flatnonzero((most >= q.low) & (least <= q.high) & (np.minimum(most, q.high) >= found.scores[:, -1]))
        return who, np.minimum(most, q.high)[who].max(initial=-np.inf)

    queue = []
    for i, group in enumerate(groups):
        node = (np.min([g[0] for g in group], axis=0), np.max([g[1] for g in group], axis=0), group)
        heapq.heappush(queue, (-reached(node)[1], 0, i, node))
    while queue:
        _, depth, i, node = heapq.heappop(queue)
        who, _ = reached(node)
        if not len(who):
            continue
        if depth == 0:
            for j, child in enumerate(node[2]):
                heapq.heappush(queue, (-reached(child)[1], 1, i * FAN_OUT + j, child))
            continue
        ids, labels, x = boxes[node[2][0]]
        anchors, place = np.unique(q.anchor[who], return_inverse=True)
        scores = (q.vectors[anchors] @ x.T)[place]
        fits = ((labels == q.labels[who, None]) == q.same_label) & (ids != q.ids[who, None])
        fits &= (scores >= np.maximum(q.low[who], found.scores[who, -1])[:, None]) & (scores <= q.high[who, None])
        row, column = np.nonzero(fits)
        if len(row):
            found.add(who[row], scores[row, column].astype(np.int64), ids[column])
    return found


def _search_tree(tree: DataFrame, q: Queries) -> DataFrame:
    """The matches of all queries in the whole tree, ranked from 1: query, rank, vec_id, score."""
    shared = tree.sparkSession.sparkContext.broadcast(q)  # ANCHORS_AT_ONCE anchors, about

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = shared.value.vectors.shape[1]
        boxes = [(ids.values.to_numpy(), labels.values.to_numpy(), np.frombuffer(x.as_py(), np.int32).reshape(-1, width).astype(np.float64))
                 for batch in batches for ids, labels, x in zip(batch["ids"], batch["labels"], batch["x"], strict=True)]
        if boxes:
            found = search(boxes, shared.value)
            query, place = np.nonzero(found.scores != _NONE)
            yield pa.RecordBatch.from_pydict({"query": query, "vec_id": found.ids[query, place], "score": found.scores[query, place]})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")  # a few rows from each task
    return (tree.mapInArrow(run, "query long, vec_id long, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= q.most))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """Mine hard negatives for the rows of `vectors` (vec_id long, label int, embedding) that `is_anchor` picks.

    A score is the inner product of two embeddings in steps; higher scores come
    first, then smaller ids. An anchor's positives are its best vectors of the
    same label. For each of them the best vectors of other labels are returned
    whose score is within `window` per cent of the positive's: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or embedding, or with a null, NaN, infinite or (beyond
    2^31 steps) huge entry take no part, nor do embeddings of another length than
    the longest. Rows with the anchor's own id are never its positives; a repeated row is
    found as often as it comes.
    """
    spark, stages = vectors.sparkSession, Stages(vectors.sparkSession, "hard-negatives")
    entry = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(F.when(F.abs(c) * scale < 2.0 ** 31 - 1, c) * scale).cast("int"))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), entry.alias("x"), is_anchor.alias("is_anchor"))
            .where("vec_id is not null and label is not null and size(x) > 0 and not exists(x, c -> c is null)"))
    rows = stages.keep(rows)
    width, n_anchors = rows.agg(F.max(F.size("x")), F.count_if("is_anchor")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not n_anchors:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("x") == width)
    # The id parts vectors that are equal, however many there are.
    tree = stages.keep(rows.select("vec_id", "label", "x").repartitionByRange(F.col("x")[0], "vec_id")
                       .mapInArrow(_pack, "ids array<long>, labels array<int>, x binary"))
    blocks = -(-n_anchors // ANCHORS_AT_ONCE)
    out = None
    for block in range(blocks):
        anchors = rows.where("is_anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "x").toArrow()
        if not len(anchors):
            continue
        ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        x = anchors["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(np.float64)
        every = np.arange(len(ids))
        liked = _search_tree(tree, Queries(x, every, ids, labels, np.full(len(ids), -_ANY), np.full(len(ids), _ANY), True, positives)).toArrow()
        if not len(liked):
            continue
        anchor, score = liked["query"].to_numpy(), liked["score"].to_numpy()
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        pairs = pa.table({"query": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": liked["vec_id"], "positive_score": score})
        found = _search_tree(tree, Queries(x, anchor, ids[anchor], labels[anchor], low, high, False, negatives))
        found = stages.keep(found.join(F.broadcast(spark.createDataFrame(pairs)), "query").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], schema)


def mined_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; one label in seven is moved on by one, as wrong labels would be."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
