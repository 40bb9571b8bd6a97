"""Best-fit packing of documents into training sequences of several permitted lengths.

Tokens are characters, each document closed by an end mark. Longest pieces go
first; each goes to the open sequence it fills best. If none has room, a new
one is opened in the length that costs least for each token it can still get.
At the end every sequence shrinks to the shortest length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (2048, 4096, 8192, 16384, 32768)
# What a sequence costs besides its tokens, in tokens.
SEQUENCE_COST = 64
END = "\x03"
# Texts are dealt at random over tasks of about this many characters, and packed there.
TASK_CHARS = 32_000_000
# Sequences handed back at once.
_BATCH = 256

_PIECES = "doc_id long, start long, stop long, text string"
_SEQUENCES = "sequence_id long, length int, used int, pieces array<struct<doc_id:long,start:long,stop:long>>, text string"


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, sequence_cost: int = SEQUENCE_COST) -> list[tuple[int, list[int]]]:
    """Pack pieces, given from the largest to the smallest: (length, places of its pieces in `sizes`) of each sequence."""
    lengths = sorted(lengths)
    rooms: list[tuple[int, int]] = []  # (tokens free, sequence), sorted
    held: list[list[int]] = []
    used: list[int] = []
    left = sum(sizes)
    for place, size in enumerate(sizes):
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, sequence = rooms.pop(at)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: (n + sequence_cost) / min(n, left))
            sequence = len(held)
            held.append([])
            used.append(0)
        held[sequence].append(place)
        used[sequence] += size
        left -= size
        if room > size:
            insort(rooms, (room - size, sequence))
    return [(lengths[bisect_left(lengths, u)], h) for u, h in zip(used, held, strict=True)]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, task_chars: int = TASK_CHARS) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences, one row each: sequence_id, length, used, pieces and text.

    A text is closed by an end mark and cut where it exceeds the largest
    length. `pieces` tells in order which characters of which document a
    sequence's text holds; the end mark counts as one more character. Null and
    empty texts take up an end mark alone, so every row of `docs` is packed.
    """
    most = max(lengths)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, a, text[a:a + most]) for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch), strict=True)
                    for a in range(0, len(text), most)]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[1] + len(r[2]) for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string())], ["doc_id", "start", "stop", "text"])

    def texts(batch: pa.RecordBatch) -> Iterator[str]:
        return ((text.as_py() or "") + END for text in batch["text"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, stops, text = [], [], [], []
        for batch in batches:
            for column, into in zip(("doc_id", "start", "stop"), (ids, starts, stops), strict=True):
                into += batch[column].to_pylist()
            text += [t.as_buffer() for t in batch["text"]]
        order = sorted(range(len(ids)), key=lambda r: starts[r] - stops[r])
        packed = best_fit([stops[r] - starts[r] for r in order], lengths)
        first = TaskContext.get().partitionId() << 32
        for at in range(0, len(packed), _BATCH):
            rows = [(first + at + n, length, [order[p] for p in held]) for n, (length, held) in enumerate(packed[at:at + _BATCH])]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                pa.array([sum(stops[p] - starts[p] for p in r[2]) for r in rows], pa.int32()),
                pa.array([[{"doc_id": ids[p], "start": starts[p], "stop": stops[p]} for p in r[2]] for r in rows],
                         pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())]))),
                pa.array([b"".join(text[p] for p in r[2]) for r in rows], pa.binary()).cast(pa.string())],
                ["sequence_id", "length", "used", "pieces", "text"])

    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)
    return pieces.repartition(1 + total // task_chars).mapInArrow(pack, _SEQUENCES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences that hold the documents given."""
    return pack_documents(docs)
