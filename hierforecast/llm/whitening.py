"""Embeddings whitened along their principal components, with Spark's distributed block matrices.

Whitened vectors have no correlation and unit variance in every direction kept,
so no direction dominates their distances. Centred vectors are indexed into a
BlockMatrix; its product with its own transpose is their scatter, whose
eigenvectors are found on the driver, and a second product projects the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierforecast.llm.stages import Stages

COMPONENTS = 8
# Entries are taken in steps of 1 / SCALE: whole numbers make sums exact and matrix blocks small.
SCALE = 1024
MOST_STEPS = 2.0 ** 52
BLOCK_ROWS = 1024
# Blocks multiplied in one task.
TASK_BLOCKS = 64


@dataclass
class Whitened:
    """rows: vec_id, deviation, whitened (one entry for each component).

    deviation is the squared distance from the mean in steps, times the square
    of `n`, the number of vectors; null where a long can't hold it. explained has
    each component's share of all variance. identity_error is the largest
    difference between the whitened vectors' covariance and the identity.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float | None


def _multiply(left: BlockMatrix, right: BlockMatrix, parts: int = 1) -> BlockMatrix:
    """The product, its sums over inner blocks spread over `parts` tasks, an option that only the JVM method offers."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _cut(scale: int):
    """Turn vectors into blocks of BLOCK_ROWS at most, all of one length: their ids, entries in steps, and sums."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            entries = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)  # nulls are NaN
            first = np.cumsum(sizes) - sizes
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                x = entries[first[rows][:, None] + np.arange(size)]
                usable = (np.abs(x) < MOST_STEPS).all(axis=1)
                rows, x = rows[usable], x[usable].astype(np.int64)
                for at in range(0, len(rows), BLOCK_ROWS):
                    part = x[at:at + BLOCK_ROWS]
                    yield pa.RecordBatch.from_pydict({
                        "vec_ids": pa.array([batch["vec_id"].take(pa.array(rows[at:at + BLOCK_ROWS])).to_pylist()], pa.list_(batch["vec_id"].type)),
                        "size": [int(size)], "n": [len(part)], "x": [part.tobytes()], "sums": [part.sum(axis=0)]})

    return cut


def _centred(x: bytes, centre: np.ndarray) -> np.ndarray:
    return np.frombuffer(x, np.int64).reshape(-1, len(centre)) - centre


def _project(centre: np.ndarray, rest: np.ndarray, shift: np.ndarray, n: int):
    """Back from blocks to a row for each vector."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, product in zip(*(batch[c] for c in ("vec_ids", "x", "product")), strict=True):
                x = _centred(x.as_py(), centre)
                whitened = np.frombuffer(product.as_py()).reshape(BLOCK_ROWS, -1)[:len(x)] - shift
                far = ((x * float(n) - rest) ** 2).sum(axis=1)
                deviation = ((x * n - rest) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids.values, "deviation": pa.array(deviation, mask=far > 2.0 ** 63 * (1 - 1e-9)),
                    "whitened": pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(shift), pa.int32()),
                                                         pa.array(whitened.ravel(), mask=np.isnan(whitened.ravel())))})

    return project


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> Whitened:
    """Whiten all `vectors` (vec_id, embedding) along their first principal components.

    Rows whose embedding is null, empty or has a null, NaN, infinite or (beyond
    2^52 steps) huge entry are left out, and so are embeddings of another length
    than most. Repeated rows count as often as they come. A component without
    variance has null entries in `whitened`, and no part in the error.
    """
    spark, stages = vectors.sparkSession, Stages(vectors.sparkSession, "whitening")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    cut = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        _cut(scale), f"vec_ids array<{kind}>, size long, n long, x binary, sums array<long>")
    # The id's upper bits number the partition, its lower 33 bits the block in it.
    blocks = stages.keep(cut.withColumn("place", F.monotonically_increasing_id()))
    in_part = F.col("place").bitwiseAND((1 << 33) - 1)
    sums = (blocks.select("size", "n", in_part.alias("in_part"), F.shiftrightunsigned("place", 33).alias("part"), F.posexplode("sums").alias("at", "sum"))
            .groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.max("in_part").alias("last"), F.max("part").alias("parts"))
            .collect())  # a row for each dimension
    if not sums:
        return Whitened(spark.createDataFrame([], f"vec_id {kind}, deviation long, whitened array<double>"), 0, [], None)
    _, size = max((r["n"], r["size"]) for r in sums)
    sums = sorted((r for r in sums if r["size"] == size), key=lambda r: r["at"])
    n, total = sums[0]["n"], np.array([r["sum"] for r in sums])
    # Vectors are centred on the whole numbers nearest to the mean, so products stay exact; what is left of the mean is taken out of them.
    centre = np.array([round(int(s) / n) for s in total])
    rest = total - n * centre
    left = rest / n
    width = sums[0]["last"] + 1  # numbers for each partition; a number without a block is a block of zeros
    blocks = blocks.where(F.col("size") == size).withColumn("number", (F.shiftrightunsigned("place", 33) * width + in_part).cast("int"))

    def matrix_block(row) -> tuple[tuple[int, int], DenseMatrix]:
        values = np.zeros((BLOCK_ROWS, size))
        x = _centred(row["x"], centre)
        values[:len(x)] = x
        return (row["number"], 0), DenseMatrix(BLOCK_ROWS, size, values.ravel(), True)

    n_blocks = (sums[0]["parts"] + 1) * width
    matrix = BlockMatrix(blocks.select("number", "x").rdd.map(matrix_block), BLOCK_ROWS, size, n_blocks * BLOCK_ROWS, size)
    matrix.persist(StorageLevel.MEMORY_AND_DISK)
    scatter = _multiply(matrix.transpose(), matrix, -(-n_blocks // TASK_BLOCKS)).toLocalMatrix().toArray()
    values, directions = np.linalg.eigh(scatter / n - np.outer(left, left))
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, size)
    flat = values[:kept] <= max(values[0], 0) * size * np.finfo(float).eps
    whitening = directions[:, :kept] / np.sqrt(np.where(flat, 1, values[:kept]))
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, kept, whitening.ravel("F")))], 1), size, kept)
    products = _multiply(matrix, right).blocks.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes())))
    shift = np.where(flat, np.nan, left @ whitening)
    out = stages.keep(blocks.join(spark.createDataFrame(products, "number int, product binary"), "number").select("vec_ids", "x", "product")
                      .mapInArrow(_project(centre, rest, shift, n), f"vec_id {kind}, deviation long, whitened array<double>"))
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    found = out.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    errors = [abs(c - (i == j)) for (i, j), c in zip(pairs, found) if c is not None]
    all_variance = max(values.sum(), np.finfo(float).tiny)
    return Whitened(out, n, [float(v / all_variance) for v in values[:kept]], max(errors, default=None))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding, a row for each of them, with how well the whitening fits."""
    done = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    explained = F.array(*[F.lit(e) for e in done.explained]).cast("array<double>")
    return (done.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(done.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(done.identity_error).cast("double").alias("identity_error")))
