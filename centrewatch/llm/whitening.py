"""Whitening of embeddings: projections on principal components, scaled to variance one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.common import row_numbers
from centrewatch.session import materialize

BLOCK_ROWS = 1024
# Components with less than this share of the first one's variance are
# rounding errors: the vectors don't extend in their direction.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What the fitted vectors have in common."""

    n: int
    sums: list[int]  # of the fitted vectors, per dimension
    variances: np.ndarray  # of the components, falling
    total: float  # variance over all dimensions


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows with ``vector`` in whole steps of 1/``scale``.

    Rows go whose vector is null or empty, holds a null, NaN or infinite
    entry, or has another length than most (of equally common lengths the
    smallest stays).
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.size(vector) > 0
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    good = rows.where(F.col(vector).isNotNull()).where(usable & finite)
    usual = good.groupBy(F.size(vector).alias("_length")).count().orderBy(F.desc("count"), "_length").first()
    if usual is None:
        return good.withColumn(vector, F.lit(None).cast("array<long>"))
    return good.where(F.size(vector) == usual["_length"]).withColumn(
        vector, F.transform(entries, lambda c: F.floor(c * scale).cast("long")))


def _blocks(numbered: DataFrame, means: np.ndarray) -> DataFrame:
    """Centred vectors in blocks of `BLOCK_ROWS` rows, filled up with zeros: (block, centred, fitted).

    ``fitted`` has zeros also for rows whose vector an earlier row has.
    """
    width = len(means)

    def block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        centred, first = np.zeros((2, BLOCK_ROWS, width))
        places = table["_row"].to_numpy() % BLOCK_ROWS
        vectors = table["_vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        centred[places] = vectors - means
        first[places] = centred[places] * table["_first"].to_numpy()[:, None]
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "centred": [centred.tobytes()], "fitted": [first.tobytes()]})

    return numbered.groupBy(F.floor(F.col("_row") / BLOCK_ROWS).alias("_block")).applyInArrow(
        block, "block long, centred binary, fitted binary")


def _matrix(content: bytes, width: int) -> DenseMatrix:
    return DenseMatrix(BLOCK_ROWS, width, np.frombuffer(content), isTransposed=True)


def _scatter(blocks: DataFrame, count: int, width: int) -> np.ndarray:
    """The sum of each block's transpose times the block.

    MLlib deals a product to tasks by the cells of its result, and a plain
    transpose times matrix has one cell. So every block gets block rows of
    its own and one of about as many cells as there are partitions, in which
    its product is added to others.
    """
    rows = blocks.select("block", "fitted").rdd.map(tuple)
    side = max(1, isqrt(rows.getNumPartitions()))

    def laid_out(column) -> BlockMatrix:
        cells = rows.map(lambda b: ((b[0], column(b[0])), _matrix(b[1], width)))
        return BlockMatrix(cells, BLOCK_ROWS, width, count * BLOCK_ROWS, side * width)

    product = laid_out(lambda b: b % side).transpose().multiply(laid_out(lambda b: b // side % side))
    return product.blocks.map(lambda cell: cell[1].toArray()).treeReduce(np.add)


def _projected(blocks: DataFrame, count: int, weights: np.ndarray) -> DataFrame:
    """(_row, whitened) for every row of the blocks.

    The blocks are laid out as a square, again so that all tasks get a share;
    the whitening matrix is repeated along the diagonal.
    """
    width, kept = weights.shape
    side = isqrt(count - 1) + 1
    tall = ceil(count / side)
    cells = blocks.select("block", "centred").rdd.map(lambda b: ((b[0] // side, b[0] % side), _matrix(b[1], width)))
    repeated = blocks.sparkSession.sparkContext.parallelize(range(side)).map(
        lambda i: ((i, i), DenseMatrix(width, kept, weights.ravel(), isTransposed=True)))
    product = BlockMatrix(cells, BLOCK_ROWS, width, tall * BLOCK_ROWS, side * width).multiply(
        BlockMatrix(repeated, width, kept, side * width, side * kept))

    def rows(cell) -> Iterator[tuple[int, list[float]]]:
        (i, j), matrix = cell
        return enumerate(matrix.toArray().tolist(), (i * side + j) * BLOCK_ROWS)

    return product.blocks.flatMap(rows).toDF("_row long, whitened array<double>")


def whiten(rows: DataFrame, key: str, vector: str, components: int) -> tuple[DataFrame, Whitening | None]:
    """(key, vector, first, whitened) for every row, and the fit.

    ``vector`` holds arrays of whole numbers, all of one length, as
    `whole_vectors` gives them. Mean and covariance are those of the distinct
    vectors, so copies carry no weight; ``first`` marks one row of each.
    ``whitened`` has up to ``components`` entries, by falling variance; there
    are fewer if the vectors extend in fewer directions, none if all are
    equal. An empty table gives an empty result and no fit. Other columns are
    ignored.

    The centred rows are indexed into the blocks of a distributed matrix.
    Its transpose times itself is the scatter matrix, whose eigenvectors are
    found locally, being as small as a vector is long; a second product
    projects all rows.
    """
    numbered = materialize(row_numbers(rows.select(F.col(key).alias("_key"), F.col(vector).alias("_vector")), [F.col("_key")], "_row"), "whitening")
    firsts = numbered.groupBy("_vector").agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_first"))
    numbered = materialize(numbered.join(firsts, "_row", "left").withColumn("_first", F.coalesce("_first", F.lit(False))), "whitening")
    per_dimension = numbered.where("_first").select(F.posexplode("_vector")).groupBy("pos").agg(
        F.count("*").alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    named = numbered.select("_row", F.col("_key").alias(key), F.col("_vector").alias(vector), F.col("_first").alias("first"))
    if not per_dimension:
        return named.drop("_row").withColumn("whitened", F.lit(None).cast("array<double>")), None
    n, sums = per_dimension[0]["n"], [row["sum"] for row in per_dimension]

    blocks = materialize(_blocks(numbered, np.array([total / n for total in sums])), "whitening")
    count = blocks.agg(F.max("block")).first()[0] + 1
    variances, vectors = np.linalg.eigh(_scatter(blocks, count, len(sums)) / n)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    kept = min(components, int((variances > max(variances[0], 0) * LEAST_SHARE).sum()))
    fit = Whitening(n, sums, variances[:kept], float(variances.sum()))
    if not kept:
        return named.drop("_row").withColumn("whitened", F.array().cast("array<double>")), fit
    projected = _projected(blocks, count, vectors[:, :kept] / np.sqrt(variances[:kept]))
    return named.join(projected, "_row").drop("_row"), fit


def deviation(vector: Column, fit: Whitening) -> Column:
    """The sum over dimensions of (n * entry - sum)^2, exact; null beyond the range of a long."""
    apart = F.zip_with(vector, F.array(*[F.lit(s).cast("long") for s in fit.sums]),
                       lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(fit.n).cast("long")), total))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda acc, d: F.try_add(acc, F.try_multiply(d, d)))
