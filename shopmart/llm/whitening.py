"""Whitening of embeddings by exact covariances, recovered from variances alone.

Entries are turned into whole numbers, so every sum below is exact and does not depend on
how rows are dealt out. The covariance of two dimensions follows from three variances:
var(a + b) = var(a) + var(b) + 2 cov(a, b). One pass therefore aggregates nothing but sums
of squares, of every dimension and of every sum of two dimensions, each value centred first.
Only these sums reach Spark's driver, where the small covariance matrix is decomposed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.session import checkpoint_dir

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
ROWS_AT_ONCE = 4096

#: Components whose variance is a smaller part of the whole than this are rounding noise.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector of whole numbers."""

    rows: int  # different vectors that the covariance covers
    sums: list[int]  # of every dimension over these vectors
    directions: np.ndarray  # unit eigenvectors, one column a component
    variances: np.ndarray
    explained: np.ndarray  # each component's share of the whole variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened components of vectors, one row each."""
        near = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([(s % self.rows) / self.rows for s in self.sums])
        return ((vectors - near) - rest) @ (self.directions / np.sqrt(self.variances))


def whole_numbers(vector: Column) -> Column:
    """A vector's entries in steps of 1/64, shifted to be positive.

    NULL for a NULL or empty vector and for one with a NULL, infinite or NaN entry.
    """
    finite = F.forall(
        vector, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(math.inf), F.lit(False))
    )
    steps = F.transform(
        vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + OFFSET
    )
    return F.when(finite & (F.size(vector) > 0), steps)


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), np.int64)
    return flat.reshape(len(vectors), -1)


def _squares(
    batches: Iterable[pa.RecordBatch], size: int, centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Per pair of dimensions, the sum and the sum of squares of their centred total.

    The pair of a dimension with itself stands for that dimension alone.
    """
    left, right = np.triu_indices(size)
    totals, squares = [0] * len(left), [0] * len(left)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            centred = _matrix(part.column("x")) - centre
            if np.abs(centred).max() >= 1 << 24:
                centred = centred.astype(object)  # squares may leave 64 bits
            k = 0
            for i in range(size):
                pair = centred[:, i:] + centred[:, i : i + 1]
                pair[:, 0] = centred[:, i]
                for total, square in zip(pair.sum(0).tolist(), (pair * pair).sum(0).tolist()):
                    totals[k] += total
                    squares[k] += square
                    k += 1
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(left, pa.int32()),
            pa.array(right, pa.int32()),
            pa.array(map(str, totals), pa.string()),
            pa.array(map(str, squares), pa.string()),
        ],
        names=["i", "j", "total", "square"],
    )


def covariance(vectors: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Rows, sums per dimension and covariance matrix (divisor: rows) of a column x."""
    number = "decimal(38,0)"
    first = vectors.agg(
        F.count("*"), F.array(*[F.sum(F.get("x", F.lit(i)).cast(number)) for i in range(size)])
    ).first()
    rows, sums = first[0], [int(s or 0) for s in first[1]]
    if not rows:
        return 0, sums, np.zeros((size, size))
    centre = np.array([round(s / rows) for s in sums], np.int64)
    found = (
        vectors.select("x")
        .mapInArrow(
            partial(_squares, size=size, centre=centre),
            "i int, j int, total string, square string",
        )
        .groupBy("i", "j")
        .agg(F.sum(F.col("total").cast(number)), F.sum(F.col("square").cast(number)))
        .collect()
    )
    # rows squared times the variance of each total, about its own mean: a whole number
    spread = {(i, j): rows * int(square) - int(total) ** 2 for i, j, total, square in found}
    matrix = np.zeros((size, size))
    for (i, j), value in spread.items():
        if i != j:
            value = (value - spread[i, i] - spread[j, j]) / 2
        matrix[i, j] = matrix[j, i] = value / rows**2
    return rows, sums, matrix


def fit(vectors: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """The leading components of the different vectors in column x, largest variance first."""
    rows, sums, matrix = covariance(vectors, size)
    variances, directions = np.linalg.eigh(matrix)
    variances, directions = variances[::-1], directions[:, ::-1]
    whole = np.trace(matrix)
    kept = int(np.sum(variances[:components] > LEAST_SHARE * max(whole, 0.0)))
    variances = variances[:kept].copy()
    return Whitening(rows, sums, directions[:, :kept].copy(), variances, variances / (whole or 1.0))


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' own covariance is from the identity matrix."""
    size = len(model.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                white = model.apply(_matrix(batch.column("x")))
                products += white.T @ white
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size * size), pa.int32()), pa.array(products.ravel())], ["k", "v"]
        )

    parts = vectors.select("x").mapInArrow(run, "k int, v double").groupBy("k").agg(F.sum("v"))
    products = np.zeros(size * size)
    for k, value in parts.collect():
        products[k] = value
    return float(np.abs(products.reshape(size, size) / model.rows - np.eye(size)).max())


WHITENED = (
    "component int, n long, deviation long, whitened double, explained double, "
    "identity_error double"
)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector's leading whitened components, one row each.

    embeddings needs vec_id and embedding; other columns are ignored. Rows whose vector is
    NULL, empty or holds a NULL or non-finite entry are left out. The components are learned
    from each different vector once, so repeated vectors weigh no more than others. A
    component without variance is not returned: a table with one different vector, or
    none, gives an empty result. deviation is the squared distance from the mean times the
    squared number of vectors, exact, or NULL where it leaves 64 bits. All vectors must
    have one length.
    """
    spark = embeddings.sparkSession
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    usable = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    usable = usable.where(F.col("x").isNotNull())
    folder = f"{checkpoint_dir(spark).rstrip('/')}/vectors-{uuid4().hex}"
    usable.select("x").distinct().write.parquet(folder)
    vectors = spark.read.schema("x array<long>").parquet(folder)
    lengths = vectors.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if lengths[0] is None:
        return spark.createDataFrame([], f"vec_id {kind}, {WHITENED}")
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors of {lengths[0]} and of {lengths[1]} entries")
    model = fit(vectors, lengths[0], components)
    kept = len(model.variances)
    if not kept:
        return spark.createDataFrame([], f"vec_id {kind}, {WHITENED}")
    error = _identity_error(vectors, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, rows = _matrix(batch.column("x")), batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * kept, model.rows)),
                    pa.array(_deviations(x, model)).take(
                        pa.array(np.repeat(np.arange(rows), kept))
                    ),
                    pa.array(model.apply(x).ravel()),
                    pa.array(np.tile(model.explained, rows)),
                    pa.array(np.full(rows * kept, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained",
                       "identity_error"],
            )

    return usable.mapInArrow(run, f"vec_id {kind}, {WHITENED}")


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Squared length of rows * x - sums per vector, None beyond 64 bits."""
    near = np.array([s // model.rows for s in model.sums], np.int64)
    rest = np.array([s % model.rows for s in model.sums], np.int64)
    reach = (float(np.abs(x - near).max()) + 1) * model.rows
    if reach * reach * x.shape[1] < 1 << 62:
        apart = (x - near) * model.rows - rest
        return (apart * apart).sum(1).tolist()
    apart = (x - near).astype(object) * model.rows - rest.astype(object)
    return [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(1)]
