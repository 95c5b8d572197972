"""Whiten embeddings: project them on their principal components, each scaled to unit variance.

The components are the right singular vectors of the centred rows X. They come from a
Golub-Kahan-Lanczos bidiagonalisation, which only ever multiplies X and its transpose with a
few vectors. Each product is one distributed pass that sends no more than sums to the driver.
Blocks of vectors are multiplied at once, which needs fewer passes over the rows than single
vectors and also separates equal singular values.

The left vectors have an entry per row, and are never stored: each is X times a short vector of
weights, so a pass derives it anew from the rows. Both kinds are orthogonalised against all
earlier ones, the left ones twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart.llm.tables import stored

#: Vectors multiplied in one pass, and entries of the table held at once.
BLOCK_WIDTH, SLICE_ENTRIES = 16, 1 << 20
#: Directions of a smaller share of the variance count as none.
LEAST_SHARE = 1e-13
SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, eigenvalue double, "
          "explained double, identity_error double")


class Centre(NamedTuple):
    """The mean of ``n`` rows of whole numbers, exactly: ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def apart(self, rows: np.ndarray) -> np.ndarray:
        """The rows less their mean, with one rounding."""
        return (rows - self.whole) - self.rest / self.n


def _matrices(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    step = max(1, SLICE_ENTRIES // width)
    for begin in range(0, len(rows), step):
        yield rows[begin : begin + step]


def sum_over(vectors: DataFrame, width: int, function: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``function`` over all rows, taken some rows at a time; a pass over the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(function(rows) for batch in batches for rows in _matrices(batch.column(0), width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["part"])

    parts = vectors.select("vector").mapInArrow(run, f"part array<{kind}>")
    found = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return np.array([r.total for r in sorted(found, key=lambda r: r.pos)])


def _unit(gram: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """``turn`` makes columns with these products orthonormal, and ``back`` undoes it; vanishing ones go."""
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    some = values > scale * LEAST_SHARE
    root = np.sqrt(values[some])
    return vectors[:, some] / root, root[:, None] * vectors[:, some].T


def _next_block(candidates: np.ndarray, known: np.ndarray, width: int, draw: np.random.Generator) -> np.ndarray:
    """Orthonormal columns beyond the ``known`` ones that span the candidates, filled up at random."""
    width = min(width, len(known) - known.shape[1])
    scale, out = np.linalg.norm(candidates, axis=0).max(initial=0), known
    for column in [*candidates.T, *draw.normal(size=(3 * width, len(known)))]:
        if out.shape[1] == known.shape[1] + width:
            break
        left = column - out @ (out.T @ column)
        if np.linalg.norm(left) > 1e-10 * max(scale, np.linalg.norm(column)):
            left /= np.linalg.norm(left)
            left -= out @ (out.T @ left)
            out = np.column_stack([out, left / np.linalg.norm(left)])
    return out[:, known.shape[1] :]


def principal_components(vectors: DataFrame, centre: Centre, components: int, block: int = BLOCK_WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors, as columns, and eigenvalues of the covariance, largest first.

    With ``right`` for V, ``left`` for the weights of U = X @ left and ``small`` for B, every step
    extends X V = U B. B has two diagonals, of blocks; its other entries only hold rounding. The
    search ends when the wanted components no longer change or V spans all dimensions.
    """
    width = len(centre.whole)
    draw = np.random.default_rng(0)
    right = left = back_products = np.zeros((width, 0))
    small = np.zeros((0, 0))
    new = _next_block(np.zeros((width, 0)), right, block, draw)
    scale = 0.0
    while True:
        m, b = left.shape[1], new.shape[1]

        def forward(rows: np.ndarray, weights=np.column_stack([left, new]), m=m) -> np.ndarray:
            products = centre.apart(rows) @ weights
            return products.T @ products[:, m:]

        sums = sum_over(vectors, width, forward).reshape(m + b, b)
        shared, gram = sums[:m], sums[m:]
        scale = max(scale, float(np.trace(gram)))
        turn, undo = _unit(gram - shared.T @ shared, scale)
        fresh = (new - left @ shared) @ turn
        right = np.column_stack([right, new])
        grown = np.zeros((m + turn.shape[1], right.shape[1]))
        grown[:m, :-b], grown[:m, -b:] = small, shared
        if turn.shape[1]:

            def backward(rows: np.ndarray, weights=np.column_stack([left, fresh]), m=m) -> np.ndarray:
                apart = centre.apart(rows)
                products = apart @ weights
                return np.concatenate([products, apart], axis=1).T @ products[:, m:]

            sums = sum_over(vectors, width, backward).reshape(-1, turn.shape[1])
            again, gram, back = sums[:m], sums[m:-width], sums[-width:]
            turn, undo_again = _unit(gram - again.T @ again, 1.0)
            grown[:m, -b:] += again @ undo
            grown[m:, -b:] = undo_again @ undo
            left = np.column_stack([left, (fresh - left @ again) @ turn])
            back_products = np.column_stack([back_products, (back - back_products @ again) @ turn])
        small = grown
        outer, lengths, inner = np.linalg.svd(small, full_matrices=False)
        beyond = back_products - right @ (right.T @ back_products)
        change = np.linalg.norm(beyond @ outer[:, :components], axis=0).max(initial=0)
        if right.shape[1] == width or (len(lengths) >= components and change <= 1e-14 * lengths[0]):
            return (right @ inner.T)[:, :components], lengths[:components] ** 2 / centre.n
        new = _next_block(beyond[:, m:], right, block, draw)


def _whiten_some(vectors: DataFrame, width: int, components: int) -> DataFrame:
    total = sum_over(vectors, width, lambda rows: np.append(rows.sum(axis=0), len(rows)), "long")
    n = int(total[-1])
    centre = Centre(n, total[:-1] // n, total[:-1] % n)
    directions, eigenvalues = principal_components(vectors, centre, components)
    variance = float(sum_over(vectors, width, lambda rows: np.array([(centre.apart(rows) ** 2).sum()]))[0]) / n
    some = eigenvalues > LEAST_SHARE * variance
    eigenvalues, weights = eigenvalues[some], directions[:, some] / np.sqrt(eigenvalues[some])

    def spread(rows: np.ndarray) -> np.ndarray:
        white = np.column_stack([centre.apart(rows) @ weights, np.ones(len(rows))])
        return white.T @ white

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for rows in _matrices(batch.column(1), width):
                apart, white = rows - centre.whole, centre.apart(rows) @ weights
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(rows)), pa.array((apart**2).sum(axis=1)), pa.array(apart @ centre.rest),
                     pa.FixedSizeListArray.from_arrays(white.ravel(), len(eigenvalues)).cast(pa.list_(pa.float64()))],
                    ["vec_id", "squares", "products", "white"])
                begin += len(rows)

    if not len(eigenvalues):
        return vectors.sparkSession.createDataFrame([], SCHEMA)
    sums = sum_over(vectors, width, spread).reshape(len(eigenvalues) + 1, -1) / n
    error = float(np.abs(sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(len(eigenvalues))).max())
    rows = vectors.select("vec_id", "vector").mapInArrow(project, "vec_id long, squares long, products long, white array<double>")
    # the square of n * x - sum, written out so that every factor is exact
    deviation = " ".join([f"cast({n * n} as decimal(38,0)) * squares - cast({2 * n} as decimal(38,0)) * products",
                          f"+ cast({sum(int(r) ** 2 for r in centre.rest)} as decimal(38,0))"])
    values = F.array(*[F.lit(float(e)) for e in eigenvalues])
    return rows.select("vec_id", F.expr(deviation).cast("decimal(38,0)").alias("deviation"), F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        values[F.col("at")].alias("eigenvalue"), (values[F.col("at")] / F.lit(variance)).alias("explained"),
        F.lit(error).alias("identity_error"))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector in the coordinates of the leading principal components, each of unit variance.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers, so that sums are exact whatever
    their order. Returns per vector and component, numbered from 1 by falling eigenvalue of the
    covariance: ``vec_id``, ``component``, ``n`` (vectors fitted), ``deviation`` (squared distance from the
    mean, times ``n`` squared, exact), ``whitened``, ``eigenvalue``, ``explained`` (its share of the variance)
    and ``identity_error`` (largest difference of the whitened covariance from the identity).

    Null vectors and those with null elements are left out. Repeated rows and rows without an id count like
    others. Directions without variance have no component, so equal vectors give no rows. Vectors
    of different lengths are fitted apart. Other columns are not read.
    """
    usable = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
                    .where("size(vector) > 0 and not exists(vector, x -> x is null)").withColumn("width", F.size("vector")), "vectors")
    widths = [r.width for r in usable.select("width").distinct().orderBy("width").collect()]
    out = vectors.sparkSession.createDataFrame([], SCHEMA)
    for width in widths:
        out = out.unionByName(_whiten_some(usable.where(F.col("width") == width), width, components))
    return out
