"""Whitening of vectors: their principal components, found without ever forming the covariance matrix.

The components are eigenvectors of the covariance, sought by a block Jacobi-Davidson method.  All it asks of the data
are products of the covariance with a few vectors at a time, and each product is one pass of Spark over stored,
centred vectors; the driver holds matrices of as many rows as the vectors have dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerpulse.llm.storage import materialise

#: Distinct vectors that one row of the stored fit list holds.
BLOCK_ROWS = 4096
Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Every entry as floor(scale * entry) + shift; null unless all entries are finite numbers."""
    usable = vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift))


@dataclass(frozen=True)
class FitList:
    """Distinct vectors and their exact sums; ``blocks`` stores them less ``centre``, whole numbers near the means."""

    blocks: DataFrame
    n: int
    sums: tuple[int, ...]
    centre: tuple[int, ...]

    @property
    def rest(self) -> np.ndarray:
        """What the means have beyond ``centre``, free of rounding before the one division."""
        return np.array([(s - self.n * c) / self.n for s, c in zip(self.sums, self.centre, strict=True)])


def fit_list(vectors: DataFrame, column: str = "x") -> FitList | None:
    """Each distinct vector once, of those with as many entries as most have; None where there are none with entries."""
    distinct = materialise(vectors.select(F.col(column).alias("x")).where(F.size(column) > 0).distinct(), "distinct-vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None
    width, n = widths
    distinct = distinct.where(F.size("x") == width)
    sums = dict(distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect())
    sums = tuple(int(sums[i]) for i in range(width))
    centre = tuple(round(s / n) for s in sums)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1) - np.array(centre)
            for i in range(0, len(x), BLOCK_ROWS):
                yield pa.RecordBatch.from_pydict({"rows": [x[i:i + BLOCK_ROWS].astype("<i8").tobytes()]})

    return FitList(materialise(distinct.mapInArrow(pack, "rows binary"), "fit-list"), n, sums, centre)


def summed(fit: FitList, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of each block of centred vectors, summed over all blocks by Spark; the parts are as small as their sum."""
    rest, width = fit.rest, len(fit.sums)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in batch.column(0).to_pylist():
                found = part(np.frombuffer(rows, "<i8").reshape(-1, width) - rest)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = fit.blocks.mapInArrow(parts, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return cells.sort_values("cell")["value"].to_numpy()


def covariance_product(fit: FitList) -> Product:
    """Multiplies the covariance of the fit list with the columns of a matrix."""
    return lambda b: summed(fit, lambda x: x.T @ (x @ b)).reshape(b.shape) / fit.n


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Minimal-residual solutions of symmetric systems, one for each column of ``right``, after ``steps`` products."""
    norm = lambda a: np.linalg.norm(a, axis=0)
    safe = lambda a: np.where(a > 0, a, 1.0)
    beta = norm(right)
    v, v_old = right / safe(beta), np.zeros_like(right)
    d, d_old, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rhs, cos, sin, cos_old, sin_old, last = beta, np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        w = product(v) - last * v_old
        alpha = (v * w).sum(axis=0)
        w = w - alpha * v
        following = norm(w)
        # The newest column of the tridiagonal matrix under the last two rotations, then a new rotation.
        over, mid = sin_old * last, cos * cos_old * last + sin * alpha
        low = cos * alpha - sin * cos_old * last
        length = safe(np.hypot(low, following))
        cos_old, sin_old, cos, sin = cos, sin, low / length, following / length
        d, d_old = (v - mid * d - over * d_old) / length, d
        solution = solution + cos * rhs * d
        rhs = -sin * rhs
        v_old, v, last = v, w / safe(following), following
    return solution


def jacobi_davidson(product: Product, dimensions: int, wanted: int, inner: int = 2, most: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric positive matrix, falling, and their unit eigenvectors as columns.

    The matrix is known by its products alone.  Each turn takes the best approximations within the space searched so
    far (Rayleigh-Ritz), locks those whose residuals are down to rounding, and widens the space by approximate
    solutions of the others' correction equations, projected off all approximations.
    """
    wanted = min(wanted, dimensions)
    largest_space = min(dimensions, 6 * wanted + 16)
    space, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, min(dimensions, wanted + 4))))
    image, fresh = product(space), True
    for _ in range(most):
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, theta = space @ turn[:, :wanted], values[:wanted]
        residual = image @ turn[:, :wanted] - found * theta
        open_ = np.linalg.norm(residual, axis=0) > 8 * np.finfo(float).eps * dimensions**0.5 * max(values[0], 0)
        if not open_.any():
            if fresh:
                return np.maximum(theta, 0), found
            space, _ = np.linalg.qr(space @ turn)  # rounding has gathered in the images: judge by new products
            image, fresh = product(space), True
            continue
        if fresh and space.shape[1] == dimensions:
            return np.maximum(theta, 0), found  # the whole space is searched: what is left is rounding
        if space.shape[1] == dimensions:
            space, _ = np.linalg.qr(space @ turn)
            image, fresh = product(space), True
            continue
        if space.shape[1] + open_.sum() > largest_space and largest_space < dimensions:
            keep = turn[:, :wanted + 4]
            space, image = space @ keep, image @ keep
        off = lambda b: b - found @ (found.T @ b)
        shift = theta[open_]
        correction = minres(lambda b: off(product(off(b)) - shift * off(b)), -off(residual[:, open_]), inner)
        for _ in range(2):  # twice is enough for full orthogonality
            correction = correction - space @ (space.T @ correction)
            correction, upper = np.linalg.qr(correction / np.maximum(np.linalg.norm(correction, axis=0), np.finfo(float).tiny))
            correction = correction[:, :dimensions - space.shape[1]]
        space, image, fresh = np.hstack([space, correction]), np.hstack([image, product(correction)]), False
    raise ArithmeticError(f"no {wanted} eigenvectors within {most} turns")


@dataclass(frozen=True)
class Whitening:
    """Components as columns, with their variances, and how far whitened vectors of the fit list are from the identity."""

    fit: FitList
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fit_whitening(vectors: DataFrame, column: str = "x", most: int = 16) -> Whitening | None:
    """Up to ``most`` principal components of the distinct vectors of whole numbers, largest variance first.

    Components without variance are left out, so there may be fewer, or none where all vectors are equal.  None for a
    table without vectors.
    """
    fit = fit_list(vectors, column)
    if fit is None:
        return None
    variances, components = jacobi_davidson(covariance_product(fit), len(fit.sums), most)
    varied = variances > 64 * np.finfo(float).eps * len(fit.sums) * max(variances[0], np.finfo(float).tiny)
    variances, components = variances[varied], components[:, varied]

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.hstack([x @ components / variances**0.5, np.ones((len(x), 1))])
        return np.append(white.T @ white, (x * x).sum())

    *seconds, total = summed(fit, moments) / fit.n
    seconds = np.reshape(seconds, (len(variances) + 1, -1))
    error = seconds[:-1, :-1] - np.outer(seconds[-1, :-1], seconds[-1, :-1]) - np.eye(len(variances))
    return Whitening(fit, components, variances, float(total), float(np.abs(error).max(initial=0.0)))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", column: str = "x") -> DataFrame:
    """Every vector on the components, each divided by its standard deviation: (vec_id, deviation, whitened).

    ``deviation`` is the exact sum over all entries of (n * x - S) squared, n vectors having the sums S.  Vectors of
    another number of entries than the fit list's are left out.
    """
    fit, weights = model.fit, model.components / model.variances**0.5
    centre, rest = np.array(fit.centre), fit.rest

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1) - centre
            white = (x - rest) @ weights
            places = np.arange(0, white.size + 1, max(white.shape[1], 1), dtype=np.int32) if white.shape[1] else np.zeros(len(x) + 1, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(places, white.ravel())], ["vec_id", "x", "whitened"])

    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(column).alias("x")).where(F.size("x") == len(fit.sums))
    rows = rows.mapInArrow(project, "vec_id long, x array<long>, whitened array<double>")
    exact = "decimal(38,0)"
    gaps = F.zip_with("x", F.lit([str(s) for s in fit.sums]), lambda x, s: (x.cast("decimal(19,0)") * F.lit(fit.n) - s.cast("decimal(37,0)")).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast(exact), lambda total, gap: (total + gap * gap).cast(exact))
    return rows.select("vec_id", deviation.alias("deviation"), "whitened")
