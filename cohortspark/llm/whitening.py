"""Whiten embeddings: project them on the main axes of their covariance, each with variance one.

The covariance is never built. Jacobi-Davidson finds its largest eigenpairs from products of the centred vectors
with a few columns at a time, and each such product is one pass of Spark over the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.tables import read_table, stored
from cohortspark.llm.vectors import lists, matrix, scaled, valid_vectors

COMPONENTS = 32
SCALE, SHIFT = 64, 1_000_000
#: An eigenpair is done when its residual is this part of the largest eigenvalue: what rounding leaves in doubles.
TOLERANCE = 2e-14
#: Steps of MINRES for each correction equation, and columns that the search space holds for each wanted component.
INNER_STEPS, SPACE = 4, 3
MOST_ROUNDS = 60
Product = Callable[[np.ndarray], np.ndarray]


def whiten(rows: DataFrame, components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Entries become whole numbers x = floor(scale * entry) + shift. ``n`` is the number of vectors, ``deviation`` the exact
    sum of (n * x - S)**2 over all dimensions, S being the sum of x there. ``whitened`` is the centred vector's
    projection on a component over the root of its eigenvalue, ``explained`` the eigenvalue's part of the whole variance,
    and ``identity_error`` the largest entry by which the covariance of ``whitened`` differs from the identity.
    Vectors that are missing, empty, of an uncommon length or hold entries that are missing or not finite are left out.
    Repeated rows all count. Components without variance have no ``whitened`` and explain nothing.
    """
    whole = F.transform(scaled("embedding", scale), lambda x: x + shift)
    vectors = stored(valid_vectors(rows).select("vec_id", whole.alias("x")))
    n, sums = column_sums(vectors)
    if not n:
        return vectors.sparkSession.createDataFrame([], _WHITENED)
    product, trace = centred_products(vectors, n, sums)
    values, axes = largest_eigenpairs(product, len(sums), min(components, len(sums)))
    varied = values > trace * 1e-12
    turn = axes[:, varied] / np.sqrt(values[varied])
    error = float(np.abs(turn.T @ product(turn) - np.eye(turn.shape[1])).max()) if varied.any() else 0.0
    explained = np.where(varied, values / (trace or 1.0), 0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"))
            out = np.full((len(x), len(values)), np.nan)
            out[:, varied] = centred(x, n, sums) @ turn
            each, missing = np.repeat(np.arange(len(x)), len(values)), np.tile(~varied, len(x))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(out.size, n)), deviations(x, n, sums).take(pa.array(each)), pa.array(out.ravel(), mask=missing),
                pa.array(np.tile(explained, len(x))), pa.array(np.full(out.size, error)),
            ], _WHITENED.replace(",0", "").replace(",", "").split()[::2])

    return vectors.mapInArrow(project, _WHITENED)


_WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of every dimension."""
    sums = vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x"), F.count("*")).orderBy("i").collect()
    return (sums[0][2] if sums else 0), np.array([r[1] for r in sums], np.int64)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - S / n, where the whole part of the mean is taken off before anything is rounded."""
    return (x - sums // n) - (sums % n) / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The exact sum of (n * x - S)**2 of each row, in long integers where they suffice."""
    most = float(np.abs(x - sums // n).max(initial=0) + 1) * n
    off = (x - sums // n) * (n if most * most * len(sums) < 2**62 else np.array(n, object)) - sums % n
    return pa.array([Decimal(int(d)) for d in (off * off).sum(axis=1)], pa.decimal128(38, 0))


def centred_products(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[Product, float]:
    """A function that multiplies the covariance with a few columns, and the covariance's trace.

    Every task adds up its own vectors' part; parts are added by dimension, so that only the product itself, which
    has a row for each dimension, comes to the driver.
    """

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(sums), columns.shape[1]))
            for batch in batches:
                y = centred(matrix(batch.column("x")), n, sums)
                total += y.T @ (y @ columns)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), lists(total)], ["i", "row"])

        def add(table: pa.Table) -> pa.Table:
            return pa.table({"i": table["i"][:1], "row": lists(matrix(table["row"]).sum(axis=0)[None, :])})

        parts = vectors.mapInArrow(part, "i int, row array<double>")
        rows = parts.groupBy("i").applyInArrow(add, "i int, row array<double>").toArrow().sort_by("i")
        return matrix(rows["row"]) / n

    middle = [float(v) for v in sums / n]
    off = F.aggregate(F.zip_with("x", F.lit(middle), lambda x, m: (x - m) * (x - m)), F.lit(0.0), lambda a, b: a + b)
    return multiply, float(vectors.agg(F.avg(off)).first()[0])


def largest_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns, by a blocked Jacobi-Davidson search.

    Every round takes the best pairs of the search space (Rayleigh-Ritz), locks those whose residual is down to rounding,
    and widens the space by a correction for each of the others. All corrections of a round share their passes.
    """
    space = _orthonormal(np.random.default_rng(0).standard_normal((size, min(size, wanted + 4))), np.zeros((size, 0)))
    images = product(space)
    done = np.zeros((size, 0))  # locked vectors
    values, before = np.zeros(0), np.inf
    for _ in range(MOST_ROUNDS):
        small = space.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        open_ = wanted - done.shape[1]
        residuals = images[:, :open_] - space[:, :open_] * ritz[:open_]
        residuals -= done @ (done.T @ residuals)
        sizes = np.linalg.norm(residuals, axis=0)
        # Only leading pairs are locked, so that none is passed over. In a complete space nothing better can be found.
        complete = space.shape[1] + done.shape[1] == size
        right = (sizes <= TOLERANCE * max(ritz[0], *values, 1e-300)) | complete
        locked = int(np.argmin(np.append(right, False)))
        done, values = np.hstack([done, space[:, :locked]]), np.append(values, ritz[:locked])
        if locked == open_:
            order = np.argsort(-values, kind="stable")
            return np.maximum(values[order], 0), done[:, order]
        space, images, ritz, residuals = space[:, locked:], images[:, locked:], ritz[locked:], residuals[:, locked:]
        open_ -= locked
        if space.shape[1] + open_ > max(SPACE * wanted, 2 * open_) and space.shape[1] + done.shape[1] + open_ < size:
            space, images = space[:, : open_ + 4], images[:, : open_ + 4]
        known = np.hstack([done, space[:, :open_]])
        steps = corrections(product, known, ritz[:open_], residuals)
        steps = _orthonormal(steps, np.hstack([done, space]))
        space, images = np.hstack([space, steps]), np.hstack([images, product(steps)])
    raise ArithmeticError(f"eigenvectors not found in {MOST_ROUNDS} rounds")


def _orthonormal(columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Unit columns at right angles to the known ones and each other, as many as there is room for."""
    room = len(columns) - known.shape[1]
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
    if columns.shape[1] > room:
        columns = columns[:, :room]
    for _ in range(3):  # once more than needed in exact arithmetic, and columns that vanish become random ones
        columns = columns - known @ (known.T @ columns)
        columns, weights = np.linalg.qr(columns)
        weak = np.abs(np.diag(weights)) < 1e-8
        columns[:, weak] = np.random.default_rng(1).standard_normal((len(columns), int(weak.sum())))
    columns = columns - known @ (known.T @ columns)
    return np.linalg.qr(columns)[0]


def corrections(product: Product, known: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """Solve (I - QQ')(A - value)(I - QQ') t = -residual for all columns at once, with a few steps of MINRES each."""
    off = lambda x: x - known @ (known.T @ x)
    v = off(-residuals)
    size = np.linalg.norm(v, axis=0)
    v = v / np.maximum(size, 1e-300)
    older, beta, left = np.zeros_like(v), np.zeros_like(size), size.copy()
    cos, sin, cos_old, sin_old = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    found, way, way_old = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    for _ in range(steps):
        w = off(product(v)) - v * values - older * beta
        alpha = (v * w).sum(axis=0)
        w = off(w - v * alpha)
        following = np.linalg.norm(w, axis=0)
        # The new column of the tridiagonal matrix under the two rotations before it, then its own rotation.
        top, middle = sin_old * beta, cos * cos_old * beta + sin * alpha
        corner = cos * alpha - sin * cos_old * beta
        edge = np.hypot(corner, following)
        edge = np.where(edge > 0, edge, 1.0)
        cos_old, sin_old, cos, sin = cos, sin, corner / edge, following / edge
        way_old, way = way, (v - way * middle - way_old * top) / edge
        found = found + way * (cos * left)
        left = -sin * left
        older, v, beta = v, w / np.maximum(following, 1e-300), following
    return found


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """All embeddings on the 32 main axes of their covariance, each with variance one."""
    return whiten(read_table(spark, location, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
