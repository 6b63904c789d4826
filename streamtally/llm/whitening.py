"""Embedding whitening by Chebyshev-filtered subspace iteration.

The covariance matrix is never built. Each step multiplies it with a narrow block of directions in
one pass over the vectors; a Chebyshev recurrence of such passes damps all directions outside the
wanted ones, QR keeps the block orthonormal, and Rayleigh-Ritz reads the components from it. This
repeats until every wanted component is certified: its residual is at the level of rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.workspace import stored

COMPONENTS = 16
GUARD = 2  # further directions per wanted one; they make the block converge faster
PASSES = 10  # of the first filter; later ones take as many as the spectrum calls for
MOST_PASSES = 40  # of one filter
ROUNDS = 50
RESIDUAL = 1e-12  # of a certified component, as a share of the largest eigenvalue


class Whitening(NamedTuple):
    """What `fit_whitening` learns: sums over the n fitted vectors and the strongest components."""

    n: int
    sums: np.ndarray  # whole numbers, one per dimension
    components: np.ndarray  # one column each, of length 1
    variances: np.ndarray  # falling
    total: float  # variance over all dimensions
    identity_error: float  # largest entry of the whitened vectors' covariance less the identity


def quantised(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(id, x): every vector as whole numbers floor(scale * c) + shift, so that sums over them are exact.

    Vectors that are null, empty or hold null, NaN or infinite entries are left out, as are those of
    another length than most have (the longer one if two lengths are equally frequent).
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("x"))
    id_type = rows.schema["id"].dataType.simpleString()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["x"]
            lengths = lists.value_lengths().fill_null(0).to_numpy()
            entries = np.asarray(lists.flatten().to_numpy(zero_copy_only=False), np.float64)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
            good = (lengths > 0) & (bad[ends[1:]] == bad[ends[:-1]])
            numbers = np.floor(scale * entries[np.repeat(good, lengths)]).astype(np.int64) + shift
            kept = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths[good])]).astype(np.int32)), pa.array(numbers))
            yield pa.RecordBatch.from_arrays([batch["id"].filter(pa.array(good)), kept], ["id", "x"])

    numbers = stored(rows.mapInArrow(of, f"id {id_type}, x array<long>"), "whitening")
    usual = numbers.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).agg(F.max(F.struct("n", "length"))["length"]).first()[0]
    return numbers.where(F.size("x") == F.lit(usual))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less the mean, rounded once: the difference is exact before it is divided."""
    return (n * x - sums) / n


def _covariance(points: DataFrame, n: int, sums: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The product of the points' covariance matrix with a block of columns: one pass over the points.

    Each task adds up its share and sends one row per entry of the product, which Spark adds up in turn.
    """

    def times(block: np.ndarray) -> np.ndarray:
        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for batch in batches:
                if len(batch):
                    centred = _centred(_matrix(batch["x"]), n, sums)
                    total += centred.T @ (centred @ block)
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "share": total.ravel()})

        rows = points.mapInArrow(partial, "place long, share double").groupBy("place").agg(F.sum("share").alias("share")).toArrow()
        product = np.empty(block.size)
        product[rows["place"].to_numpy()] = rows["share"].to_numpy()
        return product.reshape(block.shape) / n

    return times


def _lowest(steps: list[tuple[float, float]]) -> float:
    """A value that hardly any eigenvalue lies below, from the coefficients of a Lanczos run."""
    alpha, beta = np.array(steps).T
    values, vectors = np.linalg.eigh(np.diag(alpha) + np.diag(beta[:-1], 1) + np.diag(beta[:-1], -1))
    return max(0.0, values[0] - beta[-1] * abs(vectors[-1, 0]))


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, their eigenvectors, and the products of these with the matrix.

    `times` multiplies the symmetric, non-negative matrix of `size` rows with a block of columns.
    """
    rng = np.random.default_rng(11)
    block = np.linalg.qr(rng.standard_normal((size, min(size, count * (1 + GUARD)))))[0]
    probe, before, steps = np.linalg.qr(rng.standard_normal((size, 1)))[0], np.zeros((size, 1)), []
    floor, passes = 0.0, PASSES
    for _ in range(ROUNDS):
        # Rayleigh-Ritz: the best approximations that the block holds.
        product = times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:count]
        if residual.max() <= RESIDUAL * max(values[0], np.finfo(float).tiny):
            return values[:count], block[:, :count], product[:, :count]

        # Chebyshev polynomials stay small between `floor` and the block's smallest value and grow fast above.
        middle, half = (values[-1] + floor) / 2, max((values[-1] - floor) / 2, 1e-9 * values[0])
        if floor:
            above = max((values[count - 1] - middle) / half, 1.0 + 1e-6)
            missing = np.log(residual.max() / (0.1 * RESIDUAL * values[0]))
            passes = int(np.clip(np.ceil(missing / np.arccosh(above)), 1, MOST_PASSES))
        last, now = block, (product - middle * block) / half
        for _ in range(passes - 1):
            # The first filter also measures the lower end of the spectrum with a column of its own.
            joint = times(now if floor else np.column_stack([now, probe]))
            last, now = now, 2 * (joint[:, : now.shape[1]] - middle * now) / half - last
            if not floor:
                alpha = float(probe[:, 0] @ joint[:, -1])
                rest = joint[:, -1:] - alpha * probe - (steps[-1][1] if steps else 0.0) * before
                steps.append((alpha, float(np.linalg.norm(rest))))
                before, probe = probe, rest / max(steps[-1][1], np.finfo(float).tiny)
            size_of = np.abs(now).max()
            last, now = last / size_of, now / size_of
        if not floor:
            floor = max(_lowest(steps), 1e-6 * values[0])
        block = np.linalg.qr(now)[0]
    raise RuntimeError(f"components not settled after {ROUNDS} rounds; largest residual {residual.max():.3g}")


def fit_whitening(points: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Components of the distinct vectors among `points` (x: whole numbers, all of one length).

    Returns None for an empty table. Directions without variance are no components, so there are
    fewer than `count` if the vectors span fewer dimensions.
    """
    points = stored(points.select("x").distinct(), "whitening")

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sums = _matrix(batch["x"]).sum(0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums), pa.array([len(batch)] * len(sums))], ["row", "s", "n"])

    found = points.mapInArrow(added, "row long, s long, n long").groupBy("row").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).orderBy("row").toArrow()
    if not len(found):
        return None
    n, sums = found["n"][0].as_py(), found["s"].to_numpy()

    def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float((_centred(_matrix(batch["x"]), n, sums) ** 2).sum()) for batch in batches if len(batch))
        yield pa.RecordBatch.from_pydict({"total": [float(total)]})

    total = points.mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / n
    if not total:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)
    variances, components, products = leading_components(_covariance(points, n, sums), len(sums), min(count, len(sums)))
    real = variances > 1e-12 * variances[0]
    variances, components, products = variances[real], components[:, real], products[:, real]
    whitened = components.T @ products / np.sqrt(np.outer(variances, variances))
    return Whitening(n, sums, components, variances, total, float(np.abs(whitened - np.eye(len(variances))).max()))


def whiten(rows: DataFrame, fitted: Whitening | None) -> DataFrame:
    """(id, deviation, whitened) per row of `rows` (id, x).

    `whitened` holds the vector less the mean, projected on each component and divided by the
    component's standard deviation. `deviation` is the exact sum over all dimensions of
    (n * x - sum)^2, null where it exceeds a 64-bit number. Repeated rows and null ids come back as
    they are; without a fit there are no rows.
    """
    id_type = rows.schema["id"].dataType.simpleString()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = fitted.n, fitted.sums
        scaled = fitted.components / np.sqrt(fitted.variances)
        for batch in batches:
            if not len(batch):
                continue
            apart = n * _matrix(batch["x"]) - sums
            fits = (apart.astype(np.float64) ** 2).sum(1) < 9.2e18
            out = (apart / n) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, max(1, out.shape[1]), dtype=np.int32)[: len(out) + 1]), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array((apart**2).sum(1), mask=~fits), lists], ["id", "deviation", "whitened"])

    schema = f"id {id_type}, deviation long, whitened array<double>"
    if fitted is None or not len(fitted.variances):
        return rows.sparkSession.createDataFrame([], schema)
    return rows.select("id", "x").mapInArrow(of, schema)
