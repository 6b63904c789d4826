"""Near-duplicate vectors: collisions counted over many sorted one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, comb, erf, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components
from streamtally.llm.shingles import mix
from streamtally.workspace import stored

LEAST_COLLISIONS = 2
RECALL = 0.995  # of pairs that only just reach the threshold
DEVIATIONS = 2.0  # half a window's width, in standard deviations of such a pair's difference


def projection_plan(vectors: int, cosine: float) -> tuple[int, int, float]:
    """(sides, projections, half window) for so many vectors.

    Each projection also notes on which side of some planes a vector lies, and only vectors on the
    same sides can collide; the number of planes grows with the logarithm of the table, so that a
    vector meets a few unrelated ones per projection at any size. The number of projections is the
    smallest at which a pair at the threshold collides often enough with the wanted probability.
    """
    sides = max(0, round(log2(max(1, vectors))) - 2)
    once = (1 - acos(cosine) / pi) ** sides * erf(DEVIATIONS / sqrt(2))
    projections = LEAST_COLLISIONS
    while sum(comb(projections, k) * once**k * (1 - once) ** (projections - k) for k in range(LEAST_COLLISIONS)) > 1 - RECALL:
        projections += 1
    return sides, projections, DEVIATIONS * sqrt(2 - 2 * cosine)


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_dimension(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    sizes = batch[column].value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def _projected(sides: int, projections: int):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_dimension(batch, "vector"):
                vectors = _matrix(part["vector"])
                for number in range(projections):
                    random = np.random.default_rng([number, vectors.shape[1]])
                    planes = random.standard_normal((vectors.shape[1], sides + 1))
                    values = vectors @ planes
                    cell = (values[:, 1:] > 0) @ (np.uint64(1) << np.arange(sides, dtype=np.uint64)) if sides else np.zeros(len(values), np.uint64)
                    cell = mix(mix(cell.astype(np.uint64)) + np.uint64(number << 32 | vectors.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(values[:, 0]), part["id"]], ["cell", "value", "id"])

    return of


def _colliding(half: float):
    """Pairs of rows of one cell whose values differ by no more than `half`; rows come sorted by cell and value."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = None  # of earlier batches, still in the window of rows to come
        for batch in batches:
            old = len(open_rows) if open_rows else 0
            rows = pa.Table.from_batches([*([open_rows] if old else []), batch]).combine_chunks().to_batches()[0]
            cell, value = rows["cell"].to_numpy(), rows["value"].to_numpy()
            left, ahead = np.arange(len(rows) - 1), 0
            while len(left):
                ahead += 1
                left = left[left + ahead < len(rows)]
                left = left[(cell[left] == cell[left + ahead]) & (value[left + ahead] - value[left] <= half)]
                new = left[left + ahead >= old]
                if len(new):
                    yield pa.RecordBatch.from_arrays([rows["id"].take(pa.array(x)) for x in (new, new + ahead)], ["a", "b"])
            first = np.flatnonzero((cell == cell[-1]) & (value >= value[-1] - half))[0]
            open_rows = rows.slice(first)

    return of


def _close(cosine: float):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_dimension(batch, "left"):
                same = part.filter(pa.array(part["right"].value_lengths().to_numpy() == len(part["left"][0])))
                if len(same):
                    near = np.einsum("ij,ij->i", _matrix(same["left"]), _matrix(same["right"])) >= cosine
                    yield same.select(["a", "b", "n_a", "n_b"]).filter(pa.array(near))

    return of


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component_id, kept) per row of `vectors`.

    Two vectors are linked if their cosine is at least `cosine`; component_id is the smallest id
    reachable over links, itself included. Equal vectors are one class from the start. Classes are
    projected onto many random lines; each projection is sorted and a pair collides where one lies in
    the window around the other. Pairs that collide as often as pairs at the threshold do (see
    `projection_plan`) are compared exactly, in double precision, so a link is never wrong and one at
    the threshold is missed with a probability of 0.005 at most.

    Vectors that are null, empty, zero, or hold null, NaN or infinite components link with nothing,
    like vectors of different lengths. Rows that share an id count as one vector for components; rows
    without an id link with nothing, have a null component and are kept.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0)
    key = F.when(usable, F.struct(F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y")))
    rows = stored(rows.withColumn("same", key), "near_vectors")
    classes = rows.where("same is not null").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("vector").alias("vector"))
    classes = stored(classes, "near_vectors")
    sides, projections, half = projection_plan(classes.count(), cosine)
    pairs = (
        classes.select("id", "vector")
        .mapInArrow(_projected(sides, projections), f"cell long, value double, id {id_type}")
        .repartition("cell")
        .sortWithinPartitions("cell", "value", "id")
        .mapInArrow(_colliding(half), f"a {id_type}, b {id_type}")
        .groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .agg(F.count("*").alias("met"))
        .where(F.col("met") >= LEAST_COLLISIONS)
    )
    ends = [classes.select(F.col("id").alias(x), F.col("vector").alias(side), F.col("n").alias(f"n_{x}")) for x, side in (("a", "left"), ("b", "right"))]
    links = stored(
        pairs.join(ends[0], "a")
        .join(ends[1], "b")
        .select("a", "b", "n_a", "n_b", "left", "right")
        .mapInArrow(_close(cosine), f"a {id_type}, b {id_type}, n_a long, n_b long"),
        "near_vectors",
    )
    others = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("n_b").alias("n")), F.struct(F.col("b").alias("id"), F.col("n_a").alias("n")))).alias("x"))
    others = others.groupBy("x.id").agg(F.sum("x.n").alias("others"))
    reached = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    found = classes.drop("vector").join(others, "id", "left").join(reached, "id", "left")
    found = found.select("same", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return (
        rows.select("id", "same")
        .join(stored(found, "near_vectors"), "same", "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
