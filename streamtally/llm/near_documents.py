"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import connected_components
from streamtally.llm.shingles import mix, shingle_sets, slices
from streamtally.llm.tables import sent_if_small
from streamtally.workspace import stored

BINS = 128
BAND_ROWS = 4  # 32 bands: a pair at similarity 0.75 shares a bucket with probability 0.999995
_PLACE = np.random.default_rng(7).integers(1, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray, bounds: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of `bins` minima per text, from its sorted distinct shingle hashes.

    Each hash falls into one bin by its high bits and each bin keeps its smallest hash. An empty
    bin copies the bin that its own pseudo-random sequence of bins reaches first among those
    filled, so that two texts fill it alike with a probability equal to their similarity.
    """
    texts = len(bounds) - 1
    text = np.repeat(np.arange(texts), np.diff(bounds))
    cell = text * bins + (shingles >> np.uint64(65 - bins.bit_length())).astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    out, full = np.zeros(texts * bins, np.uint64), np.zeros(texts * bins, bool)
    out[cell[first]], full[cell[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    empty = empty[np.diff(bounds)[empty // bins] > 0]
    row, column, step = empty // bins * bins, (empty % bins).astype(np.uint64), 0
    while len(empty):
        step += 1
        source = row + (mix(column * np.uint64(0x10001) + np.uint64(step << 32)) % np.uint64(bins)).astype(np.int64)
        found = full[source]
        out[empty[found]] = out[source[found]]
        empty, row, column = empty[~found], row[~found], column[~found]
    return out.reshape(texts, bins)


def _signatures(size: int):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch["text"]):
                shingles, ends = shingle_sets(data, bounds, size)
                counts = np.diff(ends)
                totals = np.concatenate([[0], np.cumsum(mix(shingles), dtype=np.uint64)]).astype(np.uint64)
                bands = minhash(shingles, ends).reshape(len(counts), -1, BAND_ROWS)
                keys = (bands * _PLACE).sum(2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
                sums = np.concatenate([[0], np.cumsum(shingles, dtype=np.uint64)]).astype(np.uint64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)), pa.array(mix(keys).ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(first, len(counts)),
                        pa.array(counts),
                        pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)),
                        pa.array((totals[ends[1:]] - totals[ends[:-1]]).view(np.int64)),
                        lists,
                    ],
                    ["id", "n", "set_a", "set_b", "buckets"],
                )

    return of


def _sets(size: int):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch["text"]):
                shingles, ends = shingle_sets(data, bounds, size)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(ends) - 1), lists], ["id", "shingles"])

    return of


def _alike(percent: int):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = (x.values.to_numpy().view(np.uint64) for x in (left, right))
                if len(left) > len(right):
                    left, right = right, left
                at = np.searchsorted(right, left)
                at[at == len(right)] = 0
                shared = int((right[at] == left).sum())
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return of


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75, size: int = 5) -> DataFrame:
    """(id, n_shingles, component_id, kept) per row of `docs`.

    Two documents are linked if their sets of distinct word shingles (`size` words each, see
    `shingles`) have at least `percent` per cent of their union in common; component_id is the
    smallest id a document reaches over links, itself included, and kept marks that document.

    Documents with equal sets are one class from the start, so a group of exact copies of any
    size costs one row. Classes that share a bucket are compared with one member of it only, the
    one that meets most others over all buckets: the original of a group of edited copies rather
    than one of them. What the sets hold in common is then counted exactly.

    Null, empty and blank texts have no shingles and link with nothing. Rows that share an id
    count as one document; a row without an id links with nothing, has a null component and is kept.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(_signatures(size), f"id {id_type}, n long, set_a long, set_b long, buckets array<long>"), "near_documents"
    )
    own = ["n", "set_a", "set_b"]
    classes = signed.where("n > 0 and id is not null").groupBy(*own).agg(F.min("id").alias("id"))
    classes = stored(classes, "near_documents")
    members = (
        signed.join(classes.select("id", *own), ["id", *own], "left_semi")
        .select("id", "n", F.explode("buckets").alias("bucket"))
    )
    members = stored(members, "near_documents")
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1"), "near_documents")
    members = stored(members.join(sent_if_small(sizes), "bucket"), "near_documents")
    met = stored(members.groupBy("id").agg(F.sum("met").alias("score")), "near_documents")
    centre = members.join(met, "id").groupBy("bucket").agg(F.max(F.struct("score", "id", "n")).alias("centre"))
    pairs = (
        members.join(stored(centre, "near_documents"), "bucket")
        .where("id <> centre.id")
        .where(f"100 * least(n, centre.n) >= {percent} * greatest(n, centre.n)")
        .select(F.greatest("id", "centre.id").alias("a"), F.least("id", "centre.id").alias("b"))
        .distinct()
    )
    pairs = stored(pairs, "near_documents")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near_documents")
    sets = texts.join(sent_if_small(wanted), "id", "left_semi").mapInArrow(_sets(size), f"id {id_type}, shingles array<long>")
    sets = stored(sets, "near_documents")
    links = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(_alike(percent), f"a {id_type}, b {id_type}")
    )
    reached = connected_components(links)
    reached = classes.join(reached, F.col("id") == F.col("node"), "left").select(*own, F.coalesce("component", "id").alias("reached"))
    return (
        signed.join(stored(reached, "near_documents"), own, "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("reached", "id")))
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
