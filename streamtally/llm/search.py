"""Ranked lexical search with a block-max index, split into shards of documents.

A shard's index holds, for every term, the documents with it and what an occurrence there is worth,
packed in blocks of 128 with the best value of each block and of the whole list. A query reads its
most promising lists whole. Once the other lists together cannot lift a document into the best ones
any more (MaxScore), they are only looked up for documents found so far, and a block is unpacked only
if its best value could still lift one of them. The best documents of all shards are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.shingles import run_hashes, runs, slices
from streamtally.llm.tables import sent_if_small
from streamtally.workspace import stored

BEST = 20
BLOCK = 128  # documents unpacked at once
SHARD_BYTES = 32_000_000  # of text, about; a longer document makes a shard of its own
TERMS_AT_ONCE = 500_000  # occurrences of a shard's terms sorted at once, about, which bounds a task's memory
HASHED_BYTES = 500_000  # text hashed at once; a longer document is hashed by itself
QUERIES_AT_ONCE = 64

# Letters and digits of ASCII, and all bytes of other characters.
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Index(NamedTuple):
    """`lists` has one row per shard and term, and one per shard (null term) with its documents' ids."""

    documents: int  # with at least one term
    lists: DataFrame


def _packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`values` in 7-bit groups, lowest first, all but a value's last group marked; and where each begins."""
    lengths = np.ones(len(values), np.int64)
    for k in range(1, 5):
        lengths += values >= 1 << 7 * k
    at = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(at[-1], np.uint8)
    for k in range(int(lengths.max(initial=0))):
        held = lengths > k
        out[at[:-1][held] + k] = values[held] >> 7 * k & 127 | (lengths[held] > k + 1) * 128
    return out, at


def _unpacked(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    first = np.concatenate([[0], last[:-1] + 1])
    values = (data[first] & 127).astype(np.int64)
    for k in range(1, int((last - first).max(initial=0)) + 1):
        longer = last - first >= k
        values[longer] |= (data[first[longer] + k] & 127).astype(np.int64) << 7 * k
    return values


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.astype(np.int32)))


def _shard(terms: np.ndarray, lengths: np.ndarray, ids: pa.Array, documents: int, occurrences: int) -> Iterator[dict]:
    """The columns of a shard's lists, from its documents' terms in reading order, one range of terms after another."""
    order = pc.sort_indices(ids).to_numpy().astype(np.int64)  # documents are numbered by id, so that equal scores rank by number
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order))
    owner = np.repeat(number, lengths)
    slowing = 75 + 25 * lengths[order].astype(np.int64) * documents // max(1, occurrences)
    ranges = -(-len(terms) // TERMS_AT_ONCE)
    for k in range(ranges):
        chosen = (terms >= np.uint64(k * 2**64 // ranges)) & (terms <= np.uint64((k + 1) * 2**64 // ranges - 1))
        if chosen.any():
            yield _term_lists(terms[chosen], owner[chosen], slowing)
    yield {"ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(pa.array(order)))}


def _term_lists(terms: np.ndarray, owner: np.ndarray, slowing: np.ndarray) -> dict:
    """The columns of the lists of `terms`, where `owner` is the number of each occurrence's document."""
    if (np.diff(owner) < 0).any():
        moved = np.argsort(owner, kind="stable")
        terms, owner = terms[moved], owner[moved]
    moved = np.argsort(terms, kind="stable")
    terms, owner = terms[moved], owner[moved]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    often, terms, owner = np.diff(np.append(at, len(new))), terms[at], owner[at]
    worth = 1_000_000_000 * often // (1000 * often + 12 * slowing[owner])

    first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    sizes = np.diff(np.append(first, len(terms)))
    blocks = -(-sizes // BLOCK)
    start = np.flatnonzero((np.arange(len(terms)) - np.repeat(first, sizes)) % BLOCK == 0)
    gaps = np.diff(owner, prepend=-1)
    gaps[first] = owner[first] + 1
    data, where = _packed(np.column_stack([gaps, worth]).ravel())
    begin, end = where[2 * start], where[2 * np.append(start[1:], len(terms))]
    offsets = pa.array(where[2 * np.append(first, len(terms))].astype(np.int32))
    return {
        "term": pa.array(terms[first].view(np.int64)),
        "found": pa.array(sizes),
        "top": pa.array(np.maximum.reduceat(worth, first)),
        "lasts": _lists(owner[np.append(start[1:], len(terms)) - 1], blocks),
        "tops": _lists(np.maximum.reduceat(worth, start), blocks),
        "ends": _lists(end - np.repeat(begin[np.cumsum(blocks) - blocks], blocks), blocks),
        "data": pa.Array.from_buffers(pa.binary(), len(first), [None, offsets.buffers()[1], pa.py_buffer(data)]),
    }


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES) -> Index:
    """An index of every term in the whole texts of `docs`, stored in the session's work folder.

    Terms are the longest runs of ASCII letters and digits and of other than ASCII characters, A-Z
    lower-cased, kept as 64-bit hashes. Texts are read where they lie, so only the index is written.
    Each row is a document; a null text has no terms.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in slices(batch["text"]):
                lengths = np.diff(runs(data, bounds, _TERM)[2])
                yield pa.RecordBatch.from_pydict({"documents": [int((lengths > 0).sum())], "terms": [int(lengths.sum())]})

    sums = texts.select("text").mapInArrow(counted, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    documents, occurrences = (x or 0 for x in sums)
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"shard long, term long, found long, top long, lasts array<int>, tops array<int>, ends array<int>, data binary, ids array<{id_type}>"

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, parts, types = TaskContext.get().partitionId() << 32, 0, [], None

        def finished() -> Iterator[pa.RecordBatch]:
            terms, lengths, ids = (np.concatenate([p[k] for p in parts]) if k < 2 else pa.concat_arrays([p[k] for p in parts]) for k in range(3))
            parts.clear()
            for columns in _shard(terms, lengths, ids, documents, occurrences):
                rows = len(next(iter(columns.values())))
                columns["shard"] = pa.array([shard] * rows)
                yield pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in types], schema=types)

        for batch in batches:
            whole = {"shard": pa.int64(), "term": pa.int64(), "found": pa.int64(), "top": pa.int64()}
            lists = {name: pa.list_(pa.int32()) for name in ("lasts", "tops", "ends")}
            types = pa.schema({**whole, **lists, "data": pa.binary(), "ids": pa.list_(batch["id"].type)})
            for first, data, bounds in slices(batch["text"], min(shard_bytes, HASHED_BYTES)):
                start, end, ends = runs(data, bounds, _TERM)
                ids = batch["id"].take(pa.array(np.arange(first, first + len(bounds) - 1)))  # a slice would keep the batch's texts in memory
                parts.append((run_hashes(data, start, end), np.diff(ends), ids))
                held += len(data)
                if held >= shard_bytes:
                    yield from finished()
                    shard, held = shard + 1, 0
        if parts:
            yield from finished()

    return Index(documents, stored(texts.mapInArrow(indexed, schema), "search_index"))


class _Shard:
    """The lists of one shard that a block of queries asks for."""

    def __init__(self, rows: pa.Table) -> None:
        self.data = [np.frombuffer(x, np.uint8) for x in rows["data"].to_pylist()]
        self.top = rows["top"].to_numpy()
        self.lasts, self.tops, self.ends = ([np.asarray(x.values, np.int64) for x in rows[name]] for name in ("lasts", "tops", "ends"))

    def read(self, row: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents, rising, and their values in `blocks` of a list, or in all of them."""
        lasts, ends, data = self.lasts[row], self.ends[row], self.data[row]
        before = np.concatenate([[-1], lasts[:-1]])
        if blocks is not None:
            data = np.concatenate([data[ends[b - 1] if b else 0 : ends[b]] for b in blocks.tolist()])
            before, lasts = before[blocks], lasts[blocks]
        values = _unpacked(data)
        documents = np.cumsum(values[::2])
        if blocks is not None:
            spans = lasts - before
            documents += np.repeat(before - np.cumsum(spans) + spans, BLOCK)[: len(documents)]
        else:
            documents -= 1
        return documents, values[1::2]

    def best(self, rows: np.ndarray, weights: np.ndarray, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the `count` best of `size` documents for one query."""
        order = np.argsort(-weights * self.top[rows], kind="stable")
        rows, weights = rows[order], weights[order]
        rest = np.append(np.cumsum((weights * self.top[rows])[::-1])[::-1], 0)  # most that the lists from here on can add
        scores, least, k = np.zeros(size, np.int64), 1, 0
        while k < len(rows) and rest[k] >= least:
            documents, values = self.read(rows[k])
            scores[documents] += weights[k] * values
            k += 1
            if size > count:
                least = max(least, int(np.partition(scores, -count)[-count]))
        found = np.flatnonzero((scores > 0) & (scores + rest[k] >= least))
        for k in range(k, len(rows)):
            row, weight = rows[k], weights[k]
            block = np.searchsorted(self.lasts[row], found)
            inside = block < len(self.lasts[row])
            most = np.where(inside, weight * self.tops[row][np.where(inside, block, 0)], 0)
            alive = scores[found] + most + rest[k + 1] >= least
            found, wanted = found[alive], np.unique(block[alive & inside])
            if len(wanted):
                documents, values = self.read(row, wanted)
                at = np.searchsorted(documents, found)
                at[at == len(documents)] = 0
                met = documents[at] == found
                scores[found[met]] += weight * values[at[met]]
            if len(found) > count:
                least = max(least, int(np.partition(scores[found], -count)[-count]))
        found = found[np.lexsort((found, -scores[found]))][:count]
        return found, scores[found]


def search(index: Index, queries: DataFrame, id_column: str = "item_id", text_column: str = "text", count: int = BEST) -> DataFrame:
    """(query, rank, document, score): the `count` best documents with a score above 0 for each query.

    A term's weight is floor(1000 * ln((2N + 2) / (2 df + 1))), where N documents have terms and df
    have this one. A document with the term tf times adds weight * (10^9 tf div (1000 tf + 12 m)),
    where m is 75 and 25 times its length over the mean length. Terms count as often as the query
    repeats them. Equal scores rank by ascending document id.

    Queries are looked up in blocks of about 64. Rows that share an id are one query with all their
    different texts; null and empty texts find nothing.
    """
    texts = queries.select(F.col(id_column).alias("item"), F.col(text_column).cast("string").alias("text")).distinct()
    item_type = texts.schema["item"].dataType.simpleString()
    ids_type = index.lists.schema["ids"].dataType.elementType.simpleString()

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch["text"]):
                start, end, ends = runs(data, bounds, _TERM)
                owner = pa.array(first + np.repeat(np.arange(len(bounds) - 1), np.diff(ends)))
                yield pa.RecordBatch.from_arrays([batch["item"].take(owner), pa.array(run_hashes(data, start, end).view(np.int64))], ["item", "term"])

    asked = stored(texts.mapInArrow(split, f"item {item_type}, term long").groupBy("item", "term").agg(F.count("*").alias("times")), "search")
    blocks = max(1, -(-asked.select("item").distinct().count() // QUERIES_AT_ONCE))
    terms = stored(asked.select("term").distinct(), "search")
    lists = stored(index.lists.drop("ids").join(sent_if_small(terms), "term"), "search")
    held = lists.groupBy("term").agg(F.sum("found").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * index.documents + 2) / (2 * F.col("df") + 1)))
    uses = asked.join(held, "term").groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"), "term")
    uses = stored(uses.agg(F.collect_list(F.struct("item", (weight * F.col("times")).alias("weight"))).alias("uses")), "search")
    ids = index.lists.where("ids is not null").select("shard", "ids", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))
    rows = lists.join(sent_if_small(uses), "term").drop("found").unionByName(ids, allowMissingColumns=True)

    def ranked(rows: pa.Table) -> pa.Table:
        ids = rows["ids"].drop_null().combine_chunks().flatten()
        rows = rows.filter(pc.is_valid(rows["term"]))
        shard, asked = _Shard(rows), {}
        for row, uses in enumerate(rows["uses"].to_pylist()):
            for use in uses:
                asked.setdefault(use["item"], []).append((row, use["weight"]))
        items, places, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for item, lists in asked.items():
            found, score = shard.best(*np.array(lists, np.int64).T, len(ids), count)
            items += [item] * len(found)
            places.append(found)
            scores.append(score)
        return pa.table({"item": pa.array(items, item_arrow), "id": ids.take(pa.array(np.concatenate(places))), "score": np.concatenate(scores)})

    item_arrow = texts.select("item").limit(0).toArrow().schema.field("item").type
    best = rows.groupBy("shard", "block").applyInArrow(ranked, f"item {item_type}, id {ids_type}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("item", "rank", "id", "score")
