"""Packing documents into fixed-length token sequences along a space-filling curve."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shingles import mix
from streamtally.workspace import stored

DIMENSIONS = 3
BITS = 16
VOCABULARY = "byte_bpe_50k.tiktoken"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks are in the file at `path`; no string is special to it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates below 2**bits.

    From the highest bit down, each level turns and reflects the part of the cube that holds the
    point as the curve does, and the resulting bits of all axes, Gray-decoded, form the key.
    """
    axes = [points[:, d].astype(np.uint64) for d in range(points.shape[1])]
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit = np.uint64(level)
        low = (one << bit) - one
        for d, axis in enumerate(axes):
            upper = (axis >> bit) & one == one
            swapped = np.where(upper, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swapped)
            if d:
                axes[d] = axis ^ swapped
    key = np.zeros(len(points), np.uint64)
    parity = np.zeros(len(points), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ ((axis >> np.uint64(level)) & one)
            key = key << one | parity
    return key.astype(np.int64)


def _projected(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents by the mean random direction of their hashed tokens."""
    vocabulary = np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint64)
    points = np.empty((len(ends) - 1, DIMENSIONS))
    for d in range(DIMENSIONS):
        sign = (mix(vocabulary * np.uint64(DIMENSIONS) + np.uint64(d + 1)) & np.uint64(1)).astype(np.int64) * 2 - 1
        total = np.concatenate([[0], np.cumsum(sign[ids])])
        points[:, d] = (total[ends[1:]] - total[ends[:-1]]) / np.maximum(1, np.diff(ends))
    spread = 0.5 + np.arctan(8 * points) / np.pi
    return hilbert_key((spread * (2**BITS - 1)).astype(np.int64))


def _tokens(path: str, end_token: int):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tokenizer(path)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [encoding.encode_to_numpy(text, disallowed_special=()) if text else () for text in part["text"].to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) + 1 for x in ids])])
                flat = np.full(ends[-1], end_token, np.uint32)
                for start, x in zip(ends, ids):
                    flat[start : start + len(x)] = x
                data = pa.py_buffer(flat.astype("<u2" if encoding.n_vocab <= 2**16 else "<u4").data)
                width = 2 if encoding.n_vocab <= 2**16 else 4
                packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((ends * width).astype(np.int32)), data])
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(_projected(flat, ends)), packed], ["id", "key", "tokens"])

    return of


def _sequences(width: int, length: int):
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = 0  # tokens of this task's sequences so far
        for batch in (part.slice(first, 500) for part in batches for first in range(0, len(part), 500)):
            bounds = np.frombuffer(batch["tokens"].buffers()[1], np.int32)[batch["tokens"].offset :][: len(batch) + 1].astype(np.int64)
            data = np.frombuffer(batch["tokens"].buffers()[2], f"<u{width}")
            bounds = bounds // width
            ids, offset = data[bounds[0] : bounds[-1]].astype("<u4"), filled - bounds[0]
            # Pieces end where a document or a sequence ends.
            seams = np.arange((filled // length + 1) * length, bounds[-1] + offset, length) - offset
            cuts = np.union1d(bounds, seams)
            starts, sizes = cuts[:-1], np.diff(cuts)
            doc = np.searchsorted(bounds, starts, "right") - 1
            at = starts + offset
            pieces = pa.Array.from_buffers(
                pa.binary(), len(starts), [None, pa.py_buffer(((cuts - bounds[0]) * 4).astype(np.int32)), pa.py_buffer(ids.data)]
            )
            columns = {
                "id": batch["id"].take(pa.array(doc)),
                "start": starts - bounds[doc],
                "length": sizes,
                "tokens": pieces,
                "doc_tokens": np.diff(bounds)[doc],
                "number": at // length,
                "offset": at % length,
            }
            filled += int(bounds[-1] - bounds[0])
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    return of


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 1024,
    end_token: int = 0,
) -> DataFrame:
    """Training sequences of `length` tokens, as one row per piece of a document.

    Each text is tokenized and closed with `end_token`. The mean of its tokens' random directions is
    a point in three dimensions; documents are range-sorted by that point's place on the Hilbert
    curve, so that neighbours use similar words, and are cut into full sequences in that order. Only
    the last sequence of each task is shorter, so padding stays below one sequence per task. Range
    sorting also splits a large group of equal texts over tasks.

    Columns: the id, start (tokens of the document before the piece), length, tokens (little-endian
    unsigned 32-bit ids), doc_tokens (with the end token), sequence_id, and offset in the sequence.
    Null and empty texts are just an end token. Null and repeated ids are allowed; each row is packed
    on its own. `vocabulary` is a rank file that every executor can read, by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    tokens = stored(texts.mapInArrow(_tokens(path, end_token), f"id {id_type}, key long, tokens binary"), "packing")
    order = ["key", "id", F.xxhash64("tokens")]
    width = 2 if tokenizer(path).n_vocab <= 2**16 else 4
    pieces = (
        tokens.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("id", "tokens")
        .mapInArrow(
            _sequences(width, length),
            f"id {id_type}, start long, length long, tokens binary, doc_tokens long, number long, offset long",
        )
    )
    return pieces.select(
        F.col("id").alias(id_column),
        "start",
        "length",
        "tokens",
        "doc_tokens",
        (F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("number")).alias("sequence_id"),
        "offset",
    )
