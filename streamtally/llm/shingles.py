"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers without a Python loop over words.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return; A-Z are lower-cased. A text of `size` words or more has one shingle per `size` neighbouring
words, a shorter one has its whole word sequence as its only shingle, and a text without words
(or a null) has none. Hashes depend on the words alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000  # text hashed at once; a longer text makes a slice of its own

_rng = np.random.default_rng(20240301)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C1B
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])  # bytes that words are made of
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _powers_of or len(_powers_of[base]) < n:
        out = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        out[0] = 1
        _powers_of[base] = np.multiply.accumulate(out)
    return _powers_of[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the input changes every bit of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds) of neighbouring texts that together hold about `most` bytes."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], (bounds[first : last + 1] - bounds[first]).astype(np.int64)
        first = last


def runs(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of every unbroken run of `inside` bytes, and the bounds of each text's runs."""
    word = inside[data]
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    start[edges] = word[edges]
    end[edges - 1] = word[edges - 1]
    start, end = np.flatnonzero(start), np.flatnonzero(end)
    return start, end, np.searchsorted(start, bounds)


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """Hash of each run from byte `start` to byte `end`; `fold` says which byte a byte counts as."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[fold[data]] * _powers(_BASE, len(data)), out=total[1:])
    hashes = (total[end + 1] - total[start]) * _powers(_BASE_INVERSE, len(data))[start]
    return mix(hashes + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, bounds: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, or of its first `most` bytes, and the bounds of each text's words in that array."""
    start, end, ends = runs(data, bounds)
    return run_hashes(data, start, np.minimum(end, start + most - 1) if most else end), ends


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and each text's bounds in that array."""
    words, ends = word_hashes(data, bounds)
    counts = np.diff(ends)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * _PLACE[k]
    runs = mix(runs)
    sets = []
    for first, count in zip(ends.tolist(), counts.tolist()):
        if count >= size:
            own = np.sort(runs[first : first + count - size + 1])
            new = np.empty(len(own), bool)
            new[0] = True
            np.not_equal(own[1:], own[:-1], out=new[1:])
            sets.append(own[new])
        elif count:
            sets.append(mix((words[first : first + count] * _PLACE[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            sets.append(words[:0])
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([words[:0], *sets]), np.concatenate([[0], np.cumsum(lengths)])
