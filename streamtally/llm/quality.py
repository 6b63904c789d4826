"""Quality rules: plain counts, then how much a text's n-grams resemble trusted text.

Every byte 4-gram falls into one of 65,536 bins by its hash. Two multinomials over the bins are
counted, one over the trusted documents and one over the whole corpus; a text's score is the mean
log ratio of the two over its n-grams, so that long and short texts compare. Markup remains, symbol
soup, shouting and broken tables have n-grams that trusted text lacks, and score far below zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shingles import WORD, mix, run_hashes, runs, slices
from streamtally.llm.tables import sent_if_small
from streamtally.workspace import stored

BINS = 1 << 16
LEAST_SCORE = -0.1  # mean log ratio; trusted text lies around 0.05
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of a text's words that may stand in repeated windows
WINDOW = 3

_AS_IS = np.arange(256, dtype=np.uint8)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a code point in UTF-8
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_LINE = np.arange(256) != 10


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` between neighbouring `bounds`."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _bins(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each 4-gram that lies within one text, and the bounds of each text's n-grams."""
    x = data.astype(np.uint32)
    grams = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24
    lengths = np.maximum(np.diff(bounds) - 3, 0)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], lengths)
    return (grams[at] * np.uint32(0x9E3779B1)) >> np.uint32(16), ends


def _recurring(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each key occurs in its text."""
    _, which, met = np.unique(mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    return met[which]


def _counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The plain counts of each text; see `judge_quality`."""
    texts = np.arange(len(bounds) - 1)
    start, end, ends = runs(data, bounds)
    words, owner = run_hashes(data, start, end, _AS_IS), np.repeat(texts, np.diff(ends))

    # A word counts once, however many repeated windows hold it.
    first = np.arange(max(0, len(words) - WINDOW + 1))
    first = first[owner[first] == owner[first + WINDOW - 1]]
    windows = sum((words[first + k] * _PLACE[k] for k in range(WINDOW)), np.zeros(len(first), np.uint64))
    twice = first[_recurring(windows, owner[first]) > 1]
    repeated = np.zeros(len(words), np.int64)
    for k in range(WINDOW):
        repeated[twice + k] = 1

    line_start, line_end, line_ends = runs(data, bounds, _LINE)
    inked = np.concatenate([[0], np.cumsum(WORD[data])])
    worded = inked[line_end + 1] > inked[line_start]
    line_owner = np.repeat(texts, np.diff(line_ends))[worded]
    met = _recurring(run_hashes(data, line_start[worded], line_end[worded], _AS_IS), line_owner)
    different = np.bincount(line_owner, 1 / met, len(texts)).round().astype(np.int64)
    return {
        "n_words": np.diff(ends),
        "word_chars": _sums(_FIRST_BYTE[data] & WORD[data], bounds),
        "n_symbols": _sums(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_owner, minlength=len(texts)) - different,
        "n_repeat_words": _sums(repeated, ends),
    }


def learn_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Log ratio of each bin's share in the `trusted` documents (a table of ids) to that in all of `docs`.

    Both multinomials are counted over every document, with half an n-gram added to each bin. What
    comes to the driver is one row per bin. Without trusted text all ratios are 0.
    """
    ids = stored(trusted.select(F.col(id_column).alias("id")).where("id is not null").distinct(), "quality")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text is not null")
    texts = texts.join(sent_if_small(ids.withColumn("trusted", F.lit(True))), "id", "left").select("text", "trusted")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, target = np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
        for batch in batches:
            good = batch["trusted"].fill_null(False).to_numpy(zero_copy_only=False)
            for first, data, bounds in slices(batch["text"]):
                bins, ends = _bins(data, bounds)
                every += np.bincount(bins, minlength=BINS)
                target += np.bincount(bins[np.repeat(good[first : first + len(bounds) - 1], np.diff(ends))], minlength=BINS)
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_pydict({"bin": seen, "n": every[seen], "target": target[seen]})

    rows = texts.mapInArrow(counted, "bin long, n long, target long").groupBy("bin").agg(F.sum("n").alias("n"), F.sum("target").alias("target"))
    found = rows.toArrow()
    every, target = np.full(BINS, 0.5), np.full(BINS, 0.5)
    every[found["bin"].to_numpy()] += found["n"].to_numpy()
    target[found["bin"].to_numpy()] += found["target"].to_numpy()
    if target.sum() == BINS / 2:
        return np.zeros(BINS)
    return np.log(target / target.sum()) - np.log(every / every.sum())


def judge_quality(
    docs: DataFrame, ratios: np.ndarray, id_column: str = "doc_id", text_column: str = "text", least_score: float = LEAST_SCORE
) -> DataFrame:
    """(id, counts, base_failed, score, kept) per row of `docs`.

    Words are runs of characters other than space and the control characters tab to carriage return.
    n_words counts them and word_chars their code points; n_symbols counts the characters #*$%&|<>;
    n_dup_lines the lines that hold a word and equal an earlier line; n_repeat_words the words that
    stand in a window of three words found twice or more in the text. A text fails the base rules with
    fewer than 50 words or with more than half of them in repeated windows. It is kept if it passes
    them and its `score` (see the module) is `least_score` or more.

    Null and empty texts have no words, score 0 and are not kept. Rows are judged one by one, so
    repeated rows and null ids come back as they are.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch["text"]):
                counts = _counts(data, bounds)
                bins, ends = _bins(data, bounds)
                score = _sums(ratios[bins], ends) / np.maximum(np.diff(ends), 1)
                failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
                columns = {name: pa.array(values.astype(np.int64)) for name, values in counts.items()}
                columns |= {"base_failed": pa.array(failed), "score": pa.array(score), "kept": pa.array(~failed & (score >= least_score))}
                yield pa.RecordBatch.from_pydict({"id": batch["id"].slice(first, len(bounds) - 1), **columns})

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return texts.mapInArrow(judged, f"id {id_type}, {counts}, base_failed boolean, score double, kept boolean").withColumnRenamed("id", id_column)
