"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import in_sample

UNKNOWN = "und"
PROFILE = 300  # n-grams in a profile
LONGEST = 3  # letters in an n-gram
SAMPLE = 2000  # labelled documents per language that a profile is learned from, about
_BLANK = 1  # stands for everything that is no letter


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else the blank."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[[not chr(c).isalpha() for c in range(0x110000)]] = _BLANK
    return points


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the text's letters in lower case as numbers, with their counts.

    Whatever stands between two words, or around the text, counts as one blank; n-grams of 1 to 3
    characters may contain it, but the blank alone is none.
    """
    points = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    points = np.concatenate([[_BLANK], points, [_BLANK]]).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] != _BLANK) | (points[:-1] != _BLANK)])]
    if len(points) == 1:
        return points[:0], points[:0].astype(np.int64)
    grams, code = [points[points != _BLANK]], points
    for n in range(1, LONGEST):
        code = code[:-1] << np.uint64(21) | points[n:]
        grams.append(code)
    return np.unique(np.concatenate(grams), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equally frequent ones by their number."""
    if len(grams) > PROFILE:
        least = np.partition(counts, -PROFILE)[-PROFILE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:PROFILE]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            grams, counts = ngrams(text)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams.view(np.int64), "n": counts.astype(np.int64)}
            )


def learn_profiles(docs: DataFrame, text_column: str = "text", label_column: str = "lang", sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language in `label_column`, in order of frequency.

    A profile settles after a few hundred documents, so each language is learned from about `sample`
    of its documents, chosen by a hash of their text; languages with fewer use all. What comes to the
    driver is one count and one profile of 300 n-grams per language.
    """
    labelled = docs.select(F.col(label_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(2.0, sample / n))])
    chosen = labelled.where(in_sample("text", share[F.col("lang")]))
    grams = chosen.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    profiles = grams.groupBy("lang").agg(F.expr(f"slice(sort_array(collect_list(struct(-n as n, gram))), 1, {PROFILE}).gram").alias("grams"))
    return {row["lang"]: np.array(row["grams"], np.int64).view(np.uint64) for row in profiles.collect()}


def _distances(profiles: dict[str, np.ndarray]):
    languages = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
    ranks = np.full((len(languages), len(known) + 1), -1)
    for row, language in zip(ranks, languages):
        row[np.searchsorted(known, profiles[language])] = np.arange(len(profiles[language]))

    def of(text: str | None) -> tuple[str, float]:
        grams = _ranked(*ngrams(text)) if text else ()
        if not len(grams) or not languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, grams)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
        theirs = ranks[:, at]
        far = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(grams)))).sum(1)
        best = int(far.argmin())
        return languages[best], 1.0 - float(far[best]) / (PROFILE * len(grams))

    return of


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) per row: the language whose profile is nearest to the whole text.

    The distance adds up how far each of the text's 300 most frequent n-grams is out of place in the
    profile, 300 if it is missing there; score is 1 less the distance's share of its largest value.
    A text that is null or has no letter is `und` with score 0, as is any text without profiles.
    Equally near languages: the first by name.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = _distances(profiles)
        for batch in batches:
            found = [nearest(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["id", "lang_pred", "score"],
            )

    return texts.mapInArrow(of, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)
