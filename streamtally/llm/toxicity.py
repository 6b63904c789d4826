"""Severity of toxic language by cumulative-link ordinal regression on sparse text features."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shingles import mix, slices, word_hashes
from streamtally.llm.tables import in_sample

SAMPLE = 20_000  # labelled documents that the model is fitted on, at most about
FEATURES = 1024
STEMS = (4, 5, 6, 7, 8)  # bytes; word beginnings catch inflected and compound words
_LEAST_DOCUMENTS = 4


class SeverityModel(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, with the text that each stands in."""
    words, ends = word_hashes(data, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    found, owners = [words], [text]
    for stem in STEMS:
        beginnings, _ = word_hashes(data, bounds, stem)
        found.append(mix(beginnings + np.uint64(stem)))
        owners.append(text)
    return np.concatenate(found), np.concatenate(owners)


def _present(features: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, index of feature) for each of `features` that a text holds, each pair once."""
    hashes, text = _features(data, bounds)
    at = np.searchsorted(features, hashes)
    at[at == len(features)] = 0
    known = features[at] == hashes
    pairs = np.unique(text[known] * len(features) + at[known])
    return pairs // len(features), pairs % len(features)


def fit_grades(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, features: np.ndarray, steps: int = 600) -> SeverityModel:
    """Weights shared by all thresholds, fitted to grades 0, 1, 2, ... of texts with binary features.

    A grade's probability is what lies between its two thresholds. The likelihood of all grades, with
    a penalty on large weights, is maximised by gradient steps of adaptive size (Adam). Grades below 0
    count as 0.
    """
    grades = np.maximum(grades, 0)
    levels = max(1, int(grades.max(initial=0)))
    above, row = grades[:, None] > np.arange(levels), np.arange(len(grades))
    share = (above.sum(0) + 0.5) / (len(grades) + 1)
    values = np.concatenate([np.zeros(len(features)), np.log(1 / share - 1)])
    speed, scale = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, thresholds = values[: len(features)], np.sort(values[len(features) :])
        scores = np.bincount(rows, weights[columns], len(grades))
        reached = np.pad(SeverityModel(features, weights, thresholds).above(scores), ((0, 0), (1, 1)))
        reached[:, 0] = 1
        lower, upper = reached[row, grades], reached[row, grades + 1]
        likely = np.maximum(lower - upper, 1e-12)
        slope = np.bincount(columns, (lower + upper - 1)[rows], len(features)) + 0.1 * weights
        shift = np.bincount(grades, lower * (1 - lower) / likely, levels + 2) - np.bincount(grades + 1, upper * (1 - upper) / likely, levels + 2)
        slope = np.concatenate([slope, shift[1:-1]]) / len(grades)
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        values = values - 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return SeverityModel(features, values[: len(features)], np.sort(values[len(features) :]))


def learn_severity(docs: DataFrame, grades: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> SeverityModel:
    """A model of `grades` (id, grade: 0 for harmless, 1, 2, ... for ever worse) from the texts of `docs`.

    It is fitted on about `sample` labelled documents, chosen by a hash of their ids, or on all if
    there are fewer; their ids are broadcast. Of their words and word beginnings the 1024 that
    differ most between harmless and other documents are features. Grades or texts that are null
    are left out; without any, every severity is 0.
    """
    labelled = grades.select(F.col(id_column).alias("id"), F.col("grade").cast("int").alias("grade")).where("id is not null and grade is not null")
    labelled = labelled.where(in_sample("id", F.lit(min(2.0, sample / max(1, labelled.count())))))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    texts = texts.join(F.broadcast(labelled), "id").select("grade", "text")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grade = batch["grade"].to_numpy()
            for first, data, bounds in slices(batch["text"]):
                hashes, text = _features(data, bounds)
                _, once = np.unique(mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
                toxic = grade[first:][text[once]] > 0
                names, where = np.unique(hashes[once], return_inverse=True)
                yield pa.RecordBatch.from_pydict(
                    {"feature": names.view(np.int64), "n": np.bincount(where, minlength=len(names)), "toxic": np.bincount(where, toxic, len(names)).astype(np.int64)}
                )

    sizes = {row["toxic"]: row["n"] for row in labelled.groupBy((F.col("grade") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    of_toxic, of_harmless = F.col("toxic") / max(1, sizes.get(True, 0)), (F.col("n") - F.col("toxic")) / max(1, sizes.get(False, 0))
    chosen = (
        texts.mapInArrow(counted, "feature long, n long, toxic long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where(F.col("n") >= _LEAST_DOCUMENTS)
        .orderBy((F.abs(of_toxic - of_harmless) / F.sqrt(of_toxic + of_harmless)).desc(), "feature")
        .limit(FEATURES)
        .collect()
    )
    features = np.sort(np.array([row["feature"] for row in chosen], np.int64).view(np.uint64))
    if not len(features):
        return SeverityModel(features, np.zeros(0), np.array([50.0]))

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch["text"]):
                text, feature = _present(features, data, bounds)
                ends = np.searchsorted(text, np.arange(len(bounds)))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["grade"].slice(first, len(bounds) - 1), lists], ["grade", "features"])

    examples = texts.mapInArrow(held, "grade int, features array<int>").toArrow()
    lists = examples["features"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return fit_grades(rows, lists.flatten().to_numpy(), examples["grade"].to_numpy(), features)


def grade_severity(docs: DataFrame, model: SeverityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, severity, toxic) per row of `docs`.

    Severity is the expected grade of the whole text, from 0 to the worst grade; toxic marks texts
    that are more likely to have a grade above 0 than not. Null and empty texts have severity 0.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch["text"]):
                count = len(bounds) - 1
                above = np.zeros((count, len(model.thresholds)))
                if len(model.features):
                    text, feature = _present(model.features, data, bounds)
                    above = model.above(np.bincount(text, model.weights[feature], count))
                    above[np.diff(bounds) == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, count), pa.array(above.sum(1)), pa.array(above[:, 0] > 0.5)], ["id", "severity", "toxic"]
                )

    return texts.mapInArrow(of, f"id {id_type}, severity double, toxic boolean").withColumnRenamed("id", id_column)
