"""Operators on documents, checked against brute force on small rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm.fingerprints import add_fingerprint, likeness
from streamtally.llm.languages import identify_languages, learn_profiles
from streamtally.llm.licences import find_licences
from streamtally.llm.line_templates import drop_recurring_lines
from streamtally.llm.near_documents import near_duplicates
from streamtally.llm.toxicity import fit_grades, grade_severity, learn_severity

SCHEMA = "doc_id long, text string, id string, size string, component string"


def _docs(spark, texts):
    """Documents with ids from 0 and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in enumerate(texts)], SCHEMA)


def _words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [None, "", "  \n", "one two", "ONE  two", "same text of six words here"] + ["same text of six words here"] * 3
    for _ in range(12):
        base = _words(rng, 120)
        made.append(" ".join(base))
        for _ in range(5):
            edited = list(base)
            for _ in range(rng.randrange(1, 6)):
                edited[rng.randrange(120)] = "edited"
            made.append(" ".join(edited))
    return made + [" ".join(_words(rng, 60_000))]


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = [_shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates(_docs(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_fingerprints_estimate_similarity(spark, texts):
    docs = _docs(spark, texts).select("doc_id", "text")
    marked = add_fingerprint(docs, F.col("text"))
    pairs = marked.alias("a").join(marked.alias("b"), F.col("b.doc_id") == F.col("a.doc_id") + 1)
    rows = pairs.select("a.doc_id", likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("near")).collect()
    for row in rows:
        left, right = _shingles(texts[row.doc_id]), _shingles(texts[row.doc_id + 1])
        exact = len(left & right) / len(left | right) if left | right else 1.0
        assert abs(row.near - exact) < 0.2


def test_recurring_lines_stay_in_the_first_document_only(spark):
    notice = "page 17 of 200 printed for the reader on day 3"
    docs = _docs(spark, [f"first line is mine alone\n{notice}", f"another line of my own\n{notice.replace('17', '18')}", None, "", "a b\na b"])
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_recurring_lines(docs, least_documents=2).collect()}
    assert got == {
        0: (f"first line is mine alone\n{notice}", 2, 0),
        1: ("another line of my own", 2, 1),
        2: (None, 0, 0),
        3: ("", 1, 0),
        4: ("a b\na b", 2, 0),
    }
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_rows_of_numbers_recur_only_if_equal(spark):
    long = "1 2 3 4 5 6 7 8 9 10 11 12"
    docs = _docs(spark, ["12 15 18\n| 3 | 4 |\n" + long, "7 90 4\n| 5 | 6 |\n" + long.replace("7", "70").replace("2", "20"), f"12 15 18\n{long}\n8 8 8"])
    got = [r.text for r in drop_recurring_lines(docs, least_documents=2).orderBy("doc_id").collect()]
    assert got == [r.text for r in docs.orderBy("doc_id").limit(2).collect()] + ["8 8 8"]


def test_recurring_lines_without_spaces(spark):
    lines = ["这是一段在许多网页上反复出现的版权说明文字。", "name\tprice\tcolour", "https://example.com/a/long/address", "Read more"]
    docs = _docs(spark, ["\n".join([*lines, "", "}", f"own{i}"]) for i in range(2)])
    got = [r.text for r in drop_recurring_lines(docs, least_documents=2).orderBy("doc_id").collect()]
    assert got == ["\n".join([*lines, "", "}", "own0"]), "\n}\nown1"]


def test_pipeline_tells_rows_with_one_id_apart(spark):
    rng = random.Random(9)
    first, second, third = (" ".join(_words(rng, 50)) for _ in range(3))
    rows = [(1, first), (1, first), (2, second), (3, second + " more"), (3, third), (None, third)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = [r.text.removesuffix(" more") for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(left) == sorted([first, second, third])


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = identify_languages(docs.where(held), learn_profiles(docs.where(~held))).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = identify_languages(_docs(spark, [None, "", "123 !?"]), learn_profiles(docs)).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    assert learn_profiles(docs.limit(0)) == {}


def test_licences_by_their_sentences(spark):
    clauses = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution.",
    ]
    docs = _docs(spark, ["\n".join(clauses), "Hello.\nReleased under the MIT License.\nAll rights reserved.", "a licence to print money", None, ""])
    got = [r.licences for r in find_licences(docs).orderBy("doc_id").collect()]
    assert got == [["BSD-2-Clause"], ["MIT", "all-rights-reserved"], [], [], []]


BSD = """\
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_licences_in_wrapped_lines(spark):
    whole = BSD + BSD_NAMES
    docs = _docs(spark, [BSD, whole, "\n".join(f" * {line}" for line in whole.split("\n")), whole.replace("the copyright holder", "Example Inc.")])
    got = [r.licences for r in find_licences(docs).orderBy("doc_id").collect()]
    assert got == [["BSD-2-Clause"]] + [["BSD-3-Clause"]] * 3


GNU = """\
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {} Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""
PUBLISHED = {
    "Apache-2.0": """
   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
""",
    "GPL-2.0-or-later": GNU.format("General", "2").replace(",", ";"),
    "GPL-3.0-or-later": GNU.format("General", "3"),
    "LGPL-2.1-or-later": GNU.format("Lesser General", "2.1"),
    "AGPL-3.0-or-later": GNU.format("Affero General", "3"),
    "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n" + GNU.format("General", "3"),
    "LGPL-3.0": "                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
    "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM",
}


def test_licences_by_their_published_wording(spark):
    got = [r.licences for r in find_licences(_docs(spark, PUBLISHED.values())).orderBy("doc_id").collect()]
    assert got == [[name] for name in PUBLISHED]


def test_fitted_grades_are_the_most_likely():
    rng = np.random.default_rng(6)
    held = rng.random((500, 3)) < 0.4
    grades = np.digitize(held @ [1.5, -1.0, 0.5] + rng.logistic(size=500), [0.0, 1.0, 2.5])
    rows, columns = np.nonzero(held)
    model = fit_grades(rows, columns, grades, np.arange(3, dtype=np.uint64), steps=3000)

    def loss(values):
        above = 1 / (1 + np.exp(values[3:] - (held @ values[:3])[:, None]))
        above = np.column_stack([np.ones(500), above, np.zeros(500)])
        own = np.arange(500)
        return 0.05 * (values[:3] ** 2).sum() - np.log(above[own, grades] - above[own, grades + 1]).sum()

    best = np.concatenate([model.weights, model.thresholds])
    for step in np.concatenate([np.eye(6), -np.eye(6)]) * 0.05:
        assert loss(best) < loss(best + step)


def test_severity_rises_with_the_learned_grade(spark):
    rng = random.Random(5)
    grades = [i % 3 for i in range(600)]
    docs = _docs(spark, [" ".join(_words(rng, 40) + ["bad"] * (g > 0) + ["awful"] * (g > 1)) for g in grades])
    labels = spark.createDataFrame(list(enumerate(grades)), "doc_id long, grade int")
    model = learn_severity(docs, labels.where("doc_id < 450"))
    rows = grade_severity(docs, model).where("doc_id >= 450").collect()
    mean = [np.mean([r.severity for r in rows if grades[r.doc_id] == g]) for g in range(3)]
    assert mean[0] < 0.3 < 0.7 < mean[1] < 1.4 < 1.6 < mean[2]
    assert np.mean([r.toxic == (grades[r.doc_id] > 0) for r in rows]) > 0.97
    assert [r.severity for r in grade_severity(_docs(spark, [None, ""]), model).collect()] == [0.0, 0.0]
    assert grade_severity(docs, learn_severity(docs, labels.limit(0))).where("toxic").count() == 0
