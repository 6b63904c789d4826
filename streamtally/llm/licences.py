"""Licences named or quoted in documents, recognised sentence by sentence with column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The GNU licences: identifier, licence, its name, version and date of issue.
_GNU = [
    ("GPL2", "GPL-2.0", "general", "2", "june 1991"),
    ("GPL3", "GPL-3.0", "general", "3", "29 june 2007"),
    ("LGPL2", "LGPL-2.0", "library general", "2", "june 1991"),
    ("LGPL21", "LGPL-2.1", "lesser general", "2 1", "february 1999"),
    ("LGPL3", "LGPL-3.0", "lesser general", "3", "29 june 2007"),
    ("AGPL3", "AGPL-3.0", "affero general", "3", "19 november 2007"),
]


def _gnu_sentences() -> dict[str, str]:
    """The title of each GNU licence, and the notices that put a program under it."""
    found = {}
    for key, _, name, version, date in _GNU:
        terms = f"you can redistribute it and or modify it under the terms of the gnu {name} public license"
        published = "as published by the free software foundation"
        found[f"gnu {name} public license version {version} {date}"] = f"{key}TEXT"
        for either in ("either version", "version"):
            found[f"{terms} {published} {either} {version} of the license or at your option any later version"] = f"{key}LATER"
        found[f"{terms} {published} version {version} of the license"] = key
        found[f"{terms} {published} version {version}"] = key
        found[f"{terms} version {version} as published by the free software foundation"] = key
        found[f"this work is licensed under the gnu {name} public license version {version}"] = key
    return found


# Known licence sentences as lower-case words and numbers, with their identifiers.
SENTENCES = {
    "all rights reserved": "RESERVED",
    "licensed under the apache license version 2 0": "APACHE2",
    "licensed under the apache license version 2 0 the license": "APACHE2",
    "the asf licenses this file to you under the apache license version 2 0 the license": "APACHE2",
    "apache license version 2 0 january 2004": "APACHE2",
    "apache license version 2 0 january 2004 http www apache org licenses": "APACHE2",
    "apache license version 2 0 january 2004 https www apache org licenses": "APACHE2",
    "released under the mit license": "MIT",
    "this project is licensed under the mit license": "MIT",
    "licensed under the mit license": "MIT",
    **_gnu_sentences(),
    "licensed under cc by 4 0": "CCBY",
    "licensed under cc by sa 4 0": "CCBYSA",
    "licensed under cc by nc 4 0": "CCBYNC",
    "this work is licensed under a creative commons attribution 4 0 international license": "CCBY",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "CCBYSA",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "CCBYNC",
    "cc0 1 0 universal": "CC0",
    "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or neighboring rights to this work": "CC0",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide": "CC0",
    "this is free and unencumbered software released into the public domain": "UNLICENSE",
    "this work is dedicated to the public domain": "PUBLIC",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "MPL2",
    "mozilla public license version 2 0": "MPL2",
    "the contents of this file are subject to the mozilla public license version 1 1 the license": "MPL11",
    "mozilla public license version 1 1": "MPL11",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "BSDUSE",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "BSDSOURCE",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "BSDBINARY",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "BSDNAMES",
    "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission": "BSDNAMES",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "MITNOTICE",
}
# Licences by the sentences that make them up, in this order in the text; longer rules come first.
RULES = [
    ("BSD-3-Clause", ["BSDUSE", "BSDSOURCE", "BSDBINARY", "BSDNAMES"]),
    ("BSD-2-Clause", ["BSDUSE", "BSDSOURCE", "BSDBINARY"]),
    ("Apache-2.0", ["APACHE2"]),
    ("MIT", ["MITNOTICE"]),
    ("MIT", ["MIT"]),
    # A full text ends with the notice to copy into one's own program.
    *[(name, [f"{key}TEXT", f"{key}LATER"]) for key, name, *_ in _GNU],
    *[(name, [f"{key}TEXT"]) for key, name, *_ in _GNU],
    *[(f"{name}-or-later", [f"{key}LATER"]) for key, name, *_ in _GNU],
    *[(name, [key]) for key, name, *_ in _GNU],
    ("MPL-2.0", ["MPL2"]),
    ("MPL-1.1", ["MPL11"]),
    ("ISC", ["ISC"]),
    ("Unlicense", ["UNLICENSE"]),
    ("CC0-1.0", ["CC0"]),
    ("CC-BY-4.0", ["CCBY"]),
    ("CC-BY-SA-4.0", ["CCBYSA"]),
    ("CC-BY-NC-4.0", ["CCBYNC"]),
    ("public-domain", ["PUBLIC"]),
    ("all-rights-reserved", ["RESERVED"]),
]
_HINT = r"(?i)licen[cs]e|cc0|rights\W+reserved|redistribution|copyright|public\W+domain"
# A sentence ends at a full stop before white space, at an empty line, or at a line end that a lower-case letter does not carry on.
_END = r"(?<=[.!?;:])\s+|\n\s*\n\s*|\s*\n\s*+(?![a-z])"
# Licences name their own holder here.
_HOLDER = "neither the name of the copyright holder nor"
_ANY_HOLDER = r"neither the names? of(?: [a-z0-9]+){1,15}? nor"


def _known_sentence() -> str:
    """Matches a known sentence between two sentence ends, which "|" marks.

    Lines are wrapped anywhere, also before a capital, a bracket or behind a comment mark, so what
    looks like an end may stand between any two words.
    """
    sentences = "|".join(sorted(SENTENCES, key=len, reverse=True)).replace(_HOLDER, _ANY_HOLDER)
    return rf"(?:^|\|) ?({sentences.replace(' ', '[ |]++')})(?= ?(?:\||$))".replace("[a-z0-9]+", "[a-z0-9]++")


def known_sentences(text: Column) -> Column:
    """The known licence sentences of a text, in order, as lower-case words with single spaces."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, _END, "|")), "[^a-z0-9|]+", " ")
    found = F.regexp_extract_all(words, F.lit(_known_sentence()), F.lit(1))
    return F.transform(found, lambda x: F.regexp_replace(F.regexp_replace(x, "[ |]+", " "), _ANY_HOLDER, _HOLDER))


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, sentences, licences) per row of `docs`.

    Sentences lists the identifiers of the known licence sentences in the whole text, in order. The
    rules then take their sentences out of that list one rule after the other, so the text of a
    three-clause licence does not count as the two-clause one too; each licence is listed once. Both
    lists are empty for texts that are null, empty or without such sentences.
    """
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    found = F.when(F.col(text_column).rlike(_HINT), F.transform(known_sentences(F.col(text_column)), lambda x: known[x]))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f" {x} " for x in ids)).alias("ids")) for name, ids in RULES])
    start = F.struct(F.array_join(F.transform("sentences", lambda x: F.concat(F.lit(" "), x, F.lit(" "))), "").alias("left"), F.array().cast("array<string>").alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        fits = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.when(fits, F.replace(state["left"], rule["ids"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_union(state["licences"], F.array(rule["name"]))).otherwise(state["licences"]).alias("licences"),
        )

    none = F.array().cast("array<string>")
    return (
        docs.select(F.col(id_column), F.coalesce(found, none).alias("sentences"))
        .withColumn("licences", F.when(F.size("sentences") > 0, F.aggregate(rules, start, apply)["licences"]).otherwise(none))
    )
