"""What recurring-line removal drops and leaves, on texts made up for the tests."""

import random

import regex

from streamtally.llm import line_templates
from streamtally.llm.line_templates import _FIELDS, drop_recurring_lines


def _left(spark, texts, **options):
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, leaf string, place int")
    return [r.text for r in drop_recurring_lines(docs, **options).orderBy("doc_id").collect()]


def test_lines_that_few_documents_share_stay(spark):
    code = "import numpy as np\nimport pandas as pd\n\ndef f{0}(x):\n    if x > {0}:\n        return None\n    return x"
    texts = [code.format(k) for k in range(2)] + [
        "In 2010 the town had 4500 inhabitants.", "In 2011 the town had 312 inhabitants.",
        "The capital and largest city of the northern province was burned by rebels.",
        "The capital and largest city of the northern province lies on a wide river.",
    ]
    assert _left(spark, texts) == texts


def test_sentences_that_differ_in_numbers_stay(spark):
    texts = [f"In {1900 + k} the town had {312 * k} inhabitants." for k in range(40)]
    assert _left(spark, texts) == texts


def test_footers_and_long_passages_go(spark):
    passage = " ".join(f"word{k % 7}" for k in range(60))
    texts = [f"Own text {k}.\nPage {k} of 90, printed on 2024-03-{k + 10} at 12:{k + 10}\n© {2000 + k} Example Press" for k in range(12)]
    texts += [f"Before.\n{passage}\nAfter.", f"Other.\n{passage}"]
    assert _left(spark, texts) == texts[:1] + [f"Own text {k}." for k in range(1, 12)] + [texts[12], "Other."]


def test_long_lines_that_differ_in_few_tokens_go(spark):
    names = ["Ada", "Ben", "Cleo", "Dan", "Eve", "Finn", "Gus", "Hal", "Ida", "Jon", "Kim", "Lea"]
    footer = "This page was last edited by {} and its text may be copied under the terms of use"
    own = "The river that {0} crossed in {0} year was {0} wide and {0} deep where {0} lived"
    texts = [f"Own text of {name}.\n{footer.format(name)}\n{own.format(name)}" for name in names]
    left = _left(spark, texts)
    assert left == texts[:1] + [f"Own text of {name}.\n{own.format(name)}" for name in names[1:]]
    assert _left(spark, texts[:9]) == texts[:9]  # too few documents


def test_finding_recurring_lines_joins_no_whole_texts(spark, monkeypatch):
    plans, stored = [], line_templates.stored
    monkeypatch.setattr(line_templates, "stored", lambda df, name: plans.append(df) or stored(df, name))
    footer = "This page was last edited by {} and its text may be copied under the terms of use"
    _left(spark, [f"Own text {k}.\n{footer.format(k)}" for k in range(12)])
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in plans]
    joined = [plan.partition("Join ")[0] for plan in plans if "Join " in plan]
    assert joined and not [plan for plan in joined if "text#" in plan]


def test_equals_brute_force(spark):
    rng = random.Random(8)
    words = ["alpha", "beta", "page 3", "page 44", "2024-01-02", "2025/11/30", "7", "9", "of 12", "of 5", ""]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randrange(1, 5))) for _ in range(rng.randrange(1, 30))) for _ in range(120)]
    template = lambda line: regex.sub(_FIELDS, "<*>", line.rstrip(" "))
    holders = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders.setdefault(template(line), set()).add(i)
    recurs = lambda i, line: len(line.rstrip(" ")) >= 8 and len(holders[template(line)]) >= 4 and i > min(holders[template(line)])
    expected = ["\n".join(line for line in text.split("\n") if not recurs(i, line)) for i, text in enumerate(texts)]
    assert expected != texts
    assert _left(spark, texts, least_documents=4) == expected


def test_very_long_texts(spark):
    lines = [f"line {k} with some words" for k in range(200_000)]
    texts = ["\n".join(lines), "\n".join(["mine", *lines, "mine too"])]
    assert _left(spark, texts, least_documents=2) == [texts[0], "mine\nmine too"]
