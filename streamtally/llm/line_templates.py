"""Recurring lines across documents, found with a log-template tree and column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import sent_if_small
from streamtally.workspace import stored

LEADING_TOKENS = 3
LEAST_DOCUMENTS = 10  # that share a template before it counts as recurring
LONG_PASSAGE = 50  # tokens; passages that long are no coincidence, so two documents are enough
LEAST_BYTES = 8  # shorter lines recur by chance
TOKENS_PER_SLOT = 10  # of a line, one in so many may differ from its template

# Fields that vary where the line says the same: dates, times and versions; numbers of pages; years of a copyright.
_FIELDS = (
    r"(?i)(?=\d)(?:(?<!\S)\d++(?:[-/:.]\d++)++(?=[,;.]?(?!\S))"
    r"|(?<=(?<!\S)(?:page|seite|página|of|von|sur|copyright|©|\(c\)) )\d++(?!\S))"
)


def _opened(line: Column) -> Column:
    """The line with its variable fields left open."""
    return F.regexp_replace(F.rtrim(line), _FIELDS, "<*>")


def template(line: Column) -> Column:
    """The template of lines that agree in all but their variable fields, as a hash.

    The tree branches on the number of tokens, then on the leading tokens; below them a line first
    meets the lines that are equal once dates, times, versions and page numbers are left open.
    `similar_lines` then gathers the templates of a branch that differ in few tokens.
    """
    opened = _opened(line)
    return F.xxhash64(token_count(opened), F.substring_index(opened, " ", LEADING_TOKENS), opened)


def _branch(line: Column) -> Column:
    """The branch of the template tree that a line of 10 tokens or more takes, as a hash; null for shorter lines."""
    tokens = token_count(line)
    return F.when(tokens >= TOKENS_PER_SLOT, F.xxhash64(tokens, F.substring_index(line, " ", LEADING_TOKENS)))


def similar_lines(leaves: DataFrame, lines: DataFrame, least_documents: int) -> DataFrame:
    """`leaf, near`: the lines that differ from a template of their branch in one token of ten at most.

    `leaves` has the `leaf` and `branch` of every line, `lines` the `line` itself. Branches with too few
    lines for a template are left out before any text is shuffled, and of equal leaves one line is kept.
    The lines are cut into one piece more than tokens may differ, so that lines within the bound share a
    piece. The first leaf of those that share one is the template, with which the others are compared
    token by token.
    """
    busy = leaves.where("branch is not null").groupBy("branch").agg(F.count("*").alias("lines"), (F.min("leaf") < F.max("leaf")).alias("differ"))
    busy = stored(busy.where((F.col("lines") >= least_documents) & F.col("differ")).select("branch"), "line_templates")
    lines = lines.select("line", _branch(F.col("line")).alias("branch")).join(sent_if_small(busy), "branch")
    lines = lines.select("branch", template(F.col("line")).alias("leaf"), _opened(F.col("line")).alias("line"))
    lines = lines.groupBy("branch", "leaf").agg(F.first("line").alias("line"))
    lines = stored(lines.select("branch", "leaf", F.split("line", " ").alias("tokens")), "line_templates")

    slots = F.floor(F.size("tokens") / TOKENS_PER_SLOT).cast("int")
    length = F.ceil(F.size("tokens") / (slots + 1)).cast("int")
    pieces = lines.select("branch", "leaf", "tokens", length.alias("length"), F.explode(F.sequence(F.lit(0), slots)).alias("k"))
    pieces = pieces.select("leaf", F.xxhash64("branch", "k", F.slice("tokens", F.col("k") * F.col("length") + 1, F.col("length"))).alias("piece"))
    pieces = stored(pieces, "line_templates")
    shared = pieces.groupBy("piece").agg(F.min("leaf").alias("near"), F.count("*").alias("leaves")).where("leaves > 1")
    pairs = pieces.join(stored(shared.select("piece", "near"), "line_templates"), "piece").where("leaf <> near").select("leaf", "near").distinct()
    pairs = pairs.join(lines.select("leaf", "tokens"), "leaf").join(lines.select(F.col("leaf").alias("near"), F.col("tokens").alias("template")), "near")
    differing = F.size(F.filter(F.zip_with("tokens", "template", lambda a, b: a != b), lambda differs: differs))
    near = stored(pairs.where(differing * TOKENS_PER_SLOT <= F.size("tokens")).groupBy("leaf").agg(F.min("near").alias("near")), "line_templates")
    return near.union(near.select("near", "near")).distinct()


def token_count(line: Column) -> Column:
    """Spaces in a line and one more."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _without(parts: Column, places: Column) -> Column:
    """`parts` without the elements at `places` (from 0, rising).

    The places become one byte per element, 1 to drop it, since only bytes are looked up by position
    at once. They are bound in a one-element array, so that they are made once and not per element.
    """
    before = lambda k: F.when(k == 0, -1).otherwise(F.get(places, k - 1))
    marks = F.transform(places, lambda place, k: F.concat(F.repeat(F.lit("0"), place - before(k) - 1), F.lit("1")))
    one = F.lit("1").cast("binary")
    left = lambda marks: F.filter(parts, lambda _, k: F.substring(marks, k + 1, F.lit(1)) != one)
    return F.get(F.transform(F.array(F.array_join(marks, "").cast("binary")), left), F.lit(0))


def drop_recurring_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_documents: int = LEAST_DOCUMENTS
) -> DataFrame:
    """`docs` without the lines whose template recurs: headers, footers, menus and other boilerplate.

    A template recurs if at least `least_documents` documents hold it, or two for lines of 50 tokens
    and more that differ in variable fields only. In lines of 10 tokens and more, one token of ten may
    differ besides. The document with the smallest id keeps its lines, all others lose them; lines that few
    documents share, lines under 8 bytes, and repetition inside one document are left alone.

    Adds n_lines and n_dropped, replacing columns of those names; columns beginning with `_line_` are
    the operator's own. A document whose lines all recur is returned with an empty text. Null and
    empty texts come back as they are; rows without an id neither lose lines nor make others lose
    them; rows that share an id count as one document.
    """
    text = F.col(text_column)
    parts = F.split(text, "\n")
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.xxhash64(text).alias("row"), text.alias("text"))
    lines = rows.select("id", "row", F.posexplode(F.split("text", "\n")).alias("place", "line"))  # apart, so that no line carries its text
    lines = lines.where(F.octet_length(F.rtrim("line")) >= LEAST_BYTES)
    leaves = lines.select("id", "row", "place", (token_count(F.col("line")) >= LONG_PASSAGE).alias("long"), template(F.col("line")).alias("leaf"), _branch(F.col("line")).alias("branch"))
    leaves = stored(leaves, "line_templates")
    near = stored(similar_lines(leaves, lines, least_documents), "line_templates")
    near = leaves.join(near, "leaf").select("id", "row", "place", F.lit(False).alias("long"), F.xxhash64("near").alias("leaf"))
    leaves = leaves.drop("branch").unionByName(near)
    held = leaves.groupBy("leaf", "id").agg(F.max("long").alias("long")).groupBy("leaf")
    held = held.agg(F.count("*").alias("documents"), F.max("long").alias("long"), F.min("id").alias("first"))
    recurring = stored(held.where((F.col("documents") >= least_documents) | (F.col("long") & (F.col("documents") > 1))), "line_templates")
    dropped = leaves.join(recurring.select("leaf", "first"), "leaf").where("id > first")
    dropped = dropped.groupBy("id", "row").agg(F.sort_array(F.collect_set("place")).alias("places"))
    dropped = stored(dropped, "line_templates").select(F.col("id").alias("_line_id"), F.col("row").alias("_line_row"), F.col("places").alias("_line_places"))
    found = (docs[id_column] == dropped["_line_id"]) & (F.xxhash64(docs[text_column]) == dropped["_line_row"])
    return (
        docs.drop("n_lines", "n_dropped")
        .join(dropped, found, "left")
        .withColumn("n_lines", F.coalesce(F.size(parts), F.lit(0)))
        .withColumn("n_dropped", F.coalesce(F.size("_line_places"), F.lit(0)))
        .withColumn(text_column, F.when(F.col("_line_places").isNull(), text).otherwise(F.array_join(_without(parts, F.col("_line_places")), "\n")))
        .drop("_line_id", "_line_row", "_line_places")
    )
