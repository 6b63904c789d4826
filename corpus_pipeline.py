"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), works on all that the stage before it kept, and returns a
table; all but the last return the columns of `documents` (doc_id, text, lang, source, n_chars).
`run` writes each stage's result to the session's shared work folder, so a lost executor never
costs more than the stage at hand. Null ids, texts, languages and sources, repeated rows and empty
tables are handled as the operators describe; further columns of `docs` are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.languages import UNKNOWN, identify_languages, learn_profiles
from streamtally.llm.line_templates import drop_recurring_lines
from streamtally.llm.mixing import cycling_weights, mix_sources
from streamtally.llm.near_documents import near_duplicates
from streamtally.llm.packing import pack_documents
from streamtally.workspace import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_SCORE = 0.2  # texts in a language of the corpus score 0.4 and more


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in a language that resembles none of the corpus.

    A missing language label is filled in with the language found.
    """
    profiles = learn_profiles(docs)
    found = identify_languages(docs.select(F.struct(*COLUMNS).alias("doc"), "text"), profiles, id_column="doc")
    if profiles:
        found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return found.withColumn("doc", F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which no text is left."""
    left = drop_recurring_lines(docs.select(*COLUMNS))
    left = left.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by a number of their own, since ids may be null or repeated.
    """
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "pipeline")
    gone = near_duplicates(rows, id_column="row").where(~F.col("kept")).select("row")
    return rows.join(stored(gone, "pipeline"), "row", "left_anti").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words follow their weights."""
    mixed = mix_sources(docs.select(*COLUMNS), cycling_weights(docs))
    return mixed.where("copies > 0").select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 1024 tokens, neighbours on the curve together."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of `documents` in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
