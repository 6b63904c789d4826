"""Ready-made jobs over a folder of corpus tables, each `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.languages import identify_languages, learn_profiles
from streamtally.llm.licences import find_licences
from streamtally.llm.line_templates import drop_recurring_lines
from streamtally.llm.mixing import cycling_weights, mix_sources
from streamtally.llm.near_documents import near_duplicates
from streamtally.llm.near_vectors import near_vectors
from streamtally.llm.packing import pack_documents
from streamtally.llm.quality import judge_quality, learn_ratios
from streamtally.llm.search import build_index, search
from streamtally.llm.toxicity import grade_severity, learn_severity
from streamtally.llm.url_rules import Rule, judge_urls
from streamtally.llm.whitening import fit_whitening, quantised, whiten

SITE_RULES = [
    Rule("com/", block=False),
    Rule("example.com/en/", block=True),
    Rule("www.example.com/en/", block=False),
    Rule("net/es/", block=True),
    Rule("net/fr/", block=True),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url with the rule that fits it best and the verdict."""
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document.

    Labels grade the documents that the model learns from: 0 harmless, 1 toxic, 2 toxic and of poor
    quality besides.
    """
    docs = _table(spark, folder, "documents")
    poor = F.coalesce(1 - F.col("quality"), F.lit(0))
    grades = _table(spark, folder, "labels").select("doc_id", F.when(F.col("toxic") > 0, 1 + poor).when(F.col("toxic") == 0, 0).alias("grade"))
    return grade_severity(docs, learn_severity(docs, grades))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return find_licences(_table(spark, folder, "documents"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links between near-duplicate embeddings, and the vector of each group to keep."""
    return near_vectors(_table(spark, folder, "embeddings"))


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each group to keep."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Documents whose crc32 of the id's text leaves 2 when divided by 4 are held out of learning, so
    that the predictions on them measure the profiles' accuracy; one without an id is not held out.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that documents before it already hold."""
    docs = drop_recurring_lines(_table(spark, folder, "documents"))
    return docs.select("doc_id", "text", "n_lines", "n_dropped")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, repeating."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, cycling_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 1024 tokens, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, folder, "documents"))
    checksum = F.crc32("tokens").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document; those labelled as good are the trusted text."""
    docs = _table(spark, folder, "documents")
    return judge_quality(docs, learn_ratios(docs, _table(spark, folder, "labels").where("quality = 1")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 strongest components, one row each, with what each component explains."""
    rows = quantised(_table(spark, folder, "embeddings"))
    fitted = fit_whitening(rows)
    explained = [F.lit(float(x / fitted.total)) for x in fitted.variances] if fitted else []
    found = whiten(rows, fitted).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*explained).cast("array<double>"), "place").alias("explained"),
        F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to judge leaks and find related reading."""
    found = search(build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
