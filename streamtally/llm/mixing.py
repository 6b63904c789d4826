"""Mixing sources to target weights by entropy balancing, with column functions only."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.workspace import stored

MOST_COPIES = 3
CORRECTIONS = 3
MOST_STEPS = 60
CLOSE = 1e-7  # share of its target by which a source's expected words may miss it
_HASH_BITS = 62
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Words that each source should give: `sizes` (source, source_size, weight) with a target.

    The total of all sizes is shared out by weight. No source gets more than `most` times its size;
    what exceeds that is shared out again among the others. The level at which all shares fit is
    read from running totals over the sources in the order in which they fill up.
    """
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - filled) / open_weight
    return (
        sizes.withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= limit, F.col("_level"))).over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("_level") * F.col("weight")))
        .drop("_level")
    )


def document_rate(size: Column, tilt: Column, most: int = MOST_COPIES) -> Column:
    """Expected copies of a document of `size` words in a source balanced by `tilt`."""
    return F.round(F.least(F.lit(float(most)), F.exp(tilt * F.log1p(size))), 9)


def balance(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target, tilt): the tilt with which each source gives its target.

    Entropy balancing looks for the document rates closest to 1 in relative entropy whose words add
    up to the target. With f = ln(1 + size) and each document weighed by size / f, the solution is
    exp(tilt * f), cut off at `most`: where a source has to shrink, long documents give way sooner
    than short ones, and where it has to grow they are repeated sooner. The tilt minimises the convex
    dual, the sum of size / f * exp(tilt * f) less tilt * target.

    Every Newton step sums the dual's gradient and curvature over the documents, for all sources at
    once; documents of equal size are counted together beforehand. A step that leaves the range in
    which the solution is known to lie halves that range instead. Sums are decimal, so that their
    order changes nothing and reruns agree. `sizes` has one row per document (source, size), `targets`
    one per source (source, source_size, target).
    """
    counted = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents")), "mixing")
    need = F.col("target") / F.col("source_size")
    full = F.lit(math.log(most) / math.log(2) + 1e-9)  # even documents of one word reach `most`
    known = targets.where("source_size > 0 and target > 0").select(
        "source",
        "source_size",
        "target",
        F.when(need < 1, F.log(need) / math.log(2)).otherwise(0.0).alias("low"),
        F.when(need > 1, full).otherwise(0.0).alias("high"),
        F.when(need >= most * (1 - CLOSE), full).otherwise(0.0).alias("tilt"),
        F.lit(False).alias("done"),
    )
    known = stored(known, "mixing")
    exact = lambda words: F.sum(words.cast("decimal(28,6)")).cast("double")
    for _ in range(MOST_STEPS):
        if known.where("not done").isEmpty():
            break
        words = F.col("documents") * F.col("size") * document_rate(F.col("size"), F.col("tilt"), most)
        free = document_rate(F.col("size"), F.col("tilt"), most) < most
        sums = _by_source(counted, known.where("not done").select("source", "tilt")).groupBy("source").agg(
            exact(words).alias("given"), exact(F.when(free, words * F.log1p("size")).otherwise(0.0)).alias("curvature")
        )
        sums = sums.select(F.col("source").alias("_source"), "given", "curvature")
        gap = F.col("given") - F.col("target")
        stepped = known.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source",
            "source_size",
            "target",
            F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")).alias("low"),
            F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")).alias("high"),
            "tilt",
            (F.col("done") | (F.abs(gap) <= CLOSE * F.col("target"))).alias("done"),
            F.when(F.col("curvature") > 0, F.col("tilt") - gap / F.col("curvature")).alias("newton"),
        )
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        tilt = F.when(F.col("done"), F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        known = stored(stepped.withColumn("tilt", tilt).drop("newton"), "mixing")
    return known.select("source", "source_size", "target", "tilt")


def mix_sources(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", most: int = MOST_COPIES) -> DataFrame:
    """`docs` with size, source_size, target and copies: how often the mix takes each document.

    `weights` has one row per source (source, weight > 0); a source without one, like a source
    without words, gives nothing. Targets come from `source_targets`, the rate of each document from
    `balance`. Rates become whole copies: every document gets the whole part, and the words still
    missing come from one more copy of documents taken in the order of a hash of their ids divided by
    the rest of their rate, so that a document's chance is about that rest. Up to three documents are
    then added or left out where that brings a source nearer to its target. The order is cut by a
    threshold per source, found from 4096 partial sums and then inside one of them, so no source is
    ever sorted as a whole, and reruns agree.

    Null sources are a source of their own, null texts have size 0; documents of size 0 are taken once
    if their source gives anything. Rows that share an id and a size are decided alike. Columns named
    size, source_size, target, copies, _place, _mix or _source are replaced or dropped.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(id_column, "size"), 64 - _HASH_BITS)
    docs = docs.withColumn("size", word_count(F.col(text_column)))
    docs = docs.withColumn("_place", hashed).drop("source_size", "target", "copies", "_mix", "_source")
    rows = stored(docs.select(F.col(source_column).alias("source"), "size", "_place"), "mixing")

    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(_by_source(sums, weights.select("source", "weight")), most), "mixing")
    tilts = balance(rows, targets, most)
    whole, turn = _whole_and_turn(F.col("tilt"), most)
    rows = stored(_by_source(rows, tilts).select("source", "size", "_place", whole.alias("whole"), turn.alias("turn")), "mixing")

    # The bucket of the order in which the running sum of sizes passes what the whole copies leave open.
    sure = rows.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("sure"))
    open_words = _by_source(sure, tilts).select("source", (F.col("target") - F.col("sure")).alias("open"))
    bucket = F.shiftright("turn", _HASH_BITS - _BUCKET_BITS)
    buckets = rows.where("turn is not null").groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    of_source = Window.partitionBy("source")
    buckets = buckets.withColumn("upto", F.sum("words").over(of_source.orderBy("bucket"))).withColumn("all", F.sum("words").over(of_source))
    edge = _by_source(buckets, stored(open_words, "mixing")).where("upto >= least(open, all)").groupBy("source")
    edge = edge.agg(F.min(F.struct("bucket", (F.col("open") - F.col("upto") + F.col("words")).alias("left"))).alias("edge"))
    edge = stored(edge, "mixing")

    # Inside it, the last document whose larger part still fits.
    inside = _by_source(rows, edge).where(bucket == F.col("edge.bucket"))
    upto = F.sum("size").over(of_source.orderBy("turn"))
    inside = inside.withColumn("fits", upto - F.col("size") / 2 <= F.col("edge.left"))
    inside = inside.groupBy("source").agg(F.max(F.when(F.col("fits"), F.col("turn"))).alias("last"))
    below = F.shiftleft(F.col("edge.bucket"), _HASH_BITS - _BUCKET_BITS) - 1
    cut = edge.join(inside.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    cut = cut.select(F.col("source").alias("_source"), F.coalesce("last", below).alias("cut"))

    # Documents whose size best makes up for what is still missing or too much.
    fixes = "array<struct<place:long,more:int>>"
    none = F.array().cast(fixes)
    mixes = tilts.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left")
    mixes = stored(mixes.select("source", F.struct("source_size", "target", "tilt", "cut", none.alias("fixes")).alias("_mix")), "mixing")
    for _ in range(CORRECTIONS):
        taken = _by_source(rows, mixes).withColumn("copies", _copies(F.col("whole"), F.col("turn")))
        missing = taken.groupBy("source").agg((F.first("_mix.target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
        taken = _by_source(taken, stored(missing, "mixing")).withColumn("more", F.signum("missing").cast("int"))
        off = F.abs(F.abs("missing") - F.col("size"))
        fits = (off < F.abs("missing")) & (F.col("copies") + F.col("more")).between(0, most)
        fix = taken.where(fits).groupBy("source").agg(F.min(F.struct(off.alias("off"), F.col("_place").alias("place"), "more")).alias("fix"))
        fix = fix.select(F.col("source").alias("_source"), F.array(F.struct("fix.place", "fix.more")).cast(fixes).alias("fix"))
        more = F.concat("_mix.fixes", F.coalesce("fix", none))
        mixes = mixes.join(fix, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("_mix", F.col("_mix").withField("fixes", more))
        mixes = stored(mixes.select("source", "_mix"), "mixing")

    mixes = mixes.withColumnRenamed("source", "_source")
    return (
        docs.join(mixes, docs[source_column].eqNullSafe(mixes["_source"]), "left")
        .withColumn("source_size", F.coalesce("_mix.source_size", F.lit(0)).cast("long"))
        .withColumn("target", F.coalesce("_mix.target", F.lit(0.0)))
        .withColumn("copies", F.coalesce(_copies(*_whole_and_turn(F.col("_mix.tilt"), most)), F.lit(0)).cast("long"))
        .drop("_place", "_mix", "_source")
    )


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right, left["source"].eqNullSafe(right["source"])).drop(right["source"])


def _whole_and_turn(tilt: Column, most: int) -> tuple[Column, Column]:
    """The whole part of a document's rate, and its place in the order in which one more copy is given."""
    rate = document_rate(F.col("size"), tilt, most)
    rest, chance = rate - F.floor(rate), (F.col("_place") + 1) / F.lit(2.0**_HASH_BITS)
    turn = F.when(rest > 0, F.floor(chance / (chance + rest) * F.lit(2.0**_HASH_BITS)).cast("long"))
    return F.floor(rate).cast("int"), turn


def _copies(whole: Column, turn: Column) -> Column:
    add = lambda total, fix: total + F.when(fix["place"] == F.col("_place"), fix["more"]).otherwise(0)
    return F.aggregate("_mix.fixes", whole + F.coalesce(turn <= F.col("_mix.cut"), F.lit(False)).cast("int"), add)


def cycling_weights(docs: DataFrame, source_column: str = "source", cycle: int = 3) -> DataFrame:
    """(source, weight): the sources in code point order, null last, weigh 1, 2, ... `cycle`, repeating."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select(F.col(source_column).alias("source")).distinct().withColumn("weight", (rank - 1) % cycle + 1)
