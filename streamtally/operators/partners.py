"""Partners: the items that share most users with each item, without pairing all items of a busy user.

Items of a user with few of them are paired and counted. Users with more, such as crawlers, are listed
beside their items instead: what two paired items have in common besides is the overlap of their
lists, and items with equal lists are one class, of which only the best few can be anyone's partner.

Items go by their place in the order that breaks ties: fewest users first, then by text. Each user's
items are sent to the less popular item of a pair and paired there, so that popular items gather no
more work than others and pairs are counted where they are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.running import running_count
from streamtally.workspace import shuffle_partitions, stored

MOST_PAIRED = 2_000
MOST_LISTED = 1_000
_PAIRS_PER_TASK = 5_000_000


def top_partners(views: DataFrame, n: int = 5, most_paired: int = MOST_PAIRED, most_listed: int = MOST_LISTED) -> DataFrame:
    """``item, rank, partner, common``: the ``n`` items with most users in common with each item of
    ``views`` (user, item), at least two; ties go to the partner with fewer users, then by its text.

    Users with more than ``most_paired`` items count as busy. An item's busy users have to fit in a row,
    so raise the bound with the data if they are more than a few thousand. What the users of an item with
    up to ``most_listed`` of them saw besides is sorted in one row.
    """
    tasks = shuffle_partitions(views.sparkSession)
    views = stored(views.select("user", "item").distinct(), "partners")
    users_of = views.groupBy("item").agg(F.count("*").alias("users")).where("users > 1").withColumn("all", F.lit(0))
    places = running_count(users_of, "all", [F.col("users"), F.col("item")], tasks, "place")
    places = stored(places.select("item", "users", F.col("place").cast("int").alias("place")), "partners")
    views = stored(views.join(places, "item").select("user", F.col("place").alias("item")), "partners")
    items_of = stored(views.groupBy("user").agg(F.count("*").alias("items")).where("items > 1"), "partners")

    few = items_of.where(F.col("items") <= most_paired)
    pairs = few.agg(F.sum(F.col("items") * (F.col("items") - 1) / 2)).first()[0] or 0
    lists = views.join(few, "user", "left_semi").groupBy("user").agg(F.sort_array(F.collect_list("item")).alias("items"))
    starts = lists.select("items", F.posexplode("items").alias("at", "a")).where("at + 1 < size(items)")
    starts = starts.select("a", F.expr("slice(items, at + 2, size(items))").alias("others")).repartition(max(tasks, int(pairs / _PAIRS_PER_TASK)), "a")

    # The busy users of each item, those with fewest items first.
    busy = views.join(items_of.where(F.col("items") > most_paired), "user")
    busy = busy.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("items", "user"))).alias("busy"))
    busy = stored(busy.select("item", F.col("busy.user").alias("busy")), "partners")

    # Most pairs have one user in common. In an item's sorted partners they stand alone and go before pairs are
    # counted, unless busy users may add to them. The many lists of a popular item stay apart and are counted in full.
    popular = places.where(F.col("users") > most_listed).agg(F.min("place")).first()[0]
    apart = F.when(F.col("a") >= F.lit(popular), F.monotonically_increasing_id())
    partners = starts.groupBy("a", apart.alias("apart")).agg(F.sort_array(F.flatten(F.collect_list("others"))).alias("others"))
    partners = partners.join(busy.select(F.col("item").alias("a"), F.lit(True).alias("has_busy")), "a", "left")
    pairs = partners.select("*", F.posexplode("others").alias("at", "b")).where(
        "has_busy or apart is not null or b = get(others, at - 1) or b = get(others, at + 1)"
    )
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("paired"))
    shared = F.coalesce(F.size(F.array_intersect("busy_a", "busy_b")), F.lit(0))
    pairs = (
        pairs.join(busy.select(F.col("item").alias("a"), F.col("busy").alias("busy_a")), "a", "left")
        .join(busy.select(F.col("item").alias("b"), F.col("busy").alias("busy_b")), "b", "left")
        .select("a", "b", (F.col("paired") + F.when(F.col("busy_a").isNotNull() & F.col("busy_b").isNotNull(), shared).otherwise(0)).alias("common"))
        .where("common > 1")
    )
    pairs = pairs.select(F.explode(F.expr("array(struct(a AS item, b AS partner), struct(b AS item, a AS partner))")).alias("pair"), "common")
    found = _best(pairs.select("pair.*", "common"), ["item"], n).drop("rank").unionByName(_through_busy_users(busy, n))
    found = _best(found.groupBy("item", "partner").agg(F.max("common").alias("common")), ["item"], n)
    return (
        found.withColumnsRenamed({"item": "a", "partner": "b"})
        .join(places.withColumnRenamed("place", "a"), "a")
        .join(places.select(F.col("item").alias("partner"), F.col("place").alias("b")), "b")
        .select("item", "rank", "partner", "common")
    )


def _best(rows: DataFrame, group: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("common"), "partner")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _through_busy_users(busy: DataFrame, n: int) -> DataFrame:
    """``item, partner, common`` for the partners that busy users alone may bring among an item's best ``n``.

    One more than ``n`` is kept of each class, since the item itself may be among them. Lists that
    overlap in two users also meet in one that is not the last of either, so the busiest user of an
    item never brings its items together.
    """
    members = busy.where(F.size("busy") > 1)
    partners = members.select("busy", F.col("item").alias("partner"), F.size("busy").alias("common"))
    partners = stored(_best(partners, ["busy"], n + 1).drop("rank", "common"), "partners")
    classes = members.select("busy").distinct()
    meeting = classes.select("busy", F.explode(F.expr("slice(busy, 1, size(busy) - 1)")).alias("user"))
    meeting = stored(meeting, "partners")
    near = meeting.join(meeting.select("user", F.col("busy").alias("other")), "user").select("busy", "other").distinct()
    near = near.withColumn("common", F.size(F.array_intersect("busy", "other")).cast("long")).where("common > 1")
    near = near.join(partners.withColumnRenamed("busy", "other"), "other").select("busy", "partner", "common")
    best = stored(_best(near, ["busy"], n + 1), "partners")
    return members.join(best, "busy").where("item <> partner").select("item", "partner", "common")
