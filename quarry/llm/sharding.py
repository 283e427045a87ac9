"""Shards of equal size that keep linked documents together, by balanced label propagation.

Linked documents move, round by round, to the shard where most of their
neighbours are, as far as that shard has room. Documents without links fill the
places that are left, so that in the end the shards' row counts differ by one at
most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.llm.common import stored, table

SHARDS, ROUNDS = 16, 12
#: Rows that are numbered together, about.
NUMBERED_ROWS = 100_000


def _share(key: str, seed: int) -> Column:
    """A number from 0 to 1 that depends only on the key."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)


def _counts(links: DataFrame, places: DataFrame, shards: int) -> DataFrame:
    """Each link's number of members in each shard."""
    return links.join(places, "row").groupBy("link").agg(
        F.array(*[F.count_if(F.col("shard") == s) for s in range(shards)]).alias("members"))


def propagate(links: DataFrame, room: int, *, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """A shard for every linked row, with at most about ``room`` rows in each.

    ``links`` has ``row`` and ``link``; rows of one link are neighbours, and a row
    can have several links. While a shard has too many rows, some of them leave it.
    Otherwise rows move to the shard that holds more of their neighbours than their
    own does, if it has room: half of those that would gain in each round, as neighbours
    that moved at once might only change places. The rounds end when no row gains.
    Ties go to the shard that the row's links prefer by their hash, so that neighbours agree.
    """
    places = links.groupBy("row").agg(F.min("link").alias("first")).select(
        "row", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int").alias("shard"))
    places = stored(places, "shard-rounds")
    for turn in range(rounds):
        sizes = {r.shard: r["count"] for r in places.groupBy("shard").count().collect()}  # one row a shard
        overfull = max(sizes.values(), default=0) > room
        full = [sizes.get(s, 0) > room for s in range(shards)]
        # Rows leave full shards only as far as needed, links in one piece where they can.
        leaves = reduce(lambda c, s: c.when(F.col("shard") == s, 1 - room / sizes[s]),
                        [s for s in range(shards) if full[s]], F.when(F.lit(False), 0.0)).otherwise(0.0)
        free = {s: room - sizes.get(s, 0) for s in range(shards) if sizes.get(s, 0) < room}
        if not free:
            break
        pull = links.join(_counts(links, places, shards), "link").groupBy("row").agg(
            F.array(*[F.sum(F.col("members")[s]) for s in range(shards)]).alias("pull"), F.min("link").alias("first"),
            F.count("*").alias("links"))
        # Of the shards with room, the one with most neighbours; then one drawn by the links' hash, by free places.
        bounds, total, at = [], sum(free.values()), 0.0
        for s, places_left in free.items():
            bounds.append((s, at, at := at + places_left / total))
        draw = F.pmod(F.xxhash64("first", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        drawn = reduce(lambda c, b: c.when(draw < b[2], b[0]), bounds, F.when(F.lit(False), 0)).otherwise(bounds[-1][0])
        near = [F.col("pull")[s] - F.when(F.col("shard") == s, F.col("links")).otherwise(0) for s in range(shards)]  # without itself
        best = F.array_max(F.array(*[F.struct(near[s].alias("n"), F.lit(s).alias("s")) for s in free]))
        target = F.when(best["n"] > 0, best["s"]).otherwise(drawn)
        gains = best["n"] > F.get(F.array(*near), F.col("shard"))
        goes = _share("row", turn) < (leaves if overfull else F.when(gains, 0.5).otherwise(0.0))
        moving = places.join(pull, "row").withColumn("target", target).withColumn("gains", gains).withColumn("goes", goes)
        found = moving.where("goes OR gains").groupBy("target").agg(F.count_if("goes").alias("n")).collect()  # one row a shard
        if not found and not overfull:
            break
        wanted = {r.target: r.n for r in found if r.n}
        fits = reduce(lambda c, s: c.when(F.col("target") == s, min(1.0, free[s] / wanted[s])), wanted,
                      F.when(F.lit(False), 0.0)).otherwise(0.0)
        places = stored(moving.select("row", F.when(F.col("goes") & (_share("row", turn + 1000) < fits), F.col("target"))
                                      .otherwise(F.col("shard")).alias("shard")), "shard-rounds")
    return places


def _numbered(rows: DataFrame, group: str, order: str, count: int) -> DataFrame:
    """``rows`` with ``number``, gapless from 0 in each group.

    Rows are numbered in buckets of bounded size, and each bucket starts where
    the ones before it end; no task sees a whole group.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(order), F.lit(1 + count // NUMBERED_ROWS)))
    sizes = rows.groupBy(group, "bucket").count()
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(order))
    return rows.withColumn("own", own).join(starts, [group, "bucket"]).withColumn(
        "number", F.col("start") + F.col("own") - 1).drop("bucket", "own", "start")


def balanced_shards(rows: DataFrame, links: DataFrame, *, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``shard`` and ``slot`` for every ``row`` of ``rows``; counts differ by one at most.

    ``row`` must be unique. ``links`` (``row``, ``link``) names neighbours and may
    be empty. Slots are gapless from 0 in each shard.
    """
    count = rows.count()
    quota = [count // shards + (s < count % shards) for s in range(shards)]
    placed = _numbered(propagate(links, count // shards, shards=shards, rounds=rounds), "shard", "row", count)
    limit = reduce(lambda c, s: c.when(F.col("shard") == s, quota[s]), range(shards), F.when(F.lit(False), 0))
    kept = stored(placed.where(F.col("number") < limit), "shard-places")
    taken = {r.shard: r["count"] for r in kept.groupBy("shard").count().collect()}  # one row a shard

    rest = _numbered(rows.select("row").join(kept, "row", "left_anti").withColumn("all", F.lit(0)), "all", "row", count)
    shard, slot, end = F.when(F.lit(False), 0), F.when(F.lit(False), F.lit(0).cast("long")), 0
    for s in range(shards):
        start, end = end, end + quota[s] - taken.get(s, 0)
        shard = shard.when(F.col("number") < end, s)
        slot = slot.when(F.col("number") < end, F.col("number") - start + taken.get(s, 0))
    return kept.select("row", "shard", F.col("number").alias("slot")).union(
        rest.select("row", shard.alias("shard"), slot.alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str, *, shards: int = SHARDS) -> DataFrame:
    """Deal all documents out to shards of equal counts, with equal texts together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("link"), F.monotonically_increasing_id().alias("row")), "shard-documents")
    linked = docs.groupBy("link").count().where("count > 1").select("link")
    places = balanced_shards(docs, docs.select("row", "link").join(linked, "link"), shards=shards)
    return docs.join(places, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
