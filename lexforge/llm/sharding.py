"""Spread records over shards of nearly equal size through virtual slots.

A record's id and text decide its slot, one of a few thousand, for good.  Which shard a
slot lies on is kept in a small table with versions.  A new version measures the bytes
in every slot and moves as few slots as it takes to level the shards, so that growing
from 8 to 9 shards moves about a ninth of the data.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexforge.llm.staging import staged

SLOTS = 4096  # also bounds the slot map, which is broadcast
SHARDS = 8

_MAP = "version int, slot int, shard int, bytes long"


def slot_of(record_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record.

    The text takes part so that many rows with one id, or none, don't share a slot."""
    return F.pmod(F.xxhash64(record_id, text), F.lit(slots)).cast("int")


def create_map(spark: SparkSession, path: str) -> None:
    """Start a slot map without any version in a new folder."""
    spark.createDataFrame([], _MAP).write.parquet(path)


def current_map(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of the slot map: ``version, slot, shard, bytes``."""
    versions = spark.read.schema(_MAP).parquet(path)
    return versions.where(F.col("version") == (versions.agg(F.max("version")).first()[0] or 0))


def levelled(slots: DataFrame, shards: int) -> DataFrame:
    """Place ``slots`` (slot, bytes, shard or NULL) on ``shards`` shards of nearly equal size.

    A shard keeps its largest slots up to an equal share.  What is left goes, largest
    first, to the shard that holds least.  Returns ``slot, bytes, shard``."""
    share = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot").rowsBetween(Window.unboundedPreceding, 0))
    slots = slots.select("slot", "bytes", F.when((F.col("shard") < shards) & (held <= share), F.col("shard")).alias("shard"))
    items = slots.agg(F.sort_array(F.collect_list(F.struct((-F.col("bytes")).alias("order"), "slot", "bytes", "shard"))).alias("items"))

    held_by = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("items", lambda x: x["shard"] == s), F.lit(0).cast("long"), lambda total, x: total + x["bytes"]))
    start = F.struct(held_by.alias("held"), F.array().cast("array<int>").alias("chosen"))

    def place(state: Column, item: Column) -> Column:
        least = (F.array_position(state["held"], F.array_min(state["held"])) - 1).cast("int")
        held_now = F.transform(state["held"], lambda bytes_, s: F.when(s == least, bytes_ + item["bytes"]).otherwise(bytes_))
        return F.struct(held_now.alias("held"), F.concat(state["chosen"], F.array(least)).alias("chosen"))

    free = F.filter("items", lambda x: x["shard"].isNull())
    stay = F.transform(F.filter("items", lambda x: x["shard"].isNotNull()), lambda x: F.struct(x["slot"], x["bytes"], x["shard"]))
    chosen = F.aggregate("free", start, place, lambda state: state["chosen"])
    moved = F.transform("free", lambda x, i: F.struct(x["slot"], x["bytes"], F.get("chosen", i)))
    both = "array<struct<slot: int, bytes: long, shard: int>>"
    return (items.withColumn("free", free).withColumn("chosen", chosen)
            .select(F.inline(F.concat(stay.cast(both), moved.cast(both)))))


def publish_map(sizes: DataFrame, path: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Add a version to the slot map at ``path``, levelled for ``sizes`` (slot, size), and return it.

    Slots without records are placed too.  The version is one file, so it is seen whole or
    not at all; two jobs must not publish at the same time."""
    spark = sizes.sparkSession
    old = current_map(spark, path)
    version = (old.agg(F.max("version")).first()[0] or 0) + 1
    loads = sizes.groupBy("slot").agg(F.sum("size").alias("bytes"))
    known = (spark.range(slots).select(F.col("id").cast("int").alias("slot")).join(loads, "slot", "left")
             .join(old.select("slot", "shard"), "slot", "left").select("slot", F.coalesce("bytes", F.lit(0)).alias("bytes"), "shard"))
    (levelled(known, shards).select(F.lit(version).alias("version"), "slot", "shard", "bytes")
     .coalesce(1).write.mode("append").parquet(path))
    return current_map(spark, path)


def with_shards(docs: DataFrame, slot_map: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard",
                slots: int = SLOTS) -> DataFrame:
    """All rows and columns of ``docs`` and the shard of each, without a shuffle.

    A column that is already named ``shard_col`` is replaced."""
    found = slot_map.select(F.col("slot").alias("_lexforge_slot"), F.col("shard").alias("_lexforge_shard"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != shard_col]
    return (docs.withColumn("_lexforge_slot", slot_of(F.col(id_col), F.col(text_col), slots))
            .join(F.broadcast(found), "_lexforge_slot").select(*kept, F.col("_lexforge_shard").alias(shard_col)))


def shard_records(docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Level the slot map at ``path`` for ``docs`` and give every row a place in its shard.

    Returns one row per input row: ``doc_id``, ``size`` (bytes of the text in UTF-8 and one
    more), ``text_crc32``, ``virtual_slot``, ``shard`` and ``place``, which counts a shard's
    rows from 0.  A NULL text has no bytes and the checksum of an empty one.  Ids may be
    NULL or repeated; rows that are equal in id and text share a slot, and so a shard.  Other
    columns are ignored; an empty table gives an empty result."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = staged(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(F.col(id_col), F.col(text_col), slots).alias("slot")), "records")
    slot_map = publish_map(records, path, shards, slots)
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.groupBy("slot").agg(F.count("*").alias("rows")).join(slot_map.select("slot", "shard"), "slot")
              .select("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    in_slot = F.row_number().over(Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("row", in_slot).join(F.broadcast(starts), "slot")
            .select("doc_id", "size", "text_crc32", F.col("slot").alias("virtual_slot"), "shard", (F.col("start") + F.col("row") - 1).alias("place")))
