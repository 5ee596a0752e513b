"""Stable sharding of rows by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone: no ring
table is kept, and adding a shard moves rows only into the new one.  Every step
is a Spark SQL expression.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowship.sources.tables import table_path

#: Multiplier of the 64-bit linear congruential generator of the published algorithm.
LCG_MULTIPLIER = 2862933555777941757
_UNSIGNED = "decimal(20,0)"


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a 64-bit integer ``key``.

    The state is the generator's value, the last shard reached and the next
    one; the walk stops at the first jump past the end, after at most
    ``shards`` steps.
    """
    two_64 = F.lit(str(2 ** 64)).cast(_UNSIGNED)
    start = F.struct(
        F.when(key < 0, key.cast(_UNSIGNED) + two_64).otherwise(key.cast(_UNSIGNED)).cast(_UNSIGNED).alias("value"),
        F.lit(-1).cast("long").alias("shard"),
        F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        value = ((state["value"] * F.lit(str(LCG_MULTIPLIER)).cast("decimal(19,0)") + 1) % two_64).cast(_UNSIGNED)
        return F.transform(F.array(value), lambda v: F.struct(
            v.alias("value"),
            state["next"].alias("shard"),
            F.floor((state["next"] + 1).cast("double")
                    * (F.lit(float(2 ** 31)) / (F.floor(v / F.lit(2 ** 33)).cast("double") + 1))).alias("next")))[0]

    walk = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start,
                       lambda s, i: F.when(s["next"] < shards, jump(s, i)).otherwise(s))
    return walk["shard"].cast("int")


def add_slots(rows: DataFrame, shard: str, key: str, ties: list[str], slot: str = "slot",
              block_rows: int = 100_000) -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard is cut into hash blocks of about ``block_rows`` rows, each numbered
    on its own and moved up by the size of the blocks before it, so no task
    ever holds a whole shard.  ``ties`` order rows that share a key; the result
    depends on the rows alone, so a recomputed task numbers them alike.
    """
    blocks = max(1, ceil(rows.count() / block_rows))
    cut = rows.withColumn("_block", F.pmod(F.hash(F.col(key)), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
              .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(shard, "_block").orderBy(key, *ties)
    return (cut.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, [shard, "_block"])
            .withColumn(slot, (F.col("_start") + F.col("_place")).cast("long"))
            .drop("_block", "_start", "_place"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32 (unsigned),
    law ('key': the id and the shard count decide), shard, slot (gapless from 0 in
    each shard) and grown_shard (the shard if there were one more).  A null text
    counts as empty.  Rows with equal or null ids share a shard and get slots of
    their own.  Other columns are ignored; an empty table gives an empty result.
    """
    key = F.xxhash64("doc_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_hash(key, shards).alias("shard"),
        jump_hash(key, shards + 1).alias("grown_shard"))
    return add_slots(placed, "shard", "doc_id", ["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Shards 0 to 7 of the ``documents`` table under ``root``."""
    return shard_documents(spark.read.parquet(table_path(root, "documents")))
