"""Sharding through fixed virtual slots: records hash to slots for good, a stored map places slots.

A record's slot depends on its id alone. How slots are dealt to shards is kept in a small versioned
table, edited when shards are added or have grown apart; only the records of moved slots move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Slots are never re-hashed, so their number must suit the largest collection to come.
SLOTS = 8192
# A shard may hold this many times its even share before an edit cuts it down to that share.
MOST_OVER = 1.02


def record_size(text: Column, overhead: int = 8) -> Column:
    """Bytes of a record: its UTF-8 text (null: none) and a fixed ``overhead``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a row with doc_id and text: a hash of the id, or of the text where it has none."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return F.pmod(key, F.lit(slots)).cast("int")


def slot_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty ones included: virtual_slot, bytes, rows."""
    filled = docs.groupBy(virtual_slot(slots).alias("virtual_slot")).agg(
        F.sum(record_size(F.col("text"))).alias("bytes"), F.count("*").alias("rows")
    )
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(filled, "virtual_slot", "left").fillna(0, ["bytes", "rows"])


def edit_slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Deal slots to ``shards`` shards of near-equal bytes: virtual_slot, shard, bytes, rows.

    With a ``previous`` map (virtual_slot, shard), slots stay where they are unless their shard is
    gone or over its share; only those are dealt out, the largest first, each to the shard with the
    fewest bytes. The work depends on the number of slots, not of records.
    """
    placed = (
        sizes.withColumn("shard", F.lit(None).cast("int"))
        if previous is None
        else sizes.join(previous.select("virtual_slot", "shard"), "virtual_slot", "left")
    )
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    total = F.sum("bytes").over(Window.partitionBy("shard"))
    held = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    fits = (F.col("total") <= F.col("share") * MOST_OVER) | (F.col("held") <= F.col("share"))
    stays = (F.col("shard") < shards) & fits
    placed = placed.withColumns({"share": share, "total": total, "held": held}).withColumn(
        "shard", F.when(stays, F.col("shard"))
    )
    # A slot weighs a byte more than its records, which spreads empty slots as well.
    weight = F.col("bytes") + 1
    one_row = placed.agg(
        F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("shard", weight.alias("weight")))).alias("staying"),
        F.array_sort(
            F.collect_list(F.when(F.col("shard").isNull(), F.struct((-weight).alias("less"), "virtual_slot")))
        ).alias("moving"),
    ).withColumn("shards", F.lit(shards))
    dealt = one_row.select(F.explode(F.expr(DEAL_OUT)).alias("d")).select("d.*")
    return placed.join(dealt, "virtual_slot", "left").select(
        "virtual_slot", F.coalesce("shard", "new_shard").alias("shard"), "bytes", "rows"
    )


# Folds over the moving slots: loads stay sorted, so each slot goes to the first shard in them. Slots
# are taken 128 at a time, which keeps the arrays that grow with every step short.
DEAL_OUT = """
aggregate(
  transform(sequence(0, size(moving) div 128), part -> slice(moving, part * 128 + 1, 128)),
  named_struct(
    'loads', array_sort(transform(sequence(0, shards - 1), s -> named_struct(
      'load', aggregate(filter(staying, x -> x.shard = s), 0L, (total, x) -> total + x.weight), 'shard', s))),
    'dealt', cast(array() as array<struct<virtual_slot: int, new_shard: int>>),
    'before', cast(array() as array<struct<virtual_slot: int, new_shard: int>>)),
  (done, part) -> aggregate(
    part,
    named_struct(
      'loads', done.loads,
      'dealt', cast(array() as array<struct<virtual_slot: int, new_shard: int>>),
      'before', concat(done.before, done.dealt)),
    (now, slot) -> named_struct(
      'loads', array_sort(array_append(slice(now.loads, 2, shards - 1),
        named_struct('load', now.loads[0].load - slot.less, 'shard', now.loads[0].shard))),
      'dealt', array_append(now.dealt,
        named_struct('virtual_slot', slot.virtual_slot, 'new_shard', now.loads[0].shard)),
      'before', now.before)),
  done -> concat(done.before, done.dealt)
)
"""


def store_slot_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Add a version to the map table in ``folder``: one file, so a version is there whole or not."""
    slot_map.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(folder)


def read_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, by default the newest."""
    versions = spark.read.parquet(folder)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def place_records(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each record's shard and its place there, from a stored map made for these ``docs``.

    Returns doc_id, size, text_crc32 (null text: as empty), virtual_slot, shard and place, which
    counts from 0 without gaps in every shard. Repeated rows take a place each; an empty table
    gives no rows. Slots are numbered one by one, so no task orders a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slot_map.select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_place")
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        docs.select(
            "doc_id",
            record_size(F.col("text")).alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            virtual_slot(slots).alias("virtual_slot"),
        )
        .withColumn("within", F.row_number().over(within) - 1)
        .join(first, "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first_place") + F.col("within")).alias("place")
        )
    )
