"""Shards of nearly equal bytes through a fixed number of virtual slots.

Records are hashed into ``SLOTS`` slots and the bytes of each slot are summed.
A small map gives every slot its shard. The map is stored by version; when
sizes drift or the number of shards changes, ``edit_map`` moves only the slots
that no longer fit, and all other records stay where they are.

Records with equal texts share a slot, and so a shard, unless they are more
than a shard's fair share together; then each record goes its own way. Nulls in the text count as empty,
and a null id is hashed like any other value. Only rows equal in both text
and id are never parted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

SLOTS = 4096


def with_slots(rows: DataFrame, record: str, group: str, size: str, n_shards: int) -> DataFrame:
    """Adds ``virtual_slot``, from the group's hash; a group larger than a shard's fair share is dealt by record.

    Groups of more than 1/16 of a share get slots in turn, so that two of them
    seldom meet in one. At most 16 groups for each shard can be that large,
    which bounds the broadcast list of them.
    """
    groups = rows.groupBy(group).agg(F.sum(size).alias("_bytes"))
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("_bytes"), group))
    large = groups.where(F.col("_bytes") * 16 * n_shards > total).select(
        group, F.when(F.col("_bytes") * n_shards <= total, turn).alias("_turn"), F.lit(True).alias("_large"))
    key = F.when(F.col("_large"), F.coalesce("_turn", F.xxhash64(group, record))).otherwise(F.xxhash64(group))
    return (rows.join(F.broadcast(large), group, "left")
            .withColumn("virtual_slot", F.pmod(key, F.lit(SLOTS)).cast("int")).drop("_large", "_turn"))


def edit_map(slots: DataFrame, n_shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map (virtual_slot, shard, version) for ``slots`` (virtual_slot, bytes).

    Each shard keeps its largest slots up to its fair share; the others, and
    slots without a shard, go one by one, largest first, to the emptiest shard.
    Both tables have at most ``SLOTS`` rows.
    """
    slots = slots.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot")).join(
        slots, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    version = 1
    if current is None:
        slots = slots.withColumn("shard", F.lit(None).cast("int"))
    else:
        version += current.agg(F.max("version")).first()[0]
        slots = slots.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    fair = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / n_shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    slots = slots.select("virtual_slot", "bytes", F.when((filled <= fair) & (F.col("shard") < n_shards), F.col("shard")).alias("shard"))
    free = F.col("shard").isNull()
    everything = slots.agg(
        F.collect_list(F.when(~free, F.struct("virtual_slot", "shard", "bytes"))).alias("kept"),
        F.sort_array(F.collect_list(F.when(free, F.struct("bytes", "virtual_slot"))), asc=False).alias("free"))
    loads = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: F.aggregate(
        "kept", F.lit(0).cast("long"), lambda sum_, x: sum_ + F.when(x["shard"] == s, x["bytes"]).otherwise(0)))
    start = F.struct(loads.alias("loads"), F.expr("array_repeat(0, 0)").alias("shards"))

    def place(state: Column, slot: Column) -> Column:
        to = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == to, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.array_append(state["shards"], to).alias("shards"))

    placed = everything.select("kept", "free", F.aggregate("free", start, place)["shards"].alias("shards"))
    moved = F.transform("free", lambda slot, i: F.struct(slot["virtual_slot"].alias("virtual_slot"), F.get("shards", i).alias("shard")))
    kept = F.transform("kept", lambda slot: F.struct(slot["virtual_slot"].alias("virtual_slot"), slot["shard"].alias("shard")))
    return placed.select(F.inline(F.concat(kept, moved))).withColumn("version", F.lit(version))


def publish_map(shard_map: DataFrame, folder: str) -> None:
    """Adds a version of the map to the folder; earlier versions stay readable."""
    shard_map.coalesce(1).write.mode("append").parquet(folder)


def latest_map(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of the map stored in the folder."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def place_records(rows: DataFrame, shard_map: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard, without gaps from 0.

    Places are counted within virtual slots, and each slot starts where the one
    before it in its shard ends, so no task sorts a whole shard.
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shard_map.join(counts, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (rows.withColumn("_inside", inside).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("_start") + F.col("_inside")).drop("_start", "_inside"))


def shard_documents(docs: DataFrame, n_shards: int, map_folder: str) -> DataFrame:
    """One row per document: doc_id, size (UTF-8 bytes plus 16), text_crc32, virtual_slot, shard, slot.

    The slot-to-shard map is stored in ``map_folder``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("_text")))
    rows = with_slots(rows, "doc_id", "_text", "size", n_shards)
    publish_map(edit_map(rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")), n_shards), map_folder)
    return place_records(rows, latest_map(docs.sparkSession, map_folder), ["doc_id", "_text"]).drop("_text")
