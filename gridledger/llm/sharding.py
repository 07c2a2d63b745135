"""Shuffle records into shards with a two-pass external shuffle."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .storage import read_table, staged, unused_name

SHARDS = 24
SEED = 17
#: Each bucket is shuffled in memory as a whole.
BUCKET_BYTES = 8 << 20
#: Bytes that a record takes beside its text.
RECORD_BYTES = 8
#: The table of bucket offsets is broadcast up to this many buckets (16 bytes each).
BROADCAST_BUCKETS = 1 << 19


def shuffled(records: DataFrame, size: F.Column, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES, position: str = "_position") -> DataFrame:
    """All of ``records`` in random order: column ``position``, which must be new to them, counts from 0
    without gaps.  An empty table gives an empty result.

    First pass: a seeded hash scatters the records uniformly over buckets of about
    ``bucket_bytes``, however often a value or a whole record repeats.  Second pass: each
    bucket is shuffled by Fisher-Yates in memory and written to shared storage, so the
    order stays the same however often it is read.  ``size`` gives a record's bytes.
    """
    columns = [F.col(f"`{c}`") for c in records.columns]
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, ceil(total / bucket_bytes))
    row = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = records.select(F.struct(row.alias("_row"), F.struct(*columns).alias("record")).alias("r"))
    scattered = scattered.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "r._row"), F.lit(buckets)))
    filled = scattered.groupBy("_bucket").agg(F.collect_list("r").alias("rows"))
    mixed = filled.select("_bucket", F.posexplode(F.shuffle("rows", seed)).alias("_at", "r"))
    written = staged(mixed.select("_bucket", "_at", "r.record"))
    sizes = written.groupBy("_bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    placed = written.join(F.broadcast(offsets) if buckets <= BROADCAST_BUCKETS else offsets, "_bucket")
    return placed.select("record.*", (F.col("_before") + F.col("_at")).alias(position))


def sharded(records: DataFrame, size: F.Column, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``records`` with ``_shard`` and ``_slot``: shards differ by one row at most, and the
    slots of each run from 0 without gaps.  Columns of ``records`` with one of these names are replaced."""
    position = unused_name(records, "_position")
    place = F.col(position)
    return shuffled(records, size, seed, position=position).withColumns({"_shard": F.pmod(place, F.lit(shards)).cast("int"), "_slot": F.floor(place / shards).cast("long")}).drop(position)


def write_shards(records: DataFrame, size: F.Column, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write the shards as folders ``_shard=N`` of a new Parquet table, each in slot order."""
    placed = sharded(records, size, shards, seed)
    placed.repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot").write.partitionBy("_shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.  A null text has no
    bytes; documents of equal text are placed independently."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = (F.octet_length(text) + RECORD_BYTES).cast("long")
    placed = sharded(read_table(spark, sf_dir, "documents"), size)
    return placed.select("doc_id", size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
