"""Which records of a topic a stream has taken, as ranges of offsets.

A record delivered again, however much later, has the partition and offset that it
had before. A stream remembers the offsets it has taken, merged into ranges without
gaps, so what it remembers doesn't grow with the number of records. Each
micro-batch reads the ranges of the one before it and writes its own.

Offsets are compared in blocks of equal length. A block lies in one task, so the work of
a topic partition is shared by many, and records in a block that was taken as a whole are
dropped before any are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.streaming.batches import read_batch, write_batch_once

TAKEN_SCHEMA = "partition int, low bigint, high bigint"
# A block has 2 to this power offsets.
BLOCK_BITS = 16


def _block(offset: Column | str) -> Column:
    return F.shiftright(offset, BLOCK_BITS)


def _cut_into_blocks(ranges: DataFrame) -> DataFrame:
    """The ranges, with ``block``, cut where blocks meet."""
    begins = F.shiftleft("block", BLOCK_BITS)
    return ranges.withColumn("block", F.explode(F.sequence(_block("low"), _block("high")))).select(
        "partition",
        "block",
        F.greatest("low", begins).alias("low"),
        F.least("high", begins + (2**BLOCK_BITS - 1)).alias("high"),
    )


def not_taken(records: DataFrame, taken: DataFrame) -> DataFrame:
    """One record per partition and offset, without those in the ranges ``taken``."""
    known = _cut_into_blocks(taken).withColumn("whole", F.col("high") - F.col("low") == 2**BLOCK_BITS - 1)
    # Named apart from the records' own columns.
    whole = known.where("whole").select(F.col("partition").alias("__partition"), F.col("block").alias("__block"))
    # One row stands for many records, so every task can have all of these.
    left = records.join(
        F.broadcast(whole), (F.col("partition") == F.col("__partition")) & (_block("offset") == F.col("__block")), "left_anti"
    )
    events = left.select(
        "partition", "offset", _block("offset").alias("block"), F.struct("*").alias("record"), F.lit(None).cast("bigint").alias("high")
    ).unionByName(
        known.where("not whole").select("partition", F.col("low").alias("offset"), "block", "high"), allowMissingColumns=True
    )
    by_offset = Window.partitionBy("partition", "block").orderBy("offset")
    up_to_here = by_offset.rangeBetween(Window.unboundedPreceding, 0)
    before = by_offset.rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn("covered", F.max("high").over(up_to_here))
        .withColumn("last", F.max(F.when(F.col("record").isNotNull(), F.col("offset"))).over(before))
        .where("record is not null and (covered is null or covered < offset) and (last is null or last < offset)")
        .select("record.*")
    )


def _joined(ranges: DataFrame, *keys: str) -> DataFrame:
    """Ranges of equal ``keys`` that overlap or follow each other, made one."""
    by_low = Window.partitionBy(*keys).orderBy("low", "high")
    before = F.max("high").over(by_low.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("begins", F.coalesce(F.col("low") > before + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("begins").over(by_low.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .drop("run")
    )


def merged_ranges(taken: DataFrame, records: DataFrame) -> DataFrame:
    """The ranges ``taken`` with the offsets of ``records`` added."""
    added = records.select("partition", _block("offset").alias("block"), F.col("offset").alias("low"), F.col("offset").alias("high"))
    return _joined(taken.unionByName(_joined(added, "partition", "block").drop("block")), "partition")


def new_records(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch that no earlier one has taken."""
    return not_taken(batch, read_batch(batch.sparkSession, folder, batch_id - 1, TAKEN_SCHEMA))


def mark_taken(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Remember a micro-batch's records, once all that follows from them is written."""
    taken = read_batch(batch.sparkSession, folder, batch_id - 1, TAKEN_SCHEMA)
    write_batch_once(merged_ranges(taken, batch).coalesce(1), folder, batch_id)
