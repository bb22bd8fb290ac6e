"""Contiguous shards of near equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import keep, running_starts
from ledgerflow.sources.tables import read_folder_table

SHARDS = 40
# Bytes that a stored document takes besides its text.
ROW_BYTES = 16


def shard_by_size(rows: DataFrame, size: str, order: Sequence[str], shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``: contiguous runs of rows with near equal sizes.

    Rows are ordered by ``order`` and their sizes summed up, first for each
    partition, then within it. The total is cut into ``shards`` equal targets,
    and a row goes where its middle falls, so a shard misses its target by at
    most one row's size. ``slot`` counts the rows of a shard from 0. ``size``
    must be positive; an empty table gives an empty result, and a table with
    fewer rows than shards leaves some shards empty.
    """
    narrow = keep(rows, "shard-rows")
    ordered = keep(
        narrow.repartitionByRange(*order).withColumns({"part": F.spark_partition_id(), "one": F.lit(1).cast("long")}),
        "shard-order",
    )
    total = ordered.agg(F.sum(size)).first()[0] or 1
    placed = running_starts(ordered, [], "part", order, {"before": size, "index": "one"})
    sharded = placed.withColumn("shard", F.expr(f"int((2 * before + {size}) * {shards} div {2 * total})"))
    first = sharded.groupBy("shard").agg(F.min("index").alias("first"))
    return (
        sharded.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("index") - F.col("first"))
        .select(*rows.columns, "shard", "slot")
    )


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, contiguous by doc_id.

    Columns: doc_id, size (UTF-8 bytes of the text plus 16; NULL text has none),
    text_crc32, law (what the shards keep equal), shard (0 to 39), slot (place
    in the shard from 0), grown_shard (NULL: one more shard moves every cut).
    """
    rows = read_folder_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_by_size(rows, "size", ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
