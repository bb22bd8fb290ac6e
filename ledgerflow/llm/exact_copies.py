"""Exact copies of documents, found by reading as little of the texts as needed.

Texts that differ in length or in the hash of their beginning differ. Only
texts that share both with another one are read and hashed as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import keep, without_ids
from ledgerflow.sources.tables import read_folder_table

PREFIX_CHARS = 256
# Size of the filter of repeated beginnings: 2**26 bits, 8 MB, at any input size.
FILTER_BITS = 1 << 26


def normalised(text: Column | str) -> Column:
    """Text with every run of white space replaced by one space; NULL is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _with_filter_slot(docs: DataFrame) -> DataFrame:
    """Add ``filter_slot``, made of the length and the hash of the beginning."""
    return docs.withColumn(
        "filter_slot",
        F.pmod(
            F.xxhash64(F.length("normal_text"), F.substring("normal_text", 1, PREFIX_CHARS)),
            F.lit(FILTER_BITS),
        )
        + 1,
    )


def mark_exact_copies(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept.

    Documents are copies if their :func:`normalised` texts are identical. Of
    each group the smallest doc_id stays. Rows that repeat under one doc_id
    count towards group_size and share their fate; a NULL doc_id stays only if
    its whole group has none. ``carry`` names more columns to compute from the
    rows, where ``normal_text`` is the normalised text.
    """
    texts = docs.select("doc_id", normalised("text").alias("normal_text"))
    slots = _with_filter_slot(texts).groupBy("filter_slot").count().where("count > 1")
    repeated = slots.groupBy(F.bitmap_bucket_number("filter_slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("filter_slot")).alias("bits")
    )
    # At most FILTER_BITS / 32768 rows of 4 KB.
    checked = (
        _with_filter_slot(texts)
        .withColumns({"bucket": F.bitmap_bucket_number("filter_slot"), "bit": F.bitmap_bit_position("filter_slot")})
        .join(F.broadcast(repeated), "bucket", "left")
        .withColumn("byte", F.conv(F.hex(F.expr("substring(bits, int(bit div 8) + 1, 1)")), 16, 10).cast("int"))
        .withColumn("suspect", F.coalesce(F.expr("shiftright(byte, int(bit % 8)) & 1 = 1"), F.lit(False)))
    )
    carried = carry or {}
    hashed = keep(
        checked.select(
            "doc_id",
            F.when(F.col("suspect"), F.unhex(F.sha2("normal_text", 256))).alias("content_hash"),
            *(value.alias(name) for name, value in carried.items()),
        ),
        "content-hashes",
    )
    groups = keep(
        hashed.where("content_hash is not null")
        .groupBy("content_hash")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "copy-groups",
    )
    alone = hashed.where("content_hash is null").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return (
        hashed.join(groups, "content_hash")
        .unionByName(alone)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", *carried)
    )


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the normalised
    text in UTF-8).
    """
    docs = read_folder_table(spark, folder, "documents")
    return mark_exact_copies(docs, {"text_sha256": F.sha2("normal_text", 256)})


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group of exact copies.

    NULL texts count as empty, so one of all empty texts stays. Rows that repeat
    under the doc_id that stays all stay.
    """
    dropped = keep(mark_exact_copies(docs).where("not kept").select("doc_id").distinct(), "dropped-copies")
    return without_ids(docs, dropped)
