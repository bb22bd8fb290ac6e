"""What quality filters remove together, alone, and in every order.

Five filters are audited: texts that are short (A), repeat their words (B), shout
(C), hold symbols (D), or are an exact copy of an earlier document (E). How a
filter interacts with the others follows from how many documents fail each
combination of them, so the documents are counted by combination once, and all
orders of the filters are worked out from these counts.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import hash_filter, keep, where_in_filter
from ledgerflow.sources.tables import read_folder_table

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
COPY_BIT = 16

ORDERS = ["".join(order) for order in itertools.permutations(FILTERS)]


def failed_by_text(text: Column | str) -> Column:
    """Bits of the filters A to D that a text, which isn't NULL, fails."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    conditions = [
        F.size(words) < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(conditions)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def later_copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose text also belongs to a smaller doc_id.

    ``texts`` has doc_id, text_hash and text; ``hashes`` has its text_hash column
    alone. Only texts whose hash may occur twice are shuffled. Each group of
    copies is first reduced to its smallest doc_id, so however large it is, its
    rows are compared with one.
    """
    repeated = hashes.groupBy("text_hash").count().where("count > 1").select("text_hash")
    suspects = where_in_filter(texts, F.col("text_hash"), hash_filter(repeated, F.col("text_hash")))
    # Read back from a table, this side leaves Spark free to split the other at a common text.
    earliest = keep(suspects.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id")), "earliest-copies")
    copy, first = suspects.alias("copy"), earliest.alias("first")
    same = (F.col("copy.text_hash") == F.col("first.text_hash")) & (F.col("copy.text") == F.col("first.text"))
    return copy.join(first, same & (F.col("first.first_id") < F.col("copy.doc_id")), "left_semi")


def failed_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by part and combination of failed filters.

    Columns: part (the language), failed (bits of the filters, 0 for none),
    documents, good and toxic (those so labelled). A NULL language is the part
    with an empty name, and a NULL text is empty. Rows that repeat under one
    doc_id count each; labels that repeat count once, if any of them is 1. A NULL
    doc_id has no label and is no copy.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.xxhash64(text).alias("text_hash"), text.alias("text")
    )
    checked = keep(rows.select("doc_id", "part", "text_hash", failed_by_text("text").alias("failed")), "failed-filters")
    copies = later_copies(rows, checked.select("text_hash"))
    failures = (
        checked.select("doc_id", "part", "text_hash", "failed", F.lit(1).cast("long").alias("documents"))
        .unionByName(copies.select("doc_id", "part", "text_hash", F.lit(COPY_BIT).alias("failed"), F.lit(0).cast("long").alias("documents")))
        .groupBy("doc_id", "part", "text_hash")
        # Rows that agree in all three are the same document, so they fail the same filters.
        .agg(F.bit_or("failed").alias("failed"), F.sum("documents").alias("documents"))
    )
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return (
        failures.join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
        .groupBy("part", "failed")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum(F.expr("documents * coalesce(good, 0)")).alias("good"),
            F.sum(F.expr("documents * coalesce(toxic, 0)")).alias("toxic"),
        )
    )


def audit_orders(combinations: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from counted combinations.

    At each step its filter, the step's letter in ``filter_order``, is applied to
    what the steps before it left: ``kept`` documents stay, ``removed`` go now,
    ``redundant`` fail it but are gone already. ``unique_fails`` fail no other
    filter. ``good_lost`` and ``toxic_lost`` are the labelled ones among the
    removed. ``shapley`` is what the filter removes in all orders together.
    """
    letters = "transform(split(filter_order, ''), letter -> shiftleft(1, ascii(letter) - 65))"
    steps = (
        combinations.withColumn("filter_order", F.explode(F.lit(ORDERS)))
        .withColumn("bits", F.expr(f"filter({letters}, bit -> bit > 0)"))
        .select("*", F.posexplode("bits").alias("place", "bit"))
        .withColumns(
            {
                "gone": F.expr("exists(slice(bits, 1, place), earlier -> (failed & earlier) > 0)"),
                "fails": F.expr("(failed & bit) > 0"),
            }
        )
    )

    def count(condition: str, amount: str = "documents") -> Column:
        return F.sum(F.expr(f"case when {condition} then {amount} else 0 end")).cast("long")

    return steps.groupBy("part", "filter_order", (F.col("place") + 1).alias("step")).agg(
        count("not gone and not fails").alias("kept"),
        count("not gone and fails").alias("removed"),
        count("gone and fails").alias("redundant"),
        count("failed = bit").alias("unique_fails"),
        count("not gone and fails", "good").alias("good_lost"),
        count("not gone and fails", "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        count("fails", f"documents * {len(ORDERS)} div bit_count(failed)").alias("shapley"),
    )


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' interaction over all documents, by language; see :func:`audit_orders`."""
    docs = read_folder_table(spark, folder, "documents")
    labels = read_folder_table(spark, folder, "labels")
    return audit_orders(keep(failed_combinations(docs, labels), "failed-combinations"))
