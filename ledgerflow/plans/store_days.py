"""Daily sales activity per store, kept up to date from the point-of-sale topic.

A day's figures are distinct counts and bounds, so records that are delivered again
change nothing, and a late one corrects its own day. The stream keeps each day's
different invoices and terminals in its state and upserts the days that changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.messaging import INVOICES_TOPIC, invoice_columns, parse_invoices, recorded_topic
from ledgerflow.session import work_folder
from ledgerflow.sources.index import SearchIndex, read_documents, upsert_stream
from ledgerflow.sources.topics import Topic, subscribe
from ledgerflow.streaming.runs import CATCH_UP, finish

STORE_DAYS_SCHEMA = (
    "store string, sale_day date, invoices bigint, terminals bigint, first_sale timestamp, last_sale timestamp"
)


def store_days(invoices: DataFrame) -> DataFrame:
    """Invoices, terminals, first and last sale of every store and day."""
    return (
        invoices.groupBy("store", F.to_date("sale_time").alias("sale_day"))
        .agg(
            F.collect_set("invoice_no").alias("invoices"),
            F.collect_set("terminal").alias("terminals"),
            F.min("sale_time").alias("first_sale"),
            F.max("sale_time").alias("last_sale"),
        )
        .withColumns({name: F.size(name).cast("bigint") for name in ("invoices", "terminals")})
    )


def start_store_days(
    spark: SparkSession,
    topic: Topic,
    index: SearchIndex,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a document per store and day in ``index``; malformed records are left out."""
    days = store_days(invoice_columns(parse_invoices(subscribe(spark, topic, max_files_per_trigger))))
    documents = days.withColumn("doc_id", F.concat_ws(" ", "sale_day", "store"))
    return upsert_stream(documents, index, checkpoint, "doc_id", query_name, trigger, output_mode="update")


def read_store_days(spark: SparkSession, index: SearchIndex) -> DataFrame:
    """The latest figures of every store and day."""
    return read_documents(spark, index, f"doc_id string, {STORE_DAYS_SCHEMA}", id_column="doc_id").drop("doc_id")


def run_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Daily figures over the recorded point-of-sale topic of a folder."""
    work = work_folder(spark, "store-days")
    index = SearchIndex.offline(f"{work}/index")
    finish(start_store_days(spark, recorded_topic(folder, INVOICES_TOPIC), index, f"{work}/checkpoint"))
    return read_store_days(spark, index)
