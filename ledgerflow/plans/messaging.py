"""Jobs that move deposits and point-of-sale records through message topics.

* :func:`keyed_messages` / :func:`delimited_messages` turn deposit rows into
  messages (account number as key and the row as JSON; or no key and the row
  as one comma-separated record) for :func:`ledgerflow.sources.topics.publish`.
* :func:`start_topic_archive` subscribes to a topic and writes each record's
  key and value, decoded as UTF-8 text, as JSON lines every minute.
* :func:`start_invoice_parse` turns raw ``invoice,epoch_ms,store,terminal``
  records into a typed invoice table and sets malformed ones aside.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.numbers import parse_digits
from ledgerflow.functions.text import csv_record, json_object, utf8_bytes, utf8_text
from ledgerflow.plans.deposits import DEPOSIT_COLUMNS, DEPOSIT_VALUE_COLUMNS, FACT_TABLE
from ledgerflow.session import work_folder
from ledgerflow.sources.tables import read_folder_table, table_path
from ledgerflow.sources.topics import Topic, publish, read_records, subscribe
from ledgerflow.streaming.batches import read_batches, write_batch_once
from ledgerflow.streaming.offsets import mark_taken, new_records
from ledgerflow.streaming.runs import CATCH_UP, EVERY_MINUTE, finish, run_until_caught_up

TOPIC_RECORDS_TABLE = "topic_records"
NOTICES_TOPIC = "deposit_notices"
INVOICES_TOPIC = "pos_invoices"
KEYED_TOPIC = "deposit_rows"
DELIMITED_TOPIC = "deposit_csv"

ARCHIVE_SCHEMA = "key string, value string"
# Most milliseconds since 1970 that a timestamp, which counts microseconds, holds.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

INVOICE_SCHEMA = (
    "partition int, offset bigint, invoice_no bigint, sale_time timestamp, "
    "store string, terminal string, broker_time timestamp"
)
QUARANTINE_SCHEMA = "partition int, offset bigint, broker_time timestamp, value string, reason string"


def keyed_messages(deposits: DataFrame) -> DataFrame:
    """One message per deposit row: account number as key, the row as JSON value."""
    return deposits.select(
        utf8_bytes(F.col("cod_acct_no").cast("string")).alias("key"),
        utf8_bytes(json_object(DEPOSIT_COLUMNS)).alias("value"),
    )


def delimited_messages(deposits: DataFrame) -> DataFrame:
    """One keyless message per deposit row: its 15 value columns as a CSV record."""
    return deposits.select(
        F.lit(None).cast("binary").alias("key"),
        utf8_bytes(csv_record(deposits, DEPOSIT_VALUE_COLUMNS)).alias("value"),
    )


def decoded_records(records: DataFrame) -> DataFrame:
    """Key and value of topic records as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.select(utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"))


def start_topic_archive(
    spark: SparkSession,
    topic: Topic,
    folder: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = EVERY_MINUTE,
    query_name: str = "topic archive",
) -> StreamingQuery:
    """Archive every record of ``topic`` as a JSON line with text key and value."""
    writer = (
        decoded_records(subscribe(spark, topic))
        .writeStream.format("json")
        .queryName(query_name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON-lines archive as (key, value) text rows."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(folder)


def parse_invoices(records: DataFrame) -> DataFrame:
    """Classify point-of-sale records; valid ones get typed invoice columns.

    A record is valid when its value is UTF-8 text of exactly four
    comma-separated fields which, with surrounding spaces removed, are digits
    (invoice number, fits bigint), digits (epoch milliseconds) and two
    non-empty texts (store, terminal). ``reason`` names the first of these
    conditions that a record fails and is NULL for valid ones.
    """
    text = F.col("value").cast("string")
    fields = F.split(text, ",", -1)

    def part(i: int):
        return F.trim(F.try_element_at(fields, F.lit(i)))

    parsed = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        (F.coalesce(F.octet_length("value"), F.lit(0)) > 0).alias("has_value"),
        F.is_valid_utf8(text).alias("valid_text"),
        F.size(fields).alias("n_fields"),
        parse_digits(part(1)).alias("invoice_no"),
        parse_digits(part(2)).alias("epoch_ms"),
        part(3).alias("store"),
        part(4).alias("terminal"),
        utf8_text(F.col("value")).alias("raw_value"),
    )
    return parsed.withColumn(
        "reason",
        F.when(~F.col("has_value"), "empty")
        .when(~F.col("valid_text"), "encoding")
        .when(F.col("n_fields") != 4, "fields")
        .when(F.col("invoice_no").isNull(), "invoice")
        .when(F.col("epoch_ms").isNull() | (F.col("epoch_ms") > MAX_EPOCH_MILLIS), "time")
        .when(F.length("store") == 0, "store")
        .when(F.length("terminal") == 0, "terminal"),
    )


def invoice_columns(classified: DataFrame) -> DataFrame:
    return classified.where("reason is null").select(
        "partition",
        "offset",
        "invoice_no",
        F.timestamp_millis("epoch_ms").alias("sale_time"),
        "store",
        "terminal",
        "broker_time",
    )


def quarantine_columns(classified: DataFrame) -> DataFrame:
    return classified.where("reason is not null").select(
        "partition", "offset", "broker_time", F.col("raw_value").alias("value"), "reason"
    )


def start_invoice_parse(
    spark: SparkSession,
    topic: Topic,
    invoices_folder: str,
    quarantine_folder: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
) -> StreamingQuery:
    """Stream valid invoices to one folder and malformed records to another.

    A redelivered record (same partition and offset) is written once, however
    late its copy or the record itself arrives: the ranges of offsets taken so far
    are kept in a folder named after the checkpoint. Each micro-batch is
    written to both folders at most once, so a restart never doubles rows.
    """
    taken = f"{checkpoint.rstrip('/')}-taken"
    classified = parse_invoices(subscribe(spark, topic))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fresh = new_records(batch, taken, batch_id)
            write_batch_once(invoice_columns(fresh), invoices_folder, batch_id)
            write_batch_once(quarantine_columns(fresh), quarantine_folder, batch_id)
            mark_taken(batch, taken, batch_id)
        finally:
            batch.unpersist()

    writer = classified.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Jobs over a table folder -------------------------------------------------


def recorded_topic(folder: str, name: str) -> Topic:
    """Topic ``name`` as recorded in a folder's topic-records table."""
    return Topic.offline(name, table_path(folder, TOPIC_RECORDS_TABLE))


def run_publish_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every deposit row as a keyed JSON message; read the topic back."""
    topic = Topic.offline(KEYED_TOPIC, f"{work_folder(spark, 'publish-keyed')}/topic")
    publish(keyed_messages(read_folder_table(spark, folder, FACT_TABLE)), topic)
    return read_records(spark, topic).select("topic", "key", "value")


def run_publish_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every deposit row as a keyless CSV record; read the topic back."""
    topic = Topic.offline(DELIMITED_TOPIC, f"{work_folder(spark, 'publish-delimited')}/topic")
    publish(delimited_messages(read_folder_table(spark, folder, FACT_TABLE)), topic)
    return read_records(spark, topic).select("topic", "key", "value")


def run_topic_archive(spark: SparkSession, folder: str, topic_name: str = NOTICES_TOPIC) -> DataFrame:
    """Archive one recorded topic as JSON lines (minute trigger); read the archive."""
    work = work_folder(spark, "topic-archive")
    query = start_topic_archive(
        spark, recorded_topic(folder, topic_name), f"{work}/archive", f"{work}/checkpoint"
    )
    run_until_caught_up(query)
    return read_archive(spark, f"{work}/archive")


def _parse_recorded_invoices(spark: SparkSession, folder: str) -> str:
    """Parse the recorded point-of-sale topic into a new work folder, and name it."""
    work = work_folder(spark, "invoice-parse")
    finish(
        start_invoice_parse(
            spark,
            recorded_topic(folder, INVOICES_TOPIC),
            f"{work}/invoices",
            f"{work}/quarantine",
            f"{work}/checkpoint",
        )
    )
    return work


def run_invoice_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the recorded point-of-sale topic; return the valid invoices."""
    return read_batches(spark, f"{_parse_recorded_invoices(spark, folder)}/invoices", INVOICE_SCHEMA)


def run_invoice_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the recorded point-of-sale topic; return the malformed records and why."""
    quarantine = f"{_parse_recorded_invoices(spark, folder)}/quarantine"
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA).select("partition", "offset", "reason")


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_NUMERIC_VALUE_COLUMNS = (
    "cod_acct_no", "bal_principal", "rat_dep_int", "rat_prod_var", "rat_dep_int_var",
    "cod_dep_no", "bal_principal_ytd", "CTR_DEP_TERM", "cod_cust",
)


def _sql_csv_field(column: str) -> str:
    if column in _NUMERIC_VALUE_COLUMNS:
        return f"COALESCE(CAST({column} AS VARCHAR), '')"
    return (
        f"CASE WHEN {column} IS NULL THEN '' WHEN {column} = '' THEN '\"\"' "
        rf"""WHEN regexp_matches({column}, '[,"\r\n]') """
        f"THEN '\"' || replace({column}, '\"', '\"\"') || '\"' ELSE {column} END"
    )


DELIMITED_MESSAGES_SQL = (
    f"SELECT '{DELIMITED_TOPIC}' AS topic, CAST(NULL AS BLOB) AS key, "
    f"encode(concat_ws(',', {', '.join(_sql_csv_field(c) for c in DEPOSIT_VALUE_COLUMNS)})) AS value "
    "FROM td_dep_mast"
)
