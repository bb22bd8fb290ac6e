"""Loading deposits that arrive as topic messages into the live deposit table.

The messages are those that :func:`ledgerflow.plans.messaging.keyed_messages`
publishes: the account number as key, the deposit row as a JSON object. Streams
that read the deposit table, such as the live indexes, pick the loaded rows up.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from ledgerflow.functions.text import JSON_OPTIONS, utf8_text
from ledgerflow.plans.deposits import DEPOSIT_SCHEMA
from ledgerflow.sources.topics import Topic, subscribe
from ledgerflow.streaming.batches import append_batch_once, write_batch_once
from ledgerflow.streaming.offsets import mark_taken, new_records
from ledgerflow.streaming.runs import CATCH_UP

REQUIRED_COLUMNS = ("cod_acct_no", "cod_dep_no", "time")
QUARANTINE_SCHEMA = "partition int, offset bigint, key string, value string, reason string"
# Amounts are read with more digits than the table has, so that none is rounded unseen.
WIDE_AMOUNT = DecimalType(38, 18)
UNREADABLE = "__unreadable"


def parse_deposit_messages(records: DataFrame) -> DataFrame:
    """Topic records with ``deposit``, the row in their value, and ``reason``.

    ``reason`` is NULL for a valid message. Else it says why there is no row:
    encoding (not UTF-8), object (not a JSON object whose fields have the columns'
    types), amount (more digits than the column), missing (no account, deposit
    number or time). Fields that are absent or null are NULL.
    """
    table = StructType.fromDDL(DEPOSIT_SCHEMA)
    amounts = [field.name for field in table.fields if isinstance(field.dataType, DecimalType)]
    message = StructType()
    for field in table.fields:
        message = message.add(field.name, WIDE_AMOUNT if field.name in amounts else field.dataType)
    text = F.col("value").cast("string")
    parsed = records.select(
        "partition",
        "offset",
        "key",
        "value",
        F.from_json(
            text, message.add(UNREADABLE, "string"), {**JSON_OPTIONS, "columnNameOfCorruptRecord": UNREADABLE}
        ).alias("message"),
    )

    def field(name: str):
        return F.col("message")[name]

    fits = F.lit(True)
    for name in amounts:
        # NULL where a cast would lose digits.
        exact = F.coalesce(field(name).try_cast(table[name].dataType).cast(WIDE_AMOUNT) == field(name), F.lit(False))
        fits = fits & (field(name).isNull() | exact)
    missing = F.lit(False)
    for name in REQUIRED_COLUMNS:
        missing = missing | field(name).isNull()
    is_object = text.rlike(r"(?s)^\s*\{.*\}\s*$") & field(UNREADABLE).isNull()
    return parsed.select(
        "partition",
        "offset",
        "key",
        "value",
        F.struct(*(field(f.name).try_cast(f.dataType).alias(f.name) for f in table.fields)).alias("deposit"),
        F.when(~F.is_valid_utf8(text), "encoding")
        .when(~F.coalesce(is_object, F.lit(False)), "object")
        .when(~fits, "amount")
        .when(missing, "missing")
        .alias("reason"),
    )


def start_deposit_load(
    spark: SparkSession,
    topic: Topic,
    table: str,
    quarantine_folder: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the deposit of every valid message to ``table``, others to a quarantine.

    Deliveries with equal partition and offset are one message, however far apart.
    Folders named after the checkpoint hold the ranges of offsets taken and the
    rows on their way into the table, so each message gives one row even if a
    micro-batch fails half way and comes again.
    """
    work = checkpoint.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Only malformed messages are kept as they came, so that the others' text is not shuffled.
        parsed = parse_deposit_messages(batch).withColumns(
            {name: F.when(F.col("reason").isNotNull(), F.col(name)) for name in ("key", "value")}
        )
        fresh = new_records(parsed, f"{work}-taken", batch_id).persist()
        try:
            append_batch_once(fresh.where("reason is null").select("deposit.*"), table, f"{work}-rows", batch_id)
            malformed = fresh.where("reason is not null").select(
                "partition", "offset", utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"), "reason"
            )
            write_batch_once(malformed, quarantine_folder, batch_id)
            mark_taken(fresh, f"{work}-taken", batch_id)
        finally:
            fresh.unpersist()

    writer = (
        subscribe(spark, topic, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
