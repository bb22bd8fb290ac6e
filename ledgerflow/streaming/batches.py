"""Exactly-once output from ``foreachBatch``.

``foreachBatch`` hands each micro-batch to ordinary batch writers, which is
how one streaming query feeds several outputs (valid rows and a quarantine).
Spark may hand the same batch over again after a failure. Each attempt writes a
folder of its own below one named after the batch id; a batch with a complete
attempt (one with Spark's ``_SUCCESS`` marker) is skipped, and readers read the
first complete attempt of each batch, so what a failed attempt left doesn't count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.sources.paths import children, exists, move_files

BATCH_PREFIX = "batch_id="


def _complete_attempt(spark: SparkSession, target: str) -> str | None:
    attempts = (f"{target}/{name}" for name in children(spark, target))
    return next((attempt for attempt in attempts if exists(spark, f"{attempt}/_SUCCESS")), None)


def write_batch_once(
    batch: DataFrame, folder: str, batch_id: int, fmt: str = "parquet", partition_by: str | None = None
) -> bool:
    """Write ``batch`` as batch ``batch_id`` of ``folder`` unless already complete."""
    target = f"{folder.rstrip('/')}/{BATCH_PREFIX}{batch_id}"
    if _complete_attempt(batch.sparkSession, target):
        return False
    batch.write.format(fmt).save(f"{target}/{uuid.uuid4().hex}", partitionBy=partition_by)
    return True


def read_batch(
    spark: SparkSession, folder: str, batch_id: int, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """The rows of one batch written by :func:`write_batch_once`; none if it wasn't."""
    attempt = _complete_attempt(spark, f"{folder.rstrip('/')}/{BATCH_PREFIX}{batch_id}")
    return spark.read.format(fmt).schema(schema).load(attempt) if attempt else spark.createDataFrame([], schema)


def append_batch_once(
    batch: DataFrame, table: str, staging: str, batch_id: int, fmt: str = "parquet", partition_by: str | None = None
) -> None:
    """Append ``batch`` to a table of files that other jobs read and append to as well.

    The files are written to the folder ``staging`` first and then moved into the
    table. A batch that comes again after a failure only moves the files that are
    still there, so each row reaches the table once.
    """
    write_batch_once(batch, staging, batch_id, fmt, partition_by)
    spark = batch.sparkSession
    written = _complete_attempt(spark, f"{staging.rstrip('/')}/{BATCH_PREFIX}{batch_id}")
    if partition_by is None:
        move_files(spark, written, table)
        return
    for part in children(spark, written):
        if part.startswith(f"{partition_by}="):
            move_files(spark, f"{written}/{part}", f"{table}/{part}")


def read_batches(spark: SparkSession, folder: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """All rows written by :func:`write_batch_once` into ``folder``."""
    folder = folder.rstrip("/")
    batches = [name for name in children(spark, folder) if name.startswith(BATCH_PREFIX)]
    complete = [path for name in batches if (path := _complete_attempt(spark, f"{folder}/{name}"))]
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(complete)
