"""Small stateful streaming jobs: a running row count and a live preview.

The running count is a global aggregate in complete mode: each task counts its
own rows and only one partial count per task reaches the single state entry,
so the state is one row whatever the input size. After every micro-batch the
whole result is written as that batch's version; readers take the newest
version, so a replayed batch leaves the same answer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.paths import is_directory


def start_running_count(
    stream: DataFrame,
    result_folder: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep ``row_count``, the number of rows seen so far, up to date."""
    counts = stream.groupBy().agg(F.count(F.lit(1)).alias("row_count"))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
            result_folder
        )

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_version)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_running_count(spark: SparkSession, result_folder: str) -> DataFrame:
    """The latest running count; 0 before any row has been seen."""
    if not is_directory(spark, result_folder):
        return spark.createDataFrame([(0,)], "row_count bigint")
    versions = spark.read.parquet(result_folder)
    return versions.agg(
        F.coalesce(F.max_by("row_count", "batch_id"), F.lit(0)).cast("bigint").alias("row_count")
    )


def start_preview(
    stream: DataFrame, name: str, rows: int = 20, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Show the first ``rows`` rows of a running stream as the table ``name``.

    The preview keeps at most ``rows`` rows in the driver's memory, so it is
    safe on any stream; query it with ``spark.table(name)`` while it runs.
    """
    writer = stream.limit(rows).writeStream.format("memory").queryName(name).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
