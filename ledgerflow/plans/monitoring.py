"""Jobs that watch a table as it grows: running count, arrival stamps, preview."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.deposits import DEPOSIT_SCHEMA, FACT_TABLE
from ledgerflow.session import work_folder
from ledgerflow.sources.tables import read_folder_table_stream
from ledgerflow.streaming.runs import CATCH_UP, finish, stamp_arrival
from ledgerflow.streaming.state import read_running_count, start_preview, start_running_count

STAMPED_SCHEMA = DEPOSIT_SCHEMA + ", arrived_at timestamp"


def start_arrival_stamping(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
) -> StreamingQuery:
    """Append every row of ``stream`` to ``folder`` with the time it was read."""
    return (
        stamp_arrival(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(folder)
    )


def run_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the deposit table's rows as a stream until caught up; the final count."""
    work = work_folder(spark, "running-count")
    stream = read_folder_table_stream(spark, folder, FACT_TABLE)
    finish(start_running_count(stream, f"{work}/counts", f"{work}/checkpoint", CATCH_UP))
    return read_running_count(spark, f"{work}/counts")


def run_arrival_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp each deposit row with its read time; return the stamped rows."""
    work = work_folder(spark, "arrival-stamp")
    stream = read_folder_table_stream(spark, folder, FACT_TABLE)
    finish(start_arrival_stamping(stream, f"{work}/stamped", f"{work}/checkpoint"))
    return spark.read.schema(STAMPED_SCHEMA).parquet(f"{work}/stamped")


def stream_sql(spark: SparkSession, stream: DataFrame, view: str, query: str) -> DataFrame:
    """Register a stream as a session view and run SQL over it (a new stream)."""
    stream.createOrReplaceTempView(view)
    return spark.sql(query)


def run_stream_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Preview the first rows of the deposit table read as a stream, through SQL."""
    name = work_folder(spark, "preview").rsplit("/", 1)[-1].replace("-", "_")
    source = f"{name}_deposits"
    stream = stream_sql(
        spark,
        read_folder_table_stream(spark, folder, FACT_TABLE),
        source,
        f"SELECT * FROM {source}",
    )
    finish(start_preview(stream, name, rows, CATCH_UP))
    return spark.table(name)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM td_dep_mast"
