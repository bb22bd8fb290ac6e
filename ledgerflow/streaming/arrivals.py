"""Rows of several streams, kept as tables that later micro-batches join.

A join of streams must remember rows until their partners arrive. Here they are kept
as Parquet files in the order of their arrival, one folder for each input, and every
micro-batch joins them as ordinary tables: compressed, read by column, and with joins
that Spark plans by the sizes it finds. The rows of a micro-batch carry its number, so
one that comes again after a failure meets the same rows as before.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.sources.paths import children
from ledgerflow.streaming.batches import append_batch_once

# Rows of this input count as arrivals at every other one.
HEARTBEAT = "heartbeat"


def tagged_rows(inputs: Mapping[str, DataFrame], clock: Column | None = None) -> DataFrame:
    """One stream of all rows, with their input's name and ``clock``, by default their arrival."""
    clock = F.current_timestamp() if clock is None else clock
    parts = [
        rows.select(F.lit(name).alias("input"), clock.alias("clock"), F.struct("*").alias(f"{name}_row"))
        for name, rows in inputs.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


@dataclass(frozen=True)
class Arrivals:
    """The rows that arrived up to the micro-batch ``batch_id``, below ``folder``."""

    spark: SparkSession
    folder: str
    batch_id: int
    schema: StructType

    @classmethod
    def of(cls, spark: SparkSession, batch: DataFrame, folder: str, batch_id: int) -> "Arrivals":
        return cls(spark, folder.rstrip("/"), batch_id, StructType([*batch.schema.fields, StructField("batch", LongType())]))

    def add(self, batch: DataFrame) -> None:
        """Keep the micro-batch's rows; once, however often it comes."""
        settings = batch.sparkSession.conf
        # Each task holds rows of few inputs, which can be written without sorting them first.
        settings.set("spark.sql.maxConcurrentOutputFileWriters", "16")
        settings.set("spark.sql.parquet.compression.codec", "zstd")
        # Parquet's older type for times takes more space and can't be filtered by range.
        settings.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        numbered = batch.withColumn("batch", F.lit(self.batch_id).cast("bigint"))
        append_batch_once(numbered, f"{self.folder}/rows", f"{self.folder}/staging", self.batch_id, partition_by="input")

    def table(self, name: str) -> DataFrame:
        """``clock``, ``batch`` and the row of everything that arrived at one input."""
        columns = StructType([field for field in self.schema if field.name in ("clock", "batch", f"{name}_row")])
        if f"input={name}" not in children(self.spark, f"{self.folder}/rows"):
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(f"{self.folder}/rows/input={name}")

    def rows(self, name: str, condition: Column | str = "true") -> DataFrame:
        """The rows of one input whose ``clock`` and ``batch`` meet ``condition``."""
        return self.table(name).where(condition).select(f"{name}_row.*")

    def spans(self) -> dict[str, tuple[int, int]]:
        """The first and the last micro-batch with rows of each input that has any."""
        found = self._by_input(F.min("batch").alias("first"), F.max("batch").alias("last"))
        return {row.input: (row.first, row.last) for row in found}

    def newest(self, inputs: list[str]) -> tuple[int | None, int | None]:
        """The clock of the input that lags most, before this micro-batch and with it.

        In microseconds, cut to whole milliseconds; None while an input has no row.
        """
        micros = F.unix_micros("clock")
        before = F.max(F.when(F.col("batch") < self.batch_id, micros)).alias("before")
        found = {row.input: row for row in self._by_input(before, F.max(micros).alias("now"))}

        def slowest(moment: str) -> int | None:
            beat = getattr(found.get(HEARTBEAT), moment, None)
            clocks = [getattr(found.get(name), moment, None) for name in inputs]
            clocks = [max((c for c in (clock, beat) if c is not None), default=None) for clock in clocks]
            return None if None in clocks else min(clocks) // 1000 * 1000

        return slowest("before"), slowest("now")

    def _by_input(self, *figures: Column) -> list:
        """Figures of each input, found in one scan of the small columns that all inputs have."""
        if not children(self.spark, f"{self.folder}/rows"):
            return []
        columns = StructType([field for field in self.schema if field.name in ("input", "clock", "batch")])
        return self.spark.read.schema(columns).parquet(f"{self.folder}/rows").groupBy("input").agg(*figures).collect()
