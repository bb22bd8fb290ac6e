"""Numbering the lines of text files without funnelling a file through one task.

Spark reads a large file as several splits, each in its own task and in file
order. ``monotonically_increasing_id`` numbers the rows of a task
consecutively, so within one split the line position is the row's id minus the
split's first id. A small aggregate - one row per split - gives each split's
line count; a running sum over the splits of a file, ordered by their byte
offset, gives each split's first line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Every line of every file under ``folder`` as (path, file_name, line_no, line).

    ``line_no`` starts at 1 in each file and counts empty lines too. Lines end
    with a line feed; a carriage return is text.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    raw = reader.text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    splits = raw.groupBy("path", "split_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    numbered = raw.join(splits.drop("lines"), ["path", "split_start"])
    return numbered.select(
        "path",
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )


def row_positions(df: DataFrame, column: str = "position") -> DataFrame:
    """Add 1-based positions in the frame's current order (partition by partition).

    Used to split a table into its first and later rows in file order without
    sorting it or moving it into one task.
    """
    tagged = df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__rid", F.monotonically_increasing_id()
    )
    parts = tagged.groupBy("__pid").agg(
        F.min("__rid").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    # One row per partition, so the rows themselves stay where they are.
    positioned = tagged.join(F.broadcast(parts.drop("__n")), "__pid").withColumn(
        column, F.col("__before") + F.col("__rid") - F.col("__first") + 1
    )
    return positioned.drop("__pid", "__rid", "__first", "__before")
