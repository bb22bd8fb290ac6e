"""Helpers shared by the text jobs: written intermediates and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import work_folder

# Size of a filter of hashes: 2**26 bits, 8 MB, at any input size.
FILTER_BITS = 1 << 26
# Into how many buckets of keys a group is dealt before it is sampled.
SAMPLE_BUCKETS = 64


def keep(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    The result no longer depends on the work that made it, so a lost executor
    costs a read and not a recomputation, and Spark knows its size when it
    plans the joins that follow.
    """
    spark = rows.sparkSession
    path = work_folder(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def running_starts(
    rows: DataFrame,
    group: Sequence[str],
    bucket: str,
    order: Sequence[str],
    amounts: dict[str, str],
) -> DataFrame:
    """Add, for each ``{name: amount}``, the sum of ``amount`` over earlier rows.

    Rows of one ``group`` are ordered by ``bucket``, then by ``order``. Each
    bucket is summed on its own, and only one row per bucket takes part in the
    sum across buckets, so no task reads more than a bucket. ``group`` and
    ``bucket`` must not hold NULLs.
    """
    keys = [*group, bucket]
    totals = rows.groupBy(*keys).agg(
        *(F.sum(amount).alias(f"{name}_in_bucket") for name, amount in amounts.items())
    )
    across = Window.partitionBy(*group).orderBy(bucket)
    before = totals.select(
        *keys,
        *(
            (F.sum(f"{name}_in_bucket").over(across) - F.col(f"{name}_in_bucket")).alias(f"{name}_before")
            for name in amounts
        ),
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.join(before, keys).withColumns(
        {
            name: F.col(f"{name}_before") + F.sum(amount).over(within) - F.col(amount)
            for name, amount in amounts.items()
        }
    )
    return summed.drop(*(f"{name}_before" for name in amounts))


def sample_by(rows: DataFrame, group: str, size: int, key: str = "doc_id") -> DataFrame:
    """At most ``size`` rows of each ``group``: those with the smallest key hashes.

    The choice depends on the keys alone, so reruns agree. Each group is first cut
    to ``size`` rows in each of ``SAMPLE_BUCKETS`` buckets of keys, so the task that
    ranks what is left reads a bounded number of rows at any input size.
    """
    order = [F.xxhash64(key), F.col(key)]
    bucket = F.pmod(F.hash(key), F.lit(SAMPLE_BUCKETS))
    for parts in ([F.col(group), bucket], [F.col(group)]):
        place = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
        rows = rows.withColumn("__place", place).where(F.col("__place") <= size).drop("__place")
    return rows


def hash_filter(rows: DataFrame, value: Column) -> DataFrame:
    """A bitmap of the hashes of ``value`` in ``rows``, for :func:`where_in_filter`.

    It has at most ``FILTER_BITS`` / 32768 rows of 4 KB, so it can be broadcast.
    """
    slot = F.pmod(F.xxhash64(value), F.lit(FILTER_BITS)) + 1
    return (
        rows.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )


def where_in_filter(rows: DataFrame, value: Column, bitmap: DataFrame, inside: bool = True) -> DataFrame:
    """The rows whose ``value`` may be in the bitmap, or those where it can't be.

    None that is in it is missed; a few others pass, and the more the fuller the
    bitmap is. It keeps rows out of a shuffle that needs only those that match.
    """
    slot = F.pmod(F.xxhash64(value), F.lit(FILTER_BITS)) + 1
    packed = rows.select(F.struct("*").alias("row"), slot.alias("slot"))
    bit = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (
        packed.join(F.broadcast(bitmap), F.bitmap_bucket_number("slot") == F.col("bucket"), "left")
        .where(found if inside else ~found)
        .select("row.*")
    )


def without_ids(rows: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` but for those whose ``key`` is in ``dropped``, a written table of keys.

    Only rows that a bitmap of the dropped keys can't clear take part in a join, so
    most texts stay where they are. Rows with a NULL key stay.
    """
    bitmap = hash_filter(dropped, F.col(key))
    suspects = where_in_filter(rows, F.col(key), bitmap)
    return where_in_filter(rows, F.col(key), bitmap, inside=False).unionByName(suspects.join(dropped, key, "left_anti").select(rows.columns))
