"""Loading deposit messages that are delivered repeatedly, and ranges of taken offsets."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import topic_load
from ledgerflow.plans.deposits import DEPOSIT_SCHEMA
from ledgerflow.plans.messaging import keyed_messages
from ledgerflow.session import work_folder
from ledgerflow.sources.topics import RECORD_SCHEMA, Topic
from ledgerflow.streaming import offsets
from ledgerflow.streaming.batches import read_batches
from ledgerflow.streaming.runs import finish


def test_ranges_equal_a_set_of_offsets(spark):
    draw = random.Random(1)
    taken, known = spark.createDataFrame([], offsets.TAKEN_SCHEMA), set()
    for _ in range(3):
        rows = [(draw.randrange(2), draw.randrange(40)) for _ in range(15)]
        batch = spark.createDataFrame(rows, "partition int, offset long")
        fresh = offsets.not_taken(batch, taken).collect()
        assert collections.Counter(map(tuple, fresh)) == collections.Counter(set(rows) - known)
        known |= set(rows)
        ranges = offsets.merged_ranges(taken, batch).collect()
        assert {(r.partition, at) for r in ranges for at in range(r.low, r.high + 1)} == known
        assert len(ranges) == len({(p, o) for p, o in known if (p, o - 1) not in known})
        taken = spark.createDataFrame(ranges, offsets.TAKEN_SCHEMA)


def test_ranges_across_blocks_equal_a_set_of_offsets(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK_BITS", 2)
    taken = spark.createDataFrame([(0, -3, 9), (0, 11, 11), (1, 4, 7)], offsets.TAKEN_SCHEMA)
    known = {(0, at) for at in [*range(-3, 10), 11]} | {(1, at) for at in range(4, 8)}
    rows = [(partition, at) for partition in range(3) for at in range(-6, 16)]
    batch = spark.createDataFrame(rows * 2, "partition int, offset long")
    assert collections.Counter(map(tuple, offsets.not_taken(batch, taken).collect())) == collections.Counter(set(rows) - known)
    ranges = offsets.merged_ranges(taken, batch).collect()
    assert sorted(map(tuple, ranges)) == [(partition, -6, 15) for partition in range(3)]


def test_records_of_one_partition_are_spread_over_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        batch = spark.range(1_000_000).select(F.lit(0).alias("partition"), F.col("id").alias("offset"))
        fresh = offsets.not_taken(batch, spark.createDataFrame([(0, 0, 9)], offsets.TAKEN_SCHEMA))
        rows = [row["count"] for row in fresh.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(coalesce, before)
    assert sum(rows) == 999_990 and len(rows) > 1


def _records(spark, values, first=0):
    rows = [(None, value.encode() if isinstance(value, str) else value, "t", 0, first + i, None, 0) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_reasons_of_malformed_messages(spark):
    """The messages are made up for the test."""
    good = '{"cod_acct_no":1,"cod_dep_no":2,"time":"2024-03-01T00:00:00.000001Z"'
    values = {
        good + "}": None,
        good + ',"bal_principal":12.30,"other":[1]}': None,
        good + ',"bal_principal":12.345}': "amount",
        good + ',"bal_principal":"text"}': "object",
        good + ',"CTR_DEP_TERM":5000000000}': "object",
        f"[{good}}}]": "object",
        good: "object",
        good + "} and more": "object",
        '{"cod_acct_no":1,"cod_dep_no":2}': "missing",
        '{"cod_acct_no":1,"cod_dep_no":2,"time":null}': "missing",
        "": "object",
        "a notice": "object",
        b"\xff{}": "encoding",
        None: "object",
    }
    rows = topic_load.parse_deposit_messages(_records(spark, values)).orderBy("offset").collect()
    found = [r.reason for r in rows]
    assert found[:13] == list(values.values())[:13] and found[13] is not None
    assert str(rows[1].deposit.bal_principal) == "12.30" and rows[0].deposit.time.microsecond == 1


@pytest.mark.parametrize("fail_at", [None, "quarantine", "taken"])
def test_each_message_gives_one_row(spark, small, monkeypatch, fail_at):
    """Also after a failure between two of the steps of a micro-batch, and a restart."""
    work = work_folder(spark, "topic-load-test")
    deposits = spark.read.schema(DEPOSIT_SCHEMA).parquet(f"{small}/td_dep_mast.parquet").limit(300)
    messages = keyed_messages(deposits).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), (F.monotonically_increasing_id() * 2).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    messages.unionByName(_records(spark, ["a notice"], first=-5)).coalesce(1).write.parquet(f"{work}/topic")
    spark.read.parquet(f"{work}/topic").coalesce(1).write.mode("append").parquet(f"{work}/topic")

    def run():
        finish(
            topic_load.start_deposit_load(
                spark, Topic.offline("t", f"{work}/topic"), f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint",
                max_files_per_trigger=1,
            )
        )

    if fail_at:
        step = {"quarantine": "write_batch_once", "taken": "mark_taken"}[fail_at]
        with monkeypatch.context() as patch:
            patch.setattr(topic_load, step, lambda *_: 1 / 0)
            with pytest.raises(Exception):
                run()
    run()
    run()
    loaded = spark.read.schema(DEPOSIT_SCHEMA).parquet(f"{work}/table")
    assert collections.Counter(loaded.collect()) == collections.Counter(deposits.collect())
    set_aside = read_batches(spark, f"{work}/quarantine", topic_load.QUARANTINE_SCHEMA).collect()
    assert [(r.partition, r.offset, r.value, r.reason) for r in set_aside] == [(0, -5, "a notice", "object")]
