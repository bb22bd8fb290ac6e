"""What live indexes keep on disk, over small tables made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import indexing
from ledgerflow.plans.deposits import FACT_TABLE, stream_deposit_tables
from ledgerflow.sources.index import SearchIndex, append_batch, read_documents
from ledgerflow.sources.tables import read_folder_table
from ledgerflow.streaming.arrivals import Arrivals, tagged_rows
from ledgerflow.streaming.runs import finish


@pytest.mark.parametrize("start", [indexing.start_inner_index, indexing.start_min_age_index, indexing.start_late_dropping_index])
def test_live_indexes_keep_each_row_once(spark, small, start):
    """Deposits are kept in one table, not in a join's state for each lookup."""
    work = tempfile.mkdtemp(prefix="ledgerflow-arrivals-")
    finish(start(stream_deposit_tables(spark, small), SearchIndex.offline(f"{work}/index"), f"{work}/checkpoint"))
    assert not os.path.exists(f"{work}/checkpoint/state")
    kept = spark.read.parquet(f"{work}/checkpoint-arrived/rows/input=deposits")
    assert kept.count() == read_folder_table(spark, small, FACT_TABLE).count()


def test_index_files_are_compressed_and_named_batches_taken_once(spark):
    index = SearchIndex.offline(tempfile.mkdtemp(prefix="ledgerflow-index-"))
    documents = spark.range(20_000).select("id", F.lit("the same branch name").alias("nam_branch"))
    for _ in range(2):
        append_batch(documents, index, "first")
    assert read_documents(spark, index, "id long, nam_branch string").count() == 20_000
    size = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(index.resource) for name in names)
    assert size < 20_000 * 10


@pytest.mark.parametrize(("start", "time"), [(indexing.start_inner_index, []), (indexing.start_late_dropping_index, ["time"])])
def test_live_indexes_keep_only_columns_that_their_joins_read(spark, small, start, time):
    work = tempfile.mkdtemp(prefix="ledgerflow-arrivals-")
    finish(start(stream_deposit_tables(spark, small), SearchIndex.offline(f"{work}/index"), f"{work}/checkpoint"))
    kept = spark.read.parquet(f"{work}/checkpoint-arrived/rows/input=customer")
    assert kept.select("customer_row.*").columns == ["cod_cust_id", *time]


def test_clocks_of_all_inputs_are_read_in_one_scan(spark):
    names, work = ["a", "b", "c", "d", "e", "f", "g", "h"], tempfile.mkdtemp(prefix="ledgerflow-arrivals-")
    for batch_id in range(2):
        inputs = {name: spark.range(place + 1) for place, name in enumerate(names)}
        rows = tagged_rows(inputs, clock=F.timestamp_millis(F.col("id") + 10 * batch_id)).coalesce(1)
        arrived = Arrivals.of(spark, rows, work, batch_id)
        arrived.add(rows)
    spark.sparkContext.setJobGroup("clocks", "clocks of all inputs")
    try:
        assert arrived.newest(names) == (0, 10_000)
        tracker = spark.sparkContext.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup("clocks") for s in tracker.getJobInfo(job).stageIds}
        found = [info for stage in stages if (info := tracker.getStageInfo(stage))]
        # Small files share tasks, but only within a scan.
        assert max(info.numTasks for info in found) < 2 * len(names)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert arrived.spans() == dict.fromkeys(names, (0, 1))


def test_joins_of_live_indexes_do_not_sort_deposits_for_lookups_that_fit_in_memory(spark, small, monkeypatch):
    plans, append = [], indexing.append_batch

    def append_and_note(found, *args):
        append(found, *args)
        found.collect()
        plans.append(found._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(indexing, "append_batch", append_and_note)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        work = tempfile.mkdtemp(prefix="ledgerflow-arrivals-")
        finish(indexing.start_inner_index(stream_deposit_tables(spark, small), SearchIndex.offline(f"{work}/index"), f"{work}/checkpoint"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 1
    final = plans[0].partition("== Initial Plan ==")[0]
    assert "ShuffledHashJoin" in final and "SortMergeJoin" not in final
