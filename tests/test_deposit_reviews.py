"""Holdings, maturities, key repair, customer history, store days and index checks against SQL or Python."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import customer_history, holdings, key_repair, messaging, store_days
from ledgerflow.plans.deposits import TABLE_SCHEMAS, load_deposit_tables
from ledgerflow.plans.indexing import RECORD_SCHEMA
from ledgerflow.session import work_folder
from ledgerflow.sources.index import SearchIndex, append_batch
from ledgerflow.sources.tables import read_folder_table, table_path
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.runs import finish
from tests.compare import assert_same_bag


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_batch_reviews_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_bag(holdings.run_maturity_ladder(spark, folder), folder, holdings.MATURITY_LADDER_SQL)
    assert_same_bag(holdings.run_customer_holdings(spark, folder), folder, holdings.CUSTOMER_HOLDINGS_SQL)
    assert_same_bag(key_repair.run_key_repair(spark, folder), folder, key_repair.KEY_REPAIR_SQL)


def test_dates_as_written(spark):
    texts = ["02-29-2024", " 2/9/2024 ", "2024-2-9", "02-30-2024", "2-9-24", "2/9-2024", "00-01-2024", "01-01-0000", "02-09-2024\n", "", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    found = rows.select("i", holdings.written_date(F.col("text")).cast("string").alias("day")).orderBy("i").collect()
    assert [r.day for r in found] == ["2024-02-29", "2024-02-09", "2024-02-09", *[None] * 8]


def test_repaired_keys_stay_and_are_listed(spark, small):
    path = work_folder(spark, "replacements-test")
    repaired = key_repair.run_key_repair(spark, small, path)
    listed = spark.read.parquet(path)
    assert listed.count() > 0
    tables = load_deposit_tables(spark, small)
    tables.deposits = repaired
    assert key_repair.key_replacements(tables).count() == 0


def test_customer_history_of_shuffled_parts(spark, odd):
    work = work_folder(spark, "history-test")
    schema = TABLE_SCHEMAS[customer_history.CUSTOMER_TABLE]
    feed = read_folder_table(spark, odd, "ci_custmast_feed").select(*spark.createDataFrame([], schema).columns)
    index = SearchIndex.offline(f"{work}/index")
    for part in (2, 0, 1, 2):
        rows = feed.where(F.pmod(F.xxhash64(*feed.columns), F.lit(3)) == part)
        rows.write.mode("append").parquet(table_path(f"{work}/tables", customer_history.CUSTOMER_TABLE))
        finish(customer_history.start_customer_history(spark, f"{work}/tables", index, f"{work}/checkpoint"))
    assert_same_bag(customer_history.read_customer_history(spark, index), odd, customer_history.CUSTOMER_HISTORY_SQL)


def test_store_days_of_late_and_repeated_records(spark, odd):
    work = work_folder(spark, "store-days-test")
    read_folder_table(spark, odd, "topic_records").repartition(4).write.parquet(f"{work}/topic")
    index = SearchIndex.offline(f"{work}/index")
    topic = Topic.offline(messaging.INVOICES_TOPIC, f"{work}/topic")
    finish(store_days.start_store_days(spark, topic, index, f"{work}/checkpoint", max_files_per_trigger=1))
    days = collections.defaultdict(list)
    for r in messaging.run_invoice_parse(spark, odd).collect():
        days[r.store, r.sale_time.date()].append(r)
    expected = {
        (*key, len({r.invoice_no for r in rows}), len({r.terminal for r in rows}), min(r.sale_time for r in rows), max(r.sale_time for r in rows))
        for key, rows in days.items()
    }
    found = store_days.read_store_days(spark, index).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0
