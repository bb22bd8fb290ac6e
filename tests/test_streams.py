"""Streaming jobs run to completion on small inputs, including stop and restart."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerflow.plans import indexing, messaging, monitoring
from ledgerflow.plans.deposits import ALL_TABLES, DEPOSIT_SCHEMA, stream_deposit_tables
from ledgerflow.sources.index import SearchIndex, append_batch, append_stream, read_documents, replace_contents
from ledgerflow.sources.tables import read_folder_table, read_table_stream, table_path
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.batches import read_batches, write_batch_once
from ledgerflow.streaming.runs import finish
from ledgerflow.streaming.state import read_running_count, start_running_count
from tests.compare import assert_same_bag, bag


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerflow-stream-")


def test_mirror_resumes_without_loss_or_duplicates(spark, odd):
    work = _scratch()
    table = os.path.join(work, "td_dep_mast.parquet")
    source = read_folder_table(spark, odd, "td_dep_mast")
    first, rest = source.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(table)
    index = SearchIndex.offline(os.path.join(work, "index"))
    checkpoint = os.path.join(work, "checkpoint")
    finish(indexing.start_table_mirror(read_table_stream(spark, table), index, checkpoint))
    rest.write.mode("append").parquet(table)
    finish(indexing.start_table_mirror(read_table_stream(spark, table), index, checkpoint))
    finish(indexing.start_table_mirror(read_table_stream(spark, table), index, checkpoint))
    got = bag(tuple(r) for r in read_documents(spark, index, DEPOSIT_SCHEMA).collect())
    want = bag(tuple(r) for r in source.collect())
    assert got == want


def test_running_count_counts_every_row(spark, odd):
    assert monitoring.run_running_count(spark, odd).first().row_count == read_folder_table(
        spark, odd, "td_dep_mast"
    ).count()


def test_running_count_of_empty_table_is_zero(spark):
    work = _scratch()
    table = os.path.join(work, "empty")
    spark.createDataFrame([], DEPOSIT_SCHEMA).write.parquet(table)
    stream = read_table_stream(spark, table)
    finish(start_running_count(stream, os.path.join(work, "counts"), os.path.join(work, "cp"), {"availableNow": True}))
    assert read_running_count(spark, os.path.join(work, "counts")).first().row_count == 0


def test_arrival_stamps(spark, odd):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    stamped = monitoring.run_arrival_stamp(spark, odd)
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    rows = stamped.collect()
    assert all(before <= r.arrived_at <= after for r in rows)
    table = read_folder_table(spark, odd, "td_dep_mast")
    assert bag(tuple(r)[:-1] for r in rows) == bag(tuple(r) for r in table.collect())


def _expected_invoices(records):
    seen, out = set(), collections.Counter()
    for r in records:
        if r.topic != "pos_invoices" or (r.partition, r.offset) in seen:
            continue
        seen.add((r.partition, r.offset))
        if r.value is None:
            continue
        try:
            text = bytes(r.value).decode("utf-8")
        except UnicodeDecodeError:
            continue
        parts = [p.strip(" ") for p in text.split(",")]
        if len(parts) != 4 or not all(parts[2:]):
            continue
        if not (parts[0].isascii() and parts[0].isdigit() and parts[1].isascii() and parts[1].isdigit()):
            continue
        invoice, millis = int(parts[0]), int(parts[1])
        if invoice >= 2**63 or millis > (2**63 - 1) // 1000:
            continue
        sale = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)
        out[(r.partition, r.offset, invoice, sale, parts[2], parts[3], r.timestamp)] += 1
    return out


def test_invoice_parse_matches_python(spark, odd):
    records = read_folder_table(spark, odd, "topic_records").collect()
    got = bag(tuple(r) for r in messaging.run_invoice_parse(spark, odd).collect())
    assert got == _expected_invoices(records)


def test_topic_archive_decodes_like_python(spark, odd):
    records = read_folder_table(spark, odd, "topic_records").where(F.col("topic") == "deposit_notices")
    want = collections.Counter(
        (
            None if r.key is None else bytes(r.key).decode("utf-8", "replace"),
            None if r.value is None else bytes(r.value).decode("utf-8", "replace"),
        )
        for r in records.collect()
    )
    got = collections.Counter(tuple(r) for r in messaging.run_topic_archive(spark, odd).collect())
    assert got == want


def test_keyed_messages_round_trip(spark, odd):
    import json
    from decimal import Decimal

    messages = messaging.run_publish_keyed(spark, odd).collect()
    table = read_folder_table(spark, odd, "td_dep_mast").collect()
    assert len(messages) == len(table)
    decoded = collections.Counter()
    for m in messages:
        obj = json.loads(bytes(m.value).decode("utf-8"), parse_float=Decimal)
        assert bytes(m.key).decode("utf-8") == str(obj["cod_acct_no"])
        decoded[tuple(obj.get(c) for c in ("cod_acct_no", "cod_dep_no", "dat_dep_date", "cod_prod"))] += 1
    want = collections.Counter((r.cod_acct_no, r.cod_dep_no, r.dat_dep_date, r.cod_prod) for r in table)
    assert decoded == want


def _split_copy(spark, source, target, parts):
    """Copy each table into ``parts`` files, in an arbitrary row order."""

    for name in ALL_TABLES:
        frame = read_folder_table(spark, source, name)
        frame.repartition(parts).write.parquet(table_path(target, name))


def _split_by_time(spark, source, target, cuts):
    """Copy each table as appends of consecutive time ranges, oldest first.

    Rows then arrive in time order, as the tables grow, so a deposit need not
    wait for lookup rows.
    """

    bounds = [dt.datetime(1900, 1, 1), *cuts, dt.datetime(2200, 1, 1)]
    for name in ALL_TABLES:
        frame = read_folder_table(spark, source, name)
        for low, high in zip(bounds, bounds[1:]):
            part = frame.where((F.col("time") >= low) & (F.col("time") < high))
            part.coalesce(1).write.mode("append").parquet(table_path(target, name))


HEARTBEAT_NUMBER = -(2**63)


def _append_heartbeats(spark, tables):
    """One far-future row per table, with keys that match nothing (made up for the test)."""
    from pyspark.sql.types import LongType, StringType, TimestampType

    for name in ALL_TABLES:
        path = table_path(tables, name)
        schema = spark.read.parquet(path).schema
        values = []
        for field in schema.fields:
            if field.name == "cod_acct_no" and isinstance(field.dataType, StringType):
                values.append(str(HEARTBEAT_NUMBER + 1))
            elif isinstance(field.dataType, StringType):
                values.append("\u0000heartbeat\u0000")
            elif isinstance(field.dataType, LongType):
                values.append(HEARTBEAT_NUMBER)
            elif isinstance(field.dataType, TimestampType):
                values.append(dt.datetime(2100, 1, 1))
            else:
                values.append(None)
        spark.createDataFrame([tuple(values)], schema).write.mode("append").parquet(path)


def test_id_index_replay_leaves_same_contents(spark, odd):
    """Running the id-keyed job again into the same index changes nothing."""
    work = _scratch()
    index = SearchIndex.offline(os.path.join(work, "index"))
    for attempt in range(2):
        tables = stream_deposit_tables(spark, odd, lookups_as_streams=False)
        finish(indexing.start_id_index(tables, index, os.path.join(work, f"checkpoint-{attempt}")))
        docs = read_documents(spark, index, indexing.ID_RECORD_SCHEMA, id_column="doc_id")
        if attempt == 0:
            first = bag(tuple(r) for r in docs.collect())
    assert bag(tuple(r) for r in docs.collect()) == first
    assert max(first.values()) == 1


def test_late_and_repeated_invoices(spark):
    """Records made up for the test arrive days late, twice, or malformed."""
    folder = tempfile.mkdtemp(prefix="ledgerflow-invoices-")
    start = dt.datetime(2024, 3, 10)
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"

    def run(records):
        rows = [(None, value, "pos_invoices", part, offset, start - dt.timedelta(days=days), 0) for part, offset, value, days in records]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        topic = Topic.offline("pos_invoices", f"{folder}/topic")
        finish(messaging.start_invoice_parse(spark, topic, f"{folder}/good", f"{folder}/bad", f"{folder}/checkpoint"))

    run([(0, 1, b"7,1000,shop,till", 0), (0, 2, b"", 0), (0, 3, b"7,12\n,shop,till", 0), (0, 4, b"7,1000, ,till", 0)])
    run([(1, 1, b"8,253402300800000,shop,till", 3), (0, 1, b"7,1000,shop,till", 5), (0, 2, b"", 0), (1, 2, b"a,b", 4)])
    good = read_batches(spark, f"{folder}/good", messaging.INVOICE_SCHEMA).select("partition", "offset", "invoice_no")
    bad = read_batches(spark, f"{folder}/bad", messaging.QUARANTINE_SCHEMA).select("partition", "offset", "reason")
    assert sorted(tuple(r) for r in good.collect()) == [(0, 1, 7), (1, 1, 8)]
    assert sorted(tuple(r) for r in bad.collect()) == [(0, 2, "empty"), (0, 3, "time"), (0, 4, "store"), (1, 2, "fields")]


def test_failed_attempts_do_not_count(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-batches-")
    spark.range(1).write.parquet(f"{folder}/batch_id=0/failed")
    os.remove(f"{folder}/batch_id=0/failed/_SUCCESS")
    assert write_batch_once(spark.range(1), folder, 0)
    assert not write_batch_once(spark.range(1), folder, 0)
    assert read_batches(spark, folder, "id long").count() == 1


def test_index_keeps_its_documents_during_a_rebuild(spark):
    work = _scratch()
    index = SearchIndex.offline(os.path.join(work, "index"))
    append_batch(spark.range(5), index)
    replace_contents(spark.range(3), index)
    os.makedirs(os.path.join(work, "index", "generation=" + "9" * 20, "contents"))
    assert read_documents(spark, index, "id long").count() == 3


def test_batch_append_after_a_stream_is_read_back(spark):
    work = _scratch()
    index = SearchIndex.offline(os.path.join(work, "index"))
    spark.range(10).write.parquet(os.path.join(work, "table"))
    stream = read_table_stream(spark, os.path.join(work, "table"))
    finish(append_stream(stream, index, os.path.join(work, "checkpoint"), trigger={"availableNow": True}))
    append_batch(spark.range(10, 15), index)
    assert sorted(row.id for row in read_documents(spark, index, "id long").collect()) == list(range(15))


def test_documents_of_one_file_are_read_by_several_tasks(spark):
    index = SearchIndex.offline(f"{tempfile.mkdtemp(prefix='ledgerflow-index-')}/index")
    append_batch(spark.range(100_000).coalesce(1), index)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "50k")
    try:
        documents = read_documents(spark, index, "id long")
        assert documents.rdd.getNumPartitions() > 1 and documents.distinct().count() == 100_000
    finally:
        spark.conf.set(size, before)
