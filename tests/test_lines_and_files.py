"""Line numbering, CSV loading rules, inventory and positional insert."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from ledgerflow.operators.lines import numbered_lines, row_positions
from ledgerflow.plans import files
from ledgerflow.plans.deposits import DEPOSIT_SCHEMA
from ledgerflow.sources.tables import register_catalog_table


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_numbered_lines_match_python(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-lines-")
    texts = {"a.csv": "h\n1\n\n3\n", "b.csv": "".join(f"line {i}\n" for i in range(5000))}
    for name, text in texts.items():
        _write(folder, name, text)
    got = {(r.file_name, r.line_no): r.line for r in numbered_lines(spark, folder).collect()}
    want = {
        (name, i + 1): line for name, text in texts.items() for i, line in enumerate(text.split("\n")[:-1])
    }
    assert got == want


def test_row_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000, numPartitions=7)
    got = [(r.id, r.position) for r in row_positions(df).collect()]
    assert sorted(p for _, p in got) == list(range(1, 1001))
    assert all(p == i + 1 for i, p in got)


def test_rows_are_numbered_without_a_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = row_positions(spark.range(0, 1000, numPartitions=7))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_csv_load_rules(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-load-")
    csv_folder = os.path.join(folder, "csv")
    os.makedirs(csv_folder)
    header = "cod_acct_no,bal_principal,rat_dep_int,rat_prod_var,rat_dep_int_var,cod_dep_no,dat_dep_date,dat_maturity,bal_principal_ytd,CTR_DEP_TERM,cod_cust,cod_prod,cod_ccy,cod_cc_brn,cod_dep_stat"
    # Deposit lines made up for the test: a good one, odd fields, and rejects.
    lines = [
        header,
        "4000000000000001,10.50,1,2,3,5,1/2/2024,01-02-2025,5.25,12,7,P1,C1,0001,ACTV",
        "",
        '4000000000000002,abc,1,2,3,6,"2/2, 2024",x, 1.00,12,7,P1 ,C1,1,NEW,extra',
        "4.00000000000000e+15,1.00,1,2,3,7,d,m,1.00,12,7,P1,C1,0001,ACTV",
        "4000000000000003,1.001,1,2,3",
        "4000000000000004,1.00,1,2,3",
    ]
    _write(csv_folder, "deposits.csv", "\n".join(lines) + "\n")
    table = os.path.join(folder, "td_dep_mast.parquet")
    quarantine = os.path.join(folder, "quarantine")
    spark.createDataFrame([], DEPOSIT_SCHEMA).write.parquet(table)
    accepted, rejected = files.load_deposit_csv(spark, csv_folder, table, quarantine)
    assert (accepted, rejected) == (2, 3)
    rows = {r.cod_acct_no: r for r in spark.read.parquet(table).collect()}
    first = rows[4000000000000001]
    assert first.bal_principal == Decimal("10.50") and first.cod_cc_brn == "0001" and first.time is not None
    second = rows[4000000000000002]
    assert second.bal_principal is None and second.dat_dep_date == "2/2, 2024"
    assert second.bal_principal_ytd is None and second.cod_prod == "P1 " and second.cod_cc_brn == "1"
    bad = sorted(r.line_no for r in spark.read.parquet(quarantine).collect())
    assert bad == [5, 6, 7]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_text_is_kept_exactly(spark, line_end):
    """Lines made up for the test: carriage return in a text, empty and quoted texts, a far column."""
    fillers = [f"x{i}" for i in range(70)]
    header = ["cod_acct_no", "cod_dep_no", "cod_prod", "cod_ccy", *fillers, "cod_dep_stat"]
    values = ["1", "2", "a\rb", "", *fillers, '"say ""hi"", ok"']
    lines = [(1, ",".join(header)), (2, ",".join(values)), (3, "1,3")]
    returns = line_end.removesuffix("\n")
    rows = [("f", "f", number, line + returns) for number, line in lines]
    target = StructType.fromDDL("cod_acct_no bigint, cod_dep_no bigint, cod_prod string, cod_ccy string, cod_dep_stat string")
    frame = spark.createDataFrame(rows, "path string, file_name string, line_no bigint, line string")
    got = {r.cod_dep_no: tuple(r)[5:8] for r in files.classify_deposit_lines(frame, target).collect()}
    assert got == {2: ("a\rb", "", 'say "hi", ok'), 3: (None, None, None)}


def test_exported_line_breaks_read_back(spark):
    folder = f"{tempfile.mkdtemp(prefix='ledgerflow-export-')}/out"
    rows = [("a\r\nb",), ("c\rd",), ("e\nf",), ("",), (None,)]
    files.export_csv(spark.createDataFrame(rows, "t string").selectExpr("1 as n", "t"), folder)
    got = files.read_exported_csv(spark, folder, "n int, t string").collect()
    assert {r.t for r in got} == {t for (t,) in rows}


def test_large_exports_are_read_by_several_tasks(spark):
    """A file with quoted line breaks can't be split, so a task's rows go to more than one."""
    folder = tempfile.mkdtemp(prefix="ledgerflow-export-")
    files.export_csv(spark.range(1_000_001).coalesce(1), f"{folder}/out")
    assert len([name for name in os.listdir(f"{folder}/out") if name.startswith("part-")]) == 2
    assert files.read_exported_csv(spark, f"{folder}/out", "id long").distinct().count() == 1_000_001


def test_export_fails_if_folder_exists(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-export-")
    with pytest.raises(Exception):
        files.export_csv(spark.range(3), folder)


def test_file_inventory_lists_files_at_any_depth(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-inventory-")
    os.makedirs(os.path.join(folder, "sub"))
    _write(folder, "a.txt", "abc")
    _write(os.path.join(folder, "sub"), "b.txt", "héllo\n")
    for name in ("empty", "_marker", ".hidden"):
        _write(folder, name, "")
    got = {(r.name, r.length) for r in files.file_inventory(spark, folder).collect()}
    assert got == {("a.txt", 3), ("b.txt", 7), ("empty", 0), ("_marker", 0), (".hidden", 0)}


def test_insert_values_by_position_and_lossless(spark):
    folder = tempfile.mkdtemp(prefix="ledgerflow-insert-")
    table_path = os.path.join(folder, "deposits")
    spark.createDataFrame([], DEPOSIT_SCHEMA).write.parquet(table_path)
    register_catalog_table(spark, "deposits_insert_test", table_path)
    values = (4000000000000999, Decimal("1500.00"), 6, 1, 0, 1, "2/14/2024", "02-14-2025",
              Decimal("1500.00"), 12, 1001, "TD100", "QQQ", "0011", "NEW")
    files.insert_values(spark, "deposits_insert_test", values)
    row = spark.table("deposits_insert_test").first()
    assert tuple(row)[:15] == values and row.time is not None
    with pytest.raises(ValueError):
        files.insert_values(spark, "deposits_insert_test", values[:1] + (Decimal("1.005"),))
    assert spark.table("deposits_insert_test").count() == 1
