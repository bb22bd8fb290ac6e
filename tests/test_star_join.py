"""Edge cases of the star join, on rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.keys import account_number, account_number_exact_text
from ledgerflow.operators.enrich import Lookup, frequent_keys, star_join
from ledgerflow.plans.deposits import EXACT_TEXT_ACCOUNT, INTEGER_ACCOUNT, DepositTables, deposit_record

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
OLD = T0 - dt.timedelta(hours=1)

DEPOSIT = "cod_acct_no bigint, bal_principal decimal(18,2), rat_dep_int int, rat_prod_var int, rat_dep_int_var int, cod_dep_no bigint, dat_dep_date string, dat_maturity string, bal_principal_ytd decimal(18,2), CTR_DEP_TERM int, cod_cust bigint, cod_prod string, cod_ccy string, cod_cc_brn string, cod_dep_stat string, time timestamp"


def deposit(**change):
    row = dict(
        cod_acct_no=4000000000000001, bal_principal=None, rat_dep_int=41, rat_prod_var=20,
        rat_dep_int_var=9, cod_dep_no=1, dat_dep_date="5/19/2021", dat_maturity="05-19-2022",
        bal_principal_ytd=None, CTR_DEP_TERM=12, cod_cust=7, cod_prod="P1", cod_ccy="C1",
        cod_cc_brn="0001", cod_dep_stat="ACTV", time=T0,
    )
    row.update(change)
    return tuple(row.values())


def tables(spark, deposits=None, customers=None, holders=None, products=None, currencies=None,
           branches=None, statuses=None) -> DepositTables:
    return DepositTables(
        deposits=spark.createDataFrame(deposits or [deposit()], DEPOSIT),
        lookups={
            "customer": spark.createDataFrame(customers or [(7, "I", OLD)], "cod_cust_id bigint, cod_cust_type string, time timestamp"),
            "holder": spark.createDataFrame(holders or [("4000000000000001", 7, "OWN", OLD)], "cod_acct_no string, cod_cust_id bigint, cod_acct_cust_rel string, time timestamp"),
            "product": spark.createDataFrame(products or [("P1", "Term 12M", "TERM", OLD)], "cod_prod string, cod_prod_desc string, prod_type_desc string, time timestamp"),
            "currency": spark.createDataFrame(currencies or [("C1", "Crown", OLD)], "nam_ccy_short string, nam_currency string, time timestamp"),
            "branch": spark.createDataFrame(branches or [("0001", "Main", OLD)], "cod_cc_brn string, nam_branch string, time timestamp"),
            "status": spark.createDataFrame(statuses or [("ACTV", "Active", OLD)], "txt_acct_status string, txt_status_desc string, time timestamp"),
        },
    )


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_and_plain_join_agree(spark, how):
    deposits = [deposit(cod_dep_no=i, cod_cust=7 if i % 3 else None) for i in range(60)]
    customers = [(7, "I", OLD), (7, "C", OLD), (8, "I", OLD)]
    t = tables(spark, deposits=deposits, customers=customers)
    rule = INTEGER_ACCOUNT if how == "inner" else EXACT_TEXT_ACCOUNT
    plain = star_join(t.deposits, t.bound(rule), how=how)
    salted = star_join(t.deposits, t.bound(rule), how=how, salt_buckets={"customer": 5, "holder": 3, "status": 4})
    assert rows(deposit_record(plain)) == rows(deposit_record(salted))
    hot = {"customer": ["7"], "holder": [], "status": None}
    partly = star_join(t.deposits, t.bound(rule), how=how, salt_buckets={"customer": 5, "holder": 3, "status": 4}, hot_keys=hot)
    assert rows(deposit_record(plain)) == rows(deposit_record(partly))


def test_frequent_keys_are_found(spark):
    fact = spark.range(1000).selectExpr("if(id % 5 = 0, 7, id) as cod_cust", "if(id < 500, null, if(id < 995, 'A', 'B')) as stat")
    specs = [Lookup("customer", "cod_cust", "id"), Lookup("status", "stat", "id")]
    assert sorted(map(tuple, frequent_keys(fact, specs).collect())) == [("customer", "7"), ("status", "A")]
    assert frequent_keys(fact.where("cod_cust < 0"), specs).count() == 0


@pytest.fixture
def shuffling(spark):
    """A session that broadcasts nothing and calls small partitions skewed."""
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot", [7, None])
def test_hot_and_null_customers_are_split(shuffling, hot):
    numbers = shuffling.range(40_000, numPartitions=8)
    customer = F.when(F.col("id") % 4 > 0, F.lit(hot)).otherwise(F.col("id")).cast("long")
    fact = numbers.select("id", customer.alias("cod_cust"))
    customers = numbers.select(F.col("id").alias("cod_cust_id"))
    spec = Lookup("customer", "cod_cust", "cod_cust_id", ("cod_cust_id",))
    joined = star_join(fact, [(spec, customers)], how="left")
    assert "skew=true" in executed_plan(joined)
    assert joined.count() == 40_000


def test_key_readings(spark):
    df = spark.createDataFrame([(" 12 ",), ("12\t",), ("012",), ("1.5",), ("+12",), (None,)], "s string")
    got = df.select(account_number(df.s).alias("a"), account_number_exact_text(df.s).alias("b")).collect()
    assert [r.a for r in got] == [12, 12, 12, None, 12, None]
    assert [r.b for r in got] == [12, None, None, None, None, None]


def test_repeated_fact_rows_multiply(spark):
    t = tables(spark, deposits=[deposit(), deposit()], statuses=[("ACTV", "a", OLD)] * 3)
    joined = star_join(t.deposits, [(Lookup("status", "cod_dep_stat", "txt_acct_status"), t.lookups["status"])])
    assert joined.count() == 6


def test_left_join_adds_small_lookups_last(spark):
    t = tables(spark)
    joined = star_join(t.deposits, t.bound(EXACT_TEXT_ACCOUNT), how="left")
    added = [name for name in joined.columns if "__" in name]
    assert added[:2] == ["customer__cod_cust_id", "holder__cod_acct_cust_rel"]


def test_inner_join_adds_small_lookups_last(spark):
    t = tables(spark)
    joined = star_join(t.deposits, t.bound(INTEGER_ACCOUNT), how="inner")
    added = [name for name in joined.columns if "__" in name]
    assert added[:2] == ["customer__cod_cust_id", "holder__cod_acct_cust_rel"]
