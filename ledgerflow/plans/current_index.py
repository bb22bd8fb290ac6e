"""A live index with one current document per deposit, corrected as data changes.

Any row that arrives, in the deposit table or in a lookup, can change documents
written long ago. So each micro-batch only says what changed: the keys of its rows.
The deposits concerned are found by these keys, their documents computed anew from
the tables as they are by now, and upserted under the deposit's id. As a later
document knows all that an earlier one knew, the index ends the same for any order
and split of arrival, after restarts and replays alike.

Of repeated versions of a deposit, customer or any other row only the newest
counts: the greatest ``time``, then the greatest row, compared column by column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.keys import account_number_exact_text
from ledgerflow.operators.versions import newest, sql_newest
from ledgerflow.plans.deposits import DEPOSIT_VALUE_COLUMNS, DepositTables, load_deposit_tables, roi, stream_deposit_tables
from ledgerflow.session import work_folder
from ledgerflow.sources.index import SearchIndex, read_documents, upsert_batch
from ledgerflow.streaming.runs import CATCH_UP, finish

DEPOSIT_ID = ("cod_acct_no", "cod_dep_no")
CURRENT_SCHEMA = (
    "cod_acct_no bigint, bal_principal decimal(18,2), ROI int, cod_dep_no bigint, "
    "dat_dep_date string, dat_maturity string, bal_principal_ytd decimal(18,2), "
    "CTR_DEP_TERM int, cod_cust_id bigint, cod_prod_desc string, cod_prod string, "
    "prod_type_desc string, nam_ccy_short string, nam_currency string, nam_branch string, "
    "cod_cc_brn string, holders array<struct<cod_cust_id:bigint,cod_acct_cust_rel:string>>"
)
# Per lookup: the deposit's key, the lookup's key, and the columns that documents take.
# Holders are listed, so they are not among these.
NEWEST_LOOKUPS = {
    "customer": ("cod_cust", "cod_cust_id", ("cod_cust_id",)),
    "product": ("cod_prod", "cod_prod", ("cod_prod_desc", "cod_prod", "prod_type_desc")),
    "currency": ("cod_ccy", "nam_ccy_short", ("nam_ccy_short", "nam_currency")),
    "branch": ("cod_cc_brn", "cod_cc_brn", ("nam_branch", "cod_cc_brn")),
}
HOLDER = "holder"


def _own_id() -> Column:
    return F.concat_ws(":", *DEPOSIT_ID)


def changed_keys(tables: DepositTables) -> DataFrame:
    """``lookup`` and ``key`` (as text) of every row that arrives; deposits have their own id as key."""
    keys = {name: F.col(key) for name, (_, key, _) in NEWEST_LOOKUPS.items()}
    keys[HOLDER] = account_number_exact_text(F.col("cod_acct_no"))
    parts = [tables.deposits.select(F.lit("").alias("lookup"), _own_id().alias("key"))]
    parts += [tables.lookups[name].select(F.lit(name).alias("lookup"), key.cast("string").alias("key")) for name, key in keys.items()]
    return reduce(DataFrame.unionAll, parts).dropna(subset=["key"])


def concerned_deposits(deposits: DataFrame, changed: DataFrame) -> DataFrame:
    """Ids of the deposits with a row that has one of the ``changed`` keys."""
    uses = {"": _own_id(), HOLDER: F.col("cod_acct_no")} | {name: F.col(key) for name, (key, _, _) in NEWEST_LOOKUPS.items()}
    use = F.explode(F.array(*(F.struct(F.lit(name).alias("lookup"), key.cast("string").alias("key")) for name, key in uses.items())))
    found = deposits.select(*DEPOSIT_ID, use.alias("use")).select(*DEPOSIT_ID, "use.*")
    return found.join(changed.distinct(), ["lookup", "key"], "left_semi").select(*DEPOSIT_ID).distinct()


def current_documents(tables: DepositTables, ids: DataFrame | None = None) -> DataFrame:
    """One document per deposit, or per deposit in ``ids``, from bounded tables."""
    rows = tables.deposits if ids is None else tables.deposits.join(ids, list(DEPOSIT_ID), "left_semi")
    found = newest(rows, {f"__{name}": F.col(name) for name in DEPOSIT_ID}).select("row.*")
    for name, (deposit_key, lookup_key, _) in NEWEST_LOOKUPS.items():
        side = newest(tables.lookups[name], {f"{name}__key": F.col(lookup_key)}).withColumnRenamed("row", name)
        found = found.join(side, F.col(deposit_key) == F.col(f"{name}__key"), "left")
    links = newest(
        tables.lookups[HOLDER],
        {"account": account_number_exact_text(F.col("cod_acct_no")), "customer": F.col("cod_cust_id")},
    )
    holders = links.groupBy("account").agg(
        F.sort_array(F.collect_list(F.struct("row.cod_cust_id", "row.cod_acct_cust_rel"))).alias("holders")
    )
    found = found.join(holders, F.col("cod_acct_no") == F.col("account"), "left")
    nobody = F.array().cast(holders.schema["holders"].dataType)
    return found.select(
        "cod_acct_no", "bal_principal", roi(), "cod_dep_no", "dat_dep_date", "dat_maturity", "bal_principal_ytd", "CTR_DEP_TERM",
        *(F.col(name)[column].alias(column) for name, (_, _, columns) in NEWEST_LOOKUPS.items() for column in columns),
        F.coalesce("holders", nobody).alias("holders"),
    )


def start_current_index(
    spark: SparkSession,
    folder: str,
    index: SearchIndex,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``index`` up to date with the tables of ``folder``.

    A micro-batch scans the key columns of the deposits once to find those that it
    concerns, so a longer trigger interval costs less per change.
    """
    streams = stream_deposit_tables(spark, folder, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, _: int) -> None:
        # The stream's own session plans without adaptive execution.
        tables = load_deposit_tables(spark, folder)
        documents = current_documents(tables, concerned_deposits(tables.deposits, batch))
        upsert_batch(documents.withColumn("doc_id", _own_id()), index, "doc_id")

    writer = changed_keys(streams).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_current_documents(spark: SparkSession, index: SearchIndex) -> DataFrame:
    """The index's documents, one per deposit."""
    return read_documents(spark, index, f"doc_id string, {CURRENT_SCHEMA}", id_column="doc_id").drop("doc_id")


def run_current_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the current deposits of a folder's tables until caught up; read them back."""
    work = work_folder(spark, "deposit-index-current")
    index = SearchIndex.offline(f"{work}/index")
    finish(start_current_index(spark, folder, index, f"{work}/checkpoint"))
    return read_current_documents(spark, index)


# One document per deposit (DuckDB dialect, tables registered as views under their names).
CURRENT_INDEX_SQL = f"""
WITH deposits AS {sql_newest("td_dep_mast", "cod_acct_no, cod_dep_no", DEPOSIT_VALUE_COLUMNS)},
links AS (SELECT *, trim(cod_acct_no, ' ') AS account FROM ch_acct_cust_xref),
holders AS (
  SELECT account, list(struct_pack(cod_cust_id := cod_cust_id, cod_acct_cust_rel := cod_acct_cust_rel) ORDER BY cod_cust_id) AS holders
  FROM {sql_newest("links", "account, cod_cust_id", ("cod_acct_no", "cod_cust_id", "cod_acct_cust_rel"))} GROUP BY account)
SELECT a.cod_acct_no, a.bal_principal, a.rat_dep_int + a.rat_prod_var + a.rat_dep_int_var AS ROI, a.cod_dep_no, a.dat_dep_date,
  a.dat_maturity, a.bal_principal_ytd, a.CTR_DEP_TERM, b.cod_cust_id, d.cod_prod_desc, d.cod_prod, d.prod_type_desc,
  e.nam_ccy_short, e.nam_currency, f.nam_branch, f.cod_cc_brn, coalesce(h.holders, []) AS holders
FROM deposits a
LEFT JOIN (SELECT DISTINCT cod_cust_id FROM ci_custmast) b ON a.cod_cust = b.cod_cust_id
LEFT JOIN {sql_newest("prod_prodtype_xref", "cod_prod", ("cod_prod", "cod_prod_desc", "prod_type_desc"))} d ON a.cod_prod = d.cod_prod
LEFT JOIN {sql_newest("ccy_code", "nam_ccy_short", ("nam_ccy_short", "nam_currency"))} e ON a.cod_ccy = e.nam_ccy_short
LEFT JOIN {sql_newest("cc_brn_mast", "cod_cc_brn", ("cod_cc_brn", "nam_branch", "nam_region"))} f ON a.cod_cc_brn = f.cod_cc_brn
LEFT JOIN holders h ON a.cod_acct_no::VARCHAR = h.account
"""
