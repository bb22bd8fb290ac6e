"""What is held and when it falls due, by the newest row of every deposit.

A deposit is sent again whenever its balance or status changes. These reports count
each one once, by its newest row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import account_number
from ledgerflow.operators.versions import newest, sql_newest
from ledgerflow.plans.deposits import DEPOSIT_VALUE_COLUMNS, FACT_TABLE, LOOKUP_TABLES, TABLE_SCHEMAS
from ledgerflow.sources.tables import read_folder_table

# Ways in which maturity dates are written, and how each becomes YYYY-MM-DD.
DATE_PATTERNS = {
    r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z": "$3-$1-$2",
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z": "$3-$1-$2",
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z": "$1-$2-$3",
}


def written_date(text: Column) -> Column:
    """The date that a text names in one of the known ways; NULL if it names none."""
    trimmed, iso = F.trim(text), F.lit(None).cast("string")
    for pattern, order in DATE_PATTERNS.items():
        iso = F.when(trimmed.rlike(pattern), F.regexp_replace(trimmed, pattern, order)).otherwise(iso)
    return F.when(~iso.startswith("0000"), iso.try_cast("date"))


def newest_deposits(deposits: DataFrame) -> DataFrame:
    """The newest row of each account and deposit number."""
    return newest(deposits, {"account": F.col("cod_acct_no"), "number": F.col("cod_dep_no")}).select("row.*")


def maturity_ladder(deposits: DataFrame) -> DataFrame:
    """Number and principal of the deposits that fall due in each month, by currency and status.

    Deposits whose maturity isn't a date have a NULL month.
    """
    month = F.trunc(written_date(F.col("dat_maturity")), "month").alias("maturity_month")
    return (
        newest_deposits(deposits)
        .groupBy("cod_ccy", "cod_dep_stat", month)
        .agg(F.count("*").alias("deposits"), F.sum("bal_principal").alias("principal"))
    )


def customer_holdings(deposits: DataFrame, links: DataFrame) -> DataFrame:
    """Accounts, deposits and principal that each customer holds, by relation and currency.

    Every holder of an account counts with all of it. The deposits are summed up by
    account before they meet the links, so an account with very many is one row.
    """
    held = (
        newest_deposits(deposits)
        .groupBy("cod_acct_no", "cod_ccy")
        .agg(F.count("*").alias("deposits"), F.sum("bal_principal").alias("principal"))
    )
    relation = F.translate("row.cod_acct_cust_rel", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    holders = newest(links, {"account": account_number(F.col("cod_acct_no")), "cod_cust_id": F.col("cod_cust_id")})
    return (
        held.join(holders.select("account", "cod_cust_id", relation.alias("relation")), F.col("cod_acct_no") == F.col("account"))
        .groupBy("cod_cust_id", "relation", "cod_ccy")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("deposits").alias("deposits"),
            F.sum("principal").cast("decimal(28,2)").alias("principal"),
        )
    )


def run_maturity_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """The maturity ladder over a folder's deposits."""
    return maturity_ladder(read_folder_table(spark, folder, FACT_TABLE, TABLE_SCHEMAS[FACT_TABLE]))


def run_customer_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """The customers' holdings over a folder's deposits and account holders."""
    holder = LOOKUP_TABLES["holder"]
    return customer_holdings(
        read_folder_table(spark, folder, FACT_TABLE, TABLE_SCHEMAS[FACT_TABLE]),
        read_folder_table(spark, folder, holder, TABLE_SCHEMAS[holder]),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_DEPOSITS = sql_newest("td_dep_mast", "cod_acct_no, cod_dep_no", DEPOSIT_VALUE_COLUMNS)

MATURITY_LADDER_SQL = f"""
WITH dated AS (
  SELECT *, trim(dat_maturity, ' ') AS written FROM {_DEPOSITS}),
read AS (
  SELECT *, CASE
    WHEN regexp_full_match(written, '[0-9]{{1,2}}[-/][0-9]{{1,2}}[-/][0-9]{{4}}') AND (written NOT LIKE '%/%-%' AND written NOT LIKE '%-%/%')
      THEN regexp_replace(written, '([0-9]+).([0-9]+).([0-9]+)', '\\3-\\1-\\2')
    WHEN regexp_full_match(written, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN written END AS iso
  FROM dated)
SELECT cod_ccy, cod_dep_stat, date_trunc('month', CASE WHEN iso NOT LIKE '0000%' THEN TRY_CAST(iso AS DATE) END)::DATE AS maturity_month,
  count(*) AS deposits, sum(bal_principal) AS principal
FROM read GROUP BY ALL
"""

CUSTOMER_HOLDINGS_SQL = f"""
WITH links AS (
  SELECT *, TRY_CAST(regexp_replace(cod_acct_no, '^\\s+|\\s+$', '', 'g') AS BIGINT) AS account FROM ch_acct_cust_xref
  WHERE regexp_full_match(cod_acct_no, '\\s*[+-]?[0-9]+\\s*')),
holders AS {sql_newest("links", "account, cod_cust_id", ("cod_acct_no", "cod_cust_id", "cod_acct_cust_rel"))}
SELECT h.cod_cust_id, upper(h.cod_acct_cust_rel) AS relation, d.cod_ccy, count(DISTINCT d.cod_acct_no) AS accounts,
  count(*) AS deposits, sum(d.bal_principal) AS principal
FROM {_DEPOSITS} d JOIN holders h ON d.cod_acct_no = h.account GROUP BY ALL
"""
