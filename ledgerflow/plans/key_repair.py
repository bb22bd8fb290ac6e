"""Correction of miswritten lookup keys in deposits.

A key in another case, with spaces around it or without its leading zeros finds no
lookup row, and the deposit is missing from the report and the indexes. Where exactly
one lookup key is meant, it takes the written one's place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.deposits import DEPOSIT_COLUMNS, DepositTables, deposit_lookups, load_deposit_tables
from ledgerflow.session import work_folder

REPAIRED_LOOKUPS = ("product", "currency", "branch", "status")
REPLACEMENTS_SCHEMA = "lookup string, written string, replacement string, deposit_rows bigint"


def _plain(key: Column, lookup: str) -> Column:
    """A key without what writers get wrong."""
    plain = F.translate(F.trim(key), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.regexp_replace(plain, "^0+", "") if lookup == "branch" else plain


def key_replacements(tables: DepositTables) -> DataFrame:
    """lookup, written key, replacement and number of deposit rows, per key to replace.

    Keys that a lookup has as written stay, as do NULLs, blanks and those that could
    mean several lookup keys.
    """
    found = []
    for spec in (spec for spec in deposit_lookups() if spec.name in REPAIRED_LOOKUPS):
        keys = tables.lookups[spec.name].select(F.col(spec.lookup_key).alias("known")).distinct()
        meant = keys.groupBy(_plain(F.col("known"), spec.name).alias("plain")).agg(
            F.count("*").alias("keys"), F.min("known").alias("replacement")
        )
        written = (
            tables.deposits.groupBy(F.col(spec.fact_key).alias("written"))
            .agg(F.count("*").alias("deposit_rows"))
            .where(F.trim("written") != "")
            .join(keys, F.col("written") == F.col("known"), "left_anti")
        )
        found.append(
            written.join(meant.where("keys = 1"), _plain(F.col("written"), spec.name) == F.col("plain")).select(
                F.lit(spec.name).alias("lookup"), "written", "replacement", "deposit_rows"
            )
        )
    return reduce(DataFrame.unionAll, found)


def repair_keys(deposits: DataFrame, replacements: DataFrame) -> DataFrame:
    """``deposits`` with the keys listed in ``replacements`` replaced."""
    for spec in (spec for spec in deposit_lookups() if spec.name in REPAIRED_LOOKUPS):
        side = replacements.where(F.col("lookup") == spec.name).select(
            F.col("written").alias("__written"), F.col("replacement").alias("__replacement")
        )
        deposits = (
            deposits.join(side, F.col(spec.fact_key) == F.col("__written"), "left")
            .withColumn(spec.fact_key, F.coalesce("__replacement", spec.fact_key))
            .drop("__written", "__replacement")
        )
    return deposits


def run_key_repair(spark: SparkSession, folder: str, list_folder: str | None = None) -> DataFrame:
    """A folder's deposits with repaired keys; the replacements are written to ``list_folder``."""
    tables = load_deposit_tables(spark, folder)
    list_folder = list_folder or f"{work_folder(spark, 'key-repair')}/replacements"
    key_replacements(tables).write.parquet(list_folder)
    replacements = spark.read.schema(REPLACEMENTS_SCHEMA).parquet(list_folder)
    return repair_keys(tables.deposits, replacements).select(*DEPOSIT_COLUMNS)


# Reference SQL (DuckDB dialect, tables registered as views under their names).


def _sql_repaired(column: str, table: str, key: str, zeros: bool = False) -> str:
    def plain(text: str) -> str:
        return f"regexp_replace(upper(trim({text}, ' ')), '^0+', '')" if zeros else f"upper(trim({text}, ' '))"

    meant = f"(SELECT CASE WHEN count(DISTINCT {key}) = 1 THEN min({key}) END FROM {table} WHERE {plain(key)} = {plain(f'd.{column}')})"
    return f"""CASE WHEN {column} IS NULL OR trim({column}, ' ') = '' OR {column} IN (SELECT {key} FROM {table}) THEN {column}
  ELSE coalesce({meant}, {column}) END AS {column}"""


KEY_REPAIR_SQL = f"""
SELECT * REPLACE (
  {_sql_repaired("cod_prod", "prod_prodtype_xref", "cod_prod")},
  {_sql_repaired("cod_ccy", "ccy_code", "nam_ccy_short")},
  {_sql_repaired("cod_cc_brn", "cc_brn_mast", "cod_cc_brn", zeros=True)},
  {_sql_repaired("cod_dep_stat", "acct_status", "txt_acct_status")})
FROM td_dep_mast d
"""
