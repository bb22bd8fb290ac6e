"""The term-deposit star schema and its 17-column enriched record.

The fact table ``td_dep_mast`` joins directly to six lookups:

=================  ==================  ==============================  =====================================
lookup name        table               condition                       columns carried into the record
=================  ==================  ==============================  =====================================
customer           ci_custmast         cod_cust = cod_cust_id          cod_cust_id
holder             ch_acct_cust_xref   account number (see below)      cod_acct_cust_rel
product            prod_prodtype_xref  cod_prod = cod_prod             cod_prod_desc, cod_prod, prod_type_desc
currency           ccy_code            cod_ccy = nam_ccy_short         nam_ccy_short, nam_currency
branch             cc_brn_mast         cod_cc_brn = cod_cc_brn         nam_branch, cod_cc_brn
status             acct_status         cod_dep_stat = txt_acct_status  (none; it filters or multiplies)
=================  ==================  ==============================  =====================================

The holder table keeps account numbers as text. Inner-join jobs read that text
as an integer after stripping surrounding white space; left-join jobs require
the space-trimmed text to be exactly the deposit's number in decimal (see
:mod:`ledgerflow.functions.keys`). ``cod_cust_id``, ``cod_prod`` and
``cod_cc_brn`` in the record come from the lookup side, so after a left-join
miss they are NULL even though the deposit has the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.keys import account_number, account_number_exact_text
from ledgerflow.operators.enrich import Lookup
from ledgerflow.sources.tables import read_folder_table, read_folder_table_stream

FACT_TABLE = "td_dep_mast"

# Lookup name -> table name, in the order the record lists them.
LOOKUP_TABLES = {
    "customer": "ci_custmast",
    "holder": "ch_acct_cust_xref",
    "product": "prod_prodtype_xref",
    "currency": "ccy_code",
    "branch": "cc_brn_mast",
    "status": "acct_status",
}

ALL_TABLES = (FACT_TABLE, *LOOKUP_TABLES.values())

# The 16 columns of the deposit table, in table order.
DEPOSIT_COLUMNS = (
    "cod_acct_no", "bal_principal", "rat_dep_int", "rat_prod_var", "rat_dep_int_var",
    "cod_dep_no", "dat_dep_date", "dat_maturity", "bal_principal_ytd", "CTR_DEP_TERM",
    "cod_cust", "cod_prod", "cod_ccy", "cod_cc_brn", "cod_dep_stat", "time",
)

# The 15 business columns (everything but the commit time), as CSV files and
# positional inserts carry them.
DEPOSIT_VALUE_COLUMNS = DEPOSIT_COLUMNS[:15]

DEPOSIT_SCHEMA = (
    "cod_acct_no bigint, bal_principal decimal(18,2), rat_dep_int int, rat_prod_var int, "
    "rat_dep_int_var int, cod_dep_no bigint, dat_dep_date string, dat_maturity string, "
    "bal_principal_ytd decimal(18,2), CTR_DEP_TERM int, cod_cust bigint, cod_prod string, "
    "cod_ccy string, cod_cc_brn string, cod_dep_stat string, time timestamp"
)

# Column types of every input table, so readers need not open file footers.
TABLE_SCHEMAS = {
    FACT_TABLE: DEPOSIT_SCHEMA,
    "ci_custmast": (
        "cod_cust_id bigint, nam_cust_full string, txt_cust_addr string, "
        "cod_cust_type string, time timestamp"
    ),
    "ch_acct_cust_xref": (
        "cod_acct_no string, cod_cust_id bigint, cod_acct_cust_rel string, time timestamp"
    ),
    "prod_prodtype_xref": (
        "cod_prod string, cod_prod_desc string, prod_type_desc string, time timestamp"
    ),
    "ccy_code": "nam_ccy_short string, nam_currency string, time timestamp",
    "cc_brn_mast": "cod_cc_brn string, nam_branch string, nam_region string, time timestamp",
    "acct_status": "txt_acct_status string, txt_status_desc string, time timestamp",
}

# The 17 columns of the enriched record, in order.
RECORD_COLUMNS = (
    "cod_acct_no", "bal_principal", "ROI", "cod_dep_no", "dat_dep_date", "dat_maturity",
    "bal_principal_ytd", "CTR_DEP_TERM", "cod_cust_id", "cod_acct_cust_rel", "cod_prod_desc",
    "cod_prod", "prod_type_desc", "nam_ccy_short", "nam_currency", "nam_branch", "cod_cc_brn",
)

INTEGER_ACCOUNT = "integer"
EXACT_TEXT_ACCOUNT = "exact_text"


def deposit_lookups(account_rule: str = INTEGER_ACCOUNT) -> list[Lookup]:
    """The six lookups of the deposit record, with the chosen account rule."""
    reading = {
        INTEGER_ACCOUNT: account_number,
        EXACT_TEXT_ACCOUNT: account_number_exact_text,
    }[account_rule]
    return [
        Lookup("customer", "cod_cust", "cod_cust_id", ("cod_cust_id",)),
        Lookup("holder", "cod_acct_no", "cod_acct_no", ("cod_acct_cust_rel",), key_reading=reading),
        Lookup(
            "product", "cod_prod", "cod_prod",
            ("cod_prod_desc", "cod_prod", "prod_type_desc"), small=True,
        ),
        Lookup("currency", "cod_ccy", "nam_ccy_short", ("nam_ccy_short", "nam_currency"), small=True),
        Lookup("branch", "cod_cc_brn", "cod_cc_brn", ("nam_branch", "cod_cc_brn"), small=True),
        Lookup("status", "cod_dep_stat", "txt_acct_status", (), small=True),
    ]


def roi() -> Column:
    """Rate of interest: the three rates summed; NULL if any of them is NULL."""
    return (F.col("rat_dep_int") + F.col("rat_prod_var") + F.col("rat_dep_int_var")).alias("ROI")


def deposit_record(joined: DataFrame, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Project a star-joined deposit frame onto the 17-column record."""
    return joined.select(
        "cod_acct_no", "bal_principal", roi(), "cod_dep_no", "dat_dep_date", "dat_maturity",
        "bal_principal_ytd", "CTR_DEP_TERM",
        F.col("customer__cod_cust_id").alias("cod_cust_id"),
        F.col("holder__cod_acct_cust_rel").alias("cod_acct_cust_rel"),
        F.col("product__cod_prod_desc").alias("cod_prod_desc"),
        F.col("product__cod_prod").alias("cod_prod"),
        F.col("product__prod_type_desc").alias("prod_type_desc"),
        F.col("currency__nam_ccy_short").alias("nam_ccy_short"),
        F.col("currency__nam_currency").alias("nam_currency"),
        F.col("branch__nam_branch").alias("nam_branch"),
        F.col("branch__cod_cc_brn").alias("cod_cc_brn"),
        *extra,
    )


@dataclass
class DepositTables:
    """The seven inputs of the deposit record, as batch or streaming frames."""

    deposits: DataFrame
    lookups: dict[str, DataFrame]

    def bound(self, account_rule: str = INTEGER_ACCOUNT) -> list[tuple[Lookup, DataFrame]]:
        """Lookups paired with their frames, in record order."""
        return [(spec, self.lookups[spec.name]) for spec in deposit_lookups(account_rule)]


def load_deposit_tables(spark: SparkSession, folder: str) -> DepositTables:
    """Read the seven tables of a table folder in batch."""
    return DepositTables(
        deposits=read_folder_table(spark, folder, FACT_TABLE, TABLE_SCHEMAS[FACT_TABLE]),
        lookups={
            n: read_folder_table(spark, folder, t, TABLE_SCHEMAS[t]) for n, t in LOOKUP_TABLES.items()
        },
    )


def stream_deposit_tables(
    spark: SparkSession,
    folder: str,
    lookups_as_streams: bool = True,
    max_files_per_trigger: int | None = None,
) -> DepositTables:
    """Read the deposit table as a stream; lookups as streams or as fixed tables."""
    if lookups_as_streams:
        lookups = {
            n: read_folder_table_stream(spark, folder, t, max_files_per_trigger, TABLE_SCHEMAS[t])
            for n, t in LOOKUP_TABLES.items()
        }
    else:
        lookups = {
            n: read_folder_table(spark, folder, t, TABLE_SCHEMAS[t]) for n, t in LOOKUP_TABLES.items()
        }
    return DepositTables(
        deposits=read_folder_table_stream(
            spark, folder, FACT_TABLE, max_files_per_trigger, TABLE_SCHEMAS[FACT_TABLE]
        ),
        lookups=lookups,
    )
