"""A history of customer data with periods of validity, right however late rows arrive.

The history of a customer is one document. Whenever rows of a customer arrive, it is
worked out anew from all rows there are by now and replaces the one before, so a late
row can split, shorten or extend versions that were written already.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.deposits import LOOKUP_TABLES, TABLE_SCHEMAS
from ledgerflow.sources.index import SearchIndex, read_documents, upsert_batch
from ledgerflow.sources.tables import read_folder_table, read_folder_table_stream
from ledgerflow.streaming.runs import CATCH_UP

CUSTOMER_TABLE = LOOKUP_TABLES["customer"]
VALUES = ("nam_cust_full", "txt_cust_addr", "cod_cust_type")
HISTORY_SCHEMA = (
    "cod_cust_id bigint, versions array<struct<nam_cust_full:string,txt_cust_addr:string,"
    "cod_cust_type:string,valid_from:timestamp,valid_to:timestamp>>"
)


def customer_versions(rows: DataFrame) -> DataFrame:
    """One row per version of a customer: its values, valid_from and valid_to.

    Of rows with equal time only the greatest counts. Rows that repeat the values
    before them continue a version. The last version has no end.
    """
    by_time = Window.partitionBy("cod_cust_id").orderBy("time")
    return (
        rows.groupBy("cod_cust_id", "time")
        .agg(F.max(F.struct(*VALUES)).alias("known"))
        .withColumn("before", F.lag("known").over(by_time))
        .where("before is null or known != before")
        .select("cod_cust_id", "known.*", F.col("time").alias("valid_from"), F.lead("time").over(by_time).alias("valid_to"))
    )


def start_customer_history(
    spark: SparkSession,
    folder: str,
    index: SearchIndex,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep a document per customer in ``index`` with all versions of the customer's data."""
    schema = TABLE_SCHEMAS[CUSTOMER_TABLE]

    def write(batch: DataFrame, _: int) -> None:
        rows = read_folder_table(batch.sparkSession, folder, CUSTOMER_TABLE, schema)
        concerned = rows.join(batch.distinct(), "cod_cust_id", "left_semi")
        versions = F.sort_array(F.collect_list(F.struct("valid_from", *VALUES, "valid_to")))
        upsert_batch(customer_versions(concerned).groupBy("cod_cust_id").agg(versions.alias("versions")), index, "cod_cust_id")

    stream = read_folder_table_stream(spark, folder, CUSTOMER_TABLE, schema=schema).select("cod_cust_id")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_customer_history(spark: SparkSession, index: SearchIndex) -> DataFrame:
    """All versions of all customers."""
    found = read_documents(spark, index, HISTORY_SCHEMA, id_column="cod_cust_id")
    return found.select("cod_cust_id", F.explode("versions").alias("version")).select("cod_cust_id", "version.*")


# The history of all customers (DuckDB dialect; the feed registered as a view).
CUSTOMER_HISTORY_SQL = """
WITH one AS (
  SELECT * FROM ci_custmast_feed QUALIFY row_number() OVER (PARTITION BY cod_cust_id, time ORDER BY
    (nam_cust_full IS NOT NULL)::INT DESC, nam_cust_full DESC, (txt_cust_addr IS NOT NULL)::INT DESC, txt_cust_addr DESC,
    cod_cust_type DESC) = 1),
changed AS (
  SELECT * FROM one WINDOW w AS (PARTITION BY cod_cust_id ORDER BY time)
  QUALIFY row_number() OVER w = 1 OR nam_cust_full IS DISTINCT FROM lag(nam_cust_full) OVER w
    OR txt_cust_addr IS DISTINCT FROM lag(txt_cust_addr) OVER w OR cod_cust_type IS DISTINCT FROM lag(cod_cust_type) OVER w)
SELECT cod_cust_id, nam_cust_full, txt_cust_addr, cod_cust_type, time AS valid_from,
  lead(time) OVER (PARTITION BY cod_cust_id ORDER BY time) AS valid_to
FROM changed
"""
