"""File and catalog jobs: CSV export and load, inventory, positional insert,
index rebuild from a JSON archive.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructType

from ledgerflow.functions.numbers import parse_plain_number
from ledgerflow.functions.text import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from ledgerflow.operators.lines import numbered_lines
from ledgerflow.plans.deposits import DEPOSIT_SCHEMA, DEPOSIT_VALUE_COLUMNS, load_deposit_tables
from ledgerflow.plans.reports import deposit_report
from ledgerflow.plans.indexing import RECORD_SCHEMA
from ledgerflow.session import work_folder
from ledgerflow.sources.index import SearchIndex, replace_contents
from ledgerflow.sources.paths import all_files
from ledgerflow.sources.tables import append_table, read_table, table_path

SAMPLE_TABLE = "sample_csv"
SAMPLE_EXPORT_COLUMNS = ("Id", "Address", "Name", "amount")
SAMPLE_EXPORT_SCHEMA = "Id bigint, Address string, Name string, amount decimal(18,2)"

# A field of a CSV line and the comma before it: quoted, with inner quotes
# doubled, or all text up to the next comma.
CSV_FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


# CSV export ---------------------------------------------------------------


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as header-less CSV into ``folder``, which must not exist yet.

    Text is written exactly (spaces kept); a value holding a comma, quote or
    line break is quoted with inner quotes doubled; NULL is an empty field and
    an empty text is ``""``. Fails, writing nothing, if the folder exists.
    """
    df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(folder)


def read_exported_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with the given column types."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(folder)


def export_columns(spark: SparkSession, table: str, columns: Sequence[str], folder: str) -> None:
    """Export named columns of a catalog table as header-less CSV into a new folder."""
    export_csv(spark.table(table).select(*columns), folder)


# CSV load -----------------------------------------------------------------


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files with a header row, column types guessed from the values.

    Dates in ``M/D/YYYY`` or ``MM-DD-YYYY`` form do not match Spark's date
    inference and stay text.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("recursiveFileLookup", "true")
        .csv(folder)
    )


def _csv_fields(line):
    """The fields of a CSV line, exactly as written but for quotes around them."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.transform(
        raw,
        lambda field: F.when(
            field.startswith('"') & field.endswith('"') & (F.length(field) > 1),
            F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(field),
    )


def classify_deposit_lines(lines: DataFrame, target: StructType) -> DataFrame:
    """Parse CSV lines of deposit files into typed columns and an ``accepted`` flag.

    ``lines`` has (path, file_name, line_no, line). Line 1 of each file is its
    header and fields match columns by the header's order. Empty lines are
    skipped; missing fields are NULL and extra ones ignored; text is kept
    exactly, but for the carriage return that ends every line of a file whose
    header ends with one; a numeric field that is not a plain number of its column's type
    is NULL. Lines without an account or deposit number are not accepted.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "path",
        F.transform(_csv_fields(F.rtrim("line", F.lit("\r"))), lambda n: F.trim(n)).alias("header"),
        F.col("line").endswith("\r").alias("returns"),
    )
    data = lines.where(F.col("line_no") > 1).join(headers, "path")
    data = data.withColumn(
        "line", F.when(F.col("returns"), F.regexp_replace("line", r"\r\z", "")).otherwise(F.col("line"))
    ).where("line != ''")
    data = data.withColumn("fields", _csv_fields(F.col("line")))

    columns = []
    for field in target.fields:
        position = F.array_position(F.col("header"), field.name)
        text = F.when(position > 0, F.try_element_at(F.col("fields"), position.cast("int")))
        if isinstance(field.dataType, (IntegralType, DecimalType)):
            value = parse_plain_number(text, field.dataType)
        elif isinstance(field.dataType, StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    typed = data.select("file_name", "line_no", "line", *columns)
    return typed.withColumn(
        "accepted", F.col("cod_acct_no").isNotNull() & F.col("cod_dep_no").isNotNull()
    )


def load_deposit_csv(
    spark: SparkSession, csv_folder: str, table: str, quarantine_folder: str
) -> tuple[int, int]:
    """Append the accepted rows of CSV deposit files to the deposit table.

    Each accepted row gets the commit time as ``time``. Rejected lines are
    written with file name and line number to ``quarantine_folder``. Returns
    the numbers of accepted and rejected lines.
    """
    deposit_schema = StructType.fromDDL(DEPOSIT_SCHEMA)
    value_schema = StructType([f for f in deposit_schema.fields if f.name in DEPOSIT_VALUE_COLUMNS])
    classified = classify_deposit_lines(numbered_lines(spark, csv_folder), value_schema)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = classified.where("accepted").select(
            *DEPOSIT_VALUE_COLUMNS, F.current_timestamp().alias("time")
        )
        rejected = classified.where(~F.col("accepted")).select("file_name", "line_no", "line")
        counts = classified.groupBy("accepted").count().collect()
        rejected.write.mode("append").parquet(quarantine_folder)
        # Last, so that a load that failed and is made again adds its rows once.
        append_table(accepted, table)
    finally:
        classified.unpersist()
    by_flag = {row["accepted"]: row["count"] for row in counts}
    return by_flag.get(True, 0), by_flag.get(False, 0)


# Inventory ----------------------------------------------------------------


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file under ``folder`` at any depth: path, base name, size in bytes.

    Only the folders' listings are read, never the files. Empty files and names
    that start with ``_`` or ``.``, which Spark's readers skip, are listed too.
    """
    rows = [(path, path.rsplit("/", 1)[-1], size) for path, size in all_files(spark, folder)]
    return spark.createDataFrame(rows, "path string, name string, length bigint")


# Positional insert --------------------------------------------------------


def insert_values(spark: SparkSession, table: str, values: Sequence[object]) -> None:
    """Insert one row into a catalog table, values matched to columns by position.

    Each value is converted to its column's type first; if any value would
    change in the conversion, nothing is written and a ``ValueError`` is
    raised. A ``time`` column not given a value gets the commit time; other
    missing columns are NULL.
    """
    fields = spark.table(table).schema.fields
    if len(values) > len(fields):
        raise ValueError(f"{len(values)} values for {len(fields)} columns of {table}")
    converted, checks = [], []
    for value, field in zip(values, fields):
        literal = F.lit(value)
        cast = literal.cast(field.dataType)
        converted.append(cast.alias(field.name))
        if value is not None and not isinstance(field.dataType, StringType):
            checks.append((field.name, cast.cast(_literal_type(value)) == literal))
        elif value is not None:
            checks.append((field.name, cast == literal.cast("string")))
    for field in fields[len(values):]:
        filler = F.current_timestamp() if field.name == "time" else F.lit(None)
        converted.append(filler.cast(field.dataType).alias(field.name))

    one = spark.range(1)
    verdict = one.select(*[check.alias(f"{name}_{i}") for i, (name, check) in enumerate(checks)]).first()
    lossy = sorted({name for (name, _), ok in zip(checks, verdict) if not ok})
    if lossy:
        raise ValueError(f"values for {lossy} cannot be converted to {table}'s types without loss")
    one.select(*converted).write.insertInto(table)


def _literal_type(value: object) -> str:
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if abs(value) >= 2**31 else "int"
    if isinstance(value, float):
        return "double"
    if isinstance(value, Decimal):
        digits = value.as_tuple()
        scale = max(0, -digits.exponent)
        precision = max(len(digits.digits), scale + 1)
        return str(DecimalType(min(38, precision), scale).simpleString())
    return "string"


# Index rebuild ------------------------------------------------------------


def rebuild_index_from_json(spark: SparkSession, archive_folder: str, index: SearchIndex) -> None:
    """Replace the whole index with the records of a JSON-lines archive.

    The schema is read from the files: any field present in some record
    becomes a column.
    """
    replace_contents(spark.read.json(archive_folder), index)


# Jobs over a table folder -------------------------------------------------


def run_deposit_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the batch deposit report as header-less CSV; read it back typed."""
    target = f"{work_folder(spark, 'deposit-report-csv')}/report"
    export_csv(deposit_report(load_deposit_tables(spark, folder)), target)
    return read_exported_csv(spark, target, RECORD_SCHEMA)


def run_csv_column_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export four columns of the sample catalog table as CSV; read them back."""
    read_table(spark, table_path(folder, SAMPLE_TABLE)).createOrReplaceTempView(SAMPLE_TABLE)
    target = f"{work_folder(spark, 'csv-export')}/export"
    export_columns(spark, SAMPLE_TABLE, SAMPLE_EXPORT_COLUMNS, target)
    return read_exported_csv(spark, target, SAMPLE_EXPORT_SCHEMA)


# Reference SQL (DuckDB dialect, tables registered as views under their names).
SAMPLE_EXPORT_SQL = "SELECT Id, Address, Name, amount FROM sample_csv"
