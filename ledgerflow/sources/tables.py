"""Tables addressed by path or by catalog name, read in batch or as streams.

A *table folder* holds tables as ``<folder>/<name>.parquet``, each either a
single Parquet file or a directory of part files (the shape appends produce).
The session setting ``spark.ledgerflow.tableFormat`` names another format, such
as ``delta``, for all jobs; tables are then read from ``<folder>/<name>.delta``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.sources.paths import is_directory


TABLE_FORMAT = "spark.ledgerflow.tableFormat"


def table_format(spark: SparkSession) -> str:
    """Format of the tables in table folders: Parquet unless the session names another."""
    return spark.conf.get(TABLE_FORMAT, "parquet")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Batch scan of a table by path (all current rows).

    A known ``schema`` spares Spark reading file footers to find it.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_folder_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Batch scan of table ``name`` in a table folder."""
    fmt = table_format(spark)
    # Delta keeps its own schema and takes none from the reader.
    return read_table(spark, table_path(folder, name, fmt), fmt, schema=None if fmt == "delta" else schema)


def read_table_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Stream of a table's rows: the existing ones first, then each append.

    File sources need a fixed schema; it is taken from the table unless given.
    Delta tables bring their own.
    A single-file table is streamed by listing its parent folder with a file
    name filter, because a file path is not a valid stream source.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt != "delta":
        reader = reader.schema(schema or read_table(spark, path, fmt, options).schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt in ("parquet", "json", "csv", "orc") and not is_directory(spark, path):
        parent, _, leaf = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", leaf).load(parent)
    return reader.load(path)


def read_folder_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Stream of table ``name`` in a table folder."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fmt = table_format(spark)
    return read_table_stream(
        spark, table_path(folder, name, fmt), fmt, schema=schema, max_files_per_trigger=max_files_per_trigger
    )


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append a batch to a table; streams reading the table pick the rows up."""
    df.write.format(fmt).mode("append").save(path)


def register_views(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Expose tables of a folder to SQL as session views named after the tables."""
    frames = {}
    for name in names:
        frames[name] = read_folder_table(spark, folder, name)
        frames[name].createOrReplaceTempView(name)
    return frames


def register_catalog_table(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Register an external catalog table over ``path`` (no data is copied).

    Catalog tables accept ``INSERT INTO`` and positional ``insertInto``. An
    existing table of that name is an error; it is never replaced.
    """
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)
