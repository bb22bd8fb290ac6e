"""Search-index endpoint: append, upsert by id, replace and read documents.

An index is a format, a resource and options. Deployed, the format is the
Elasticsearch Spark connector and the resource an index name; connection
options (nodes, user, password, TLS, WAN-only) come from the environment, never
from code, and are redacted whenever the endpoint is printed. Without a
connector, :meth:`SearchIndex.offline` keeps documents as Parquet files in a
folder with the same operations. Every writer has a part folder of its own:

* streams append through Spark's file sink (exactly once per micro-batch,
  tracked by the sink log next to the files), batches as a whole once complete;
* writes by id append each batch with the time of the write, and readers keep one
  document per id (the one written last, whichever stream or checkpoint it came
  from), so replays and retries converge on the same contents as an upsert would;
* replacing the contents writes a new generation folder; readers see the newest
  complete generation, and nothing is deleted.

A missing connector is an error, never a silent fallback.
"""

from __future__ import annotations

import functools
import hashlib
import os
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from ledgerflow.sources.paths import children, exists

CONNECTOR_FORMAT = "org.elasticsearch.spark.sql"
OFFLINE_FORMAT = "parquet"
# Ids made of random digits hardly shrink under the default compression.
OFFLINE_WRITE_OPTIONS = {"compression": "zstd"}

SECRET_OPTION_WORDS = ("pass", "secret", "token", "key")

# Environment variables read by SearchIndex.from_environment, with the
# connector option each one sets.
ENVIRONMENT_OPTIONS = {
    "NODES": "es.nodes",
    "USER": "es.net.http.auth.user",
    "PASSWORD": "es.net.http.auth.pass",
    "SSL": "es.net.ssl",
    "WAN_ONLY": "es.nodes.wan.only",
}

VERSION_COLUMN = "__written"
GENERATION_PREFIX = "generation="
# Parts of a generation: what it began with, later batches, streams and writes by id.
CONTENTS, BATCH_PREFIX, STREAM_PREFIX, BY_ID = "contents", "batch-", "stream-", "by-id"


@dataclass(frozen=True)
class SearchIndex:
    """Where documents go: a format, a resource (index name or folder) and options."""

    resource: str
    format: str = CONNECTOR_FORMAT
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def offline(cls, folder: str) -> "SearchIndex":
        """An index kept as Parquet files in ``folder``."""
        return cls(resource=folder.rstrip("/"), format=OFFLINE_FORMAT)

    @classmethod
    def from_environment(cls, index: str, prefix: str = "LEDGERFLOW_INDEX_") -> "SearchIndex":
        """A connector index whose connection options come from the environment."""
        options = {
            option: os.environ[prefix + suffix]
            for suffix, option in ENVIRONMENT_OPTIONS.items()
            if prefix + suffix in os.environ
        }
        return cls(resource=index, format=CONNECTOR_FORMAT, options=options)

    @property
    def is_offline(self) -> bool:
        return self.format == OFFLINE_FORMAT

    def redacted_options(self) -> dict[str, str]:
        return {
            k: ("***" if any(w in k.lower() for w in SECRET_OPTION_WORDS) else v)
            for k, v in self.options.items()
        }

    def __repr__(self) -> str:
        return (
            f"SearchIndex(resource={self.resource!r}, format={self.format!r}, "
            f"options={self.redacted_options()!r})"
        )

    __str__ = __repr__


def _generations(spark: SparkSession, index: SearchIndex) -> list[str]:
    return [c for c in children(spark, index.resource) if c.startswith(GENERATION_PREFIX)]


def current_location(spark: SparkSession, index: SearchIndex) -> str:
    """Folder holding the offline index's current documents."""
    for generation in reversed(_generations(spark, index)):
        if exists(spark, f"{index.resource}/{generation}/{CONTENTS}/_SUCCESS"):
            return f"{index.resource}/{generation}"
    return f"{index.resource}/{GENERATION_PREFIX}{0:020d}"


def _part_folders(spark: SparkSession, index: SearchIndex) -> list[str]:
    """Folders with the offline index's current documents, without unfinished batches."""
    location = current_location(spark, index)

    def finished(name: str) -> bool:
        marker = "_spark_metadata" if name.startswith(STREAM_PREFIX) else "_SUCCESS"
        return exists(spark, f"{location}/{name}/{marker}")

    return [f"{location}/{name}" for name in children(spark, location) if finished(name)]


def _new_generation(spark: SparkSession, index: SearchIndex) -> str:
    generations = _generations(spark, index)
    number = time.time_ns()
    if generations:
        number = max(number, int(generations[-1][len(GENERATION_PREFIX):]) + 1)
    return f"{index.resource}/{GENERATION_PREFIX}{number:020d}"


def stream_name(checkpoint: str) -> str:
    """A name for the stream with this checkpoint, the same after each restart."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def append_stream(
    df: DataFrame,
    index: SearchIndex,
    checkpoint: str,
    query_name: str | None = None,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start appending a stream's rows to the index, one document per row."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if index.is_offline:
        # A sink log belongs to one checkpoint.
        location = f"{current_location(df.sparkSession, index)}/{STREAM_PREFIX}{stream_name(checkpoint)}"
        return writer.format(OFFLINE_FORMAT).options(**OFFLINE_WRITE_OPTIONS).start(location)
    return writer.format(index.format).options(**index.options).start(index.resource)


def upsert_batch(df: DataFrame, index: SearchIndex, id_column: str) -> None:
    """Write a bounded frame by document id: a document replaces any with its id."""
    if index.is_offline:
        written = df.withColumn(VERSION_COLUMN, F.unix_micros(F.current_timestamp()))
        location = f"{current_location(df.sparkSession, index)}/{BY_ID}"
        written.write.mode("append").options(**OFFLINE_WRITE_OPTIONS).parquet(location)
        return
    (
        df.write.format(index.format)
        .options(**index.options)
        .option("es.mapping.id", id_column)
        .option("es.write.operation", "upsert")
        .mode("append")
        .save(index.resource)
    )


def upsert_stream(
    df: DataFrame,
    index: SearchIndex,
    checkpoint: str,
    id_column: str,
    query_name: str | None = None,
    trigger: Mapping[str, object] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start writing a stream by document id; see :func:`upsert_batch`."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: upsert_batch(batch, index, id_column))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def replace_contents(df: DataFrame, index: SearchIndex) -> None:
    """Replace everything in the index with the rows of ``df``."""
    if index.is_offline:
        location = f"{_new_generation(df.sparkSession, index)}/{CONTENTS}"
        df.write.mode("errorifexists").options(**OFFLINE_WRITE_OPTIONS).parquet(location)
        return
    df.write.format(index.format).options(**index.options).mode("overwrite").save(index.resource)


def append_batch(df: DataFrame, index: SearchIndex, name: str | None = None) -> None:
    """Append a bounded frame's rows to the index.

    An offline index takes a batch with a ``name`` once, also if it comes again.
    """
    if index.is_offline:
        spark = df.sparkSession
        location = current_location(spark, index)
        prefix = BATCH_PREFIX if name is None else f"{BATCH_PREFIX}{name}-"
        if name is not None:
            attempts = [part for part in children(spark, location) if part.startswith(prefix)]
            if any(exists(spark, f"{location}/{part}/_SUCCESS") for part in attempts):
                return
        df.write.options(**OFFLINE_WRITE_OPTIONS).parquet(f"{location}/{prefix}{uuid.uuid4().hex}")
        return
    df.write.format(index.format).options(**index.options).mode("append").save(index.resource)


def read_documents(
    spark: SparkSession,
    index: SearchIndex,
    schema: StructType | str | None = None,
    id_column: str | None = None,
) -> DataFrame:
    """Read the index back, one row per document.

    ``schema`` casts the documents' fields back to the table's types; with
    ``id_column`` only the latest document per id is returned.
    """
    if not index.is_offline:
        reader = spark.read.format(index.format).options(**index.options)
        df = reader.load(index.resource)
        if schema is not None:
            target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
        return df

    parts = _part_folders(spark, index)
    # Batches can have fields of their own.
    reader = spark.read.option("mergeSchema", "true")
    if not parts:
        if schema is None:
            raise ValueError(f"index {index} holds no documents and no schema was given")
        return spark.createDataFrame([], schema)
    if schema is not None:
        target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        if id_column is not None:
            target = target.add(VERSION_COLUMN, LongType())
        reader = reader.schema(target)
    # Spark consults a sink log only for a single path; all other parts are read as one.
    streams = [part for part in parts if part.rpartition("/")[2].startswith(STREAM_PREFIX)]
    others = [part for part in parts if part not in streams]
    reads = [[part] for part in streams] + ([others] if others else [])
    df = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (reader.parquet(*paths) for paths in reads))
    if id_column is None:
        return df
    value_columns = [c for c in df.columns if c != VERSION_COLUMN]
    # Latest version of each id, as an aggregate: partial aggregation runs
    # before the shuffle, so an id with many versions never lands whole in
    # one task.
    latest = df.groupBy(id_column).agg(
        F.max_by(F.struct(*[c for c in value_columns if c != id_column]), F.col(VERSION_COLUMN)).alias("doc")
    )
    return latest.select(*[F.col(id_column) if c == id_column else F.col(f"doc.{c}") for c in value_columns])


def first_page(
    spark: SparkSession, index: SearchIndex, n: int = 10, schema: StructType | str | None = None
) -> DataFrame:
    """The first ``n`` documents sorted by all fields in order, NULLs first."""
    docs = read_documents(spark, index, schema)
    return docs.orderBy(*[F.col(c).asc_nulls_first() for c in docs.columns]).limit(n)
