"""Live search indexes of enriched deposits, and table mirrors.

Every job here is a Structured Streaming query with its own checkpoint, so it
resumes after a stop without losing or repeating rows. The variants:

* :func:`start_inner_index` - all seven tables as streams, inner joins, no time
  condition. Both sides of every join stay in state, so a lookup row that
  arrives after its deposit still produces the joined document.
* :func:`start_min_age_index` - left joins where a lookup row matches only if
  it is at least ``min_age`` older than the deposit (by the rows' own
  ``time``). A deposit is indexed once it has waited ``lateness`` for lookup
  rows that arrive after it. No deposit is too late to be indexed.
* :func:`start_late_dropping_index` - the same left joins, without rows that
  arrive over a minute behind the newest ones.
* :func:`start_wall_clock_index` - the same left joins with every input stamped
  with processing time on arrival and one-minute watermarks.
* :func:`start_static_lookup_index` - deposits as a stream, the six lookups read
  as fixed tables: no lookup state, unmatched deposits are emitted at once.
* :func:`start_id_index` - the min-age record against fixed lookups, written by
  a content-derived id so replays upsert instead of duplicating.
* :func:`start_table_mirror` - every row of a table as one document.

Where lookups are streams, the rows that arrive are kept as tables beside the
checkpoint (:mod:`ledgerflow.streaming.arrivals`). Each micro-batch joins only what is
new: the deposits that are due, or the matches that new rows complete. Spark plans
these joins by the tables' sizes, as it does with lookups read as fixed tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.ids import content_id
from ledgerflow.operators.enrich import HotKeys, interval, star_join, streaming_left_star_join
from ledgerflow.plans.deposits import (
    DEPOSIT_SCHEMA,
    EXACT_TEXT_ACCOUNT,
    FACT_TABLE,
    INTEGER_ACCOUNT,
    RECORD_COLUMNS,
    DepositTables,
    deposit_lookups,
    deposit_record,
    stream_deposit_tables,
)
from ledgerflow.session import work_folder
from ledgerflow.sources.index import (
    SearchIndex,
    append_batch,
    append_stream,
    first_page,
    read_documents,
    stream_name,
    upsert_stream,
)
from ledgerflow.sources.tables import read_folder_table_stream
from ledgerflow.streaming.arrivals import HEARTBEAT, Arrivals, tagged_rows
from ledgerflow.streaming.runs import CATCH_UP, finish

# Salt buckets per lookup for streaming joins. Customer and holder keys can be
# hot (a pooled account); the small lookups have only a few keys each (a
# dozen statuses, one of them on most deposits), so their handful of rows is
# replicated widely to spread those keys as well.
HOT_KEY_BUCKETS: Mapping[str, int] = {
    "customer": 8,
    "holder": 8,
    "product": 16,
    "currency": 16,
    "branch": 16,
    "status": 32,
}

DEPOSITS = "deposits"

DEFAULT_MIN_AGE = "10 minutes"
# How long a deposit waits for lookup rows that arrive after it.
DEFAULT_LATENESS = "1 day"
# The one-minute input watermark the wall-clock and late-dropping variants use.
SHORT_WATERMARK = "1 minute"

# How a stream's own session joins the rows that arrived. Without them it would plan no
# join by the sizes found, leave a pooled account's deposits in one long task, and sort
# all deposits to join lookups that fit in memory part by part.
JOIN_SETTINGS: Mapping[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}

RECORD_SCHEMA = (
    "cod_acct_no bigint, bal_principal decimal(18,2), ROI int, cod_dep_no bigint, "
    "dat_dep_date string, dat_maturity string, bal_principal_ytd decimal(18,2), "
    "CTR_DEP_TERM int, cod_cust_id bigint, cod_acct_cust_rel string, cod_prod_desc string, "
    "cod_prod string, prod_type_desc string, nam_ccy_short string, nam_currency string, "
    "nam_branch string, cod_cc_brn string"
)
STAMPED_RECORD_SCHEMA = RECORD_SCHEMA + ", time timestamp"
ID_RECORD_SCHEMA = "doc_id string, " + RECORD_SCHEMA


def _joined_inputs(tables: DepositTables, timed: bool = True) -> dict[str, DataFrame]:
    """The inputs by name, without columns that the record's joins don't read."""
    inputs = {DEPOSITS: tables.deposits if timed else tables.deposits.drop("time")}
    for spec in deposit_lookups():
        columns = dict.fromkeys([spec.lookup_key, *spec.columns, *(["time"] if timed else [])])
        inputs[spec.name] = tables.lookups[spec.name].select(*columns)
    return inputs


def completed_records(arrived: Arrivals) -> DataFrame | None:
    """The records of the inner joins that the newest micro-batch completes.

    Each has a new row in at least one input and is found by the first of these: the
    inputs before that one give their earlier rows, those after it all of theirs.
    """
    spans, specs = arrived.spans(), deposit_lookups(INTEGER_ACCOUNT)
    names = [DEPOSITS, *(spec.name for spec in specs)]
    if any(name not in spans for name in names):
        return None
    found = []
    for place, new in enumerate(names):
        if spans[new][1] < arrived.batch_id or any(spans[name][0] == arrived.batch_id for name in names[:place]):
            continue
        rows = {name: arrived.rows(name, f"batch < {arrived.batch_id}") for name in names[:place]}
        rows |= {new: arrived.rows(new, f"batch = {arrived.batch_id}")}
        rows |= {name: arrived.rows(name) for name in names[place + 1 :]}
        # New lookup rows are few, so they are joined first.
        lookups = [(replace(spec, small=False), rows[spec.name]) for spec in specs if spec.name == new]
        lookups += [(spec, rows[spec.name]) for spec in specs if spec.name != new]
        found.append(deposit_record(star_join(rows[DEPOSITS], lookups, how="inner")))
    return reduce(DataFrame.unionAll, found) if found else None


def due_records(arrived: Arrivals, min_age: str, delay: str) -> DataFrame | None:
    """The left-join records of the deposits that are due with the newest micro-batch.

    A deposit is due once every input's clock is ``delay`` or more past its own. It
    then meets all lookup rows that have arrived.
    """
    specs = deposit_lookups(EXACT_TEXT_ACCOUNT)
    before, now = arrived.newest([DEPOSITS, *(spec.name for spec in specs)])
    if now is None:
        return None
    due = F.col("clock") <= _moment(now, delay)
    if before is not None:
        due = due & ((F.col("batch") == arrived.batch_id) | (F.col("clock") > _moment(before, delay)))
    deposits = arrived.rows(DEPOSITS, due)
    if not deposits.head(1):
        return None
    joined = star_join(deposits, [(spec, arrived.rows(spec.name)) for spec in specs], how="left", min_age=min_age)
    return deposit_record(joined, extra=(F.current_timestamp().alias("time"),))


def _moment(micros: int, delay: str) -> Column:
    return F.timestamp_micros(F.lit(micros)) - interval(delay)


def _start_over_arrivals(
    rows: DataFrame,
    index: SearchIndex,
    checkpoint: str,
    records: Callable[[Arrivals], DataFrame | None],
    trigger: Mapping[str, object] | None,
    query_name: str | None,
    late_after: str | None = None,
) -> StreamingQuery:
    """Keep the arriving ``rows`` and append the ``records`` that each micro-batch gives.

    With ``late_after``, rows so far behind the input that lags most are dropped.
    """
    checkpoint = checkpoint.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        for setting, value in JOIN_SETTINGS.items():
            batch.sparkSession.conf.set(setting, value)
        arrived = Arrivals.of(batch.sparkSession, batch, f"{checkpoint}-arrived", batch_id)
        if late_after is not None:
            newest, _ = arrived.newest([DEPOSITS, *(spec.name for spec in deposit_lookups())])
            if newest is not None:
                batch = batch.where(F.col("clock") > _moment(newest, late_after))
        arrived.add(batch)
        found = records(arrived)
        if found is not None:
            append_batch(found, index, f"{stream_name(checkpoint)}-{batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def min_age_enriched_stream(
    tables: DepositTables,
    min_age: str = DEFAULT_MIN_AGE,
    wait: str | None = DEFAULT_LATENESS,
    watermark: str | None = None,
    max_age: str | None = None,
    salt_buckets: Mapping[str, int] | None = HOT_KEY_BUCKETS,
    hot: HotKeys | None = None,
    heartbeats: DataFrame | None = None,
) -> DataFrame:
    """Every deposit left-joined to lookup rows at least ``min_age`` older.

    ``wait`` is how long a deposit stays open for lookup rows that arrive after
    it. With ``wait=None``, rows later than ``watermark`` are dropped instead.
    Adds ``time``, the processing time at which each record is produced.
    """
    if tables.deposits.isStreaming and any(df.isStreaming for df in tables.lookups.values()):
        joined = streaming_left_star_join(
            tables.deposits,
            tables.bound(EXACT_TEXT_ACCOUNT),
            min_age=min_age,
            max_age=max_age,
            watermark=watermark,
            salt_buckets=salt_buckets,
            wait=wait,
            hot_keys=hot,
            heartbeats=heartbeats,
        )
    else:
        joined = star_join(
            tables.deposits,
            tables.bound(EXACT_TEXT_ACCOUNT),
            how="left",
            min_age=min_age,
            max_age=max_age,
            watermark=watermark,
        )
    # A second watermark on the output is rejected by Spark and nothing
    # stateful follows, so the output stamp is a plain column.
    return deposit_record(joined, extra=(F.current_timestamp().alias("time"),))


def start_inner_index(
    tables: DepositTables,
    index: SearchIndex,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
) -> StreamingQuery:
    """Index every fully matched deposit as the 17-column record."""
    rows = tagged_rows(_joined_inputs(tables, timed=False))
    return _start_over_arrivals(rows, index, checkpoint, completed_records, trigger, query_name)


def start_min_age_index(
    tables: DepositTables,
    index: SearchIndex,
    checkpoint: str,
    min_age: str = DEFAULT_MIN_AGE,
    lateness: str = DEFAULT_LATENESS,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
    heartbeats: DataFrame | None = None,
) -> StreamingQuery:
    """Index every deposit, enriched by lookup rows at least ``min_age`` older.

    With ``heartbeats``, a stream of any rows, deposits are indexed while lookups
    are quiet: each heartbeat releases those that have waited for ``lateness``.
    """
    inputs = _joined_inputs(tables)
    if heartbeats is not None:
        inputs[HEARTBEAT] = heartbeats
    return _start_over_arrivals(
        tagged_rows(inputs), index, checkpoint, lambda arrived: due_records(arrived, min_age, lateness), trigger, query_name
    )


def start_late_dropping_index(
    tables: DepositTables,
    index: SearchIndex,
    checkpoint: str,
    min_age: str = DEFAULT_MIN_AGE,
    watermark: str = SHORT_WATERMARK,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
) -> StreamingQuery:
    """The left-join index without deposits and lookup rows that arrive late.

    A row is late if its ``time`` is ``watermark`` or more behind the newest
    one of the stream that lags most.
    """
    rows = tagged_rows(_joined_inputs(tables), clock=F.col("time"))
    return _start_over_arrivals(
        rows, index, checkpoint, lambda arrived: due_records(arrived, min_age, watermark), trigger, query_name, late_after=watermark
    )


def start_wall_clock_index(
    tables: DepositTables,
    index: SearchIndex,
    checkpoint: str,
    min_age: str = DEFAULT_MIN_AGE,
    watermark: str = SHORT_WATERMARK,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
) -> StreamingQuery:
    """The left-join index with every input stamped with processing time on arrival.

    Rows read in the same micro-batch share one stamp, so a deposit only meets
    lookup rows that arrived at least ``min_age`` earlier in wall-clock time,
    and replaying the same data can give different documents.
    """
    stamped = DepositTables(
        deposits=tables.deposits.withColumn("time", F.current_timestamp()),
        lookups={n: df.withColumn("time", F.current_timestamp()) for n, df in tables.lookups.items()},
    )
    return start_late_dropping_index(stamped, index, checkpoint, min_age, watermark, trigger, query_name)


def start_static_lookup_index(
    tables: DepositTables,
    index: SearchIndex,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
) -> StreamingQuery:
    """Index streaming deposits left-joined to the lookups read as fixed tables."""
    joined = star_join(tables.deposits, tables.bound(EXACT_TEXT_ACCOUNT), how="left")
    return append_stream(deposit_record(joined), index, checkpoint, query_name, trigger)


def start_id_index(
    tables: DepositTables,
    index: SearchIndex,
    checkpoint: str,
    min_age: str = DEFAULT_MIN_AGE,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
) -> StreamingQuery:
    """Upsert the min-age record of each deposit under an id derived from its content.

    With the lookups read as fixed tables, the age condition needs no
    watermark and no state; exact duplicate records share an id and collapse
    into one document.
    """
    joined = star_join(
        tables.deposits,
        tables.bound(EXACT_TEXT_ACCOUNT),
        how="left",
        min_age=min_age,
    )
    record = deposit_record(joined)
    documents = record.select(content_id(RECORD_COLUMNS).alias("doc_id"), *RECORD_COLUMNS)
    return upsert_stream(documents, index, checkpoint, "doc_id", query_name, trigger)


def start_table_mirror(
    stream: DataFrame,
    index: SearchIndex,
    checkpoint: str,
    trigger: Mapping[str, object] | None = CATCH_UP,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every row of a streamed table to the index, unchanged."""
    return append_stream(stream, index, checkpoint, query_name, trigger)


# Jobs over a table folder -------------------------------------------------


def _run_into_index(spark: SparkSession, job: str, start) -> SearchIndex:
    work = work_folder(spark, job)
    index = SearchIndex.offline(f"{work}/index")
    finish(start(index, f"{work}/checkpoint"))
    return index


def run_deposit_index_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Run the inner-join index over a folder's tables until caught up; read it back."""
    tables = stream_deposit_tables(spark, folder)
    index = _run_into_index(
        spark, "deposit-index-inner", lambda ix, cp: start_inner_index(tables, ix, cp)
    )
    return read_documents(spark, index, RECORD_SCHEMA)


def run_min_age_index(
    spark: SparkSession,
    folder: str,
    index: SearchIndex,
    checkpoint: str,
    min_age: str = DEFAULT_MIN_AGE,
    lateness: str = DEFAULT_LATENESS,
) -> None:
    """Run the min-age index over a folder's tables until caught up."""
    tables = stream_deposit_tables(spark, folder)
    finish(start_min_age_index(tables, index, checkpoint, min_age=min_age, lateness=lateness))


def run_wall_clock_index(
    spark: SparkSession, folder: str, index: SearchIndex, checkpoint: str
) -> None:
    """Run the processing-time-stamped index over a folder's tables until caught up."""
    tables = stream_deposit_tables(spark, folder)
    finish(start_wall_clock_index(tables, index, checkpoint))


def run_static_lookup_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fixed-lookup index until caught up; read it back."""
    tables = stream_deposit_tables(spark, folder, lookups_as_streams=False)
    index = _run_into_index(
        spark, "deposit-index-static", lambda ix, cp: start_static_lookup_index(tables, ix, cp)
    )
    return read_documents(spark, index, RECORD_SCHEMA)


def run_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the id-keyed index until caught up; read one document per id."""
    tables = stream_deposit_tables(spark, folder, lookups_as_streams=False)
    index = _run_into_index(
        spark, "deposit-index-ids", lambda ix, cp: start_id_index(tables, ix, cp)
    )
    return read_documents(spark, index, ID_RECORD_SCHEMA, id_column="doc_id")


def mirror_deposit_table(spark: SparkSession, folder: str) -> SearchIndex:
    """Mirror the deposit table of ``folder`` into a new offline index."""
    stream = read_folder_table_stream(spark, folder, FACT_TABLE)
    return _run_into_index(
        spark, "table-mirror", lambda ix, cp: start_table_mirror(stream, ix, cp)
    )


def run_table_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the deposit table into an index and read the documents back."""
    return read_documents(spark, mirror_deposit_table(spark, folder), DEPOSIT_SCHEMA)


def run_index_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Read a mirrored deposit index back, cast to the table's types."""
    index = mirror_deposit_table(spark, folder)
    return read_documents(spark, index, DEPOSIT_SCHEMA)


def run_index_first_page(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First ``n`` documents of a mirrored deposit index in a repeatable order."""
    index = mirror_deposit_table(spark, folder)
    return first_page(spark, index, n, DEPOSIT_SCHEMA)
