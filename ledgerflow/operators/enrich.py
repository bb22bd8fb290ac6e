"""Star join: one fact table joined directly to any number of lookup tables.

One definition serves batch and streaming inputs alike. Each lookup is an
equi-join on a (possibly normalised) key, optionally restricted to lookup rows
of a minimum and maximum age relative to the fact row, as an inner or a left
join. Semantics are those of plain SQL joins with bag semantics:

* NULL keys never match;
* a fact row is repeated once per matching lookup row (repeats multiply);
* in a left join a fact row without matches is kept once, with that lookup's
  columns NULL;
* nothing is deduplicated.

Plan choices, all of which leave the result unchanged:

* Lookups are projected to their key, carried columns and time before joining,
  which also keeps streaming state small.
* Spark decides by size which lookups it broadcasts, in a stream anew for every
  micro-batch. Fixed lookups declared small are joined last, so that their texts,
  and the rows that their repeats add, are not shuffled for the large ones.
* Both sides of a shuffled join are left ungrouped, so Spark can split the
  partition of a hot key, or that of the NULL keys in a left join.
* Where it can't (joins of streams, grouped lookups), lookups can be salted:
  fact rows get a deterministic bucket and the lookup rows are replicated into
  every bucket, so one hot key (a pooled account) is split over many tasks.
  This is exact: every fact row still meets every lookup row of its key once.
  Where the hot keys are known (:func:`frequent_keys`), only theirs are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import null_spreading_salt, row_salt

NULL_KEY_BUCKETS = 64
# A key is hot if it is on more than this share of the fact rows.
HOT_SHARE = 0.01

# Hot keys by lookup, as text; None stands for every key.
HotKeys = Mapping[str, Sequence[str] | None]


@dataclass(frozen=True)
class Lookup:
    """How one lookup table joins the fact table.

    ``fact_key`` and ``lookup_key`` name the key columns; ``key_reading``
    optionally turns the lookup's key column into the fact key's type (for
    example account text into a number). ``columns`` are carried into the
    output as ``<name>__<column>``. ``small`` marks tables that hardly grow;
    they are joined last.
    """

    name: str
    fact_key: str
    lookup_key: str
    columns: tuple[str, ...] = ()
    key_reading: Callable[[Column], Column] | None = None
    small: bool = False

    def out(self, column: str) -> str:
        """Output name of a carried lookup column."""
        return f"{self.name}__{column}"


def has_watermark(df: DataFrame, column: str) -> bool:
    """Whether ``column`` of ``df`` already carries an event-time watermark."""
    return "spark.watermarkDelayMs" in df.schema[column].metadata


def interval(value: str) -> Column:
    """A day-time interval literal such as ``interval("10 minutes")``."""
    return F.expr(f"INTERVAL {value}")


def frequent_keys(fact: DataFrame, lookups: Sequence[Lookup], share: float = HOT_SHARE) -> DataFrame:
    """``lookup`` and ``key`` (as text) of the keys on more than ``share`` of the fact rows.

    There are at most 1 / ``share`` for each lookup. Keys are counted in sketches of a
    fixed size, so none are shuffled; a key close to the limit may be misjudged, which
    changes how a join is spread, not its result.
    """
    most = math.ceil(1 / share)
    counted = fact.agg(
        F.count("*").alias("total"),
        *(F.expr(f"approx_top_k(cast(`{s.fact_key}` as string), {most}, {100 * most})").alias(s.name) for s in lookups),
    )
    keys = F.array(*(F.struct(F.lit(s.name).alias("lookup"), F.col(s.name).alias("keys")) for s in lookups))
    return (
        counted.select("total", F.inline(keys))
        .select("total", "lookup", F.inline("keys"))
        .where(F.col("item").isNotNull() & (F.col("count") > share * F.col("total")))
        .select("lookup", F.col("item").alias("key"))
    )


def _is_hot(key: Column, lookup: str, hot_keys: HotKeys | None) -> Column:
    hot = (hot_keys or {}).get(lookup)
    return F.lit(True) if hot is None else F.coalesce(key.cast("string").isin(list(hot)), F.lit(False))


def _every_salt(key: Column, lookup: str, buckets: int, hot_keys: HotKeys | None) -> Column:
    """The buckets that a lookup row is copied into."""
    return F.when(_is_hot(key, lookup, hot_keys), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))


def star_join(
    fact: DataFrame,
    lookups: Sequence[tuple[Lookup, DataFrame]],
    how: str = "inner",
    min_age: str | None = None,
    max_age: str | None = None,
    time_column: str = "time",
    watermark: str | None = None,
    salt_buckets: Mapping[str, int] | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``fact`` to every lookup; returns fact columns plus carried columns.

    ``min_age``/``max_age`` (interval text such as ``"10 minutes"``) restrict
    matches to lookup rows with ``fact.time - max_age <= lookup.time <=
    fact.time - min_age``. ``watermark`` sets an event-time watermark with that
    delay on every input's time column, which streaming joins with age bounds
    need. ``salt_buckets`` maps lookup names to a number of buckets for
    splitting the ``hot_keys``, or all keys without these.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    timed = min_age is not None or max_age is not None
    salt_buckets = dict(salt_buckets or {})

    result = fact
    if salt_buckets:
        result = result.withColumn("__spread", F.xxhash64(*[F.col(c) for c in fact.columns]))
    if watermark is not None and not has_watermark(fact, time_column):
        result = result.withWatermark(time_column, watermark)

    for spec, df in sorted(lookups, key=lambda lookup: lookup[0].small and not lookup[1].isStreaming):
        side = _prepare_lookup(spec, df, timed, time_column, watermark)
        key, salt = f"{spec.name}__key", f"{spec.name}__salt"
        condition = F.col(spec.fact_key) == F.col(key)
        buckets = salt_buckets.get(spec.name, 1)
        if buckets > 1:
            hot = _is_hot(F.col(spec.fact_key), spec.name, hot_keys)
            result = result.withColumn(f"{salt}_f", F.when(hot, row_salt(F.col("__spread"), buckets)).otherwise(F.lit(0)))
            side = side.withColumn(salt, F.explode(_every_salt(F.col(key), spec.name, buckets, hot_keys)))
            condition = condition & (F.col(f"{salt}_f") == F.col(salt))
        if timed:
            lookup_time = F.col(f"{spec.name}__time")
            if min_age is not None:
                condition = condition & (F.col(time_column) >= lookup_time + interval(min_age))
            if max_age is not None:
                condition = condition & (lookup_time >= F.col(time_column) - interval(max_age))
        result = result.join(side, condition, how).drop(key, f"{spec.name}__time", salt, f"{salt}_f")
    return result.drop("__spread")


def _prepare_lookup(
    spec: Lookup, df: DataFrame, timed: bool, time_column: str, watermark: str | None
) -> DataFrame:
    """Project one lookup to what its join needs."""
    key_column = F.col(spec.lookup_key)
    key = spec.key_reading(key_column) if spec.key_reading else key_column
    key_name = f"{spec.name}__key"
    selected = [key.alias(key_name)]
    selected += [F.col(c).alias(spec.out(c)) for c in spec.columns]
    if timed:
        selected.append(F.col(time_column).alias(f"{spec.name}__time"))
    side = df.select(*selected)
    if watermark is not None and timed and side.isStreaming:
        # Spark pushes NULL-key filters below the watermark, so a
        # heartbeat row meant to move a quiet lookup's event time forward
        # must carry a key that is not NULL (and matches nothing).
        side = side.withWatermark(f"{spec.name}__time", watermark)
    return side.where(F.col(key_name).isNotNull())


def streaming_left_star_join(
    fact: DataFrame,
    lookups: Sequence[tuple[Lookup, DataFrame]],
    min_age: str | None,
    watermark: str | None = None,
    max_age: str | None = None,
    time_column: str = "time",
    salt_buckets: Mapping[str, int] | None = None,
    wait: str | None = None,
    hot_keys: HotKeys | None = None,
    heartbeats: DataFrame | None = None,
) -> DataFrame:
    """Left star join of streams, emitting every fact row exactly once when final.

    When a row is final depends on one of two clocks. With ``wait``, it is that
    of the arrivals: a fact row waits so long for lookup rows that arrive after
    it, and no row is ever too late, whatever its ``time``. With ``watermark``
    instead, it is the rows' own ``time``, and rows that arrive further behind
    the newest ones than this delay are dropped.

    The clock of arrivals stands still while any input is quiet. ``heartbeats``, a
    stream of any rows, moves it on for all of them: a heartbeat counts as an arrival
    at every input, matches nothing and is no fact row.

    Chaining stream-stream outer joins loses rows: a fact row released with
    NULLs by one join at watermark eviction reaches the next join already
    behind that join's eviction point, and is dropped there if it has no
    match. So all lookups are answered by a single outer join:

    * the lookup streams are unioned into one stream of (lookup name, key as
      text, salt, carried columns, time);
    * each fact row is read once and exploded into one probe per lookup, plus
      a self-probe that matches nothing and stands for the row itself;
    * one stream-stream left join on (lookup, key, salt) with the age
      condition releases each unmatched probe with NULLs once the watermark
      shows that no match can still arrive;
    * an append-mode aggregation keyed by the whole fact row gathers the
      probes' results and is final once every probe has delivered its matches
      or its NULL row;
    * the matches of each lookup are multiplied out. Identical fact rows
      share a group, so the group counts its copies (self-probes) and each
      lookup's list, which holds every match once per copy, is thinned back to
      one entry per match before expanding.

    The fact stream is scanned once per micro-batch and there is one join's
    state. Probes are salted per lookup (``salt_buckets``), which splits hot
    keys and the few keys of small lookups over many partitions; aggregation
    groups hold one fact row and its few matches, so no group is hot.
    """
    salt_buckets = dict(salt_buckets or {})
    if wait is not None:
        arrived = fact.withColumn("__arrived", F.current_timestamp())
        if heartbeats is not None:
            beats = heartbeats.select(F.current_timestamp().alias("__arrived"), F.lit(True).alias("__beat"))
            arrived = arrived.unionByName(beats, allowMissingColumns=True)
        fact = arrived.withWatermark("__arrived", "0 seconds")
        if heartbeats is not None:
            # Spark would move a plain filter below the watermark, where heartbeats are gone
            # before they count. One that depends on the partition, of which none is negative, stays.
            fact = fact.where(F.col("__beat").isNull() | (F.spark_partition_id() < 0)).drop("__beat")
    elif not has_watermark(fact, time_column):
        fact = fact.withWatermark(time_column, watermark)
    fact_columns = fact.columns

    carried: dict[str, list[str]] = {}
    sides = []
    for spec, frame in lookups:
        raw = F.col(spec.lookup_key)
        key = spec.key_reading(raw) if spec.key_reading else raw
        if spec.columns:
            payload = [F.col(c).alias(spec.out(c)) for c in spec.columns]
        else:
            payload = [F.lit(True).alias(f"{spec.name}__hit")]
        carried[spec.name] = _names(spec)
        side = frame.select(
            F.lit(spec.name).alias("__lookup"),
            key.cast("string").alias("__key"),
            *payload,
            F.col(time_column).alias("__lookup_time"),
        )
        if wait is not None:
            if heartbeats is not None:
                # NULL in any column of the join's condition would be filtered before it counts.
                beat = heartbeats.select(
                    F.lit("heartbeat").alias("__lookup"), F.lit("").alias("__key"), F.current_timestamp().alias("__lookup_time")
                )
                side = side.unionByName(beat, allowMissingColumns=True)
            side = side.withColumn("__lookup_arrived", F.current_timestamp())
            side = side.withWatermark("__lookup_arrived", "0 seconds")
        else:
            side = side.withWatermark("__lookup_time", watermark)
        # NULL keys never match; Spark would filter them before the watermark
        # anyway, so heartbeat rows need a key that matches nothing.
        side = side.where(F.col("__key").isNotNull())
        buckets = salt_buckets.get(spec.name, 1)
        salt = F.explode(_every_salt(F.col("__key"), spec.name, buckets, hot_keys)) if buckets > 1 else F.lit(0)
        sides.append(side.withColumn("__salt", salt))
    lookup_rows = sides[0]
    for side in sides[1:]:
        lookup_rows = lookup_rows.unionByName(side, allowMissingColumns=True)

    spread = F.xxhash64(*[F.col(c) for c in fact_columns])
    probes = [
        F.struct(
            F.lit("").alias("lookup"),
            F.lit(None).cast("string").alias("key"),
            F.pmod(spread, F.lit(NULL_KEY_BUCKETS)).cast("int").alias("salt"),
        )
    ]
    for spec, _ in lookups:
        buckets = salt_buckets.get(spec.name, 1)
        key = F.col(spec.fact_key)
        salt = null_spreading_salt(key, spread, NULL_KEY_BUCKETS)
        if buckets > 1:
            salt = F.when(_is_hot(key, spec.name, hot_keys), row_salt(spread, buckets)).otherwise(salt)
        probes.append(
            F.struct(
                F.lit(spec.name).alias("lookup"),
                key.cast("string").alias("key"),
                salt.alias("salt"),
            )
        )
    probing = fact.withColumn("__probe", F.explode(F.array(*probes))).select(
        *fact_columns,
        F.col("__probe.lookup").alias("__probe_lookup"),
        F.col("__probe.key").alias("__probe_key"),
        F.col("__probe.salt").alias("__probe_salt"),
    )

    condition = (
        (F.col("__probe_lookup") == F.col("__lookup"))
        & (F.col("__probe_key") == F.col("__key"))
        & (F.col("__probe_salt") == F.col("__salt"))
    )
    if min_age is not None:
        condition = condition & (F.col(time_column) >= F.col("__lookup_time") + interval(min_age))
    if max_age is not None:
        condition = condition & (F.col("__lookup_time") >= F.col(time_column) - interval(max_age))
    if wait is not None:
        condition = condition & (F.col("__lookup_arrived") <= F.col("__arrived") + interval(wait))
    answered = probing.join(lookup_rows, condition, "left")

    lists = {name: f"{name}__matches" for name in carried}
    grouped = answered.groupBy(*fact_columns).agg(
        F.count_if(F.col("__probe_lookup") == "").cast("int").alias("__copies"),
        *[
            F.collect_list(
                F.when(F.col("__probe_lookup") == name, F.struct(*[F.col(c) for c in columns]))
            ).alias(lists[name])
            for name, columns in carried.items()
        ],
    )
    result = grouped
    for name, columns in carried.items():
        one_per_match = F.filter(
            F.array_sort(F.col(lists[name])), lambda _, i: i % F.col("__copies") == 0
        )
        result = result.withColumn(lists[name], F.explode(one_per_match))
        result = result.select(
            *[c for c in result.columns if c != lists[name]],
            *[F.col(f"{lists[name]}.{c}").alias(c) for c in columns],
        )
    result = result.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), F.col("__copies"))))
    hits = [f"{spec.name}__hit" for spec, _ in lookups if not spec.columns]
    return result.drop("__copy", "__copies", "__arrived", *hits)


def _names(spec: Lookup) -> list[str]:
    return [spec.out(c) for c in spec.columns] or [f"{spec.name}__hit"]
