"""Removal of passages that occur more than once, within or across documents.

Every string of ``PASSAGE_BYTES`` bytes belongs to the smallest of the hashes of
the grams in it. Consecutive strings with the same smallest hash form a segment.
Equal strings thus lie in segments of the same hash, wherever they occur.
Segments that are equal as a whole are found by their digest. Those that share
only their hash, or hold its gram twice and so may repeat within themselves, are
compared through suffix arrays, a shard of hashes at a time.

A common line can bring very many segments under one hash. They are then cut
again by the hashes of longer grams, which fewer of them share, until the segments
of each hash fit a shard. Grams as long as a passage tell all passages apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.suffix_arrays import repeated_starts
from ledgerflow.llm.tables import keep
from ledgerflow.sources.tables import read_folder_table

PASSAGE_BYTES = 400
GRAM_BYTES = 16
SHARD_BYTES = 1 << 21
# Longer runs, as in text that repeats itself, are cut, so that no segment outgrows a shard.
RUN_PASSAGES = 1024
BATCH_ROWS = 512


def segments(text: bytes, gram_bytes: int = GRAM_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last, again): runs of passages, by start, with equal smallest hash.

    ``again`` marks the runs in which the gram with that hash occurs repeatedly.
    """
    hashes, size, factor = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1), 1, 0x100000001B3
    while size * 2 <= gram_bytes:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    if gram_bytes > size:
        hashes = hashes[: size - gram_bytes] * np.uint64(factor) + hashes[gram_bytes - size :]
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    all_grams, grams, width = hashes, PASSAGE_BYTES - gram_bytes + 1, 1
    while width * 2 <= grams:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    if grams > width:
        hashes = np.minimum(hashes[: width - grams], hashes[grams - width :])
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    last = np.append(first[1:], len(hashes)) - 1
    cuts = (last - first) // RUN_PASSAGES + 1
    first = np.repeat(first, cuts) + RUN_PASSAGES * (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts))
    last, smallest = np.minimum(np.repeat(last, cuts), first + RUN_PASSAGES - 1), hashes[first]
    again = [
        np.count_nonzero(all_grams[a : b + grams] == value) > 1
        for a, b, value in zip(first.tolist(), last.tolist(), smallest, strict=True)
    ]
    return smallest.view(np.int64), first, last, np.array(again)


def _cut(batches: Iterator[pa.RecordBatch], keys: list[str], gram_bytes: int) -> Iterator[pa.RecordBatch]:
    """Segments of each text: its ``keys``, anchor, first, last, again, digest."""
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH_ROWS):
            batch = whole.slice(start, BATCH_ROWS)
            rows, found, digests = [], [], []
            for row, text in enumerate(batch.column("bytes")):
                data = text.as_buffer()
                if data is None or len(data) < PASSAGE_BYTES:
                    continue
                view = memoryview(data)
                anchors, first, last, again = segments(view, gram_bytes)
                rows.append(np.full(len(first), row))
                found.append(np.stack([anchors, first, last, again]))
                digests += [
                    hashlib.blake2b(view[a : b + PASSAGE_BYTES], digest_size=16).digest()
                    for a, b in zip(first.tolist(), last.tolist(), strict=True)
                ]
            if rows:
                at, columns = pa.array(np.concatenate(rows)), np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(key).take(at) for key in keys),
                        pa.array(columns[0]),
                        pa.array(columns[1].astype(np.int32)),
                        pa.array(columns[2].astype(np.int32)),
                        pa.array(columns[3].astype(bool)),
                        pa.array(digests, pa.binary()),
                    ],
                    names=[*keys, "anchor", "first", "last", "again", "digest"],
                )


def _compare(shard: pa.Table) -> pa.Table:
    """Runs of repeated passages in the segments of a shard: digest, low, high."""
    digests = shard.column("digest").to_pylist()
    found = repeated_starts([text.as_py() for text in shard.column("bytes")], PASSAGE_BYTES)
    rows, lows, highs = [], [], []
    for digest, starts in zip(digests, found, strict=True):
        if len(starts):
            breaks = np.flatnonzero(np.diff(starts) > 1)
            lows += starts[np.append(0, breaks + 1)].tolist()
            highs += starts[np.append(breaks, len(starts) - 1)].tolist()
            rows += [digest] * (len(breaks) + 1)
    return pa.table({"digest": pa.array(rows, pa.binary()), "low": pa.array(lows, pa.int32()), "high": pa.array(highs, pa.int32())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of repeated passages of each document and cut them out."""
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, runs in zip(batch.column("bytes"), batch.column("runs").to_pylist(), strict=True):
            data, rest, merged = text.as_py(), [], []
            for run in sorted(runs or (), key=lambda run: run["low"]):
                end = run["high"] + PASSAGE_BYTES
                if merged and run["low"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([run["low"], end])
            place = 0
            for low, high in merged:
                rest.append(data[place:low])
                place = high
            kept.append(b"".join([*rest, data[place:]]))
            removed.append(len(data) - len(kept[-1]))
            spans.append([{"first": low, "end": high} for low, high in merged])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([len(text.as_buffer()) for text in batch.column("bytes")], pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "spans", "kept"],
        )


def _same_text(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    return reduce(and_, (a[key].eqNullSafe(b[key]) for key in keys))


def _repeats(texts: DataFrame, gram_bytes: int = GRAM_BYTES) -> DataFrame:
    """Runs of passages that also start elsewhere in ``texts``: keys of the text, low, high.

    ``texts`` has the column ``bytes``; all others are keys.
    """
    keys = [name for name in texts.columns if name != "bytes"]
    types = "".join(f"{name} {texts.schema[name].dataType.simpleString()}, " for name in keys)
    found = keep(
        texts.mapInArrow(
            lambda batches: _cut(batches, keys, gram_bytes),
            f"{types}anchor long, first int, last int, again boolean, digest binary",
        ),
        "segments",
    )
    distinct = keep(
        found.groupBy("anchor", "digest").agg(
            F.count("*").alias("times"),
            F.max("again").alias("again"), F.min(F.struct(*keys, "first", "last")).alias("sample")
        ),
        "distinct-segments",
    )
    crowded = F.col("anchor_bytes") > SHARD_BYTES if gram_bytes < PASSAGE_BYTES else F.lit(False)
    alike = (
        distinct.groupBy("anchor")
        .agg(
            F.count("*").alias("kinds"),
            F.max("again").alias("again"),
            F.sum(F.expr(f"sample.last - sample.first + {PASSAGE_BYTES}")).alias("anchor_bytes"),
        )
        .where("kinds > 1 or again")
        .select("anchor", crowded.alias("crowded"))
    )
    compared = keep(distinct.join(alike, "anchor").select("anchor", "digest", "crowded", "sample.*"), "alike-segments")
    sizes = compared.groupBy("crowded").agg(F.sum(F.expr(f"last - first + {PASSAGE_BYTES}")).alias("size"))
    size = {row.crowded: row.size for row in sizes.collect()}

    def with_bytes(texts: DataFrame, rows: DataFrame) -> DataFrame:
        return texts.join(rows, _same_text(texts, rows, keys)).select(
            "anchor", "digest", F.expr(f"substring(bytes, first + 1, last - first + {PASSAGE_BYTES})").alias("bytes")
        )

    shards = with_bytes(texts.dropDuplicates(keys), compared.where("not crowded")).select(
        F.pmod(F.xxhash64("anchor"), F.lit(size.get(False, 0) // SHARD_BYTES + 1)).alias("shard"), "digest", "bytes"
    )
    whole = distinct.where("times > 1").select(
        "digest", F.lit(0).alias("low"), F.expr("sample.last - sample.first").alias("high")
    )
    partial = keep(shards.groupBy("shard").applyInArrow(_compare, "digest binary, low int, high int"), "repeated-parts")
    if True in size:
        # Written by themselves, few crowded segments are broadcast and the texts stay in place.
        places = keep(compared.where("crowded"), "crowded-places")
        cut_again = with_bytes(texts, places).select(F.col("digest").alias("segment"), "bytes").dropDuplicates(["segment"])
        finer = _repeats(keep(cut_again, "crowded-segments"), (gram_bytes + PASSAGE_BYTES + 1) // 2)
        partial = partial.unionByName(finer.withColumnRenamed("segment", "digest"))
    return found.join(whole.unionByName(partial), "digest").select(
        *keys, (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high")
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, spans, kept.

    Each byte of the UTF-8 text goes that is covered by a string of 400 bytes
    which also starts anywhere else, in the same or another document. ``spans``
    are the maximal removed runs (first byte, byte after the last), ``kept`` the
    remaining bytes. NULL texts are empty. Repeated rows count as repeats.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )
    keys = ["doc_id", "text_hash"]
    runs = keep(_repeats(texts).groupBy(*keys).agg(F.collect_set(F.struct("low", "high")).alias("runs")), "repeated-runs")
    return (
        texts.join(runs, _same_text(texts, runs, keys), "left")
        .select(texts.doc_id, "bytes", "runs")
        .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<first:long,end:long>>, kept binary")
    )


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages leave of every document.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining
    bytes); see :func:`remove_repeated_passages`.
    """
    docs = read_folder_table(spark, folder, "documents")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
