"""Packing of tokenised documents into sequences with a fixed mixture.

Every source has a queue of tokens. Each sequence takes a quantum from every
queue in turn, in proportion to the queue's share of all tokens. A quantum is
not a whole number of tokens: what a queue is still due (its deficit) carries
over to the next sequence, so all queues run dry together. As a queue is served
at a constant rate, the tokens it has given up to any sequence follow from the
sequence's number alone, and every partition can pack its documents by itself.

The smallest of very many sources share a queue. Their documents are ordered by
their relative place in their source, so these sources run dry together as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import keep, running_starts
from ledgerflow.llm.tokens import default_tokenizer, shared_tokenizer, tokenizer_json
from ledgerflow.sources.tables import read_folder_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# Sources beyond the largest MAX_QUEUES - 1 share the last queue.
MAX_QUEUES = 64
# Quanta are counted in 1/65536 of a token.
FRACTION_BITS = 16
# Tokens of the shared queue that are put in order at once.
BUCKET_TOKENS = 1 << 20
BATCH_ROWS = 512

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
)


@dataclass(frozen=True)
class Queues:
    """Tokens and quantum of each queue; sequences are filled in queue order."""

    tokens: np.ndarray
    quanta: np.ndarray

    @classmethod
    def of(cls, tokens: list[int], sequence_tokens: int) -> Queues:
        # A queue gives at most one token more than its quantum, so a quantum
        # sum that leaves a token for each queue never overfills a sequence.
        sequences = max(1, -(-sum(tokens) // (sequence_tokens - len(tokens))))
        quanta = [max(1, -((-n << FRACTION_BITS) // sequences)) for n in tokens]
        return cls(np.array(tokens, dtype=np.int64), np.array(quanta, dtype=np.int64))

    def served(self, sequence: np.ndarray, queue: np.ndarray | slice) -> np.ndarray:
        """Tokens that a queue has given before ``sequence``."""
        return np.minimum(self.tokens[queue], (sequence * self.quanta[queue]) >> FRACTION_BITS)

    def sequence_of(self, token: np.ndarray, queue: np.ndarray) -> np.ndarray:
        return (((token + 1) << FRACTION_BITS) - 1) // self.quanta[queue]


def tokenize(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, source, part, start, n_tokens, ids: whole texts, each with an end id.

    ``start`` counts the tokens of the source's earlier documents in the same
    partition ``part``. ``ids`` has the little-endian ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        end = np.array([END_ID], dtype=tokenizer.dtype).tobytes()
        part = TaskContext.get().partitionId()
        given: dict[str | None, int] = {}
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                sources = batch.column("source").to_pylist()
                ids = [found + end for found in tokenizer.encode([text or "" for text in batch.column("text").to_pylist()])]
                counts = [len(found) // tokenizer.dtype.itemsize for found in ids]
                starts = []
                for source, count in zip(sources, counts, strict=True):
                    starts.append(given.get(source, 0))
                    given[source] = starts[-1] + count
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(sources, pa.string()),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "source", "part", "start", "n_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        encode, "doc_id long, source string, part int, start long, n_tokens long, ids binary"
    )


def _pieces(batch: pa.RecordBatch, queues: Queues) -> pa.RecordBatch:
    """Pieces of documents given with their place in their queue."""
    queue, start, count = (batch.column(name).to_numpy() for name in ("queue", "queue_start", "n_tokens"))
    first = queues.sequence_of(start, queue)
    spans = queues.sequence_of(start + count - 1, queue) - first + 1
    row = np.repeat(np.arange(len(start)), spans)
    sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
    low = np.maximum(start[row], queues.served(sequence, queue[row]))
    high = np.minimum((start + count)[row], queues.served(sequence + 1, queue[row]))
    full = high > low
    row, sequence, low, high = row[full], sequence[full], low[full], high[full]
    known, at = np.unique(sequence, return_inverse=True)
    given = queues.served(known[:, None] + 1, slice(None)) - queues.served(known[:, None], slice(None))
    before = np.cumsum(given, axis=1) - given
    offset = before[at, queue[row]] + low - queues.served(sequence, queue[row])

    checks = np.empty(len(row), dtype=np.int64)
    begin, end = (low - start[row]) * 4, (high - start[row]) * 4
    edges = np.searchsorted(row, np.arange(len(start) + 1))
    for doc, ids in enumerate(batch.column("ids")):
        raw = ids.as_buffer()
        wide = memoryview(np.frombuffer(raw, dtype=f"<u{len(raw) // count[doc]}").astype("<u4").tobytes())
        for i in range(edges[doc], edges[doc + 1]):
            checks[i] = zlib.crc32(wide[begin[i] : end[i]])
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id").take(pa.array(row)),
            pa.array(low - start[row]),
            pa.array(high - low),
            pa.array(checks),
            pa.array(count[row]),
            pa.array(sequence),
            pa.array(offset),
            batch.column("source").take(pa.array(row)),
        ],
        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"],
    )


def _mixed_starts(docs: DataFrame, tokens: int) -> DataFrame:
    """Places in the shared queue, which holds ``tokens``: of_source, of_part, of_start, queue_start.

    A document stands for a point within its share of its source. The point's
    relative position in the document differs by source, or else the first
    documents of all sources, and sources of one document, would come together.
    """
    within = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    placed = docs.select(
        F.col("source").alias("of_source"),
        F.col("part").alias("of_part"),
        F.col("start").alias("of_start"),
        "n_tokens",
        "queue",
        ((F.col("source_start") + within * F.col("n_tokens")) / F.col("source_tokens")).alias("place"),
    ).withColumn("bucket", F.floor(F.col("place") * (tokens // BUCKET_TOKENS + 1)))
    order = ["place", "of_source", "of_part", "of_start"]
    return running_starts(placed, ["queue"], "bucket", order, {"queue_start": "n_tokens"}).select(*order[1:], "queue_start")


def pack_documents(docs: DataFrame, definition: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents in sequences of at most ``sequence_tokens``.

    One row per piece: doc_id, start and length in its document's ids, ids_crc32
    (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset
    in the sequence, source. Every id of every row lies in one piece. NULL and
    empty texts consist of the end id alone; NULL is a source of its own; an
    empty table gives no pieces.
    """
    spark = docs.sparkSession
    tokens = keep(tokenize(docs, definition), "tokens")
    by_part = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("part_tokens"))
    sizes = by_part.groupBy("source").agg(F.sum("part_tokens").alias("source_tokens"))
    largest = sizes.orderBy(F.desc("source_tokens"), "source").limit(MAX_QUEUES - 1)
    named = [row.source for row in sorted(largest.collect(), key=lambda row: (row.source is None, row.source or ""))]
    numbers = spark.createDataFrame([(name, i) for i, name in enumerate(named)], "queue_source string, queue int")
    queued = (
        by_part.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("queue_source")), "left")
        .withColumn("queue", F.coalesce("queue", F.lit(len(named))))
        .drop("queue_source")
    )
    in_source = Window.partitionBy("source")
    starts = keep(
        queued.withColumns(
            {
                "part_start": F.sum("part_tokens").over(in_source.orderBy("part")) - F.col("part_tokens"),
                "source_tokens": F.sum("part_tokens").over(in_source),
            }
        ),
        "queue-starts",
    )
    totals = {row.queue: row.tokens for row in starts.groupBy("queue").agg(F.sum("part_tokens").alias("tokens")).collect()}
    if not totals:
        return spark.createDataFrame([], PIECE_SCHEMA)
    queues = Queues.of([totals.get(i, 0) for i in range(max(totals) + 1)], sequence_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                yield _pieces(whole.slice(first, BATCH_ROWS), queues)

    placed = tokens.join(
        starts.select(
            F.col("source").alias("part_source"), F.col("part").alias("in_part"), "queue", "part_start", "source_tokens"
        ),
        F.col("source").eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("in_part")),
    ).withColumn("source_start", F.col("part_start") + F.col("start"))
    columns = ["doc_id", "source", "queue", "queue_start", "n_tokens", "ids"]
    alone = placed.withColumn("queue_start", F.col("source_start")).select(*columns)
    if len(named) in totals:
        shared = placed.where(F.col("queue") == len(named))
        same_document = (
            F.col("source").eqNullSafe(F.col("of_source"))
            & (F.col("part") == F.col("of_part"))
            & (F.col("start") == F.col("of_start"))
        )
        mixed = shared.join(_mixed_starts(shared, totals[len(named)]), same_document).select(*columns)
        placed = alone.where(F.col("queue") != len(named)).unionByName(mixed)
    else:
        placed = alone
    return placed.mapInArrow(pack, PIECE_SCHEMA)


def run_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens; see :func:`pack_documents`."""
    return pack_table(spark, read_folder_table(spark, folder, "documents"), folder, tokenizer)


def pack_table(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """``docs`` packed as by :func:`run_packing`."""
    return pack_documents(docs, tokenizer_json(tokenizer or default_tokenizer()))
