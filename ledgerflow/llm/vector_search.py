"""Exact top-k search by inner product over sparse integer vectors.

The searched rows are dealt into blocks. A block keeps its postings by term:
the rows that have the term, with their weights. Query rows add the weighted
postings of their terms into a dense array of scores, one term at a time. The
best of each block are selected, and the selections are merged.

Every task takes some blocks of each side. Blocks are neither copied for the others
that they meet nor collected in one place, so what is moved grows with the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import keep
from ledgerflow.sources.tables import read_folder_table

BLOCK_ROWS = 4096
QUERY_ROWS = 512
QUERIES_AT_ONCE = 16
# How many blocks of rows and of queries a task takes. Few rows are dealt more finely.
BLOCKS_PER_TASK = 16
ASKED_PER_TASK = 8
LEAST_TASKS = 32
TOP = 20


def _blocks(rows: DataFrame, block_rows: int, name: str) -> tuple[DataFrame, int]:
    """Rows (id, vector) dealt into blocks of about ``block_rows``, one row each,
    and the number of blocks."""
    blocks = -(-rows.count() // block_rows) or 1
    numbered = rows.withColumn(f"{name}_block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    grouped = numbered.groupBy(f"{name}_block").agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias(name))
    return keep(grouped, f"{name}-blocks"), blocks


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, dense weights by term) of a block."""
    vectors = rows.field("vector")
    lengths = vectors.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(rows)), lengths)
    term = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weights = np.zeros((lengths.max(initial=0), len(rows)), dtype=np.int64)
    weights[term, owner] = vectors.flatten().to_numpy()
    return rows.field("id").to_numpy(), weights


def block_scores(searched: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products (query, row) of two blocks of weights by term.

    A few queries at a time collect their scores, so that these stay in the
    processor's cache while all terms are added. A term that few rows have
    touches those only.
    """
    largest = len(searched) * int(np.abs(searched).max(initial=0)) * int(np.abs(queries).max(initial=0))
    exact = np.int32 if largest < 1 << 31 else np.int64
    searched, queries = searched.astype(exact), queries.astype(exact)
    postings = [np.flatnonzero(weights) for weights in searched]
    scores = np.zeros((queries.shape[1], searched.shape[1]), dtype=exact)
    for first in range(0, len(scores), QUERIES_AT_ONCE):
        part = scores[first : first + QUERIES_AT_ONCE]
        added = np.empty_like(part)
        for weights, rows, asking in zip(searched, postings, queries[:, first : first + QUERIES_AT_ONCE]):
            if len(rows) * 8 < len(weights):
                part[:, rows] += asking[:, None] * weights[rows]
            else:
                part += np.multiply(asking[:, None], weights, out=added)
    return scores


def best_rows(scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores; among equals, the first."""
    if len(scores) <= top:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - top)[len(scores) - top]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: top - len(above)]])


def search(rows: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows for each query: query_id, rank (from 1), id, score.

    Both tables have id (long) and vector (array of long, one number per term;
    missing terms count as 0). A query never finds rows with its own id. Equal
    scores rank by id. An empty table on either side gives no rows.
    """
    searched, blocks = _blocks(rows, BLOCK_ROWS, "searched")
    asked, asked_blocks = _blocks(queries, QUERY_ROWS, "asked")
    parts = max(min(blocks, LEAST_TASKS), -(-blocks // BLOCKS_PER_TASK))
    # Spark would broadcast blocks by their size in files, a small part of that in memory.
    met = (
        searched.repartition(parts, "searched_block")
        .hint("shuffle_replicate_nl")
        .crossJoin(asked.repartition(-(-asked_blocks // ASKED_PER_TASK), "asked_block"))
        .select("asked", "searched")
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked_rows, searched_rows in zip(batch.column("asked"), batch.column("searched"), strict=True):
                query_ids, query_weights = _matrix(asked_rows.values)
                ids, weights = _matrix(searched_rows.values)
                scores = block_scores(weights, query_weights)
                found = []
                for query, own in enumerate(scores):
                    others = np.flatnonzero(ids != query_ids[query])
                    best = others[best_rows(own[others], top)]
                    found.append((np.full(len(best), query_ids[query]), ids[best], own[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)],
                    names=["query_id", "id", "score"],
                )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        met.mapInArrow(score, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "id", "score")
    )


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by exhaustive search.

    Components x count as floor(64 * x). Vectors that are NULL or hold NULL or
    non-finite components take no part. Columns: query_id, rank (from 1),
    vec_id, score (inner product).
    """
    vectors = keep(
        read_folder_table(spark, folder, "embeddings")
        .where(
            "vec_id is not null and embedding is not null and forall(embedding, "
            "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        )
        .select(
            F.col("vec_id").cast("long").alias("id"),
            F.expr("transform(embedding, x -> cast(floor(64 * double(x)) as long))").alias("vector"),
        ),
        "vectors",
    )
    return search(vectors, vectors.where("id % 20 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )
