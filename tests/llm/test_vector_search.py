"""Vector search over rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.llm import vector_search


def test_blocks_are_not_broadcast(spark, monkeypatch):
    """Several blocks on both sides give the exact result, and none passes through the driver."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 5)
    rows = spark.range(400).select("id", F.array(F.col("id") % 7, F.col("id") % 11 - 5, F.lit(1).cast("long")).alias("vector"))
    found = vector_search.search(rows, rows.where("id % 20 = 0"), top=3)
    vectors = {row.id: row.vector for row in rows.collect()}
    expected = []
    for query in range(0, 400, 20):
        scores = [(-sum(a * b for a, b in zip(vectors[query], vector)), i) for i, vector in vectors.items() if i != query]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:3], start=1)]
    assert sorted(tuple(row) for row in found.collect()) == expected
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
