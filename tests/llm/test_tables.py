"""Samples that the text jobs learn from."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from ledgerflow.llm.tables import sample_by


def test_samples_are_the_smallest_hashes_of_each_group(spark):
    # A common group, a rare one, rows without a group, and repeated keys.
    rows = spark.range(5000).selectExpr(
        "id div 2 as doc_id", "case when id % 50 = 0 then 'rare' when id % 7 = 0 then null else 'common' end as lang"
    )
    hashed = rows.select("lang", F.xxhash64("doc_id").alias("hash"), "doc_id").collect()
    expected = []
    for lang in {row.lang for row in hashed}:
        expected += sorted((row.hash, row.doc_id, lang) for row in hashed if row.lang == lang)[:120]
    sample = sample_by(rows.repartition(9), "lang", 120)
    found = [(row.hash, row.doc_id, row.lang) for row in sample.withColumn("hash", F.xxhash64("doc_id")).collect()]
    assert collections.Counter(found) == collections.Counter(expected)
    assert sample_by(rows.where("doc_id < 0"), "lang", 120).count() == 0
