"""Token totals by source, language and tokenizer, kept up to date by changes.

Totals are sums, so a change only adds the difference that it makes: a new
document adds its tokens, a deleted one takes them away, and a recount adds new
minus old. Each batch of changes is summed up and written once under its name;
the totals are the sum over all batches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import default_tokenizer, shared_tokenizer, tokenizer_json
from ledgerflow.session import work_folder
from ledgerflow.sources.paths import children, exists
from ledgerflow.sources.tables import read_folder_table

KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"
TEXTS_AT_ONCE = 512


def token_count(text: Column | str, definition: str) -> Column:
    """Column with the number of tokens of each whole text; NULL has none."""

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = shared_tokenizer(definition)
        for part in parts:
            counts: list[int] = []
            for first in range(0, len(part), TEXTS_AT_ONCE):
                texts = [text or "" for text in part.iloc[first : first + TEXTS_AT_ONCE]]
                counts += [len(ids) // tokenizer.dtype.itemsize for ids in tokenizer.encode(texts)]
            yield pd.Series(counts, dtype="int64")

    return count(text)


def _finished(spark: SparkSession, store: str, batch: str) -> str | None:
    """The write of ``batch`` that counts: the first complete one by name."""
    folder = f"{store}/{batch}"
    return next((f"{folder}/{name}" for name in children(spark, folder) if exists(spark, f"{folder}/{name}/_SUCCESS")), None)


def commit_changes(changes: DataFrame, store: str, batch: str) -> None:
    """Add a batch of changes to the totals in the folder ``store``.

    ``changes`` has source, lang, tokenizer, old_tokens and new_tokens. A NULL
    old count stands for a new document and a NULL new count for a deleted one; a
    document that moves to another source is deleted there and new here. A batch
    counts once: committing it again, after a failure or by mistake, changes
    nothing.
    """
    spark = changes.sparkSession
    if _finished(spark, store, batch):
        return
    deltas = changes.groupBy(*KEYS).agg(
        F.sum(F.expr("int(new_tokens is not null) - int(old_tokens is not null)")).cast("long").alias("documents"),
        F.sum(F.expr("coalesce(new_tokens, 0) - coalesce(old_tokens, 0)")).cast("long").alias("tokens"),
    )
    deltas.write.parquet(f"{store}/{batch}/{uuid.uuid4().hex}")


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, lang and tokenizer, without empty groups."""
    folders = [path for batch in children(spark, store) if (path := _finished(spark, store, batch))]
    if not folders:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    sums = spark.read.schema(TOTALS_SCHEMA).parquet(*folders).groupBy(*KEYS)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents != 0 or tokens != 0"
    )


def run_token_totals(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals of all documents, committed as the first batch of a new store.

    Columns: source, lang, tokenizer (name of its file), documents, tokens.
    """
    path = tokenizer or default_tokenizer()
    store = work_folder(spark, "token-totals")
    added = read_folder_table(spark, folder, "documents").select(
        "source",
        "lang",
        F.lit(os.path.splitext(os.path.basename(path))[0]).alias("tokenizer"),
        F.lit(None).cast("long").alias("old_tokens"),
        token_count("text", tokenizer_json(path)).alias("new_tokens"),
    )
    commit_changes(added, store, "first-load")
    return read_totals(spark, store)
