"""The index of current deposits against SQL, whatever the order and split of arrival."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans.current_index import CURRENT_INDEX_SQL, read_current_documents, run_current_index, start_current_index
from ledgerflow.plans.deposits import FACT_TABLE, LOOKUP_TABLES, TABLE_SCHEMAS
from ledgerflow.session import work_folder
from ledgerflow.sources.index import SearchIndex
from ledgerflow.sources.tables import table_path
from ledgerflow.streaming.runs import finish
from tests.compare import duckdb_rows


def _plain(rows):
    """Rows with their holders as tuples, so that they can be counted."""
    return collections.Counter(
        (*row[:-1], tuple(tuple(h.values()) if isinstance(h, dict) else tuple(h) for h in row[-1])) for row in map(tuple, rows)
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_current_documents_equal_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = _plain(run_current_index(spark, folder).collect())
    assert found == _plain(duckdb_rows(folder, CURRENT_INDEX_SQL)) and max(found.values()) == 1


def test_late_rows_correct_documents(spark, odd):
    """Deposits and lookups arrive in shuffled parts, with a restart and repeated parts between them."""
    work = work_folder(spark, "current-index-test")
    index = SearchIndex.offline(f"{work}/index")
    draw = random.Random(4)
    names = [FACT_TABLE, *LOOKUP_TABLES.values()]
    for name in names:
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(table_path(f"{work}/tables", name))
    parts = [(name, part) for name in names for part in range(2)]
    draw.shuffle(parts)
    for first in range(0, len(parts), 5):
        for name, part in parts[first : first + 5] + parts[:1]:
            rows = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(odd, name))
            part_of = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
            rows.where(part_of == part).write.mode("append").parquet(table_path(f"{work}/tables", name))
        finish(start_current_index(spark, f"{work}/tables", index, f"{work}/checkpoint", max_files_per_trigger=4))
    assert _plain(read_current_documents(spark, index).collect()) == _plain(duckdb_rows(odd, CURRENT_INDEX_SQL))
