"""The newest of repeated versions of a row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest(rows: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """The newest row of each key, as the named keys and ``row``.

    Rows with a NULL key are left out. Each task reduces its rows before they are
    shuffled, so a key with many versions is no burden.
    """
    others = [name for name in rows.columns if name != "time"]
    keyed = rows.select(*(key.alias(name) for name, key in keys.items()), F.struct("time", *others).alias("row"))
    return keyed.dropna(subset=list(keys)).groupBy(*keys).agg(F.max("row").alias("row"))


def sql_newest(table: str, key: str, columns: Sequence[str]) -> str:
    """The same as a DuckDB subquery; ``columns`` are those besides ``time``, in table order."""
    order = ", ".join(f"({c} IS NOT NULL)::INT DESC, {c} DESC" for c in ("time", *columns))
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"
