"""Join-key expressions.

Account numbers are integers on deposits but text on the holder links, where
the text may be padded with spaces, end in a tab or carry an extra leading
zero. The two readings used by the jobs turn that text into a ``bigint`` key so
both sides of the join shuffle on an eight-byte value instead of a string:

* :func:`account_number` - the text stripped of surrounding white space and
  read as an integer (leading zeros allowed); text that is not an integer gives
  NULL and so matches nothing.
* :func:`account_number_exact_text` - the text with leading and trailing
  spaces (U+0020 only) removed must be exactly the decimal form of the number;
  tabs, other white space and extra leading zeros give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_number(text: Column) -> Column:
    """Integer reading of account text: white space stripped, leading zeros allowed."""
    # try_cast trims surrounding white space and yields NULL for anything that
    # is not an integer in range.
    return text.try_cast("bigint")


def account_number_exact_text(text: Column) -> Column:
    """Account text that, space-trimmed, is the canonical decimal of a number."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("bigint")
    return F.when(number.cast("string") == trimmed, number)


def null_spreading_salt(key: Column, spread_by: Column, buckets: int) -> Column:
    """Second join key that spreads rows with a NULL key over ``buckets`` values.

    NULL keys never match, but without this every NULL-keyed row of an outer
    join hashes to the same shuffle partition (and state-store partition in a
    stream). Matching rows keep salt 0, so the lookup side simply uses 0.
    The bucket is derived from row content, so a retried task assigns the same
    bucket again.
    """
    return F.when(key.isNull(), F.pmod(F.xxhash64(spread_by), F.lit(buckets))).otherwise(
        F.lit(0)
    ).cast("int")


def row_salt(spread_by: Column, buckets: int) -> Column:
    """Deterministic bucket in ``[0, buckets)`` for splitting hot keys."""
    return F.pmod(F.xxhash64(spread_by), F.lit(buckets)).cast("int")
