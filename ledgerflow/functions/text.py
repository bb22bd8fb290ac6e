"""Text encodings of rows: CSV fields and records, JSON objects, UTF-8 decoding.

All of these are built from Spark's own expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Options that make Spark's CSV writer keep text exactly: no trimming, inner
# quotes doubled, NULL as an empty field and an empty text as two quotes.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    # Texts can hold line breaks, so one task reads a whole file; none gets large.
    "maxRecordsPerFile": "1000000",
}

# Reading such files back. An unquoted empty field is the NULL marker and a
# quoted empty field is an empty text; the marker is a character that never
# occurs in data so the two stay apart.
CSV_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
}

# JSON text keeps timestamps to the microsecond, with the UTC offset.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}

_NEEDS_QUOTES = '[,"\\r\\n]'


def csv_field(column: Column, is_text: bool) -> Column:
    """One CSV field: NULL empty, empty text as ``""``, special text quoted."""
    text = column.cast("string")
    if not is_text:
        return F.coalesce(text, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), F.lit(""))
        .when(text == "", F.lit('""'))
        .when(text.rlike(_NEEDS_QUOTES), quoted)
        .otherwise(text)
    )


def csv_record(df: DataFrame, columns: Sequence[str]) -> Column:
    """The named columns of a row as one comma-separated line, no line end."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [csv_field(F.col(c), isinstance(types[c], StringType)) for c in columns]
    return F.concat_ws(",", *fields)


def json_object(columns: Sequence[str]) -> Column:
    """The named columns of a row as one JSON object."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(data.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Text encoded as UTF-8 bytes."""
    return text.cast("binary")
