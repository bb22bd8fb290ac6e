"""Strict reading of numbers written as text.

CSV files carry numbers as text. A field counts as a number only when it is a
plain decimal of the column's type: an optional minus sign and digits, and for
decimals at most the column's number of fraction digits; no spaces, no plus
sign, no exponent. Anything else - including values out of range - reads as
NULL instead of failing the job or being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

INTEGER_PATTERN = r"^-?[0-9]+\z"


def decimal_pattern(scale: int) -> str:
    if scale == 0:
        return INTEGER_PATTERN
    return rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"


def parse_plain_number(text: Column, data_type: DataType) -> Column:
    """``text`` as ``data_type`` when it is a plain number of that type, else NULL."""
    if isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = decimal_pattern(data_type.scale)
    else:
        raise TypeError(f"not a numeric type: {data_type}")
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse_digits(text: Column, data_type: str = "bigint") -> Column:
    """Unsigned digits only, as ``data_type``; NULL otherwise or when out of range."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(data_type))
