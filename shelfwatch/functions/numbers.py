"""Strict number parsing. A plain cast would also accept `NaN`, `1000d` or `0x1p3`."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, point and exponent; null if invalid."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, because Spark would sort NaN above every price."""
    return F.nanvl(number, F.lit(None))
