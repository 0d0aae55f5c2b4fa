"""Parse amounts and dates from raw strings. Malformed input becomes null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are decimals, so that sums are exact and do not depend on how rows are partitioned.
KG_TYPE = "decimal(18,6)"

_MANTISSA = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _MANTISSA + r" *\z"
_SCIENTIFIC_NUMBER = _MANTISSA + r"[eE][+-]?[0-9]++ *\z"
_ISO_DAY = r"\A *((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]|\z)"


def parse_kg(column: str) -> Column:
    """Parse a decimal of scale 6 and magnitude below 1e12. ``12,5``, ``NaN`` or ``3 kg`` is null.

    The patterns are stricter than a cast, which accepts tabs and non-ASCII digits. Values that
    underflow at scale 6 skip the cast, which would expand ``1e-999999999`` digit by digit.
    """
    decimal_cast = f"try_cast({column} AS {KG_TYPE})"
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{_PLAIN_NUMBER}' THEN {decimal_cast}
                 WHEN {column} RLIKE r'{_SCIENTIFIC_NUMBER}'
                     THEN IF(abs(try_cast({column} AS double)) < 1e-7, 0, {decimal_cast}) END"""
    )


def parse_day(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any trailing time component."""
    return F.expr(f"try_cast(regexp_extract({column}, r'{_ISO_DAY}', 1) AS date)")
