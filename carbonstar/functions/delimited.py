"""Strict parsing of individual semicolon-delimited lines.

A field either has no double quotes, or is enclosed in one pair and may contain semicolons. Spark's
CSV reader silently repairs malformed quoting, whereas ingestion has to report such lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"[^"]*+"|[^";]*+'
_LINE = rf"\A(?:{_FIELD})(?:;(?:{_FIELD}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({_FIELD});"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        line.rlike(_LINE),
        F.transform(raw_fields, lambda field: F.btrim(field, F.lit('"'))),
    )
