"""Build the ledger: a typed, denormalized table of all emissions for drill-down and other tools."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.dates import age_on
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.plans.sizing import prevent_broadcast
from carbonstar.sources.star import Source, Star, open_star
from carbonstar.sources.store import Table


def emission_ledger(
    spark: SparkSession,
    source: Source = None,
    out: str | None = None,
    months: Sequence[str | None] | None = None,
) -> DataFrame:
    """Write the ledger, partitioned by month, and return the full table.

    If ``months`` is given, such as ``["2024-06"]``, only those partitions are rebuilt and all other
    files are left untouched. The ``None`` partition holds the facts without a valid date.
    """
    if not all(
        month is None or re.fullmatch(r"\d{4}-\d{2}", month) for month in months or ()
    ):
        raise ValueError(f"months must be a list of yyyy-MM, got {months!r}")
    ledger = Table(
        spark, out or new_scratch_path(spark, "ledger"), partition_by="month"
    )
    df = build_ledger(open_star(spark, source), months)
    # Rebalance to avoid small files and to split large months across several tasks.
    return ledger.replace(df.hint("rebalance", "month"), months).read()


def build_ledger(star: Star, months: Sequence[str | None] | None = None) -> DataFrame:
    """Enrich facts with their dimension attributes, using left joins to keep unmatched facts."""
    dated_facts = star.facts.join(star.calendar, "date_id", "left")
    if months is not None:
        month = F.col("month")
        dated_facts = dated_facts.filter(
            month.isin(*filter(None, months)) | (month.isNull() & (None in months))
        )
    return (
        dated_facts.join(star.staff, "id_personnel", "left")
        .join(prevent_broadcast(star.activities), ["kind", "id_emission"], "left")
        .select(
            "id_emission",
            "kind",
            "id_personnel",
            F.col("day").alias("emission_date"),
            "month",
            "office",
            "job",
            age_on("day", "birth_date").alias("age"),
            "category",
            "destination",
            F.col("kg").cast("double"),
        )
    )
