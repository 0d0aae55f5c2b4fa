"""Keep monthly totals up to date, joining and aggregating only the increments that have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.dates import utc_day
from carbonstar.functions.measures import kg_to_tonnes_or_zero
from carbonstar.operators.differences import fingerprint
from carbonstar.operators.star_join import aggregate_facts
from carbonstar.plans.lineage import new_scratch_path
from carbonstar.sources.schemas import CALENDAR, FACTS, PERSONNEL
from carbonstar.sources.star import Source, Star, open_star
from carbonstar.sources.store import Table

_GROUP_KEYS = ["office", "kind", "month"]
# The increment for facts with a null ``loaded_at``.
_UNDATED = "undated"


def incremental_monthly_totals(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Refresh and return the stored totals per office, kind and month.

    Facts are processed in increments, one per UTC load year. A late-arriving fact updates the month
    it belongs to, and ``increments`` counts the load years that contribute to a month.
    """
    totals = Table(
        spark,
        out or new_scratch_path(spark, "monthly-totals"),
        partition_by="increment",
    )
    update_monthly_totals(totals, open_star(spark, source))
    return (
        totals.read()
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("facts").alias("facts"),
            kg_to_tonnes_or_zero(F.sum("kg")).alias("total_t"),
            F.count("last_loaded_at").cast("int").alias("increments"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def update_monthly_totals(totals: Table, star: Star) -> None:
    """Write the totals for each new or changed increment, oldest first.

    An increment is committed together with a fingerprint of its facts and of the two dimensions.
    It is recomputed only if the fingerprint changes, and dropped if it no longer has facts. The
    table therefore matches a full recomputation, regardless of the order in which facts became
    visible. Fingerprinting takes one scan of the facts, without a join or a row-level shuffle.
    """
    current = _fingerprint_increments(star)
    committed = dict(totals.notes.get("increments", {}))
    for increment, digest in sorted(current.items()):
        if committed.get(increment) != digest:
            committed = {**committed, increment: digest}
            totals.replace(
                _compute_monthly_totals(star, increment),
                [increment],
                {"increments": committed},
            )
    if not totals.exists or committed != current:
        empty_df = _compute_monthly_totals(star, _UNDATED).limit(0)
        totals.replace(
            empty_df, committed.keys() - current.keys(), {"increments": current}
        )


def _fingerprint_increments(star: Star) -> dict[str, str]:
    facts, staff, calendar = map(star.table, (FACTS, PERSONNEL, CALENDAR))
    dimension_digests = [df.agg(fingerprint(df)).first()[0] for df in (staff, calendar)]
    increment = F.coalesce(F.year(utc_day("loaded_at")).cast("string"), F.lit(_UNDATED))
    fact_digests = facts.groupBy(increment).agg(fingerprint(facts)).collect()
    return {
        name: " ".join([digest, *dimension_digests]) for name, digest in fact_digests
    }


def _compute_monthly_totals(star: Star, increment: str) -> DataFrame:
    """Aggregate one increment. Constant bounds let Spark skip other years' files and row groups."""
    predicate = "loaded_at IS NULL"
    if increment != _UNDATED:
        start, end = (
            f"make_timestamp({increment} + {n}, 1, 1, 0, 0, 0, 'UTC')" for n in (0, 1)
        )
        predicate = f"loaded_at >= {start} AND loaded_at < {end}"
    totals = aggregate_facts(
        star.facts.filter(predicate), _GROUP_KEYS, staff=star.staff, days=star.calendar
    )
    return totals.drop("priced").withColumn("increment", F.lit(increment))
