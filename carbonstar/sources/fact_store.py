"""Persistent fact table, updated by deliveries and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.operators.lookup import null_safe_join
from carbonstar.sources.schemas import BOOKING_KEYS, FACT_COLUMNS
from carbonstar.sources.shards import ShardedTable
from carbonstar.sources.store import Table


class FactStore:
    """Merge-on-read store of raw facts and a log of accepted corrections.

    A correction feed is small but affects facts in nearly every file, so it is only appended to
    the log and applied at read time. ``settle`` compacts the corrections into the facts, so reads
    need no join until the next feed. Each change is one commit, with sequence number ``step``.

    When located at ``<root>/dim_emission_fact``, the store serves as that root's fact table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._facts = ShardedTable(spark, f"{path}/facts", key="date_id")
        self._decisions = Table(spark, f"{path}/decisions")

    @property
    def exists(self) -> bool:
        return self._facts.exists

    def read(self) -> DataFrame:
        """Return active facts with their raw columns, ``loaded_at`` and any ``correction_id``."""
        return self._corrected().filter("NOT retired").drop("retired", "step")

    def ever_held(self, incoming: DataFrame) -> DataFrame:
        """Return raw columns of all facts, active or superseded, that could match ``incoming``."""
        stored_facts = self._facts.read(self._facts.touched_by(incoming)).select(
            *FACT_COLUMNS
        )
        if not self._decisions.exists:
            return stored_facts
        return stored_facts.union(
            upserts_to_facts(self._decisions.read()).select(*FACT_COLUMNS)
        )

    def add(self, facts: DataFrame) -> FactStore:
        """Append raw facts. Previously committed corrections do not apply to them."""
        step = self._next_step()
        metadata_exprs = [
            "bigint(NULL) AS correction_id",
            f"{step} AS step",
            "false AS retired",
        ]
        self._facts.append(
            facts.selectExpr(*FACT_COLUMNS, "loaded_at", *metadata_exprs),
            {"step": step},
        )
        return self

    def correct(self, corrections: DataFrame) -> FactStore:
        """Append corrections to the log.

        Each affected booking's current facts are replaced by its latest correction across all feeds.
        """
        step = self._next_step()
        self._decisions.append(
            corrections.withColumn("step", F.lit(step)), {"step": step}
        )
        return self

    def settle(self) -> FactStore:
        """Rewrite the facts with all corrections applied. Query results are unchanged."""
        if self._is_unsettled():
            self._facts.replace(
                self._corrected(), {"settled": self._decisions.notes["step"]}
            )
        return self

    def _corrected(self) -> DataFrame:
        facts = self._facts.read()
        if not self._is_unsettled():
            return facts
        correction = F.struct(
            "issued_at", "correction_id", "change_kind", "date_id", "kg_co2e"
        )
        latest_corrections = (
            self._decisions.read()
            .groupBy(*BOOKING_KEYS)
            .agg(F.max(correction).alias("winner"), F.max("step").alias("step"))
            .filter(F.col("step") > self._facts.notes.get("settled", 0))
            .select(*BOOKING_KEYS, "winner.*", "step")
        )
        joined = null_safe_join(
            facts,
            latest_corrections.selectExpr(*BOOKING_KEYS, "step AS decided"),
            BOOKING_KEYS,
            "left",
        )
        existing_facts = joined.withColumn(
            "retired", F.expr("retired OR (step < decided) IS TRUE")
        )
        upserted_facts = upserts_to_facts(latest_corrections, "step").withColumn(
            "retired", F.lit(False)
        )
        return existing_facts.drop("decided").unionByName(upserted_facts)

    def _is_unsettled(self) -> bool:
        return self._decisions.notes.get("step", 0) > self._facts.notes.get(
            "settled", 0
        )

    def _next_step(self) -> int:
        return 1 + max(
            table.notes.get("step", 0) for table in (self._facts, self._decisions)
        )


def upserts_to_facts(corrections: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert upsert corrections to fact rows, using ``issued_at`` as ``loaded_at``."""
    upserts = corrections.filter("change_kind = 'upsert'")
    return upserts.selectExpr(
        *FACT_COLUMNS, "issued_at AS loaded_at", "correction_id", *extra_cols
    )
