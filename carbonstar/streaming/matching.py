"""Join the corrections stream to the recently loaded facts that the corrections amend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.dates import SECONDS_PER_HOUR, time_slot
from carbonstar.functions.parsing import parse_kg
from carbonstar.maintenance.corrections import filter_valid_corrections
from carbonstar.operators.lookup import prefilter_by_keys, prefilter_by_bitmap
from carbonstar.plans.parallel import run_concurrently
from carbonstar.plans.sizing import can_broadcast
from carbonstar.sources.schemas import BOOKING_KEYS, CORRECTIONS, FACTS
from carbonstar.sources.star import Source
from carbonstar.sources.store import Table
from carbonstar.streaming.job import StreamJob, build_batch_metadata, lacks

MATCH_WINDOW_HOURS = 720
_MATCH_WINDOW_SECONDS = MATCH_WINDOW_HOURS * SECONDS_PER_HOUR
# Both sides are partitioned by time span. Matching rows are in the same or an adjacent partition.
_SPAN_SECONDS = 3 * _MATCH_WINDOW_SECONDS


class CorrectionMatch(StreamJob):
    """Matches each correction to all facts for its booking loaded up to 720 hours before it.

    Either side can arrive arbitrarily late, so a stream-stream join would have to keep every fact
    in state. Instead, both sides are stored in time-partitioned tables. Each batch reads only the
    partitions it touches and their neighbours, then appends the matches that it completes. Few
    facts are ever corrected, so the rest are filtered out before the shuffle.
    """

    feeds = (FACTS, CORRECTIONS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_key_cols = [*BOOKING_KEYS, "loaded_at"]
        join_sides = [
            (
                "facts",
                batch_df.dropna(subset=fact_key_cols).select(*fact_key_cols, "kg_co2e"),
                "loaded_at",
            ),
            (
                "corrections",
                filter_valid_corrections(batch_df).drop("loaded_at", "date_id"),
                "issued_at",
            ),
        ]
        state_tables = run_concurrently(
            self.spark, lambda side: self._store(*side, batch_id), join_sides
        )
        matches_table = self.table("pairs")
        if lacks(matches_table, batch_id):
            matches_table.append(
                _find_new_matches(*state_tables, batch_id),
                build_batch_metadata(batch_id),
            )

    def stored_result(self) -> DataFrame:
        return self.table("pairs").read()

    def _store(
        self, name: str, df: DataFrame, timestamp_col: str, batch_id: int
    ) -> Table:
        table = self.table(name, partition_by="span")
        if lacks(table, batch_id):
            metadata_cols = {
                "batch": F.lit(batch_id),
                "span": time_slot(timestamp_col, _SPAN_SECONDS),
            }
            tagged_df = df.withColumns(metadata_cols)
            # Skip the rebalance for large batches, whose tasks already write large enough files.
            output_df = (
                tagged_df.hint("rebalance", "span") if can_broadcast(df) else tagged_df
            )
            table.append(output_df, build_batch_metadata(batch_id))
        return table


def _find_new_matches(facts: Table, corrections: Table, batch_id: int) -> DataFrame:
    """Join new facts to all corrections, and earlier facts to corrections new in this batch."""
    new_facts_df = facts.read_added()
    new_corrections_df = corrections.read_added()
    candidates_df = prefilter_by_keys(
        corrections.read(_get_spans_with_neighbours(facts, +1)),
        new_facts_df,
        BOOKING_KEYS,
    )
    prior_facts_df = facts.read(_get_spans_with_neighbours(corrections, -1)).filter(
        F.col("batch") < batch_id
    )
    with_duplicates_df = prefilter_by_keys(
        corrections.read(corrections.added), new_corrections_df, ["correction_id"]
    )
    first_seen_df = _deduplicate_corrections(with_duplicates_df).filter(
        F.col("first_batch") == batch_id
    )
    return _join_facts_to_corrections(
        _prefilter_corrected_facts(new_facts_df, candidates_df),
        _deduplicate_corrections(candidates_df),
    ).unionByName(
        _join_facts_to_corrections(
            _prefilter_corrected_facts(prior_facts_df, new_corrections_df),
            first_seen_df,
        )
    )


def _prefilter_corrected_facts(
    facts_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Prefilter facts to corrected bookings using a broadcast. False positives may remain."""
    filtered_df = prefilter_by_keys(facts_df, corrections_df, BOOKING_KEYS)
    if filtered_df is not facts_df or can_broadcast(facts_df):
        return filtered_df
    return prefilter_by_bitmap(facts_df, corrections_df, BOOKING_KEYS)


def _get_spans_with_neighbours(table: Table, direction: int) -> set[int]:
    """Return the span partitions of the latest write, plus their neighbours in ``direction``."""
    return {int(span) + offset for span in table.added for offset in (0, direction)}


def _deduplicate_corrections(corrections_df: DataFrame) -> DataFrame:
    return (
        corrections_df.withColumnRenamed("kg_co2e", "new_kg_co2e")
        .groupBy(
            "correction_id", "change_kind", "issued_at", "new_kg_co2e", *BOOKING_KEYS
        )
        .agg(F.min("batch").alias("first_batch"))
    )


def _join_facts_to_corrections(
    facts_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Range-join facts to the corrections issued within the match window.

    The join key includes a time bucket so a hot booking key is not joined across its full history.
    """
    bucket = time_slot("issued_at", _MATCH_WINDOW_SECONDS)
    bucketed_df = corrections_df.withColumn(
        "slot", F.explode(F.array(bucket - 1, bucket))
    )
    delay_micros = F.unix_micros("issued_at") - F.unix_micros("loaded_at")
    new_kg = F.when(F.col("change_kind") == "upsert", parse_kg("new_kg_co2e"))
    return (
        facts_df.withColumn("slot", time_slot("loaded_at", _MATCH_WINDOW_SECONDS))
        .join(bucketed_df, [*BOOKING_KEYS, "slot"])
        .filter(delay_micros.between(0, _MATCH_WINDOW_SECONDS * 1_000_000))
        .select(
            "correction_id",
            "change_kind",
            "loaded_at",
            "issued_at",
            parse_kg("kg_co2e").cast("double").alias("old_kg"),
            new_kg.cast("double").alias("new_kg"),
        )
    )


def stream_correction_match(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Build an audit trail of corrections joined to the recently loaded facts that they amend."""
    return CorrectionMatch.backfill(spark, source, out)
