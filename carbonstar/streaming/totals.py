"""Incremental streaming reports. Each batch is aggregated and added to the stored totals."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import PURCHASE, TRIP
from carbonstar.functions.dates import utc_day
from carbonstar.functions.measures import sum_where, kg_to_tonnes_or_zero
from carbonstar.operators.lookup import flag_matched_keys
from carbonstar.operators.star_join import join_dimensions_weighted
from carbonstar.reports import panels
from carbonstar.sources.schemas import FACTS
from carbonstar.sources.star import Source, Star
from carbonstar.streaming.job import StreamJob, build_batch_metadata, lacks

# A month closes this many full days after its last day.
CLOSING_DAYS = 10
# Feed health: the sliding window length, and the alert threshold as a percentage of invalid rows.
WINDOW_DAYS = 7
ALERT_PERCENT = 5


class RunningTotals(StreamJob):
    """Maintains the ``totals`` table, grouped by ``keys`` with all other columns summed.

    Each batch inserts new keys and increments existing ones. Earlier facts are never re-read, and
    the table is small enough to overwrite in full.
    """

    keys: tuple[str, ...]

    @abstractmethod
    def totals_of(self, batch_star: Star, first: bool) -> DataFrame:
        """Compute a batch's partial totals. ``batch_star`` contains only that batch's facts."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_table = self.table("totals")
        if lacks(totals_table, batch_id):
            df = self.totals_of(
                self.star.with_table(FACTS, batch_df), first=not totals_table.exists
            )
            if totals_table.exists:
                df = totals_table.read().unionByName(df, allowMissingColumns=True)
            sum_exprs = (
                F.sum(name).alias(name) for name in df.columns if name not in self.keys
            )
            totals_table.replace(
                df.groupBy(*self.keys).agg(*sum_exprs),
                notes=build_batch_metadata(batch_id),
            )

    def stored_result(self) -> DataFrame:
        return self.table("totals").read()


class OfficeFootprint(RunningTotals):
    """Tracks headcount and emissions in tonnes per listed office."""

    keys = ("office",)

    def totals_of(self, batch_star: Star, first: bool) -> DataFrame:
        emissions_df = panels.compute_kind_totals(batch_star).selectExpr(
            "office",
            f"IF(kind = '{TRIP}', kg, 0) AS mission_kg",
            f"IF(kind = '{PURCHASE}', kg, 0) AS equipment_kg",
            "kg AS total_kg",
        )
        if first:
            return panels.compute_headcounts(batch_star).unionByName(
                emissions_df, allowMissingColumns=True
            )
        return emissions_df

    def stored_result(self) -> DataFrame:
        prefixes = ("mission", "equipment", "total")
        tonnes_cols = (
            kg_to_tonnes_or_zero(f"{prefix}_kg").alias(f"{prefix}_t")
            for prefix in prefixes
        )
        return super().stored_result().select("office", "employees", *tonnes_cols)


class MonthlyMissions(RunningTotals):
    """Counts trips per office and month, and how many of them arrived after month-end close."""

    keys = ("office", "month")

    def totals_of(self, batch_star: Star, first: bool) -> DataFrame:
        trips_df = join_dimensions_weighted(
            batch_star.trips,
            [*self.keys, "month_start"],
            staff=batch_star.listed_staff(),
            days=batch_star.days(),
            details=batch_star.missions,
        )
        is_late = (
            F.datediff(utc_day("loaded_at"), F.last_day("month_start")) > CLOSING_DAYS
        )
        return trips_df.groupBy(*self.keys).agg(
            F.sum("weight").alias("missions"),
            sum_where(is_late, "weight").alias("late_missions"),
        )


class TopDestinations(RunningTotals):
    """Ranks the five most visited cities per office and overall, refreshed after every batch.

    Counts are kept for all destinations because any of them may enter the top five later.
    """

    keys = ("office", "destination")

    def totals_of(self, batch_star: Star, first: bool) -> DataFrame:
        return panels.count_trips(batch_star, self.keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        leaderboard = self.table("leaderboard")
        if lacks(leaderboard, batch_id):
            counts_df = panels.roll_up_by_office(super().stored_result(), "destination")
            leaderboard.replace(
                panels.rank_destinations(counts_df, ["office"]),
                notes=build_batch_metadata(batch_id),
            )

    def stored_result(self) -> DataFrame:
        return self.table("leaderboard").read()


class FeedHealth(RunningTotals):
    """Counts invalid rows by load time in 7-day sliding windows starting at each UTC midnight."""

    keys = ("window_start",)

    def totals_of(self, batch_star: Star, first: bool) -> DataFrame:
        daily_df = (
            flag_matched_keys(
                batch_star.facts, batch_star.staff, ["id_personnel"], "on_file"
            )
            .select(
                utc_day("loaded_at").alias("day"),
                "on_file",
                F.expr("kg IS NULL AS unpriced"),
            )
            .groupBy("day")
            .agg(
                F.expr("count(*) AS facts"),
                F.expr("count_if(unpriced) AS bad_amounts"),
                F.expr("count_if(NOT on_file) AS unknown_employees"),
                F.expr("count_if(unpriced OR NOT on_file) AS unusable"),
            )
        )
        # Explode daily aggregates into their windows to avoid exploding individual facts.
        window_starts = F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day")
        return daily_df.withColumn("window_start", F.explode(window_starts)).drop("day")

    def stored_result(self) -> DataFrame:
        exceeds_threshold = F.expr(f"100 * unusable > {ALERT_PERCENT} * facts")
        return (
            super()
            .stored_result()
            .withColumn("alert", exceeds_threshold)
            .drop("unusable")
        )


def stream_office_footprint(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Compute each listed office's footprint incrementally as facts arrive."""
    return OfficeFootprint.backfill(spark, source, out)


def stream_monthly_missions(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Count monthly trips per office, updating closed months when trips arrive late."""
    return MonthlyMissions.backfill(spark, source, out)


def stream_top_destinations(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Incrementally rank the five most visited cities per office and for ``ALL_OFFICES``."""
    return TopDestinations.backfill(spark, source, out)


def stream_feed_health(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Report fact data quality per 7-day sliding window, alerting on too many invalid rows."""
    return FeedHealth.backfill(spark, source, out)
