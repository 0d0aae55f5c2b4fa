"""Alert when an employee's annual travel emissions exceed the allowance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.functions.dates import SECONDS_PER_HOUR, time_slot
from carbonstar.functions.measures import sum_where, kg_to_tonnes, coalesce_zero
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.running import add_running_totals
from carbonstar.operators.star_join import join_dimensions_weighted
from carbonstar.plans.lineage import scratch, materialize_to_parquet
from carbonstar.sources.schemas import FACTS
from carbonstar.sources.star import Source
from carbonstar.sources.store import Table
from carbonstar.streaming.job import StreamJob, build_batch_metadata, lacks
from carbonstar.streaming.keyed import KeyedTable

_ACCOUNT_KEYS = ["id_personnel", "year"]
# Account state persisted between batches. Timestamps are epoch microseconds because Parquet data
# skipping always works on numbers, but works on timestamps only with certain session settings.
_ACCOUNT_STATE_TYPES = {
    "total_kg": "decimal(38,6)",
    "crossed": "bigint",
    "crossed_kg": "decimal(38,6)",
}


class AllowanceAlerts(StreamJob):
    """Maintain one alert per employee and year, marking when the total first exceeds the allowance.

    An out-of-order row can change the alert's timestamp or, if it is a refund, retract the alert.
    The job therefore stores the kg of every arrival as well as each account's total and alert. A
    batch rolls each affected account back to its earliest row in that batch, replays the arrivals
    from then on, and upserts only those accounts. For an in-order feed, only the batch is replayed.
    """

    allowance_kg = 20_000
    # Skew threshold: accounts with more arrivals to replay are summed by hour across many tasks.
    arrivals_per_task = 100_000

    @scratch()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self.table("arrivals", partition_by="year")
        if lacks(history, batch_id):
            arrivals_df = self._arrivals(batch_df).withColumn("batch", F.lit(batch_id))
            history.append(arrivals_df, build_batch_metadata(batch_id))

        accounts = self._accounts()
        if lacks(accounts.table, batch_id):
            start_times_df = (
                history.read_added()
                .groupBy(*_ACCOUNT_KEYS)
                .agg(F.min("arrived").alias("start"))
            )
            start_times_df = materialize_to_parquet(start_times_df, "starts")
            replay_df = _get_arrivals_since(start_times_df, history)
            state_df = (
                accounts.read(start_times_df)
                if accounts.table.exists
                else _create_empty_account_state(replay_df)
            )
            state_df = state_df.filter(
                F.col("year").isin(list(map(int, history.added)))
            ).drop("batch")
            rolled_back_df = materialize_to_parquet(
                self._rewound(state_df, replay_df, batch_id), "accounts"
            )
            resolved_df = rolled_back_df.filter("NOT at_risk").select(
                *_ACCOUNT_KEYS, *_ACCOUNT_STATE_TYPES
            )
            recomputed_df = self._judged(rolled_back_df.filter("at_risk"), replay_df)
            updates_df = resolved_df.unionByName(recomputed_df).withColumn(
                "batch", F.lit(batch_id)
            )
            accounts.upsert(updates_df, build_batch_metadata(batch_id))

    def stored_result(self) -> DataFrame:
        alerts_df = self._accounts().read().filter("crossed IS NOT NULL")
        return alerts_df.select(
            *_ACCOUNT_KEYS,
            F.timestamp_micros("crossed").alias("crossed_at"),
            kg_to_tonnes("crossed_kg").alias("crossed_t"),
        )

    def _accounts(self) -> KeyedTable:
        return KeyedTable(self.table("accounts"), _ACCOUNT_KEYS, ["batch"])

    def _arrivals(self, batch_df: DataFrame) -> DataFrame:
        trips_df = self.star.with_table(FACTS, batch_df).trips.filter(
            "id_personnel IS NOT NULL"
        )
        arrivals_df = join_dimensions_weighted(
            trips_df.filter("kg IS NOT NULL"), ["year"], days=self.star.days()
        )
        return arrivals_df.selectExpr(
            *_ACCOUNT_KEYS, "unix_micros(loaded_at) AS arrived", "kg * weight AS kg"
        )

    def _rewound(
        self, state_df: DataFrame, replay_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Compute each account's new total and its total before the replay (``opening_kg``).

        An alert remains valid unless the batch has a row at or before its timestamp. An account
        with no valid alert is ``at_risk`` if its positive amounts could take it over the allowance.
        """
        is_new = F.col("batch") == batch_id
        total_kg = coalesce_zero(F.sum("total_kg"))
        accounts_df = (
            state_df.unionByName(replay_df, allowMissingColumns=True)
            .groupBy(*_ACCOUNT_KEYS)
            .agg(
                (total_kg + sum_where(is_new, "kg")).alias("total_kg"),
                (total_kg - sum_where(~is_new, "kg")).alias("opening_kg"),
                sum_where(F.col("kg") > 0, "kg").alias("rise_kg"),
                F.min(F.when(is_new, F.col("arrived"))).alias("first_new"),
                F.max("crossed").alias("crossed"),
                F.max("crossed_kg").alias("crossed_kg"),
                (F.count("kg") > self.arrivals_per_task).alias("busy"),
            )
        )
        no_valid_alert = F.expr("(crossed < first_new) IS NOT TRUE")
        return accounts_df.withColumns(
            {
                "at_risk": no_valid_alert
                & (F.expr("opening_kg + rise_kg") > self.allowance_kg),
                "crossed": F.when(~no_valid_alert, F.col("crossed")),
                "crossed_kg": F.when(~no_valid_alert, F.col("crossed_kg")),
            }
        ).drop("rise_kg", "first_new")

    def _judged(self, accounts_df: DataFrame, replay_df: DataFrame) -> DataFrame:
        """Replay arrivals to recompute alerts. Timestamp ties count together, across batches."""
        cumulative_window = Window.partitionBy(*_ACCOUNT_KEYS).orderBy("arrived")
        running_df = null_safe_join(
            replay_df, accounts_df.filter("NOT busy"), _ACCOUNT_KEYS
        ).withColumn("running_kg", F.sum("kg").over(cumulative_window))
        skewed_accounts_df = accounts_df.filter("busy")
        if not skewed_accounts_df.isEmpty():
            skewed_running_df = _compute_running_kg(
                null_safe_join(replay_df, skewed_accounts_df, _ACCOUNT_KEYS)
            )
            running_df = running_df.unionByName(
                skewed_running_df, allowMissingColumns=True
            )

        cumulative_kg = F.expr("opening_kg + running_kg")
        exceeded_at = F.when(cumulative_kg > self.allowance_kg, F.col("arrived"))
        return running_df.groupBy(*_ACCOUNT_KEYS, "total_kg").agg(
            F.min(exceeded_at).alias("crossed"),
            F.min_by(cumulative_kg, exceeded_at).alias("crossed_kg"),
        )


def _get_arrivals_since(start_times_df: DataFrame, history: Table) -> DataFrame:
    """Return each account's arrivals from ``start`` on, using the minimum start to skip files."""
    (min_start,) = start_times_df.agg(F.min("start")).first()
    history_df = history.read(history.added).filter(
        F.col("arrived") >= F.lit(min_start)
    )
    return (
        null_safe_join(history_df, start_times_df, _ACCOUNT_KEYS)
        .filter("arrived >= start")
        .drop("start")
    )


def _create_empty_account_state(arrivals_df: DataFrame) -> DataFrame:
    null_columns = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in _ACCOUNT_STATE_TYPES.items()
    )
    return arrivals_df.select(*_ACCOUNT_KEYS, *null_columns).limit(0)


def _compute_running_kg(arrivals_df: DataFrame) -> DataFrame:
    grouped_by_timestamp = arrivals_df.groupBy(
        *_ACCOUNT_KEYS, "total_kg", "opening_kg", "arrived"
    )
    return add_running_totals(
        grouped_by_timestamp.agg(F.sum("kg").alias("kg")),
        ["kg"],
        order=["arrived"],
        block=time_slot(F.timestamp_micros("arrived"), SECONDS_PER_HOUR),
        within=_ACCOUNT_KEYS,
    )


def stream_allowance_alerts(
    spark: SparkSession, source: Source = None, output_path: str | None = None
) -> DataFrame:
    """Return when each employee's annual travel first exceeded 20 tonnes, and the total reached."""
    return AllowanceAlerts.backfill(spark, source, output_path)
