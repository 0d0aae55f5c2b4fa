"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from copy import copy
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carbonstar.plans.lineage import new_scratch_path
from carbonstar.sources.files import Location
from carbonstar.sources.schemas import FACTS, SCHEMAS
from carbonstar.sources.shards import ShardedTable
from carbonstar.sources.star import Source, Star, open_star
from carbonstar.sources.store import Table
from carbonstar.streaming.feeds import replay_table


class StreamJob(ABC):
    """Merges micro-batches from ``feeds`` into tables under ``path``, using ``star``'s dimensions.

    On restart, Spark replays the unfinished batch with the same batch ID. Each table commits the
    last batch ID together with its data, so every batch is applied exactly once. The streaming
    checkpoint is stored alongside the tables because neither is usable without the other.
    """

    feeds: tuple[str, ...] = (FACTS,)

    def __init__(self, spark: SparkSession, star: Star, path: str) -> None:
        self.spark = spark
        self.star = star
        self.path = str(path)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables that have not yet committed it."""

    @abstractmethod
    def stored_result(self) -> DataFrame:
        """Read the result from the output tables. Requires at least one committed batch."""

    def result(self) -> DataFrame:
        """Return the result as of the last completed batch, or for empty input if there is none."""
        try:
            return self.stored_result()
        except FileNotFoundError:
            empty_job = copy(self)
            empty_job.path = new_scratch_path(self.spark, "blank")
            empty_dfs = [
                self.spark.createDataFrame([], SCHEMAS[feed]).limit(0)
                for feed in self.feeds
            ]
            empty_job.apply(_union_feeds(empty_dfs), 0)
            Location(self.spark, empty_job.path).remove_at_exit()
            return empty_job.stored_result()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query with one input stream per feed.

        ``every`` is the trigger interval, e.g. ``"5 minutes"``. If it is omitted, the query
        processes all available data and stops.
        """
        if len(streams) != len(self.feeds):
            raise ValueError(f"expected one stream for each of {', '.join(self.feeds)}")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            _union_feeds(streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process the data that has arrived since the last run, then return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @classmethod
    def backfill(
        cls, spark: SparkSession, source: Source, out: str | None, batches: int = 3
    ) -> DataFrame:
        """Replay stored tables through the job. Reusing ``out`` resumes from its checkpoint."""
        star = open_star(spark, source)
        out = out or new_scratch_path(spark, cls.__name__)
        streams = [
            replay_table(spark, star, feed, f"{out}/feeds/{feed}", batches)
            for feed in cls.feeds
        ]
        return cls(spark, star, out).catch_up(*streams)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.path}/{name}", partition_by)


def lacks(table: Table | ShardedTable, batch_id: int) -> bool:
    """Return whether batch ``batch_id`` has yet to be applied to ``table``."""
    return table.notes.get("batch", -1) < batch_id


def build_batch_metadata(batch_id: int) -> dict[str, int]:
    """Build the commit metadata that records a write's batch ID."""
    return {"batch": batch_id}


def _union_feeds(feed_dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)
