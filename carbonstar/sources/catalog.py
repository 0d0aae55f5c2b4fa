"""Load the star schema once, cache it across reports, and register its tables as SQL views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carbonstar.functions.parsing import parse_day, parse_kg
from carbonstar.plans.parallel import run_concurrently
from carbonstar.sources import schemas
from carbonstar.sources.csv_folders import CsvFormat
from carbonstar.sources.star import Source, Star, open_star

# Temporary view name for each table.
VIEWS = {
    schemas.MISSIONS: "mission",
    schemas.EQUIPMENT: "materiel",
    schemas.PERSONNEL: "personnel",
    schemas.CALENDAR: "date",
    schemas.FACTS: "emission_fact",
}

# Typed columns added to the views: raw column -> (typed column, parser).
DERIVED_TYPED_COLUMNS = {
    "kg_co2e": ("kg", parse_kg),
    "dt_naiss": ("birth_date", parse_day),
    "date_emission": ("day", parse_day),
}


class Catalog:
    """Holds the loaded star schema for a long-running session, such as a dashboard backend.

    Loading pins the set of input files. Files that arrive later are ignored until a forced reload,
    even if an executor is lost and its cached partitions have to be reread. Disable ``cache`` for
    data that is much larger than cluster memory and already in Parquet. ``csv_format`` describes
    the CSV files under a root path; an already open ``Star`` keeps its own format.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source = None,
        *,
        tables: Sequence[str] = schemas.STAR_TABLES,
        cache: bool = True,
        csv_format: CsvFormat = CsvFormat(),
    ) -> None:
        self._spark = spark
        self._source = open_star(spark, source, csv_format)
        self._names = tables
        self._cache = cache
        self._star: Star | None = None

    def load(self, force: bool = False) -> Star:
        """Return the star schema, reading the source only on the first call or with ``force``.

        If a reload fails on a missing folder or column, the previous load remains available.
        """
        if self._star is None or force:
            star = self._source.reopened(pin_files=True)
            tables = run_concurrently(self._spark, star.table, self._names)
            # Spark matches cached data by path, so unpersist old tables before caching new ones.
            self.close()
            for name, df in zip(self._names, tables):
                if self._cache:
                    df.persist()
                _add_typed_columns(df).createOrReplaceTempView(VIEWS[name])
            self._star = star
        return self._star

    def close(self) -> None:
        """Unpersist the cached tables and drop their temporary views."""
        if self._star is not None:
            for name in self._names:
                self._star.table(name).unpersist()
                self._spark.catalog.dropTempView(VIEWS[name])
            self._star = None


def _add_typed_columns(df: DataFrame) -> DataFrame:
    for raw_col, (typed_col, parse) in DERIVED_TYPED_COLUMNS.items():
        if raw_col in df.columns:
            df = df.withColumn(typed_col, parse(raw_col))
    return df
