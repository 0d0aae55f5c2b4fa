"""Star schema access: raw source tables by name, and the typed views that all jobs use."""

from __future__ import annotations

import dataclasses
import os
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import (
    ALL_OFFICES,
    KIND_BY_CHOICE,
    KINDS,
    PURCHASE,
    TRIP,
    Period,
    Scope,
    resolve_selection,
)
from carbonstar.functions.dates import month_label
from carbonstar.functions.parsing import parse_day, parse_kg
from carbonstar.sources import schemas
from carbonstar.sources.csv_folders import CsvFormat
from carbonstar.sources.roots import DataRoot, resolve_root_path

Selection = Iterable[str] | None


def parse_facts(raw_df: DataFrame) -> DataFrame:
    """Rename ``type_emission`` to ``kind`` and parse ``kg_co2e`` as ``kg``; keep other columns."""
    typed_columns = {
        "type_emission": F.expr("type_emission AS kind"),
        "kg_co2e": parse_kg("kg_co2e").alias("kg"),
    }
    return raw_df.select(
        *(typed_columns.get(column, column) for column in raw_df.columns)
    )


class Star:
    """Lazy access to the source tables. Each table is loaded on first use.

    Type conversion does not drop rows or repair keys, so dirty source data is preserved.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        scope: Scope = Scope(),
        root: DataRoot | None = None,
    ) -> None:
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}
        self._days: dict[Period | None, DataFrame] = {}
        self.scope = scope
        self.root = root

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame], scope: Scope = Scope()) -> Star:
        """Create a ``Star`` from raw DataFrames keyed by table name."""

        def get_table(name: str) -> DataFrame:
            if name not in tables:
                raise schemas.SourceError(f"table {name} is not part of this star")
            return tables[name]

        return cls(get_table, scope)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | os.PathLike | None = None,
        scope: Scope = Scope(),
        csv_format: CsvFormat = CsvFormat(),
    ) -> Star:
        """Open a ``Star`` at ``root``, falling back to ``$CARBONSTAR_DATA_ROOT``, then ``data``."""
        data_root = DataRoot(spark, resolve_root_path(root), csv_format)
        return cls(data_root.read, scope, data_root)

    def table(self, name: str) -> DataFrame:
        """Return a raw source table."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def reopened(self, pin_files: bool = False) -> Star:
        """Return a fresh copy. ``pin_files`` freezes each table's file listing on first read."""
        if self.root is None:
            return Star(self._open_table, self.scope)
        root = dataclasses.replace(self.root, pin_files=pin_files)
        return Star(root.read, self.scope, root)

    @cached_property
    def facts(self) -> DataFrame:
        """Fact table: ``id_emission, kind, id_personnel, date_id, kg, loaded_at``."""
        return parse_facts(self.table(schemas.FACTS))

    @cached_property
    def staff(self) -> DataFrame:
        """Staff dimension: ``id_personnel, office, job, birth_date``."""
        typed_df = self.table(schemas.PERSONNEL).withColumn(
            "birth_date", parse_day("dt_naiss")
        )
        return typed_df.selectExpr(
            "id_personnel",
            "office_localisation AS office",
            "fonction_personnel AS job",
            "birth_date",
        )

    @cached_property
    def missions(self) -> DataFrame:
        """Mission dimension: ``id_emission, mission_type, destination``. Join only to trips."""
        return self.table(schemas.MISSIONS).selectExpr(
            "id_mission AS id_emission",
            "type_mission AS mission_type",
            "ville_destination AS destination",
        )

    @cached_property
    def equipment(self) -> DataFrame:
        """Equipment dimension: ``id_emission, equipment_type``. Join only to purchases."""
        return self.table(schemas.EQUIPMENT).selectExpr(
            "id_materielinfo AS id_emission", "type_materiel AS equipment_type"
        )

    @cached_property
    def activities(self) -> DataFrame:
        """Union of missions and equipment: ``kind, id_emission, category, destination``."""
        missions_df = self.missions.selectExpr(
            f"'{TRIP}' AS kind",
            "id_emission",
            "mission_type AS category",
            "destination",
        )
        equipment_df = self.equipment.selectExpr(
            f"'{PURCHASE}' AS kind", "id_emission", "equipment_type AS category"
        )
        return missions_df.unionByName(equipment_df, allowMissingColumns=True)

    @cached_property
    def calendar(self) -> DataFrame:
        """Date dimension: ``date_id, day, month, month_start, year``."""
        typed_df = self.table(schemas.CALENDAR).withColumn(
            "day", parse_day("date_emission")
        )
        return typed_df.withColumn("month", month_label("day")).selectExpr(
            "date_id",
            "day",
            "month",
            "trunc(day, 'month') AS month_start",
            "year(day) AS year",
        )

    @property
    def trips(self) -> DataFrame:
        return filter_by_kind(self.facts, TRIP)

    @property
    def purchases(self) -> DataFrame:
        return filter_by_kind(self.facts, PURCHASE)

    @property
    def trips_and_purchases(self) -> DataFrame:
        return filter_by_kind(self.facts, *KINDS)

    def facts_of_choice(self, choice: str | None) -> DataFrame:
        """Return trips for ``mission``, purchases for ``materiel``, and all facts otherwise."""
        kind = KIND_BY_CHOICE.get(choice)
        return filter_by_kind(self.facts, kind) if kind else self.facts

    def listed_staff(self, office: str = ALL_OFFICES) -> DataFrame:
        """Return staff in all in-scope offices, or one by exact name (empty if out of scope)."""
        return self.staff.filter(
            F.col("office").isin(self.scope.offices_of_choice(office))
        )

    def selected_staff(self, jobs: Selection, offices: Selection) -> DataFrame:
        """Filter staff by job and office. A filter with no in-scope value selects all in scope."""
        return self.staff.filter(
            F.col("job").isin(resolve_selection(jobs, self.scope.jobs))
            & F.col("office").isin(self.scope.selected_offices(offices))
        )

    def selected_missions(self, mission_types: Selection) -> DataFrame:
        selected_types = resolve_selection(mission_types, self.scope.mission_types)
        return self.missions.filter(F.col("mission_type").isin(selected_types))

    def equipment_of_type(self, equipment_type: str) -> DataFrame:
        """Return equipment of exactly this type, whether or not it is in scope."""
        return self.equipment.filter(F.col("equipment_type") == equipment_type)

    def days(self, period: Period | None = None) -> DataFrame:
        """Return calendar rows with a valid date, optionally filtered to ``period``."""
        if period not in self._days:
            period_filter = (
                period and f"day BETWEEN DATE '{period.start}' AND DATE '{period.end}'"
            )
            self._days[period] = self.calendar.filter(
                period_filter or "day IS NOT NULL"
            )
        return self._days[period]

    def with_table(self, name: str, df: DataFrame) -> Star:
        """Return a copy with one raw table replaced, for example by a single batch of facts."""

        def load_table(table: str) -> DataFrame:
            return df if table == name else self.table(table)

        if name == schemas.FACTS:
            return _StarWithReplacedFacts(load_table, self)
        return Star(load_table, self.scope)


class _StarWithReplacedFacts(Star):
    """A ``Star`` that shares another's dimension DataFrames to reuse their cached metadata."""

    def __init__(self, load_table: Callable[[str], DataFrame], original: Star) -> None:
        super().__init__(load_table, original.scope)
        self._original = original

    @property
    def missions(self) -> DataFrame:
        return self._original.missions

    @property
    def equipment(self) -> DataFrame:
        return self._original.equipment

    @property
    def calendar(self) -> DataFrame:
        return self._original.calendar

    def days(self, period: Period | None = None) -> DataFrame:
        return self._original.days(period)


Source = Star | str | os.PathLike | None


def filter_by_kind(facts_df: DataFrame, *kinds: str) -> DataFrame:
    return facts_df.filter(F.col("kind").isin(*kinds))


def open_star(
    spark: SparkSession, source: Source = None, csv_format: CsvFormat = CsvFormat()
) -> Star:
    """Return ``source`` if it is already a ``Star``; otherwise open it as a data root."""
    return (
        source
        if isinstance(source, Star)
        else Star.at(spark, source, csv_format=csv_format)
    )
