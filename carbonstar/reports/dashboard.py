"""Compute the dashboard live for one office selection, or serve it from a snapshot of them all."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.domain import ALL_OFFICES, PURCHASE, TRIP
from carbonstar.operators.star_join import join_dimensions_weighted, aggregate_facts
from carbonstar.plans.lineage import (
    checkpointed,
    new_scratch_path,
    scratch,
    materialize_to_parquet,
)
from carbonstar.plans.parallel import run_concurrently
from carbonstar.reports import panels
from carbonstar.sources.star import Source, Star, filter_by_kind, open_star
from carbonstar.sources.store import Release, find_latest_release, new_release

SNAPSHOT_TTL_SECONDS = 3_600

_FOOTPRINT_METRICS = ["employees", "mission_t", "equipment_t", "total_t"]

SNAPSHOT_SCHEMAS = {
    "footprint": (
        "employees bigint, mission_t double, equipment_t double, total_t double, place int"
    ),
    "equipment": (
        "most_purchased string, purchases bigint, most_emitting string, most_emitting_t double"
    ),
    "monthly": "month string, missions bigint",
    "destinations": "place int, destination string, missions bigint",
}

PanelTables = dict[str, DataFrame]


def office_dashboard(
    spark: SparkSession, source: Source = None, office: str = ALL_OFFICES
) -> DataFrame:
    """Return all panels for one office selection as ``panel, place, office, label, figure`` rows.

    The footprint and equipment panels have one row per selected office, ranked by total tonnes.
    Months and destinations are aggregated across the selection and labelled with the ``office``
    argument. An unlisted office code returns no rows.
    """
    return _build_page(
        _filter_panels_by_office(
            _build_panel_tables(open_star(spark, source), office), office
        )
    )


def paris_dashboard(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return all panels for the Paris office."""
    return office_dashboard(spark, source, "PARIS")


def dashboard_snapshot(
    spark: SparkSession, source: Source = None, out: str | None = None
) -> DataFrame:
    """Write all panels for every office selection and return ``office, panel, label, figure``."""
    out = out or new_scratch_path(spark, "snapshot")
    write_snapshot(spark, open_star(spark, source), out)
    return _union_panel_tables(read_snapshot(spark, out)).select(
        "office", "panel", "label", "figure"
    )


def serve_dashboard(
    spark: SparkSession,
    source: Source = None,
    out: str | None = None,
    office: str = ALL_OFFICES,
    now: int | None = None,
    lifetime: int = SNAPSHOT_TTL_SECONDS,
) -> DataFrame:
    """Return the ``office_dashboard`` page from the snapshot under ``out``, with its ``built_at``.

    Times are in seconds, since the Unix epoch by default. A snapshot newer than ``lifetime`` is
    served without opening the star schema. A missing or expired snapshot is rebuilt first, for all
    office selections at once.
    """
    out = out or new_scratch_path(spark, "snapshot")
    now = int(time.time()) if now is None else now
    release = find_latest_release(spark, out)
    if release is None or now - release.notes["built_at"] >= lifetime:
        write_snapshot(spark, open_star(spark, source).reopened(), out, now)
        release = find_latest_release(spark, out)
    page = _build_page(
        _filter_panels_by_office(_read_panel_tables(spark, release), office)
    )
    return page.withColumn("built_at", F.lit(release.notes["built_at"]).cast("bigint"))


def write_snapshot(
    spark: SparkSession, star: Star, path: str, built_at: int | None = None
) -> None:
    """Atomically publish the four panel tables, partitioned by office, with their build time."""
    metadata = {"built_at": int(time.time()) if built_at is None else built_at}
    with scratch(), new_release(spark, path, metadata) as release_dir:
        tables = _build_panel_tables(star, ALL_OFFICES, reused=checkpointed)

        def write_table(name: str) -> None:
            tables[name].write.parquet(f"{release_dir}/{name}", partitionBy="office")

        run_concurrently(spark, write_table, tables)


def read_snapshot(
    spark: SparkSession, path: str, office: str | None = None
) -> PanelTables:
    """Read the panel tables of the latest complete snapshot, optionally filtered by office."""
    if (release := find_latest_release(spark, path)) is None:
        raise FileNotFoundError(f"no snapshot is published under {path}")
    tables = _read_panel_tables(spark, release)
    return tables if office is None else _filter_panels_by_office(tables, office)


def _build_panel_tables(
    star: Star, office: str, reused: Callable[[DataFrame], DataFrame] = lambda df: df
) -> PanelTables:
    """Build all panel tables from a single scan of the source facts joined to the selected staff.

    Two tables share the trip counts. Spark reuses them within a single query; pass ``reused`` to
    materialize them for separate queries.
    """
    office_facts = join_dimensions_weighted(
        star.trips_and_purchases, ["office"], staff=star.listed_staff(office)
    )
    select_exprs = [
        "office",
        "kind",
        "id_emission",
        "date_id",
        "kg",
        "weight AS staff_copies",
    ]
    facts = materialize_to_parquet(
        office_facts.selectExpr(*select_exprs, "timestamp(NULL) AS loaded_at"), "facts"
    )

    purchases = aggregate_facts(
        filter_by_kind(facts, PURCHASE),
        ["office", "equipment_type"],
        details=star.equipment,
        optional=["details"],
    )
    group_cols = ["office", "month", "destination"]
    trips = aggregate_facts(
        filter_by_kind(facts, TRIP),
        group_cols,
        days=star.calendar,
        details=star.missions,
    )
    kind_totals = aggregate_facts(facts, ["office", "kind"]).select(
        "office", "kind", "kg"
    )
    trip_counts = reused(trips.selectExpr(*group_cols, "facts AS missions"))
    destinations = panels.roll_up_by_office(trip_counts, "destination")
    return {
        "footprint": panels.compute_footprints(
            panels.compute_headcounts(star, office), kind_totals
        ),
        "equipment": panels.get_top_equipment_types(purchases),
        "monthly": panels.roll_up_by_office(trip_counts, "month"),
        "destinations": panels.rank_destinations(destinations, within=["office"]),
    }


def _read_panel_tables(spark: SparkSession, release: Release) -> PanelTables:
    return {
        name: spark.read.schema(f"{schema}, office string").parquet(
            f"{release.folder}/{name}"
        )
        for name, schema in SNAPSHOT_SCHEMAS.items()
    }


def _filter_panels_by_office(tables: PanelTables, office: str) -> PanelTables:
    """Filter by office. ``ALL_OFFICES`` keeps the trip rollup rows and all rows of other panels."""
    unfiltered_panels = ("footprint", "equipment") if office == ALL_OFFICES else ()
    return {
        name: df if name in unfiltered_panels else df.filter(F.col("office") == office)
        for name, df in tables.items()
    }


def _build_page(tables: PanelTables) -> DataFrame:
    """Union the panels, renumber each one's rows and null out the ``most_emitting`` tonnes."""
    panel_window = Window.partitionBy("panel").orderBy("place", "label")
    return _union_panel_tables(tables).select(
        "panel",
        F.row_number().over(panel_window).alias("place"),
        "office",
        "label",
        F.expr("IF(panel = 'most_emitting', NULL, figure) AS figure"),
    )


def _union_panel_tables(tables: PanelTables) -> DataFrame:
    """Union the tables as ``office, place, panel, label, figure``. ``place`` is null for months."""
    stack_args = ", ".join(
        f"'{name}', string(NULL), double({name})" for name in _FOOTPRINT_METRICS
    )
    offices = tables["footprint"].join(tables["equipment"], "office", "left")
    unpivoted = offices.selectExpr(
        "office",
        "place",
        f"""stack({len(_FOOTPRINT_METRICS) + 2}, {stack_args},
            'most_purchased', most_purchased, double(purchases),
            'most_emitting', most_emitting, most_emitting_t) AS (panel, label, figure)""",
        "purchases",
    )
    panel_dfs = [
        unpivoted.filter(
            F.col("panel").isin(_FOOTPRINT_METRICS) | F.isnotnull("purchases")
        ),
        tables["monthly"].selectExpr(
            "office", "NULL", "'month' AS panel", "month", "missions"
        ),
        tables["destinations"].selectExpr(
            "office", "place", "'destination' AS panel", "destination", "missions"
        ),
    ]
    return reduce(DataFrame.union, (df.drop("purchases") for df in panel_dfs))
