"""Process a table of form requests in batch, with one job per form.

Both requests and facts can grow large, so they are never joined directly. Facts are pre-aggregated
into a summary whose size depends only on the calendar and the number of offices, jobs and types.
Requests are then equi-joined to that summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonstar.domain import ALL_KINDS, KIND_BY_CHOICE, PURCHASE, TRIP
from carbonstar.functions.dates import month_bounds
from carbonstar.functions.labels import kind_choices, map_value
from carbonstar.functions.measures import rounded_mean, kg_to_tonnes
from carbonstar.functions.selections import (
    resolve_selection_column,
    uppercase_elements,
    falls_back_to_all,
)
from carbonstar.operators.lookup import null_safe_join
from carbonstar.operators.periods import compute_period_totals
from carbonstar.operators.ranking import rank_within_groups
from carbonstar.operators.star_join import roll_up, aggregate_facts
from carbonstar.plans.lineage import checkpointed
from carbonstar.reports.forms import TOP_MISSION_TYPES, compute_age_totals
from carbonstar.sources.schemas import REQUESTS
from carbonstar.sources.star import Source, Star, open_star

EQUIPMENT_FORM = "equipment_impact"
MISSION_FORM = "mission_impact"
TOP_TYPES_FORM = "top_mission_types"
AGE_FORM = "mean_traveller_age"
RANKING_FORM = "office_ranking"


def request_resolution(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the effective selections and period of each request.

    ``widened`` flags requests where a list held only unlisted values and fell back to selecting all.
    """
    return resolve_requests(open_star(spark, source)).select(
        "request_id",
        "categories",
        "jobs",
        "offices",
        "start_date",
        "end_date",
        "widened",
    )


def impact_batch(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return total tonnes per equipment or mission impact request, or 0 if no facts match."""
    star = open_star(spark, source)
    kind_by_form = {EQUIPMENT_FORM: PURCHASE, MISSION_FORM: TRIP}
    requests = resolve_requests(star, *kind_by_form)
    exploded_requests = _explode_selections(
        requests.withColumn("kind", map_value(F.col("form_name"), kind_by_form)),
        category="categories",
        job="jobs",
        office="offices",
    )

    join_keys = ["kind", "category", "job", "office"]
    daily_totals = aggregate_facts(
        star.trips_and_purchases,
        [*join_keys, "day"],
        staff=star.selected_staff(None, None),
        days=star.days(),
        details=star.activities,
    ).filter("category IS NOT NULL")
    totals = compute_period_totals(
        exploded_requests,
        daily_totals,
        cell=join_keys,
        measures=["kg"],
        by=["request_id"],
    )
    return totals.select("request_id", kg_to_tonnes("kg").alias("total_t"))


def top_mission_types_batch(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the month's highest-emitting mission types for each top mission types request."""
    star = open_star(spark, source)
    requests = resolve_requests(star, TOP_TYPES_FORM).fillna(
        {"top_n": TOP_MISSION_TYPES}
    )
    exploded_requests = _explode_selections(
        requests.filter("top_n > 0"), job="jobs", office="offices"
    )
    join_keys = ["month_start", "job", "office"]
    monthly_totals = aggregate_facts(
        star.trips,
        [*join_keys, "mission_type"],
        staff=star.selected_staff(None, None),
        days=star.days(),
        details=star.missions,
    )
    # Spark underestimates the size of exploded arrays and might broadcast ``exploded_requests``.
    joined = exploded_requests.withColumnRenamed("start_date", "month_start").join(
        monthly_totals.hint("shuffle_hash"), join_keys
    )
    totals = roll_up(joined, ["request_id", "top_n", "mission_type"])
    return (
        rank_within_groups(totals, "kg", "mission_type", within=["request_id"])
        .filter("place <= top_n")
        .select(
            "request_id", "place", "mission_type", kg_to_tonnes("kg").alias("total_t")
        )
    )


def traveller_age_batch(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the count and mean of known ages for each mean traveller age request."""
    star = open_star(spark, source)
    requests = resolve_requests(star, AGE_FORM)
    totals = compute_period_totals(
        _explode_selections(requests, mission_type="categories"),
        compute_age_totals(star, ["mission_type", "day"], star.selected_missions(None)),
        cell=["mission_type"],
        measures=["ages", "years"],
        by=["request_id"],
    )
    mean_age = rounded_mean("years", "ages")
    return totals.select("request_id", "ages", mean_age.alias("mean_age"))


def office_ranking_batch(spark: SparkSession, source: Source = None) -> DataFrame:
    """Return the office ranking for each ranking request, computing identical queries only once."""
    star = open_star(spark, source)
    emission_type = F.col("emission_type")
    requests = (
        resolve_requests(star, RANKING_FORM)
        .fillna({"top_n": 0})
        .filter("top_n >= 0")
        .withColumn(
            "choice",
            F.when(emission_type.isin(*KIND_BY_CHOICE), emission_type).otherwise(
                ALL_KINDS
            ),
        )
    )

    join_keys = ["choice", "office"]
    daily_totals = checkpointed(
        aggregate_facts(
            star.facts, ["kind", "office", "day"], staff=star.staff, days=star.days()
        )
        .withColumn("choice", F.explode(kind_choices(F.col("kind"))))
        .select(*join_keys, "day", "facts", "priced", "kg")
    )
    query_keys = ["choice", "start_date", "end_date"]
    totals = compute_period_totals(
        requests.select(*query_keys)
        .distinct()
        .join(daily_totals.select(*join_keys).distinct(), "choice"),
        daily_totals,
        cell=join_keys,
        measures=["facts", "priced", "kg"],
        by=[*query_keys, "office"],
    )
    nonempty_totals = totals.filter("facts > 0").withColumn(
        "kg", F.expr("IF(priced > 0, kg, NULL)")
    )
    return (
        null_safe_join(
            requests,
            rank_within_groups(nonempty_totals, "kg", "office", within=query_keys),
            query_keys,
        )
        .filter("top_n = 0 OR place <= top_n")
        .select("request_id", "place", "office", kg_to_tonnes("kg").alias("total_t"))
    )


def resolve_requests(star: Star, *forms: str) -> DataFrame:
    """Resolve the selections and period of requests for the given forms (all forms by default).

    A selection column is null for forms that do not use it.
    """
    requests, scope = star.table(REQUESTS), star.scope
    form = F.col("form_name")
    categories = F.col("categories")
    jobs = F.col("jobs")
    offices = uppercase_elements(F.col("offices"))
    selects_staff = form.isin(EQUIPMENT_FORM, MISSION_FORM, TOP_TYPES_FORM)
    selects_missions = form.isin(MISSION_FORM, AGE_FORM)
    is_monthly = form == TOP_TYPES_FORM
    first_day, last_day = month_bounds("start_date")
    first_category = F.array_compact(F.array(F.get(categories, 0)))
    has_staff_fallback = selects_staff & (
        falls_back_to_all(jobs, scope.jobs) | falls_back_to_all(offices, scope.offices)
    )

    return (requests.filter(form.isin(*forms)) if forms else requests).withColumns(
        {
            "categories": F.when(form == EQUIPMENT_FORM, first_category).when(
                selects_missions,
                resolve_selection_column(categories, scope.mission_types),
            ),
            "jobs": F.when(selects_staff, resolve_selection_column(jobs, scope.jobs)),
            "offices": F.when(
                selects_staff, resolve_selection_column(offices, scope.offices)
            ),
            "start_date": F.when(is_monthly, first_day).otherwise(F.col("start_date")),
            "end_date": F.when(is_monthly, last_day).otherwise(F.col("end_date")),
            "widened": has_staff_fallback
            | (selects_missions & falls_back_to_all(categories, scope.mission_types)),
        }
    )


def _explode_selections(requests: DataFrame, **array_cols: str) -> DataFrame:
    """Explode the resolved selection arrays, which are small. An empty array yields one null."""
    for output_col, array_col in array_cols.items():
        requests = requests.withColumn(output_col, F.explode_outer(array_col))
    return requests
