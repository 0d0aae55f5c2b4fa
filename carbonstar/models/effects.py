"""Estimate the multiplicative effects of office, job, mission type and time on trip emissions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carbonstar.functions.dates import DAYS_PER_YEAR
from carbonstar.operators.star_join import join_dimensions_weighted
from carbonstar.sources.star import Source, Star, open_star

# The reference level of each categorical attribute.
BASELINES = MappingProxyType(
    {"office": "PARIS", "job": "Data Engineer", "mission_type": "Team Meeting"}
)

_COEFFICIENTS_SCHEMA = pa.schema(
    {"term": pa.string(), "term_value": pa.string(), "factor": pa.float64()}
)

_Term = tuple[str, str | None]


def trip_emission_drivers(
    spark: SparkSession,
    source: Source = None,
    origin: date = date(2022, 1, 1),
    baselines: Mapping[str, str] = BASELINES,
) -> DataFrame:
    """Fit a least-squares regression of ln(kg) on time and on listed office, job and mission type.

    Coefficients are returned as multiplicative factors. The intercept is the typical kg of a
    baseline trip on the ``origin`` date, and ``years`` is the factor per year. One pass aggregates
    the trips to five moments per combination of listed values (120 with the default lists). These
    are sufficient for an exact fit, even if terms are collinear.
    """
    moments = _compute_moments(open_star(spark, source), origin).collect()
    indicators = [
        (attribute, value)
        for attribute in BASELINES
        for value in sorted(
            {row[attribute] for row in moments} - {baselines[attribute]}
        )
    ]
    terms = [("intercept", None), ("years", None), *indicators]
    factors = (
        np.exp(_solve_least_squares(moments, indicators)).tolist() if moments else []
    )
    rows = [
        dict(zip(_COEFFICIENTS_SCHEMA.names, (*term, factor)))
        for term, factor in zip(terms, factors)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _COEFFICIENTS_SCHEMA))


def _compute_moments(star: Star, origin: date) -> DataFrame:
    trips = join_dimensions_weighted(
        star.trips.filter("kg > 0"),
        [*BASELINES, "day"],
        staff=star.selected_staff(None, None),
        days=star.days(),
        details=star.selected_missions(None),
    )
    return (
        trips.withColumns(
            {"t": F.datediff("day", F.lit(origin)) / DAYS_PER_YEAR, "y": F.ln("kg")}
        )
        .groupBy(*BASELINES)
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("sum(weight * t) AS sum_t"),
            F.expr("sum(weight * t * t) AS sum_tt"),
            F.expr("sum(weight * y) AS sum_y"),
            F.expr("sum(weight * t * y) AS sum_ty"),
        )
    )


def _solve_least_squares(
    moments: Sequence[Row], indicators: Sequence[_Term]
) -> np.ndarray:
    """Solve the normal equations. Within a group, every regressor except time is constant."""
    num_terms = 2 + len(indicators)
    gram = np.zeros((num_terms, num_terms))
    rhs = np.zeros(num_terms)
    for row in moments:
        constant_terms = [
            1,
            0,
            *(row[attribute] == value for attribute, value in indicators),
        ]
        basis = np.array([constant_terms, np.eye(num_terms)[1]], dtype=float)
        gram += basis.T @ [[row.n, row.sum_t], [row.sum_t, row.sum_tt]] @ basis
        rhs += basis.T @ [row.sum_y, row.sum_ty]
    # Scale the Gram matrix so that rare categories are not mistaken for collinear terms.
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    solution, *_ = np.linalg.lstsq(
        gram / np.outer(scale, scale), rhs / scale, rcond=1e-12
    )
    return solution / scale
