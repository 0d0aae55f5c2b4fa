"""IT equipment lifecycle: emissions amortized over the service life, and early replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carbonstar.functions.dates import month_label
from carbonstar.functions.measures import kg_to_tonnes_or_zero
from carbonstar.operators.star_join import (
    join_dimensions_weighted,
    roll_up,
    aggregate_facts,
)
from carbonstar.sources.star import Source, open_star


def equipment_amortization(
    spark: SparkSession, source: Source = None, service_months: int = 48
) -> DataFrame:
    """Amortize each purchase evenly over its service life, starting in the month of purchase.

    Purchases are aggregated by month first. The amortized amounts sum to the original total.
    """
    if service_months < 1:
        raise ValueError(
            f"the service life must be at least one month, got {service_months}"
        )
    star = open_star(spark, source)
    group_cols = ["office", "equipment_type"]
    monthly_purchases = aggregate_facts(
        star.purchases,
        [*group_cols, "month_start"],
        staff=star.listed_staff(),
        days=star.days(),
        details=star.equipment,
        optional=["details"],
    )
    in_service = monthly_purchases.withColumn(
        "months_old", F.explode(F.sequence(F.lit(0), F.lit(service_months - 1)))
    ).withColumn("month_start", F.add_months("month_start", "months_old"))
    return roll_up(in_service, [*group_cols, "month_start"]).select(
        *group_cols,
        month_label("month_start").alias("month"),
        F.col("facts").alias("in_service"),
        (kg_to_tonnes_or_zero("kg") / service_months).alias("amortized_t"),
    )


def equipment_renewal_intervals(
    spark: SparkSession, source: Source = None, early_days: int = 365
) -> DataFrame:
    """Summarize the days between an employee's purchases of the same type, per type and year.

    Purchase days are deduplicated and gaps are whole days, so the number of calendar days bounds
    both the window size and the aggregation state of the exact median.
    """
    star = open_star(spark, source)
    purchase_keys = ["id_personnel", "equipment_type", "day"]
    purchases = join_dimensions_weighted(
        star.purchases, purchase_keys, days=star.days(), details=star.equipment
    )
    purchase_window = Window.partitionBy("id_personnel", "equipment_type").orderBy(
        "day"
    )
    return (
        purchases.select(*purchase_keys)
        .dropna()
        .distinct()
        .withColumn("gap", F.datediff("day", F.lag("day").over(purchase_window)))
        .filter("gap IS NOT NULL")
        .groupBy("equipment_type", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("renewals"),
            F.avg("gap").alias("mean_gap_days"),
            F.expr(
                "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)) AS median_gap_days"
            ),
            F.count_if(F.col("gap") < early_days).alias("early_renewals"),
        )
    )
