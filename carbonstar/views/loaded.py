"""Views that query the star schema through the SQL catalog."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from carbonstar.plans.lineage import checkpointed
from carbonstar.sources.catalog import VIEWS, Catalog
from carbonstar.sources.star import Source

_FULLY_MATCHED_SQL = """
SELECT type_emission AS kind, count(*) AS facts, double(sum(kg)) / 1000 AS total_t
FROM emission_fact
LEFT SEMI JOIN date USING (date_id)
LEFT SEMI JOIN personnel USING (id_personnel)
LEFT SEMI JOIN (
    SELECT 'mission' AS type_emission, id_mission AS id_emission FROM mission
    UNION ALL
    SELECT 'materiel_informatique', id_materielinfo FROM materiel
) USING (type_emission, id_emission)
GROUP BY type_emission
"""


def fully_matched_totals(spark: SparkSession, source: Source = None) -> DataFrame:
    """Register the five views and use SQL to aggregate facts whose foreign keys all match."""
    Catalog(spark, source, cache=False).load()
    return spark.sql(_FULLY_MATCHED_SQL)


def reload_receipt(spark: SparkSession, source: Source = None) -> DataFrame:
    """Load and cache the star schema, force a reload, and count each view's rows before and after.

    A difference means that files arrived between the loads. The cache is released afterwards.
    """
    with closing(Catalog(spark, source)) as catalog:
        catalog.load()
        counts_before_df = checkpointed(_count_table_rows(spark, "rows_before"))
        catalog.load(force=True)
        return counts_before_df.join(
            checkpointed(_count_table_rows(spark, "rows_after")), "view"
        )


def _count_table_rows(spark: SparkSession, count_col: str) -> DataFrame:
    queries = (
        f"SELECT '{view}' AS view, count(*) AS {count_col} FROM {view}"
        for view in VIEWS.values()
    )
    return spark.sql(" UNION ALL ".join(queries))
