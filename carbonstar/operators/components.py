"""Find connected components of nodes linked by shared keys, over paths of any length.

The algorithm follows randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each iteration ranks the nodes by a newly seeded hash. A node maps to
its lowest-ranked neighbour, or to that neighbour's lowest-ranked neighbour if it ranks lower still.
Nodes with the same representative are merged. A star graph contracts in one iteration, and a long
path in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonstar.operators.lookup import null_safe_join
from carbonstar.plans.lineage import materialize_to_parquet
from carbonstar.plans.sizing import prevent_broadcast


def build_edges_by_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Build edges ``a, b`` connecting all nodes that share a key. Neither column may be null.

    Each node is connected only to the minimum node for its key, so n nodes need n - 1 edges rather
    than one per pair.
    """
    shared_keys = (
        df.groupBy(key_col)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("last"))
        .filter("b != last")
    )
    nodes = df.select(key_col, F.col(node_col).alias("a"))
    return null_safe_join(nodes, prevent_broadcast(shared_keys), [key_col]).select(
        "a", "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-isolated node. The component ID is a member node."""
    edges = _normalize_edges(edges)
    mappings = [_get_component_representatives(edges, seed=0)]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(_get_component_representatives(edges, seed=len(mappings)))

    # Later mappings cover fewer nodes, so composing them in reverse keeps the joins small.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS name", "name AS final_name")
        labels = null_safe_join(mapping, final_labels, ["name"], "left").selectExpr(
            "node", "coalesce(final_name, name) AS name"
        )
    return labels.withColumnRenamed("name", "component")


def _get_component_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``name``, the component member representing it in the next iteration."""

    def build_rank_sql(column: str) -> str:
        return f"struct(xxhash64({seed}, {column}) AS hash, {column} AS id)"

    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, next)")
        .groupBy("node")
        .agg(F.expr(f"min({build_rank_sql('next')}).id AS next"))
    )
    representatives = min_neighbours.selectExpr(
        f"least({build_rank_sql('node')}, {build_rank_sql('next')}).id AS name",
        "node AS next",
    )
    return materialize_to_parquet(
        null_safe_join(min_neighbours, representatives, ["next"]).drop("next"), "names"
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = null_safe_join(
            edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined.drop(endpoint).withColumnRenamed("name", endpoint)
    return _normalize_edges(edges)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_to_parquet(canonical_edges.distinct(), "links")
