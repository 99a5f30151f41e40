"""Connected components.

Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in the length of the longest path, the edge
count never grows, and a node's neighbours are only aggregated to their minimum, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, greatest, least

from rollmatch.operators.joins import lookup_join, prefilter_by_keys
from rollmatch.sources.scratch import ScratchTable, materialize


def with_connected_component(
    nodes: DataFrame, node_column: str, edges: DataFrame, name: str
) -> DataFrame:
    """Add the component ID as column `name`: the smallest node reachable through the two-column `edges`."""
    roots = _contract_to_stars(edges).toDF(node_column, name)
    return lookup_join(nodes, roots, [node_column]).withColumn(
        name, coalesce(name, node_column)
    )


def edges_within_groups(
    members: DataFrame, keys: list[str], node_column: str
) -> DataFrame:
    """Connect all nodes that share a key, with an edge from each node to the smallest in its group."""
    group_bounds = members.groupBy(*keys).agg(
        F.min(node_column).alias("_hub"), F.max(node_column).alias("_last")
    )
    hubs = materialize(group_bounds.filter("_hub != _last").drop("_last"), "hubs")
    return lookup_join(
        prefilter_by_keys(members, hubs, keys), hubs, keys, "inner"
    ).select(node_column, "_hub")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star until every edge points to its component's smallest node."""
    endpoint_columns = edges.columns
    oriented = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    current = ScratchTable(oriented.filter("high != low").distinct(), "edges")
    while not _is_star_forest(current.rows):
        previous = current
        current = ScratchTable(_small_star(_large_star(current.rows)), "edges")
        previous.free()
    return current.rows


def _lowest_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    with_lowest = lookup_join(edges, _lowest_neighbours(edges, "low"), ["low"])
    return with_lowest.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the lowest of those neighbours."""
    with_lowest = lookup_join(edges, _lowest_neighbours(edges, "high"), ["high"])
    return with_lowest.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a lower node has degree 1."""
    degrees = (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, points_down)")
        .groupBy("node")
        .agg(count("*").alias("degree"), bool_or("points_down").alias("points_down"))
    )
    return degrees.filter("points_down AND degree > 1").isEmpty()
