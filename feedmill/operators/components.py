"""Find connected components of records linked by edges or shared keys.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which halve a path's length on each iteration. Neighbourhoods are
aggregated and joined back with a salted join, so no task gets all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from feedmill.operators.joins import salted_left_join
from feedmill.storage.scratch import materialize


def assign_group_ids(records: DataFrame, id_column: str, keys: DataFrame) -> DataFrame:
    """Add ``group_id``, the smallest ID reachable from each record through shared keys.

    ``keys`` contains the ID column and ``key``. Records that share a key are linked only to the
    smallest ID with that key, which connects them all with one edge each.
    """
    keys = materialize(keys.filter(col("key").isNotNull()))
    hubs = keys.groupBy("key").agg(F.min(id_column).alias("hub"))
    edges = salted_left_join(keys, hubs, ["key"], spread_by=id_column).select(
        id_column, "hub"
    )
    labelled = records.join(
        find_component_roots(edges).toDF(id_column, "group_id"), id_column, "left"
    )
    return labelled.withColumn("group_id", coalesce("group_id", id_column))


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns holding the endpoints of each edge, in either order.
    """
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("links_down")
    )
    return degrees.filter("links_down AND links > 1").isEmpty()


def _with_parent(edges: DataFrame, node_column: str, salt_column: str) -> DataFrame:
    parents = edges.groupBy("high").agg(F.min("low")).toDF(node_column, "parent")
    return salted_left_join(edges, parents, [node_column], spread_by=salt_column)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with its parent (smallest lower neighbour), if any."""
    relinked = _with_parent(edges, "low", "high").select(
        "high", coalesce("parent", "low")
    )
    return relinked.toDF("high", "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its parent and relink its other lower neighbours to that parent."""
    high_endpoint = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return (
        _with_parent(edges, "high", "low")
        .select(high_endpoint, "parent")
        .toDF("high", "low")
    )
