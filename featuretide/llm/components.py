"""Connected components of an edge list, using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each step is an
aggregation and a join, so a node with millions of edges is never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from featuretide.llm.corpus import materialised
from featuretide.operators.joins import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no row of their own.
    """
    id_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = materialised(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialised(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return materialised(joined.select("node", coalesce("least", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    has_extra_edges = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
