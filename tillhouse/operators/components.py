"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink
geometrically, and each step is a per-node minimum and a join, so no single task collects all the
neighbours of a high-degree node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tillhouse.operators.joins import lookup, with_group_aggregates
from tillhouse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves, including isolated nodes, are omitted from the result.
    """
    current_edges = materialize(_canonicalize_edges(edges, *map(col, edges.columns)))
    while True:
        symmetric_edges = current_edges.union(current_edges.select("root", "node"))
        min_neighbours = materialize(
            symmetric_edges.groupBy("node").agg(
                F.min("root").alias("lowest"), count("*").alias("degree")
            )
        )
        if min_neighbours.filter("lowest < node AND degree > 1").isEmpty():
            return current_edges
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges_with_min = lookup(
            current_edges, min_neighbours.withColumnRenamed("node", "root"), ["root"]
        )
        current_edges = edges_with_min.select(
            "node", least("root", "lowest").alias("root")
        ).distinct()
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        endpoints = with_group_aggregates(current_edges, ["node"], lowest=F.min("root"))
        endpoints = endpoints.withColumn("end", explode(array("node", "root")))
        current_edges = materialize(
            _canonicalize_edges(endpoints, col("end"), col("lowest"))
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = (greatest(src, dst).alias("node"), least(src, dst).alias("root"))
    return edges.filter(src != dst).select(*endpoints).distinct()
