"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A path of n
nodes converges in about log n iterations, and the edge count never grows. Every step is an
aggregation or a join, so a high-degree node's neighbours are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from reelmart.operators.joins import join_lookup
from reelmart.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Root nodes have no row of their own in the output.
    """
    src, dst = edges.columns
    directed_edges = edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with Scratch(edges.sparkSession) as scratch:
        directed_edges = scratch.materialize(directed_edges.distinct())
        while not _is_star_forest(directed_edges):
            directed_edges = scratch.materialize(
                _small_star(_large_star(directed_edges), directed_edges)
            )
        return materialize(directed_edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint, if that is smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = join_lookup(
        edges, min_neighbours, "root", "left", null_safe=True, spread_by="node"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, previous_edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour.

    `previous_edges`, from before the large-star step, has the same hot keys and is cheaper to
    sample.
    """
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_lookup(
        edges,
        min_neighbours,
        "node",
        null_safe=True,
        spread_by="root",
        keys_from=previous_edges,
    )
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    roles = endpoints.groupBy("id").agg(
        count_if(col("role") == "node").alias("roots"),
        bool_or(col("role") == "root").alias("is_root"),
    )
    return roles.where(col("roots") + col("is_root").cast("int") > 1).isEmpty()
