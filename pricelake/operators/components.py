"""Connected components of a graph.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Long paths shrink geometrically, and no step collects a
node's neighbours in one task: minima are aggregated, and Spark splits skewed joins on high-degree
nodes.
"""

import numpy as np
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

from pricelake.operators.keys import join_null_safe
from pricelake.session import checkpoint_reliably


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component.

    ``pairs_df`` is a two-column edge list. Root nodes have no row of their own in the result.
    """
    node_columns = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("root")
    )
    while True:
        edges_df = checkpoint_reliably(
            edges_df.filter(col("node") != col("root")).distinct()
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, computed in memory within one task."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _with_lowest_neighbour(edges_df: DataFrame, of: str) -> DataFrame:
    min_neighbour_df = edges_df.groupBy(col("node").alias(of)).agg(
        F.min("root").alias("lowest")
    )
    return join_null_safe(edges_df, min_neighbour_df, [of], "left")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = _with_lowest_neighbour(edges_df, of="root")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = _with_lowest_neighbour(edges_df, of="node")
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return joined_df.select(relinked_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees_df.filter("has_root = 1 AND n > 1").isEmpty()
