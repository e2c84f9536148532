"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and a
chain of n nodes converges in a logarithmic rather than linear number of iterations.
"""

from __future__ import annotations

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

from tidegate.operators.groups import attach
from tidegate.session import checkpoint_rows


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own."""
    directed_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    current_edges = checkpoint_rows(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = checkpoint_rows(
            _small_star(_large_star(current_edges)).distinct()
        )
    return current_edges


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if any."""
    joined_df = attach(edges, _min_neighbors(edges, "root"), ["root"], "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbor, and connect its other targets to that neighbor."""
    joined_df = attach(edges, _min_neighbors(edges, "node"), ["node"])
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(source.alias("node"), col("lowest").alias("root"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning that each source node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
