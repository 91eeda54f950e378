"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.operators.joins import skew_safe_join
from riskmill.runtime import working_table


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges (``one``, ``other``), map each ``node`` to its ``root``, the smallest node in its component.

    Roots are omitted from the output. Each step is an aggregation and a join, so no neighbourhood is collected in one
    task, and each iteration is materialized. The number of iterations is logarithmic, even for a path graph.
    """
    oriented_df = input_edges_df.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges_df = working_table(oriented_df.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = working_table(_small_star(_large_star(edges_df)), "links")
    return edges_df


def _with_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest`` to each edge: the minimum of the given endpoint's smaller neighbours, or null if it has none."""
    return skew_safe_join(
        edges_df,
        edges_df.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "lowest"),
        [endpoint_col],
        "left",
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return (
        _with_min_neighbour(edges_df, "root")
        .select("node", F.coalesce("lowest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges_df, "node")
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("roots")).unionByName(
        edges_df.select(F.col("root").alias("node"), F.lit(0).alias("roots"))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("ends")
    )
    return degrees_df.filter("roots > 0 and ends > 1").count() == 0
