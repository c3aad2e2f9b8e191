"""Connected components of a graph given as a table of edges.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations grows logarithmically with path length, and no iteration
increases the edge count or collects a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from bankmart.operators.joins import salted_join
from bankmart.workspace import checkpoint, written


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes are omitted from the result.
    """
    parents_df = checkpoint(
        edges_df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    while not _has_converged(parents_df):
        parents_df = written(_large_star(checkpoint(_small_star(parents_df))))
    return parents_df.withColumnRenamed("parent", "root")


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "end", "id")
    has_parent = bool_or(col("end") == "node")
    nodes_df = endpoints_df.groupBy("id").agg(
        (has_parent & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()


def _smallest_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and its other parents to its smallest parent."""
    joined_df = salted_join(edges_df, _smallest_parents(edges_df), ["node"])
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Run the large-star step: replace each parent with its own smallest parent, if it has one."""
    grandparents_df = _smallest_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = salted_join(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()
