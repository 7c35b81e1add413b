"""Join-based connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import materialize
from forecourt.runtime import staging_scope


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one round of connect, shortcut and alter (Liu and Tarjan, 2019).

    A node's *parent* is its smallest neighbour with a lower id. An edge to a parent is redirected to the
    grandparent, and any other edge is redirected to the parents of its endpoints.
    """
    # Materializing makes the parents a plain join input, so Spark can split partitions skewed by a huge component.
    parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
    edges_with_parents = edges.join(parents, "high").join(
        parents.toDF("low", "low_parent"), "low", "left"
    )
    is_parent_edge = F.col("low") == F.col("parent")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
    dst = F.coalesce("low_parent", "low")
    return (
        edges_with_parents.filter(src != dst)
        .groupBy(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .agg(F.max(~is_parent_edge | F.isnotnull("low_parent")).alias("moved"))
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted. The iteration count is logarithmic in the longest path length.
    """
    src, dst = edge_list.columns
    spark = edge_list.sparkSession
    canonical_edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    with staging_scope(spark):
        edges = materialize(
            canonical_edges.filter("high != low").withColumn("moved", F.lit(True))
        )
        while not edges.filter("moved").isEmpty():
            edges = materialize(_contract_edges(edges))
        return materialize(
            edges.selectExpr("high AS node", "low AS component"), result=True
        )


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of each row's ``node_col`` as ``output_col``, defaulting to the node itself."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))
