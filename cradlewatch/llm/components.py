"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014).

Each step is a per-node minimum and a salted join, so no neighbourhood is collected in one task. The
number of steps is logarithmic in the component size, even for a long chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cradlewatch.llm.joins import with_group_summary
from cradlewatch.workspace import materialise


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given undirected (``node``, ``other``) edges.

    The component id is its smallest node, which is itself omitted from the result.
    """
    edges = input_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    while True:
        edges = materialise(edges.filter("node != parent").distinct(), "links")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star_step(_large_star_step(edges))


def _with_min_parent(edges: DataFrame) -> DataFrame:
    return with_group_summary(
        edges, "node", F.min("parent").alias("lowest"), salt="parent"
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_parent(edges.union(edges.select("parent", "node")))
    child_edges = symmetric_edges.filter("parent > node")
    return child_edges.selectExpr("parent AS node", "least(node, lowest) AS parent")


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _with_min_parent(edges).select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()
