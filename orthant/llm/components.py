"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orthant.plans.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``parent``. Roots have no row.

    The edge count never grows, high-degree nodes are aggregated map-side, and even a long chain
    converges in a polylogarithmic number of iterations.

    :param edges: the columns ``node`` and ``parent``, with ``parent`` less than ``node``.
    """
    edges = checkpoint(edges)
    while True:
        # Checkpoint so that Spark can split the skewed join on a high-degree node.
        min_parents = checkpoint(
            edges.groupBy("node").agg(F.min("parent").alias("best"))
        )
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("best").alias("above")
        )
        # A node's edge to its smallest parent jumps to the grandparent. Its other edges are
        # reattached to that parent, and also jump one level.
        src = F.when(F.col("parent") == F.col("best"), F.col("node")).otherwise(
            F.col("best")
        )
        dst = F.coalesce("above", "parent")
        is_changed = (src != F.col("node")) | (dst != F.col("parent"))
        metrics = Observation()
        edges = checkpoint(
            edges.join(min_parents, "node")
            .join(grandparents, "parent", "left")
            .filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
            .agg(F.max(is_changed).alias("moved"))
            .observe(metrics, F.count_if("moved").alias("n_moved"))
            .drop("moved")
        )
        if not metrics.get["n_moved"]:
            return edges
