"""Connected components of manager co-filing graphs.

Minimum-label propagation as DataFrame joins: every vertex starts with the
smallest id among itself and its neighbours and repeatedly takes the smallest
label among itself and its neighbours until no label changes. Each round also
jumps pointers (a vertex adopts its label's own label, which lies in the same
component), so long chains shrink geometrically instead of by one hop per
round. The lineage is cut by a reliable checkpoint in ``spark.checkpoint.dir``
every round so that a lost executor only recomputes the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.session import checkpoint_root


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of each edge, repeats and self-loops removed."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every end of an edge; component is the smallest vertex id in it."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = undirected_edges(edges, src, dst).checkpoint()
    labels = e.groupBy(F.col("src").alias("vertex")).agg(
        F.least(F.col("src"), F.min("dst")).alias("component")
    ).checkpoint()
    while True:
        offered = e.join(labels.withColumnRenamed("vertex", "src"), "src").select(
            F.col("dst").alias("vertex"), "component"
        )
        propagated = labels.unionByName(offered).groupBy("vertex").agg(F.min("component").alias("component"))
        hop = propagated.select(F.col("vertex").alias("component"), F.col("component").alias("_jump"))
        updated = (
            propagated.join(hop, "component", "left")
            .select("vertex", F.least(F.col("component"), F.coalesce(F.col("_jump"), F.col("component"))).alias("component"))
            .checkpoint()
        )
        changed = (
            updated.alias("n").join(labels.alias("o"), "vertex")
            .filter(F.col("n.component") != F.col("o.component"))
            .limit(1).count()
        )
        labels = updated
        if changed == 0:
            return labels


def component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
