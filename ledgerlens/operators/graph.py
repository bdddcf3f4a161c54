"""Connected components of a bipartite graph as iterated DataFrame joins.

Left nodes (for example clients) link to right nodes (accounts).  Each left
node starts with its own id as label; every round pushes the minimum label
through the right nodes and back, then jumps labels to their label's label.
Rounds repeat until no label changes.  Every round's labels are
stored as a table in the session's shared folder, which cuts lineage
and lets a lost executor's work be recomputed from the last round only.  A
checkpoint would do that too, but keeps the size that Spark estimated for the
joins before it; over many rounds that number outgrows the driver's memory.

Aggregations are minimums with map-side partial aggregation, so a right node
with very many left nodes (a hot account) is reduced inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.store import stored


def connected_components(spark: SparkSession, edges: DataFrame, left: str, right: str,
                         label: str = "component") -> DataFrame:
    """One row per distinct left node with ``label`` = smallest left id in its component."""
    e = stored(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct(), "links")
    labels = stored(e.select("l").distinct().select("l", F.col("l").alias("c")), "labels")
    while True:
        right_min = e.join(labels, "l").groupBy("r").agg(F.min("c").alias("c"))
        pushed = stored(e.join(right_min, "r").groupBy("l").agg(F.min("c").alias("c")), "labels")
        hop = pushed.alias("a").join(pushed.alias("b"), F.col("a.c") == F.col("b.l"), "left").select(
            F.col("a.l").alias("l"), F.least(F.col("a.c"), F.coalesce(F.col("b.c"), F.col("a.c"))).alias("c"))
        new = stored(hop, "labels")
        changed = new.join(labels.withColumnRenamed("c", "old"), "l").filter(F.col("c") != F.col("old")).count()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("l").alias(left), F.col("c").alias(label))
