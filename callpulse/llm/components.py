"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.storage import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b: bigint); component is the smallest id reachable.

    Each round hooks every node to its smallest neighbour, follows that pointer once more, and contracts the links to
    the nodes pointed at. The number of nodes at least halves per round, so rounds grow with the logarithm of the
    largest component. No links give an empty table. Self-links and repeated links do no harm.
    """
    edges = stored(spark, links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                   .where("a <> b").distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        hook = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).select("id", F.least("id", "to").alias("to"))
        onward = hook.select(F.col("id").alias("to"), F.col("to").alias("next"))
        hook = stored(spark, hook.join(onward, "to").select("id", F.col("next").alias("to")), "hooks")
        if labels is None:
            labels = hook.select("id", F.col("to").alias("component"))
        else:
            moved = hook.select(F.col("id").alias("component"), "to")
            labels = stored(spark, labels.join(moved, "component", "left")
                            .select("id", F.coalesce("to", "component").alias("component")), "labels")
        a, b = hook.select(F.col("id").alias("a"), F.col("to").alias("a_to")), hook.select(F.col("id").alias("b"), F.col("to").alias("b_to"))
        edges = stored(spark, edges.join(a, "a").join(b, "b").where("a_to <> b_to")
                       .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(), "edges")
    return labels
