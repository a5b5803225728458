"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.stages import cut_lineage


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node, where component is the smallest node that can be reached.

    Labels spread along links and then jump to their label's label, so the number
    of rounds grows with the logarithm of the longest path.  Each round is
    written to the shared folder, and nothing but one count reaches the driver.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = cut_lineage(both.union(both.select("other", "node")).where("node <> other").distinct(), "links")
    labels = cut_lineage(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        seen = labels.select(F.col("node").alias("other"), F.col("component").alias("label"))
        near = both.join(seen, "other").groupBy("node").agg(F.min("label").alias("label"))
        spread = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "label").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("label"))
        new = cut_lineage(
            spread.join(jump, "component", "left").select("node", "old", F.least("component", "label").alias("component")), "labels"
        )
        if new.where("component < old").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
