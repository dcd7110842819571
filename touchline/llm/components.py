"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id reachable from it.

    Each round gives every id the smallest label among itself and its
    neighbours, then replaces that label by the label's own label, so that
    the distance covered doubles. A round is two joins and a partially
    aggregated minimum; labels stay in shared storage, only a count of
    changes reaches the driver. Nulls and self-links are ignored; an empty
    table gives an empty result.
    """
    proper = links.select("a", "b").where("a <> b")
    both = cut_lineage(proper.union(proper.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component"))
    labels = cut_lineage(labels)
    while True:
        nearby = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lowered = labels.join(nearby, "id").select("id", F.least("component", "near").alias("via"), "component")
        roots = labels.select(F.col("id").alias("via"), F.col("component").alias("root"))
        step = lowered.join(roots, "via", "left").select(
            "id",
            F.least("via", F.coalesce("root", "via")).alias("component"),
            F.col("component").alias("before"),
        )
        step = cut_lineage(step)
        changed = not step.where("component < before").isEmpty()
        labels = step.select("id", "component")
        if not changed:
            return labels
