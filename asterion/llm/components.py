"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.session import materialize


def components(links: DataFrame) -> DataFrame:
    """For each id in `links` (columns a and b) the smallest id that it is connected to, as `component`.

    Each pass takes the smallest label among neighbours and then the label of that label, so
    long chains shorten by half or more. Every pass is written to the shared work folder: a
    lost executor costs no earlier pass.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("was"), F.least("component", "near").alias("to"))
        of_label = labels.select(F.col("id").alias("label"), F.col("component").alias("beyond"))
        following = materialize(lower.join(of_label, F.col("to") == F.col("label")).select(
            "id", F.least("to", "beyond").alias("component"), (F.col("was") != F.least("to", "beyond")).alias("changed")),
            "labels")
        labels = following.select("id", "component")
        if following.filter("changed").isEmpty():
            return labels
