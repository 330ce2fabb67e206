"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.exchange import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of every document in ``links`` (a, b): the smallest id it reaches.

    Each round a document takes the smallest label around it, and then its
    label's own label, which halves long chains.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = stored(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("doc_id"), F.least("a", "least").alias("label")))
    while True:
        near = both.join(labels, both.b == labels.doc_id).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(near, labels.doc_id == near.a).select("doc_id", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("doc_id").alias("_id"), F.col("label").alias("_label"))
        moved = stored(closer.join(jump, closer.next == jump._id, "left").select("doc_id", "label", F.least("next", "_label").alias("next")))
        labels = moved.select("doc_id", F.col("next").alias("label"))
        if moved.where("next < label").isEmpty():
            return labels.withColumnRenamed("label", "component_id")
