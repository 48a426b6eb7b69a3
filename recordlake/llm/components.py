"""Connected components of a large link table, by repeated joins with checkpoints between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``a`` and ``component`` (the least node of its component) for every node with a link.

    ``links`` has two columns of one orderable type, ``a`` and ``b``.  Every node takes the
    least label among its neighbours until none changes, so the rounds grow with the
    longest shortest path; links to a few leaders keep that short.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")), F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))
    both = links.where("a <> b").select(F.inline(ends)).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("component")).checkpoint()
    while True:
        new = both.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(
            F.min("component").alias("component"), F.min(F.when(F.col("a") == F.col("b"), F.col("component"))).alias("before")
        ).checkpoint()
        labels = new.select("a", "component")
        if new.where("component <> before").isEmpty():
            return labels
