"""Groups of things linked by shared keys, such as catalogue entries with one title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, first)`` for every node of ``links (node, key)``; ``first`` is the smallest node reachable.

    Nodes that share a key belong together, and so do nodes linked through others.  In
    each round every node takes the smallest label among those it shares a key with, then
    the label of that label, so long chains close in few rounds.  Labels pass through per-key
    minima, never through pairs, so a key with very many nodes costs no more than its rows.
    """
    spark = links.sparkSession
    root, round_no = new_run_dir(spark, "linked-groups"), 0

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    links = stored(links.where("node is not null and key is not null").select("node", "key").distinct(), "links")
    labels = stored(links.groupBy("node").agg(F.min("node").alias("first")), "labels-0")
    while True:
        round_no += 1
        by_key = links.join(labels, "node").groupBy("key").agg(F.min("first").alias("first"))
        nearest = links.join(by_key, "key").groupBy("node").agg(F.min("first").alias("near"))
        ahead = labels.select(F.col("node").alias("near"), F.col("first").alias("ahead"))
        moved = nearest.join(ahead, "near").join(labels, "node").select("node", F.least("near", "ahead").alias("next"), "first")
        moved = stored(moved, f"labels-{round_no}")
        labels = moved.select("node", F.col("next").alias("first"))
        if moved.where(F.col("next") != F.col("first")).isEmpty():
            return labels
