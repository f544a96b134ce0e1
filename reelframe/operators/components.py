"""Groups of nodes that links connect, directly or through other nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.joins import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group_id``, the smallest node of its group, for every node of ``links`` (two columns).

    In each round every group joins the smallest group it has a link to, and the links are then those that remain
    between different groups.  So both shrink by a steady share, and the rounds end when no link is left.  Each round is
    written to the checkpoint folder, so neither lineage nor the driver's memory grows.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = materialize(links.select(F.inline(F.array(F.struct(a.alias("node"), b.alias("near")),
                                                      F.struct(b.alias("node"), a.alias("near")))))
                        .where("node is not null and near is not null").distinct())
    groups = links.select("node", F.col("node").alias("group_id")).distinct()
    links = links.where("node <> near")
    while not links.isEmpty():
        least = links.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("next"))
        # Two steps at once: where the group it joins goes itself.
        moved = materialize(least.join(least.select(F.col("node").alias("next"), F.col("next").alias("goal")), "next")
                            .select("node", "goal"))
        groups = materialize(groups.join(moved.withColumnRenamed("node", "group_id"), "group_id", "left")
                             .select("node", F.coalesce("goal", "group_id").alias("group_id")))
        links = materialize(links.join(moved, "node").select(F.col("goal").alias("from"), F.col("near").alias("node"))
                            .join(moved, "node").select(F.col("from").alias("node"), F.col("goal").alias("near"))
                            .where("node <> near").distinct())
    return groups
