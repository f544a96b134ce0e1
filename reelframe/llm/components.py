"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.llm.common import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them or the node itself.

    ``larger``: only the neighbours above the node; otherwise those below it, and the node itself.
    ``links`` has each link once, as (``high``, ``low``).
    """
    down = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    near = down.union(links.select("low", "high")) if larger else down
    least = near.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = near.join(least, "node")
    if larger:
        moved = moved.where("near > node").select("near", "least")
    else:
        moved = moved.select("near", "least").union(least)
    return moved.toDF("high", "low").where("high <> low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (two columns).

    Alternates both kinds of star until nothing changes, which takes about log^2 rounds of the number of
    nodes.  Each round is written to the shared checkpoint folder.  Rows with a null or with twice
    the same node link nothing.
    """
    a, b = (F.col("`" + c.replace("`", "``") + "`") for c in links.columns[:2])
    now = written(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                  .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "components")
    sign = None
    while True:
        now = written(_star(_star(now, larger=True), larger=False), "components")
        last, sign = sign, now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if sign == last:
            return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                now.select("low", "low").distinct())
