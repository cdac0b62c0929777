"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.folders import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked `key` with its `component`, the smallest key it reaches; links are rows (a, b).

    Turns of two steps, each joining every key to the smallest of its
    neighbourhood, until nothing changes. A key with very many links costs a
    partial minimum and a join on its rows, never a list of them.
    """
    def downwards(table: DataFrame) -> DataFrame:
        return (table.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def mark(table: DataFrame) -> tuple:
        return table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(downwards(links), "links")
    before = mark(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        raised = both.join(low, "a").where("b > a").select("b", F.least("a", "low").alias("a"))
        down = downwards(raised)
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(downwards(down.join(low, "a").select("b", "low").union(low.select("a", "low")).toDF("a", "b")), "links")
        after = mark(edges)
        if after == before:
            break
        before = after
    return edges.toDF("key", "component").union(edges.select("b", "b").distinct())
