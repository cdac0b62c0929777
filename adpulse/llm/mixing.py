"""Mixing sources to target weights, to the word.

Each source's share of all words is set by weight, but never above a number of
passes over the source. Within a source the documents stand in the order of a
random-looking hash. A prefix sum of their sizes along that order shows where
the source's budget ends: what lies before the cut is taken, after as many whole
passes as the budget holds.

The order is dealt into ranges of the hash, so a source with a third of all
rows is sorted by many tasks; the sums of the ranges before are added on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.folders import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 50_000
_KEYS = 1 << 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sources: DataFrame, passes: int = 3) -> DataFrame:
    """Add `target` to rows (source_size, weight): shares of all sizes by weight, capped at `passes` sizes.

    What a capped source cannot take goes to the others by weight, until none is
    above its cap. In order of cap per weight the capped ones come first, so two
    running sums find them.
    """
    cap = F.col("source_size") * F.lit(float(passes))
    order = Window.orderBy(cap / F.col("weight"), "weight", "source_size")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.col("cap") * F.col("open_weight") <= F.col("weight") * F.col("left")
    return (sources.withColumn("cap", cap)
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("left", F.col("total") - F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap"))
            .withColumn("open_weight", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("capped", F.sum(F.when(full, F.col("cap")).otherwise(0.0)).over(everything))
            .withColumn("open_weight", F.sum(F.when(full, 0).otherwise(F.col("weight"))).over(everything))
            .withColumn("target", F.when(full, F.col("cap")).otherwise(
                F.col("weight") * (F.col("total") - F.col("capped")) / F.greatest("open_weight", F.lit(1))))
            .drop("cap", "total", "left", "open_weight", "capped"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), passes: int = 3, seed: int = 0) -> DataFrame:
    """Words taken of each row of (doc_id, source, text): `row_key`, `size`, `source_size`, `target`, `taken`.

    Sources in the order of their names, a missing one last, weigh `weights` in
    turn. `taken` counts repeats; in each source it adds up to the target, whole
    words. The document at the cut is taken in part. The same rows give the same
    mix; rows alike in everything are interchangeable. `row_key` is a hash of
    doc_id and text.
    """
    sizes = stored(documents.select(
        "doc_id", "source", F.xxhash64("doc_id", "text").alias("row_key"), word_count(F.col("text")).alias("size")), "sizes")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    totals = (totals.withColumn("number", turn)
              .withColumn("weight", F.array(*map(F.lit, weights))[F.col("number") % len(weights)])
              .withColumn("ranges", F.ceil(F.col("rows") / RANGE_ROWS)))
    sources = share_out(totals, passes).withColumnRenamed("source", "named")
    rows = (sizes.withColumn("place", F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(_KEYS)))
            .join(sources, F.col("source").eqNullSafe(F.col("named")))
            .withColumn("range", F.floor(F.col("place") * F.col("ranges") / _KEYS)))
    ranges = rows.groupBy("number", "range").agg(F.sum("size").alias("within"))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("number", "range", F.coalesce(F.sum("within").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("number", "range").orderBy("place", "row_key").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(ranges, ["number", "range"]).withColumn(
        "before", F.col("earlier") + F.sum("size").over(inside) - F.col("size"))
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.floor(F.col("target") - whole * F.col("source_size"))
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return rows.select("doc_id", "row_key", "size", "source_size", "target", taken.alias("taken"))


def mixed(documents: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken; one taken by half or more at the cut counts as whole.

    No text is shortened. Documents without words are not in the mix. Rows that
    repeat both doc_id and text share what is taken of them all: each comes
    equally often, and one of them also makes up the rest.
    """
    shares = (mix(documents, **settings).where("size > 0").groupBy("row_key")
              .agg(F.count("*").alias("rows"), F.floor(F.sum("taken") / F.max("size") + 0.5).alias("copies"))
              .where("copies > 0")
              .selectExpr("row_key", "int(copies div rows) as each", "int(copies % rows) as rest"))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row_key")).join(shares, "row_key")
    each = rows.where("each > 0").select("document", F.explode(F.sequence(F.lit(1), F.col("each"))))
    rest = rows.where("rest > 0").dropDuplicates(["row_key"]).select("document", F.explode(F.sequence(F.lit(1), F.col("rest"))))
    return each.union(rest).select("document.*")
