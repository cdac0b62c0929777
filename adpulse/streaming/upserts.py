"""Keep dated tables current while extract rows arrive as streams.

Neither stream keeps state of its own. A micro-batch looks up what is stored for
the days it has rows of, adds its rows, and publishes the new contents of those
days; other days are not read. So

* a batch replayed after a restart gives the same contents again, and rows
  delivered twice, however far apart, count once;
* what a batch costs depends on the days it touches, not on how long the stream
  has been running or how much is stored. A batch takes all files that wait, as
  each further one would write the days they share again;
* all tables of a stream change together, or not at all.

Offsets lie in the query's checkpoint location, which must be on storage every
executor can reach.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import cohorts
from adpulse.sources.dated import DatedTables
from adpulse.sources.landed import partitions_of


def batch_days(batch: DataFrame) -> list:
    """The days a micro-batch has rows of."""
    return [row[0] for row in batch.select("date").distinct().where("date is not null").collect()]


def stored_days(tables: DatedTables, name: str, schema: schemas.StructType, days: list) -> DataFrame:
    """What a table holds of some days; folders of other days are not opened."""
    return tables.read(name, "date", min(days), max(days), schema).where(F.col("date").isin(days))


def files(spark: SparkSession, schema: schemas.StructType, path: str, per_batch: int | None) -> DataFrame:
    """The files of a folder as a stream; a batch takes all that wait, or at most ``per_batch``."""
    reader = spark.readStream.schema(schema)
    return (reader if per_batch is None else reader.option("maxFilesPerTrigger", per_batch)).parquet(path)


def merge_latest_loads(tables: DatedTables) -> Callable[[DataFrame, int], None]:
    """Batch merge keeping, per day, the de-duplicated rows of its latest load."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        days = batch_days(batch)
        if days:
            combined = stored_days(tables, "asset_rows", schemas.ASSET_STATS, days).unionByName(batch)
            newest = combined.groupBy("date").agg(F.max("loaded_on").alias("loaded_on"))
            tables.publish({"asset_rows": combined.join(F.broadcast(newest), ["date", "loaded_on"], "left_semi")
                            .select(schemas.ASSET_STATS.fieldNames()).dropDuplicates()}, "date")
    return merge


def stream_latest_asset_loads(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Run the asset-load stream until the available files are processed; return the current table.

    The result equals the batch ``current_asset_stats`` over every row seen,
    whatever the arrival order: a load older than the stored one for its day
    changes nothing.
    """
    tables = DatedTables(spark, table_path)
    stream = files(spark, schemas.ASSET_STATS, source_path, files_per_batch)
    query = (stream.writeStream.foreachBatch(merge_latest_loads(tables))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return cohorts.current_asset_stats(tables.read("asset_rows", "date", schema=schemas.ASSET_STATS))


TRAFFIC_KEYS = ["date", "ad_group_id", "network"]
TRAFFIC_COLUMNS = ["date", "ad_group_id", "network", "clicks", "impressions", "cost", "conversions",
                   "installs", "inapps"]


def traffic_totals(traffic: DataFrame, lag_rows: DataFrame) -> DataFrame:
    """Union of both facts in one shape, summed per day, ad group and network.

    A single aggregation over a union, rather than a join of two. Conversions are NULL
    for a grain without conversion rows; grains without traffic are dropped.
    """
    none_l, none_d = F.lit(None).cast("long"), F.lit(None).cast("double")
    t = traffic.select(*TRAFFIC_KEYS, F.lit(True).alias("is_traffic"), "clicks", "impressions", "cost",
                       none_d.alias("conversions"), none_d.alias("installs"), none_d.alias("inapps"))
    cat = F.col("conversion_category")
    c = lag_rows.select(*TRAFFIC_KEYS, F.lit(False).alias("is_traffic"), none_l.alias("clicks"),
                        none_l.alias("impressions"), none_l.alias("cost"), F.col("conversions"),
                        F.when(cat == "DOWNLOAD", F.col("conversions")).otherwise(F.lit(0.0)).alias("installs"),
                        F.when(cat.isNotNull() & (cat != "DOWNLOAD"), F.col("conversions"))
                        .otherwise(F.lit(0.0)).alias("inapps"))
    return (t.unionByName(c).groupBy(*TRAFFIC_KEYS).agg(
        F.max("is_traffic").alias("has_traffic"),
        *[F.sum(x).alias(x) for x in ("clicks", "impressions", "cost", "conversions", "installs", "inapps")]))


FACTS = {"traffic": schemas.AD_GROUP_STATS, "conversions": schemas.CONVERSION_LAG_STATS}
TOTALS_SCHEMA = schemas.StructType([
    schemas.StructField("date", schemas.DT), schemas.StructField("ad_group_id", schemas.L),
    schemas.StructField("network", schemas.S), schemas.StructField("has_traffic", schemas.B),
    *[schemas.StructField(x, schemas.L) for x in ("clicks", "impressions", "cost")],
    *[schemas.StructField(x, schemas.D) for x in ("conversions", "installs", "inapps")]])


def distinct_by_day(rows: DataFrame, number: int) -> DataFrame:
    """Drop repeats among ``number`` rows and leave those of a day in few partitions.

    Rows are dealt out by ranges of days and ad groups first, as many as there are rows for.
    A task drops the repeats of one range, so it never holds all that its part of the files
    unpacks to, and can write it to the few days it spans without another shuffle. As it
    also sorts them by day for that, it takes half as many rows as a usual partition.
    """
    return rows.repartitionByRange(partitions_of(2 * number), *TRAFFIC_KEYS).dropDuplicates()


def merge_totals(tables: DatedTables) -> Callable[[DataFrame, int], None]:
    """Batch merge of both facts, told apart by `fact`: distinct rows by day, and the totals of the days that changed."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.groupBy("fact", "date").count().collect()
        days = list({row["date"] for row in arrived} - {None})
        if days:
            rows = {}
            for name, schema in FACTS.items():
                fresh = batch.where(F.col("fact") == name).select(schema.fieldNames())
                stored = stored_days(tables, name, schema, days)
                number = stored.count() + sum(row["count"] for row in arrived if row["fact"] == name)
                rows[name] = distinct_by_day(stored.unionByName(fresh), number)
            tables.publish({**rows, "totals": lambda stored: traffic_totals(stored["traffic"], stored["conversions"])
                            .select(TOTALS_SCHEMA.fieldNames())}, "date", by_day=FACTS)
    return merge


def stream_network_traffic(spark: SparkSession, traffic_path: str, conversions_path: str, table_path: str,
                           checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Run both extract streams until available files are processed; return current totals.

    Distinct rows of both extracts are kept by day, and each batch sums the days it
    touches anew, so a row that arrives again in any later batch changes nothing.
    """
    tables = DatedTables(spark, table_path)
    traffic, lag_rows = (
        files(spark, schema, path, files_per_batch).withColumn("fact", F.lit(name))
        for (name, schema), path in zip(FACTS.items(), (traffic_path, conversions_path)))
    query = (traffic.unionByName(lag_rows, allowMissingColumns=True).writeStream.foreachBatch(merge_totals(tables))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return tables.read("totals", "date", schema=TOTALS_SCHEMA).filter(F.col("has_traffic")).select(*TRAFFIC_COLUMNS)
