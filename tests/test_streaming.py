"""Streams restarted over the same checkpoint converge to the batch result, counting repeats once."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.sources import landed as landed_tables
from adpulse.sources.landed import Landed
from adpulse.streaming import upserts


def rounded(df):
    """Doubles rounded to 6 places: streamed and batch sums add the same values in another order."""
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def same(a, b):
    a, b = rounded(a), rounded(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_traffic_stream_restarts_without_double_counting(spark, sf001, tmp_path):
    landed = Landed(spark, sf001)
    traffic, lags = landed.raw("ad_group_stats"), landed.raw("conversion_lag_stats")
    t_src, c_src = tmp_path / "traffic", tmp_path / "conversions"
    traffic.filter(F.col("date") < "2026-06-01").write.parquet(str(t_src / "a"))
    lags.filter(F.col("date") < "2026-06-01").write.parquet(str(c_src / "a"))
    args = (spark, str(t_src) + "/*", str(c_src) + "/*", str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    upserts.stream_network_traffic(*args)
    traffic.filter(F.col("date") >= "2026-06-01").write.parquet(str(t_src / "b"))
    lags.filter(F.col("date") >= "2026-06-01").write.parquet(str(c_src / "b"))
    # Rows already seen, delivered again in a later batch.
    traffic.filter(F.col("date") < "2026-04-01").write.parquet(str(t_src / "c"))
    lags.filter(F.col("date") < "2026-04-01").write.parquet(str(c_src / "c"))
    result = upserts.stream_network_traffic(*args)
    expected = upserts.traffic_totals(traffic.dropDuplicates(), lags.dropDuplicates()).filter(
        F.col("has_traffic")).select(*upserts.TRAFFIC_COLUMNS)
    assert result.schema.fieldNames() == upserts.TRAFFIC_COLUMNS
    assert same(result, expected)
    assert schemas.AD_GROUP_STATS["clicks"].dataType == result.schema["clicks"].dataType


def test_streams_keep_no_state_and_touch_only_their_days(spark, sf0001, tmp_path):
    landed = Landed(spark, sf0001)
    traffic, lags = landed.raw("ad_group_stats"), landed.raw("conversion_lag_stats")
    args = (spark, str(tmp_path / "t") + "/*", str(tmp_path / "c") + "/*", str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    lags.limit(0).write.parquet(str(tmp_path / "c" / "none"))
    loads = []
    for part, day in enumerate(["2026-05-01", "2026-05-02", "2026-05-03", "2026-05-01"]):
        traffic.filter(F.col("date") == day).write.parquet(str(tmp_path / "t" / str(part)))
        upserts.stream_network_traffic(*args)
        held = upserts.DatedTables(spark, args[3]).manifest("totals")
        loads.append({r.day.isoformat(): (r.load_id, r.rows_stored) for r in held.collect()})
    assert not (tmp_path / "checkpoint" / "state").exists()
    first, second, third, again = loads
    assert set(third) == {"2026-05-01", "2026-05-02", "2026-05-03"}
    assert third["2026-05-01"] == first["2026-05-01"] and third["2026-05-02"] == second["2026-05-02"]
    assert again["2026-05-02"] == third["2026-05-02"] and again["2026-05-01"][1] == first["2026-05-01"][1]


def test_waiting_files_are_taken_together(spark, sf0001, tmp_path):
    landed = Landed(spark, sf0001)
    for name, folder in (("ad_group_stats", "t"), ("conversion_lag_stats", "c"), ("asset_stats", "a")):
        landed.raw(name).repartition(3).write.parquet(str(tmp_path / folder))
    upserts.stream_network_traffic(spark, str(tmp_path / "t"), str(tmp_path / "c"), str(tmp_path / "totals"), str(tmp_path / "k1"))
    upserts.stream_latest_asset_loads(spark, str(tmp_path / "a"), str(tmp_path / "assets"), str(tmp_path / "k2"))
    for table in ("totals", "assets"):
        assert spark.read.parquet(str(tmp_path / table / "load_records")).select("load_id").distinct().count() == 1


def test_extract_rows_are_dealt_out_once_before_repeats_are_dropped(spark, sf0001, monkeypatch):
    """However many rows a file unpacks to, a task drops the repeats of a bounded range of them."""
    rows = Landed(spark, sf0001).raw("conversion_lag_stats")
    twice, number = rows.unionByName(rows), 2 * rows.count()
    monkeypatch.setattr(landed_tables, "ROWS_PER_PARTITION", number // 20)
    distinct = upserts.distinct_by_day(twice, number)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
    assert same(distinct, rows.dropDuplicates())
    held = distinct.groupBy(F.spark_partition_id().alias("part")).agg(
        F.count("*").alias("rows"), F.count_distinct("date").alias("days")).collect()
    assert len(held) > 15 and max(r["rows"] for r in held) < number // 10
    assert sum(r["days"] for r in held) < rows.select("date").distinct().count() + 2 * len(held)


def test_traffic_stream_counts_odd_rows_as_a_batch_would(spark, tmp_path):
    """Rows without a network or ad group, repeats within a batch and across batches. The rows are made up for the test."""
    def traffic(*rows):
        return spark.createDataFrame(rows, "date string, ad_group_id long, network string, clicks long").select(
            *[F.col(f.name).cast(f.dataType) if f.name in ("date", "ad_group_id", "network", "clicks")
              else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.AD_GROUP_STATS])
    first = traffic(("2026-05-01", 1, "SEARCH", 5), ("2026-05-01", 1, "SEARCH", 5), ("2026-05-01", 1, None, 2), ("2026-05-02", None, "SEARCH", 3))
    later = traffic(("2026-05-01", 1, None, 2), ("2026-05-01", 1, "SEARCH", 7), (None, 1, "SEARCH", 9))
    spark.createDataFrame([], schemas.CONVERSION_LAG_STATS).write.parquet(str(tmp_path / "c" / "none"))
    args = (spark, str(tmp_path / "t") + "/*", str(tmp_path / "c") + "/*", str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    for part, rows in enumerate((first, later)):
        rows.write.parquet(str(tmp_path / "t" / str(part)))
        result = upserts.stream_network_traffic(*args)
    found = {(str(r.date), r.ad_group_id, r.network, r.clicks, r.conversions) for r in result.collect()}
    assert found == {("2026-05-01", 1, "SEARCH", 12, None), ("2026-05-01", 1, None, 2, None), ("2026-05-02", None, "SEARCH", 3, None)}
