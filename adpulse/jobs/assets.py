"""Jobs over creatives: placements, labels, changes, approvals, cohorts and the
asset reports."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.jobs.daily import fitted_curve
from adpulse.jobs.run import Run, days
from adpulse.operators import assets as ops
from adpulse.operators import bids
from adpulse.operators import cohorts, snapshots
from adpulse.plans import assets as reports
from adpulse.plans import compat
from adpulse.sources import series
from adpulse.sources.dated import DatedTables
from adpulse.sources.landed import gathered, resolve_day
from adpulse.sources.storage import Warehouse

TRAILING_DAYS = 7


def _ads(run: Run) -> DataFrame:
    return run.shared("ads", lambda: ops.ad_snapshot_rows(run.landed.raw("ad_snapshots")))


def flatten_ad_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_ad_assets(_ads(Run.open(spark, tables_dir)))


def asset_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return ops.asset_counts(run.landed.raw("ad_snapshots"), run.as_of)


def asset_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run.open(spark, tables_dir)
    return ops.asset_changes(run.landed.raw("ad_snapshots"), run.hierarchy())


def updated_asset_changes(run: Run, since: _dt.date | None = None) -> DataFrame:
    """Bring the stored asset changes up to the end of the run window; returns those of the window by ad group.

    Every update stores, beside the changes, what each ad group held last. The next
    one reads only later snapshot days and compares the first of them with that.
    Where snapshots of earlier days came late, ``since`` is the first such day: it
    and all later days are computed anew. Without a stored state before it, all
    snapshots are read.
    """
    store = DatedTables(run.spark, run.warehouse.series_path("asset_changes"))
    first = run.end if since is None else min(since, run.end)
    last = store.manifest("last_holdings", end=first - days(1)).agg(F.max("day")).first()[0]
    ads = run.landed.raw("ad_snapshots").filter(F.col("day") <= F.lit(run.end))
    if last is not None:
        ads = ads.filter(F.col("day") > F.lit(last))
    holdings = run.warehouse.cut(ops.asset_holdings(ads), "asset_holdings")
    dates = run.warehouse.cut(ops.snapshot_days(ads), "ad_group_days")
    if last is not None:
        carried = store.read("last_holdings", start=last, end=last).drop("day").withColumnRenamed("snapshot_day", "day")
        holdings = holdings.unionByName(carried.filter(F.col("asset_group").isNotNull()))
        dates = dates.unionByName(ops.snapshot_days(carried))
    holdings = gathered(holdings, ["ad_group_id"])
    first_new = None if last is None else last + days(1)
    changes = (ops.holding_changes(holdings, dates, first_new)
               .groupBy("ad_group_id", "day", "asset_group").agg(F.sum("changes").alias("changes")))
    state = (ops.last_holdings(holdings, dates).withColumnRenamed("day", "snapshot_day")
             .withColumn("day", F.lit(run.end)))
    store.publish({"changes": changes, "last_holdings": state}, first_day=first_new,
                  last_day=None if last is None else run.end, rebuild=last is None)
    return store.read("changes", start=run.start, end=run.end)


def asset_change_history(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None, since=None,
                         history_root: str | None = None) -> DataFrame:
    """Asset changes per campaign and day of the run window, from a stored history that each run extends.

    Equal to `asset_changes` on those days, but a run reads only the snapshot days
    since the run before (or from ``since`` on, if late ones came in).
    """
    run = Run.open(spark, tables_dir, as_of, start, end, warehouse=Warehouse(spark, history_root))
    changes = updated_asset_changes(run, None if since is None else resolve_day(since))
    return ops.changes_by_campaign(changes, run.hierarchy())


def _placed(run: Run) -> DataFrame:
    return ops.placed_assets(run.landed.raw("ad_snapshots"), run.landed.raw("asset_catalog"))


def asset_size_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.asset_size_labels(_placed(Run.open(spark, tables_dir)))


def canonical_asset_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.canonical_asset_size(_placed(Run.open(spark, tables_dir)))


def asset_description(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every asset placement (ad group, asset, field type) described, with its status on the run day."""
    run = Run.open(spark, tables_dir, as_of)
    placements = ops.placement_status(ops.flatten_ad_assets(_ads(run).filter(F.col("day") <= F.lit(run.as_of))))
    return ops.describe_assets(placements, run.landed.raw("asset_catalog"))


CREATIVE_SERIES = ("asset_structure", "performance_labels", "asset_approvals", "ad_approvals")


def snapshot_creative_state(spark: SparkSession, tables_dir: str, as_of=None, history_root: str | None = None) -> DataFrame:
    """Store the creative state of the run day in four series, and return each ad's asset lists.

    The newest snapshot day is read once. All four series are published together,
    so a run that breaks off leaves every one of them as it was. A rerun replaces the
    day in each; other days stay.
    """
    run = Run.open(spark, tables_dir, as_of, warehouse=Warehouse(spark, history_root))
    ads = run.warehouse.cut(snapshots.newest_ads(run.landed.raw("ad_snapshots"), run.as_of), "newest_ads")
    store = DatedTables(spark, run.warehouse.series_path("creative_state"))
    store.publish(dict(zip(CREATIVE_SERIES, (
        snapshots.snapshot_asset_structure(ads, run.as_of), snapshots.snapshot_performance_labels(ads, run.as_of),
        snapshots.snapshot_asset_approvals(ads, run.as_of),
        snapshots.snapshot_ad_approvals(ads, run.hierarchy(), run.as_of)))), "day", run.as_of, run.as_of, run.as_of)
    return store.read("asset_structure", "day", run.as_of, run.as_of)


def performance_grouping_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placements per snapshot day, ad group and performance label, written as a table."""
    run = Run.open(spark, tables_dir)
    grouping = ops.performance_grouping(ops.flatten_ad_assets(_ads(run)))
    return run.warehouse.write(grouping, "performance_grouping", partition_by="day")


def compat_performance_grouping(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    grouping = ops.performance_grouping(ops.flatten_ad_assets(_ads(run)))
    return compat.compat_performance_grouping(reports.performance_grouping_report(grouping, run.context()))


def approval_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct daily policy state of ads and assets, written as a table."""
    run = Run.open(spark, tables_dir)
    statuses = ops.approval_statuses(_ads(run), run.landed.raw("asset_catalog"))
    return run.warehouse.write(statuses, "approval_statuses", partition_by="day")


def compat_policy_topics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    catalog = run.landed.raw("asset_catalog")
    statuses = ops.approval_statuses(_ads(run), catalog)
    return compat.compat_policy_topics(reports.approval_report(statuses, run.context(), catalog))


def disapproval_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run.open(spark, tables_dir)
    return ops.disapproval_share(_ads(run), run.hierarchy())


def current_asset_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run.open(spark, tables_dir)
    return cohorts.current_asset_stats(run.landed.raw("asset_stats"))


def _snapshots(run: Run) -> DataFrame:
    return cohorts.snapshot_conversion_lags(run.landed.raw("asset_stats"))


def store_conversion_lags(run: Run) -> DataFrame:
    """Write the cohort snapshot series (one partition per snapshot day) and return it as stored.

    Days within the repair range are written anew, as a late load may take the
    place of a restored copy; older days only when the series lacks them.
    """
    rows = _snapshots(run)
    path = run.warehouse.series_path("conversion_lags")
    series.write_snapshot(rows, path, "snapshot_day", if_exists="skip", replace_since=run.as_of - days(cohorts.REPAIR_DAYS))
    return series.read_snapshots(spark=run.spark, path=path, day="snapshot_day", schema=rows.schema)


def snapshot_conversion_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort snapshots of every load, written one partition per snapshot day."""
    return store_conversion_lags(Run.open(spark, tables_dir))


def cohort_snapshot_repair(spark: SparkSession, tables_dir: str, as_of=None, lookback: int = cohorts.REPAIR_DAYS,
                           history_root: str | None = None) -> DataFrame:
    """Restored cohort snapshot days, appended to the snapshot series only where absent."""
    run = Run.open(spark, tables_dir, as_of, warehouse=Warehouse(spark, history_root))
    lags = store_conversion_lags(run)
    restored = run.warehouse.cut(cohorts.cohort_snapshot_repair(lags, run.as_of, lookback), "restored_lags")
    series.write_snapshot(restored, run.warehouse.series_path("conversion_lags"), "snapshot_day", if_exists="skip")
    return restored


def asset_cohorts(spark: SparkSession, tables_dir: str, as_of=None, max_lag: int = cohorts.MAX_LAG) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return cohorts.asset_cohorts(_snapshots(run), run.as_of, max_lag)


def asset_cohort_columns(spark: SparkSession, tables_dir: str, as_of=None,
                         cohort_days: Sequence[int] = cohorts.DEFAULT_COHORT_DAYS) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return cohorts.asset_cohort_columns(_snapshots(run), run.as_of, cohort_days)


def cohort_maturity(spark: SparkSession, tables_dir: str, as_of=None, keys: Sequence[str] = ("network",),
                    cohort_days: Sequence[int] = (1, 3, 5, 7, 14)) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    cols = cohorts.asset_cohort_columns(_snapshots(run), run.as_of, (*cohort_days, 30), metrics=("inapps",))
    return cohorts.cohort_maturity(cols, keys, cohort_days)


def primary_conversions(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return reports.primary_conversions(cohorts.current_asset_stats(run.landed.raw("asset_stats")),
                                       run.current_campaigns())


def _window_loads(run: Run) -> DataFrame:
    """Asset loads of the days in the run window, restated ones included."""
    return run.landed.raw("asset_stats").filter(F.col("date").between(F.lit(run.start), F.lit(run.end)))


def _by_action(run: Run) -> DataFrame:
    return reports.action_conversions(run.facts("asset_conversion_stats"), run.landed.raw("conversion_actions"))


def _asset_report(run: Run, cohort_days: Sequence[int] = cohorts.DEFAULT_COHORT_DAYS,
                  aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    loads = _window_loads(run)
    columns = cohorts.asset_cohort_columns(cohorts.snapshot_conversion_lags(loads), run.as_of, cohort_days)
    ads = _ads(run).filter(F.col("day") <= F.lit(run.as_of))
    cost = bids.campaign_daily_cost(run.facts("ad_group_stats"), run.hierarchy())
    return reports.asset_performance(
        cohorts.current_asset_stats(loads), _by_action(run), fitted_curve(run), run.as_of, columns, ops.flatten_ad_assets(ads),
        run.landed.raw("asset_catalog"), run.context(), run.current_campaigns(), cost, aliases)


def asset_performance(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None,
                      cohort_days: Sequence[int] = cohorts.DEFAULT_COHORT_DAYS,
                      aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Asset performance report over the run window, written partitioned by day.

    ``aliases`` name custom columns: alias -> conversion action names summed under it.
    """
    run = Run.open(spark, tables_dir, as_of, start, end)
    return run.warehouse.write(_asset_report(run, cohort_days, aliases), "asset_performance", partition_by="day")


def compat_assets(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of, start, end)
    placed = _placed(run)
    sizes = placed.select("asset_id", "field_type", "width", "height").join(
        ops.canonical_asset_size(placed), ["asset_id", "field_type"])
    return compat.compat_assets(_asset_report(run), sizes)


def _conversion_split(run: Run) -> DataFrame:
    ads = _ads(run).filter(F.col("day") <= F.lit(run.as_of))
    return reports.asset_conversion_split(_by_action(run), ops.flatten_ad_assets(ads), run.landed.raw("asset_catalog"),
                                          run.context())


def asset_conversion_split(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """Conversions and values of each asset by conversion action over the run window."""
    return _conversion_split(Run.open(spark, tables_dir, as_of, start, end))


def compat_asset_conversions(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of, start, end)
    rows = reports.conversions_beside_costs(cohorts.current_asset_stats(_window_loads(run)), _by_action(run))
    return compat.compat_asset_conversions(rows, run.landed.raw("asset_catalog"), run.context())


def _trailing(run: Run) -> DataFrame:
    lo, hi = run.as_of - days(TRAILING_DAYS), run.as_of
    return reports.trailing_activity(run.facts("ad_group_stats", lo, hi),
                                     run.facts("conversion_lag_stats", lo, hi))


def trailing_activity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _trailing(Run.open(spark, tables_dir, as_of))


def conversion_sufficiency(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return reports.conversion_sufficiency(_trailing(run), run.hierarchy(), run.current_campaigns())


def _creative_excellence(run: Run) -> DataFrame:
    trailing = _trailing(run)
    current = run.current_campaigns()
    snapshots = run.landed.raw("campaign_snapshots")
    traffic = run.facts("ad_group_stats", run.as_of - days(TRAILING_DAYS), run.as_of)
    stats = bids.bid_budget_stats(snapshots, bids.campaign_daily_cost(traffic, run.hierarchy()), run.as_of)
    return reports.creative_excellence(
        trailing, reports.conversion_sufficiency(trailing, run.hierarchy(), current),
        ops.asset_counts(run.landed.raw("ad_snapshots"), run.as_of), run.context(), run.settings(), current,
        bids.budget_sufficiency(current), stats, bids.dramatic_changes(snapshots, run.as_of))


def creative_excellence(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return run.warehouse.write(_creative_excellence(run), "creative_excellence")


def compat_hygiene(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return compat.compat_hygiene(_creative_excellence(Run.open(spark, tables_dir, as_of)))
