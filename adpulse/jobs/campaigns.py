"""Jobs over campaigns: hierarchy, settings, targeting, labels, bids, budgets and
change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import labels
from adpulse.jobs.assets import updated_asset_changes
from adpulse.jobs.daily import fitted_curve, network_split
from adpulse.jobs.run import Run, days
from adpulse.operators import assets as creatives
from adpulse.operators import bids
from adpulse.operators import conversions as conv
from adpulse.operators import dimensions as dims
from adpulse.operators import snapshots
from adpulse.plans import change_history as ch
from adpulse.plans import compat
from adpulse.sources import series
from adpulse.sources.storage import Warehouse

# Days before the run day examined for missing bid and budget snapshots.
BACKFILL_DAYS = 28


def entity_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run.open(spark, tables_dir)
    return run.hierarchy()


def campaign_conversion_targets(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return dims.campaign_conversion_targets(run.current_campaigns(), run.landed.raw("conversion_actions"))


def campaign_settings(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return Run.open(spark, tables_dir, as_of).settings()


def campaign_geo_language(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return Run.open(spark, tables_dir, as_of).geo_language()


def app_campaign_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = Run.open(spark, tables_dir)
    return dims.app_campaign_accounts(run.landed.raw("ad_group_mapping"), run.landed.raw("campaign_snapshots"))


def campaign_labels(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Store, status, campaign type and English flag of every campaign of the hierarchy."""
    run = Run.open(spark, tables_dir, as_of)
    campaigns = dims.campaign_hierarchy(run.landed.raw("ad_group_mapping"))
    current = run.current_campaigns().select("campaign_id", "app_store", "bidding_strategy")
    rows = (campaigns.join(current, "campaign_id", "left")
            .join(run.geo_language().select("campaign_id", "languages"), "campaign_id", "left"))
    return rows.select(
        "campaign_id", labels.store_label("app_store").alias("store"),
        labels.status_label("campaign_status").alias("status"),
        labels.campaign_type_label("bidding_strategy").alias("campaign_type"),
        compat.english(F.col("languages")).alias("english"))


def budget_sufficiency(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return bids.budget_sufficiency(run.current_campaigns())


def daily_change_events(spark: SparkSession, tables_dir: str, field: str | None = None) -> DataFrame:
    run = Run.open(spark, tables_dir)
    events = bids.daily_change_events(run.landed.raw("bid_changes"))
    return events if field is None else events.filter(F.col("field") == field)


def _backfill_range(run: Run, start=None, end=None):
    lo = run.as_of - days(BACKFILL_DAYS) if start is None else start
    hi = run.as_of - days(1) if end is None else end
    return lo, hi


def restore_bid_budget_history(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None,
                               campaigns: DataFrame | None = None) -> DataFrame:
    """Daily budget and bids of each campaign over a day range (default: the 28 days before the run)."""
    run = Run.open(spark, tables_dir, as_of)
    lo, hi = _backfill_range(run, start, end)
    current = run.current_campaigns()
    wanted = current.select("campaign_id") if campaigns is None else campaigns
    events = bids.daily_change_events(run.landed.raw("bid_changes"))
    return bids.restore_bid_budget_history(events, current, wanted, lo, hi)


def missing_snapshot_days(spark: SparkSession, tables_dir: str, as_of=None, series: str = "campaign_snapshots",
                          start=None, end=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    lo, hi = _backfill_range(run, start, end)
    day = "loaded_on" if series == "asset_stats" else "day"
    return bids.missing_snapshot_days(run.landed.raw(series), lo, hi, day)


def active_campaigns(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    lo, hi = _backfill_range(run, start, end)
    return bids.active_campaigns(run.landed.raw("ad_group_stats"), run.hierarchy(), lo, hi)


def current_bids_budgets(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    lo, hi = _backfill_range(run, start, end)
    hierarchy = dims.entity_hierarchy(run.landed.raw("ad_group_mapping"))
    active = bids.active_campaigns(run.landed.raw("ad_group_stats"), hierarchy, lo, hi)
    return bids.current_bids_budgets(run.current_campaigns(), hierarchy, active)


def backfill_rows(run: Run) -> DataFrame:
    """Rebuilt budget and bid rows for the missing snapshot days of the last 28 days."""
    lo, hi = _backfill_range(run)
    snapshots = run.landed.raw("campaign_snapshots")
    missing = bids.missing_snapshot_days(snapshots, lo, hi)
    newest_day = snapshots.filter(F.col("day") <= F.lit(run.as_of)).agg(F.max("day").alias("day"))
    latest = snapshots.join(newest_day, "day", "left_semi").select("campaign_id")
    active = bids.active_campaigns(run.landed.raw("ad_group_stats"), run.hierarchy(), lo, hi)
    campaigns = latest.unionByName(active).distinct()
    history = bids.restore_bid_budget_history(
        bids.daily_change_events(run.landed.raw("bid_changes")), run.current_campaigns(), campaigns, lo, hi)
    return history.join(F.broadcast(missing), "day", "left_semi").select(
        "campaign_id", "day", *bids.FIELDS)


def restored_bids(run: Run) -> DataFrame:
    """`backfill_rows`, worked out once per run."""
    if run.stored_backfill is None:
        run.stored_backfill = run.warehouse.cut(backfill_rows(run), "restored_bids")
    return run.stored_backfill


def restore_missing_days(run: Run) -> DataFrame:
    """Append rebuilt rows for days that neither the landed snapshots nor the stored series hold; returns them."""
    path = run.warehouse.series_path("bid_budgets")
    rows = series.absent_days(restored_bids(run), path, "day")
    rows = run.warehouse.cut(rows, "bid_budget_backfill")
    series.write_snapshot(rows, path, "day")
    return rows


def bid_budget_backfill(spark: SparkSession, tables_dir: str, as_of=None, history_root: str | None = None) -> DataFrame:
    """Rebuilt snapshots for missing days, appended to the bid and budget series only where absent.

    With a lasting ``history_root`` a second run adds and returns nothing.
    """
    return restore_missing_days(Run.open(spark, tables_dir, as_of, warehouse=Warehouse(spark, history_root)))


def day_snapshots(run: Run) -> DataFrame:
    """One bid and budget row per campaign and day: the landed snapshot, or the rebuilt row of a missing day."""
    landed = run.landed.raw("campaign_snapshots").select("campaign_id", "day", *bids.FIELDS)
    return landed.dropDuplicates(["campaign_id", "day"]).unionByName(restored_bids(run))


def snapshot_current_state(spark: SparkSession, tables_dir: str, as_of=None, history_root: str | None = None) -> DataFrame:
    """Stamp each campaign's current budget and bids with the run day; a rerun replaces the day."""
    run = Run.open(spark, tables_dir, as_of, warehouse=Warehouse(spark, history_root))
    rows = snapshots.snapshot_bid_budgets(run.current_campaigns(), run.as_of)
    path = run.warehouse.series_path("bid_budgets")
    series.write_snapshot(rows, path, "day", if_exists="replace")
    return series.read_snapshots(spark, path, run.as_of, run.as_of, schema=rows.schema).select(*rows.columns)


def dramatic_changes(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 0.2) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return bids.dramatic_changes(run.landed.raw("campaign_snapshots"), run.as_of, threshold=threshold)


def bid_budget_stats(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    traffic = run.facts("ad_group_stats", run.as_of - days(7), run.as_of)
    cost = bids.campaign_daily_cost(traffic, run.hierarchy())
    return bids.bid_budget_stats(run.landed.raw("campaign_snapshots"), cost, run.as_of)


def campaign_daily_performance(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of, start, end)
    perf = ch.campaign_daily_performance(network_split(run))
    return perf.select("campaign_id", "date", "clicks", "impressions", "cost", F.col("cost").alias("campaign_cost"),
                       "installs", "installs_adjusted", "inapps", "inapps_adjusted")


def history_frame(run: Run) -> DataFrame:
    """The full change history: `ch.COLUMNS`, value, and adjusted and split conversions."""
    conversions = conv.lag_adjusted_conversions(run.facts("conversion_lag_stats"), fitted_curve(run), run.as_of)
    days = ch.campaign_days(run.facts("ad_group_stats"), conversions, run.hierarchy())
    return ch.change_history(days, day_snapshots(run), run.current_campaigns(), run.as_of)


def change_history(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None,
                   history_root: str | None = None) -> DataFrame:
    """Change history, written as a report table.

    Missing days of the bid and budget series are restored first, and shown.
    """
    run = Run.open(spark, tables_dir, as_of, start, end, warehouse=Warehouse(spark, history_root))
    restore_missing_days(run)
    stored = run.warehouse.write(history_frame(run), "change_history", partition_by="date")
    return stored.select(*ch.COLUMNS)


def _asset_changes(run: Run) -> DataFrame:
    """Extended from the run before where the warehouse outlives the run, else counted from all snapshots."""
    if run.warehouse.lasting:
        return creatives.changes_by_campaign(updated_asset_changes(run), run.hierarchy())
    return creatives.asset_changes(run.landed.raw("ad_snapshots"), run.hierarchy(), run.start, run.end)


def extended_history(run: Run) -> DataFrame:
    """Change history with asset changes and postbacks."""
    return ch.with_postbacks(ch.with_asset_changes(history_frame(run), _asset_changes(run)), run.facts("skan_postbacks"))


def change_history_with_assets(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None,
                               history_root: str | None = None) -> DataFrame:
    """Change history with each day's asset changes; the change history table is rewritten."""
    run = Run.open(spark, tables_dir, as_of, start, end, warehouse=Warehouse(spark, history_root))
    full = ch.with_asset_changes(history_frame(run), _asset_changes(run))
    stored = run.warehouse.write(full, "change_history", partition_by="date")
    return stored.select(*ch.COLUMNS, "text_changes", "image_changes", "html5_changes", "video_changes")


def change_history_with_postbacks(spark: SparkSession, tables_dir: str, as_of=None, start=None,
                                  end=None) -> DataFrame:
    """Change history with each day's SKAN postbacks; the change history table is rewritten."""
    run = Run.open(spark, tables_dir, as_of, start, end)
    postbacks = run.facts("skan_postbacks")
    full = ch.with_postbacks(history_frame(run), postbacks)
    stored = run.warehouse.write(full, "change_history", partition_by="date")
    return stored.select(*ch.COLUMNS, "skan_postbacks")


def campaign_context(run: Run) -> DataFrame:
    """One row per campaign: account with link id, settings and targeting (`All` where it has none)."""
    campaigns = dims.with_account_links(dims.campaign_hierarchy(run.landed.raw("ad_group_mapping")),
                                        run.landed.raw("account_links"))
    settings = run.settings().select("campaign_id", "campaign_sub_type", "app_id", "app_store", "bidding_strategy",
                                     "start_date", "target_conversions", "n_of_target_conversions")
    return (campaigns.join(settings, "campaign_id", "left").join(run.geo_language(), "campaign_id", "left")
            .fillna("All", ["geos", "languages"]))


def change_history_report(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """The published change history: all of it in currency units, with campaign context; replaces the published table."""
    run = Run.open(spark, tables_dir, as_of, start, end)
    report = ch.change_history_report(extended_history(run), campaign_context(run))
    return run.warehouse.write(report, "change_history_report", partition_by="day")


def compat_change_history(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """Change history with asset changes and postbacks, context and older names."""
    run = Run.open(spark, tables_dir, as_of, start, end)
    return compat.compat_change_history(extended_history(run).join(campaign_context(run), "campaign_id", "left"))
