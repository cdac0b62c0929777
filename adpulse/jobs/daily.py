"""Jobs over the daily traffic and conversion facts: lag curve, network split,
conversion splits and their report history.

Each job takes a Spark session and the folder of landed tables (plus optional
run parameters) and returns a DataFrame. Jobs that publish a table write it
under the run's warehouse and return the stored copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions import labels
from adpulse.jobs.run import Run, days
from adpulse.operators import conversions as conv
from adpulse.operators import dimensions as dims
from adpulse.operators.incremental import ReportHistory
from adpulse.plans import network_split as ns
from adpulse.sources.dated import DatedTables
from adpulse.sources.landed import Landed
from adpulse.sources.storage import Warehouse


def _training_histogram(run: Run) -> DataFrame:
    """Conversions by lag over the training days.

    Under a lasting warehouse root the histograms of days that get no further
    conversions are kept by day. A run then reads the newly settled day and
    those still open, and leaves out the day that dropped from the range.
    """
    first, last = run.as_of - days(conv.TRAINING_FIRST_DAYS_AGO), run.as_of - days(conv.TRAINING_LAST_DAYS_AGO)
    if not run.warehouse.lasting:
        return conv.lag_histogram(run.facts("conversion_lag_stats", first, last))
    kept = DatedTables(run.spark, run.warehouse.series_path("lag_histograms"))
    first_open = run.as_of - days(conv.OPEN_DAYS)
    held = {r["day"] for r in kept.manifest("settled_days", first, first_open - days(1)).collect()}
    absent = [day for n in range((first_open - first).days) if (day := first + days(n)) not in held]
    if absent:
        settled = run.facts("conversion_lag_stats", absent[0], absent[-1]).filter(F.col("date").isin(absent))
        kept.publish({"settled_days": conv.lag_histogram(settled, "date")}, "date")
    settled = kept.read("settled_days", "date", first, first_open - days(1)).drop("date")
    return conv.merged_histogram(settled.unionByName(
        conv.lag_histogram(run.facts("conversion_lag_stats", first_open, last))))


def fitted_curve(run: Run, store: bool = True) -> DataFrame:
    """Fit the lag curve for ``run`` and (by default) store it as ``conversion_lag_adjustments``.

    The stored copy is what reports join: its file size is known to the
    planner, so the curve is broadcast only while it is under the broadcast
    threshold and joined by sort-merge beyond it.
    """
    if store and run.stored_curve is not None:
        return run.stored_curve
    curve = conv.conversion_lag_curve(_training_histogram(run))
    if not store:
        return curve
    run.stored_curve = run.warehouse.write(curve, "conversion_lag_adjustments")
    return run.stored_curve


def lag_histogram(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _training_histogram(Run.open(spark, tables_dir, as_of))


def conversion_lag_curve(spark: SparkSession, tables_dir: str, as_of=None, history_root: str | None = None) -> DataFrame:
    return fitted_curve(Run.open(spark, tables_dir, as_of, warehouse=Warehouse(spark, history_root)))


def lag_adjustment_calendar(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of)
    return conv.lag_adjustment_calendar(fitted_curve(run), run.as_of)


def lag_adjustment_backtest(spark: SparkSession, tables_dir: str, as_of=None, holdout_days: int = 30,
                            horizon_days: int = 14) -> DataFrame:
    """How well the lag adjustment would have estimated recent days, checked against what they came to.

    Replays the run of ``holdout_days`` before the run day: the curve is fitted
    as of that day and the ``horizon_days`` before it are estimated from the
    conversions known then; by now those days have matured.
    """
    run = Run.open(spark, tables_dir, as_of)
    past = Run.open(spark, tables_dir, run.as_of - days(holdout_days), warehouse=run.warehouse)
    rows = run.facts("conversion_lag_stats", past.as_of - days(horizon_days), past.as_of - days(1))
    return conv.lag_adjustment_backtest(rows, fitted_curve(past, store=False), past.as_of)


def lag_adjusted_conversions(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of, start, end)
    adjusted = conv.lag_adjusted_conversions(run.facts("conversion_lag_stats"), fitted_curve(run), run.as_of)
    return adjusted.select("date", "ad_group_id", "network", "installs", "installs_adjusted",
                           "inapps", "inapps_adjusted")


def network_split(run: Run, aliases: Mapping[str, Sequence[str]] | None = None,
                  curve: DataFrame | None = None) -> DataFrame:
    """The network split over the run window; the stored copy when the run already wrote it."""
    if run.stored_split is not None and not aliases:
        return run.stored_split
    curve = fitted_curve(run) if curve is None else curve
    return ns.ad_group_network_split(run.facts("ad_group_stats"), run.facts("conversion_lag_stats"),
                                     curve, run.hierarchy(), run.as_of, aliases)


def restated(run: Run, report: DataFrame, name: str) -> DataFrame:
    """Restate the run window in the report's history under the warehouse root; returns the window as stored."""
    history = ReportHistory(run.spark, run.warehouse.series_path(f"history/{name}"), report.schema)
    history.restate(report, run.start, run.end, run.start, run.as_of)
    return history.read(run.start, run.end).select(*report.columns)


def ad_group_network_split(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None,
                           aliases: Mapping[str, Sequence[str]] | None = None,
                           history_root: str | None = None) -> DataFrame:
    """Flagship daily report, with the steps of a daily run.

    Fits and stores the lag curve, builds the report over the window and
    restates the window in the report's history, which lasts when
    ``history_root`` is given. Returns the window as stored.
    """
    run = Run.open(spark, tables_dir, as_of, start, end, warehouse=Warehouse(spark, history_root))
    return restated(run, network_split(run, aliases), "ad_group_network_split")


def network_split_report(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None,
                         aliases: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The published network split: account, campaign, app and targeting context and network labels."""
    run = Run.open(spark, tables_dir, as_of, start, end)
    return ns.network_split_report(network_split(run, aliases), run.context())


def app_store_insights(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """Traffic, results and their cost per app, store, currency and day."""
    run = Run.open(spark, tables_dir, as_of, start, end)
    return ns.app_store_insights(network_split(run), run.hierarchy(), run.current_campaigns())


def compat_network_split(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """The network split with campaign context, labels and the older column names."""
    from adpulse.plans import compat
    run = Run.open(spark, tables_dir, as_of, start, end)
    report = ns.network_split_report(network_split(run), run.context())
    return compat.compat_network_split(report)


def ad_group_conversion_split(spark: SparkSession, tables_dir: str, start=None, end=None, as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of, start, end)
    return conv.ad_group_conversion_split(run.facts("conversion_lag_stats"))


# Example custom conversion group: alias -> action names summed under it.
DEFAULT_ALIASES = {"purchases": ["vault_purchase", "Galaxy Purchase"]}


def custom_conversion_columns(spark: SparkSession, tables_dir: str, aliases=None, start=None, end=None,
                              as_of=None) -> DataFrame:
    run = Run.open(spark, tables_dir, as_of, start, end)
    return conv.custom_conversion_columns(run.facts("conversion_lag_stats"),
                                          DEFAULT_ALIASES if aliases is None else aliases)


def network_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (Landed(spark, tables_dir).raw("ad_group_stats").select("network").distinct()
            .select("network", labels.network_label("network").alias("network_label")))


def conversion_lag_performance(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """Conversions per day, ad group, network, action and lag range with the action's settings."""
    run = Run.open(spark, tables_dir, as_of, start, end)
    rows = run.facts("conversion_lag_stats").withColumn(
        "conversion_lag_range", labels.lag_range_label("conversion_lag"))
    keys = [*conv.DAY_GRAIN, "conversion_id", "conversion_lag_range"]
    zero = F.lit(0.0)
    sums = rows.groupBy(*keys).agg(
        F.sum("all_conversions").alias("all_conversions"),
        F.sum(F.when(conv.is_install(), F.col("all_conversions")).otherwise(zero)).alias("all_installs"),
        F.sum(F.when(conv.is_inapp(), F.col("all_conversions")).otherwise(zero)).alias("all_inapps"),
        F.sum("all_conversions_value").alias("all_conversions_value"),
    )
    actions = run.landed.raw("conversion_actions").select(
        "conversion_id", "conversion_name", "conversion_status", "counting_type",
        "click_through_lookback_days").dropDuplicates(["conversion_id"])
    return sums.join(actions, "conversion_id", "left").select(
        *keys, "conversion_name", "conversion_status", "counting_type", "click_through_lookback_days",
        "all_conversions", "all_installs", "all_inapps", "all_conversions_value")


def geo_performance(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None,
                    history_root: str | None = None) -> DataFrame:
    """Daily traffic, cost, installs and in-apps per ad group, network and country.

    Country ids are resolved through the fixed geo lookup (broadcast) before
    grouping, so both facts meet on the same (day, ad group, network, country)
    grain; conversions at a grain without traffic are dropped. The window is
    restated in the report's history.
    """
    from adpulse.plans import geo
    run = Run.open(spark, tables_dir, as_of, start, end, warehouse=Warehouse(spark, history_root))
    report = geo.geo_performance(run.facts("ad_group_stats"), run.facts("conversion_lag_stats"),
                                 run.landed.raw("geo_target_constant"))
    return restated(run, report, "geo_performance")


def compat_geo_performance(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    from adpulse.plans import compat, geo
    run = Run.open(spark, tables_dir, as_of, start, end)
    report = geo.geo_performance(run.facts("ad_group_stats"), run.facts("conversion_lag_stats"),
                                 run.landed.raw("geo_target_constant"))
    return compat.compat_geo_performance(dims.enrich_campaign_context(report, run.context()))


def enrich_campaign_context(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every landed traffic row (repeats once) with its campaign context."""
    run = Run.open(spark, tables_dir, as_of)
    fact = run.table("ad_group_stats")
    return dims.enrich_campaign_context(fact, run.context()).select(
        *schemas.AD_GROUP_STATS.fieldNames(), *dims.CONTEXT_COLUMNS)
