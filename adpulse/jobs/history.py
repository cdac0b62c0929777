"""Report history jobs: initial load, daily restatement, missed-run recovery,
rebuilds, coverage checks, replay of a run sequence, and the full daily run.

Histories live under a warehouse folder (by default a fresh folder in the
cluster's shared checkpoint directory); pass ``history_root`` to keep one
history across runs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.jobs.daily import fitted_curve, network_split
from adpulse.jobs.run import WINDOW_DAYS, Run, days
from adpulse.operators import conversions as conv
from adpulse.operators import incremental
from adpulse.operators.incremental import ReportHistory
from adpulse.plans import network_split as ns
from adpulse.sources.dated import DatedTables
from adpulse.sources.landed import Landed, resolve_day
from adpulse.sources.storage import Warehouse

REPORT = "ad_group_network_split"


def report_rows(spark: SparkSession, tables_dir: str, as_of: _dt.date, start: _dt.date, end: _dt.date,
                warehouse: Warehouse | None = None) -> DataFrame:
    """The network split as computed by the run on ``as_of`` over ``[start, end]``."""
    run = Run.open(spark, tables_dir, as_of, start, end, warehouse=warehouse)
    return network_split(run)


def long_report(run: Run) -> DataFrame:
    """The network split of a run over many days.

    Days that get no further conversions are not joined with the lag curve, which does
    not reach them.
    """
    settled = run.as_of - days(conv.OPEN_DAYS + 1)
    if not run.start <= settled < run.end:
        return network_split(run)
    curve = fitted_curve(run)
    parts = [ns.ad_group_network_split(run.facts("ad_group_stats", first, last), run.facts("conversion_lag_stats", first, last),
                                       shares, run.hierarchy(), run.as_of)
             for first, last, shares in ((run.start, settled, None), (settled + days(1), run.end, curve))]
    return parts[0].unionByName(parts[1])


def _history(spark: SparkSession, root: str, report: DataFrame) -> ReportHistory:
    """The network split history shared by all runs under ``root``."""
    return ReportHistory(spark, f"{root}/history/{REPORT}", report.schema)


def initial_history_load(spark: SparkSession, tables_dir: str, first_day=None, start=None, as_of=None,
                         history_root: str | None = None) -> DataFrame:
    """Store a first long load: the report over ``[first_day, as_of - 1]``, final up to ``start``.

    Defaults: ``first_day`` is the first landed traffic day, ``start`` the run
    window's start (``as_of - 90``).
    """
    landed = Landed(spark, tables_dir)
    day = resolve_day(as_of, landed)
    first = resolve_day(first_day) if first_day is not None else (
        landed.raw("ad_group_stats").agg(F.min("date").alias("d")).first()["d"])
    start = resolve_day(start) if start is not None else day - days(WINDOW_DAYS)
    run = Run.open(spark, tables_dir, day, first, day - days(1), warehouse=Warehouse(spark, history_root))
    if run.start <= day - days(conv.TRAINING_LAST_DAYS_AGO):
        # The lag curve is fitted to days that the report covers too.
        run.stage_facts(min(run.start, day - days(conv.TRAINING_FIRST_DAYS_AGO)), run.end, ["conversion_lag_stats"])
    report = long_report(run)
    return _history(spark, run.warehouse.root, report).rebuild(report, first, start, day)


def rebuild_history(spark: SparkSession, tables_dir: str, first_day=None, start=None, as_of=None,
                    history_root: str | None = None) -> DataFrame:
    """Discard the report's stored history and load it again from scratch."""
    return initial_history_load(spark, tables_dir, first_day, start, as_of, history_root)


def restate_window(spark: SparkSession, tables_dir: str, history_root: str, as_of=None, start=None, end=None,
                   fetch_start=None) -> DataFrame:
    """The daily upsert of the stored history under ``history_root``.

    Fresh rows cover ``[fetch_start or start, end]``; days up to ``start`` are
    final. Window days are replaced, older days kept.
    """
    run = Run.open(spark, tables_dir, as_of, start, end, warehouse=Warehouse(spark, history_root))
    lo = resolve_day(fetch_start) if fetch_start is not None else run.start
    fresh = report_rows(spark, tables_dir, run.as_of, lo, run.end, run.warehouse)
    return _history(spark, run.warehouse.root, fresh).restate(fresh, lo, run.end, run.start, run.as_of)


def stored_history(spark: SparkSession, history_root: str) -> DataFrame:
    """The stored network split history under ``history_root`` (each day from its latest load)."""
    return DatedTables(spark, f"{history_root}/history/{REPORT}").read("report", "date")


def recover_missed_runs(spark: SparkSession, tables_dir: str, history_root: str, as_of=None) -> DataFrame:
    """The start date that reloads a stale load's live days after a missed run."""
    day = resolve_day(as_of, Landed(spark, tables_dir))
    return incremental.recover_missed_runs(stored_history(spark, history_root), day)


def history_coverage(spark: SparkSession, tables_dir: str, histories: dict[str, DataFrame] | None = None) -> DataFrame:
    """First and last day held by each load; by default over the landed asset loads."""
    if histories is None:
        histories = {"asset_stats": Landed(spark, tables_dir).raw("asset_stats")}
    return incremental.history_coverage(histories)


def replay_daily_runs(spark: SparkSession, tables_dir: str, first_run=None, last_run=None,
                      window_days: int = WINDOW_DAYS, missing: Iterable = (),
                      history_root: str | None = None) -> DataFrame:
    """Replay daily runs ``first_run .. last_run`` (skipping ``missing``) from an empty history.

    Each run checks for a missed predecessor and, if so, fetches from the stale
    load's first live day; the final/live split keeps the configured start.
    The history is written after every run. Defaults: the three runs ending on
    the run day.
    """
    landed = Landed(spark, tables_dir)
    last = resolve_day(last_run, landed)
    first = resolve_day(first_run) if first_run is not None else last - days(2)
    skipped = {resolve_day(d) for d in missing}
    warehouse = Warehouse(spark, history_root)
    history: ReportHistory | None = None
    day = first
    while day <= last:
        if day not in skipped:
            start, end = day - days(window_days), day - days(1)
            fetch = start
            if history is not None:
                row = incremental.recover_missed_runs(history.read(), day).first()
                if row is not None and row["new_start"] is not None:
                    fetch = min(fetch, row["new_start"])
            fresh = report_rows(spark, tables_dir, day, fetch, end, warehouse)
            if history is None:
                history = _history(spark, warehouse.root, fresh)
                history.rebuild(fresh.filter(F.col("date") >= F.lit(fetch)), fetch, start, day)
            else:
                history.restate(fresh, fetch, end, start, day)
        day += days(1)
    if history is None:
        raise ValueError("no run day to replay")
    return history.read()


# Reports built by the daily run, by name.
def _reports(run: Run) -> dict[str, Callable[[], DataFrame]]:
    from adpulse.jobs import assets, campaigns, skan
    from adpulse.operators import assets as asset_ops
    from adpulse.plans import geo
    return {
        "change_history": lambda: campaigns.extended_history(run),
        "asset_performance": lambda: assets._asset_report(run),
        "asset_conversion_split": lambda: assets._conversion_split(run),
        "performance_grouping": lambda: asset_ops.performance_grouping(
            asset_ops.flatten_ad_assets(assets._ads(run))),
        "approval_statuses": lambda: asset_ops.approval_statuses(assets._ads(run), run.landed.raw("asset_catalog")),
        "creative_excellence": lambda: assets._creative_excellence(run),
        "geo_performance": lambda: geo.geo_performance(run.facts("ad_group_stats"), run.facts("conversion_lag_stats"),
                                                       run.landed.raw("geo_target_constant")),
        "skan_decoder": lambda: skan._decoder(run),
    }


# Reports whose history is restated by every run, and the day column of each.
RESTATED = {REPORT: "date", "asset_performance": "day", "asset_conversion_split": "day", "geo_performance": "date",
            "skan_decoder": "date"}


def daily_reporting_run(spark: SparkSession, tables_dir: str, as_of=None, history_root: str | None = None) -> DataFrame:
    """The scheduled daily run.

    1. Fits and stores the lag curve.
    2. Repairs snapshots: stamps today's budget and bid state into the bid
       snapshot series and appends rebuilt rows for its missing days; writes
       the cohort snapshot series and appends copies for its interior gaps.
    3. Builds and writes every report (shared dimensions and facts staged once).
    4. Restates the window in the history of each restated report.

    Returns one row per written table with its row count and day span,
    computed from the stored tables.
    """
    from adpulse.jobs import assets, campaigns
    from adpulse.operators import cohorts, snapshots
    from adpulse.sources import series
    run = Run.open(spark, tables_dir, as_of, warehouse=Warehouse(spark, history_root))
    run.stage_dimensions = True
    wh = run.warehouse
    # Under a lasting root the curve keeps its older days itself.
    trained = run.as_of - days(conv.OPEN_DAYS if wh.lasting else conv.TRAINING_FIRST_DAYS_AGO)
    run.stage_facts(min(run.start, trained), run.as_of)
    written: dict[str, tuple[DataFrame, str | None]] = {"conversion_lag_adjustments": (fitted_curve(run), None)}

    today = snapshots.snapshot_bid_budgets(run.current_campaigns(), run.as_of)
    bid_series = wh.series_path("bid_budgets")
    series.write_snapshot(today, bid_series, "day", if_exists="replace")
    series.write_snapshot(campaigns.restored_bids(run), bid_series, "day",
                           if_exists="skip")
    written["bid_budgets"] = (series.read_snapshots(spark, bid_series, schema=today.schema), "day")

    lags = assets.store_conversion_lags(run)
    lag_series = wh.series_path("conversion_lags")
    series.write_snapshot(wh.cut(cohorts.cohort_snapshot_repair(lags, run.as_of), "restored_lags"), lag_series,
                           "snapshot_day", if_exists="skip")
    written["conversion_lags"] = (series.read_snapshots(spark, lag_series, day="snapshot_day", schema=lags.schema),
                                  "snapshot_day")

    split = wh.write(network_split(run), REPORT, partition_by="date")
    run.stored_split = split
    written[REPORT] = (split, "date")
    for name, build in _reports(run).items():
        df = build()
        day = "day" if "day" in df.columns else ("date" if "date" in df.columns else None)
        written[name] = (wh.write(df, name, partition_by=day), day)
    for name, day in RESTATED.items():
        stored = written[name][0]
        ReportHistory(spark, wh.series_path(f"history/{name}"), stored.schema, day).restate(
            stored, run.start, run.end, run.start, run.as_of)

    parts = []
    for name, (df, day) in written.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        if day:
            aggs += [F.min(day).alias("first_day"), F.max(day).alias("last_day")]
        else:
            aggs += [F.lit(None).cast("date").alias("first_day"), F.lit(None).cast("date").alias("last_day")]
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table"), "rows", "first_day", "last_day"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
