"""Budget and bid history: change events, restored daily history, snapshot gaps
and pacing statistics.

The platform only reports the current budget and bids plus a change log; the
daily state in between is rebuilt here. Every step is keyed by campaign, so the
windows partition by campaign and never hold more than one campaign's days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("budget_amount", "target_cpa", "target_roas")
WHOLE_MICROS = ("budget_amount", "target_cpa")


def daily_change_events(change_log: DataFrame, fields=FIELDS) -> DataFrame:
    """One change per campaign, field and day.

    Keeps changes whose old and new values are both positive. ``old_value`` is
    the old value of the day's earliest change (the smaller on a tie) and
    ``new_value`` the new value of its latest change (the larger on a tie).
    All fields are reduced in one aggregation over a long form of the log.
    """
    entries = F.array(*[F.struct(F.lit(f).alias("field"),
                                 F.col(f"old_{f}").cast("double").alias("old_value"),
                                 F.col(f"new_{f}").cast("double").alias("new_value")) for f in fields])
    long = (change_log.dropDuplicates()
            .select("campaign_id", "change_date_time", F.inline(entries))
            .filter((F.col("old_value") > 0) & (F.col("new_value") > 0)))
    return (long.groupBy("campaign_id", "field", F.to_date("change_date_time").alias("day"))
            .agg(F.min(F.struct("change_date_time", "old_value")).alias("first"),
                 F.max(F.struct("change_date_time", "new_value")).alias("last"))
            .select("campaign_id", "field", "day", F.col("first.old_value").alias("old_value"),
                    F.col("last.new_value").alias("new_value")))


def day_spine(entities: DataFrame, start: _dt.date, end: _dt.date, key: str = "campaign_id") -> DataFrame:
    """Every entity x every day of ``[start, end]`` (a generator, no cross join)."""
    return entities.select(key, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def restore_bid_budget_history(events: DataFrame, current: DataFrame, campaigns: DataFrame,
                               start: _dt.date, end: _dt.date) -> DataFrame:
    """Daily budget, target CPA and target ROAS per campaign over ``[start, end]``.

    For each field the value is the first non-NULL of: the new value of the
    latest change on or before the day, the old value of the earliest change
    after it, the current setting. A change applies from its own day. One
    window per campaign (changes sorted before the spine row of the same day)
    serves all three fields.
    """
    wide = [F.when(F.col("field") == f, F.col(kind)).alias(f"{kind}_{f}")
            for f in FIELDS for kind in ("old_value", "new_value")]
    changes = events.join(campaigns, "campaign_id", "left_semi").select(
        "campaign_id", "day", F.lit(0).alias("kind"), *wide)
    spine = day_spine(campaigns, start, end).select(
        "campaign_id", "day", F.lit(1).alias("kind"),
        *[F.lit(None).cast("double").alias(f"{kind}_{f}") for f in FIELDS for kind in ("old_value", "new_value")])
    ordered = Window.partitionBy("campaign_id").orderBy("day", "kind")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    filled = changes.unionByName(spine).select(
        "campaign_id", "day", "kind",
        *[F.last(f"new_value_{f}", ignorenulls=True).over(upto).alias(f"_before_{f}") for f in FIELDS],
        *[F.first(f"old_value_{f}", ignorenulls=True).over(after).alias(f"_after_{f}") for f in FIELDS],
    ).filter(F.col("kind") == 1)
    now = current.select("campaign_id", *[F.col(f).cast("double").alias(f"_now_{f}") for f in FIELDS])
    out = filled.join(now, "campaign_id", "left")
    values = []
    for f in FIELDS:
        v = F.coalesce(F.col(f"_before_{f}"), F.col(f"_after_{f}"), F.col(f"_now_{f}"))
        values.append((F.round(v).cast("long") if f in WHOLE_MICROS else v).alias(f))
    return out.select("campaign_id", "day", *values)


def calendar(start: _dt.date, end: _dt.date, spark) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def missing_snapshot_days(series: DataFrame, start: _dt.date, end: _dt.date, day: str = "day") -> DataFrame:
    """Days of ``[start, end]`` on which the series holds no row."""
    present = series.select(F.col(day).alias("day")).filter(F.col("day").between(F.lit(start), F.lit(end))).distinct()
    return calendar(start, end, series.sparkSession).join(present, "day", "left_anti")


def active_campaigns(traffic: DataFrame, hierarchy: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Campaigns with impressions in ``[start, end]``; orphan ad groups are dropped."""
    ad_groups = (traffic.filter(F.col("date").between(F.lit(start), F.lit(end)) & (F.col("impressions") > 0))
                 .select("ad_group_id").distinct())
    return (hierarchy.select("ad_group_id", "campaign_id").join(ad_groups, "ad_group_id", "left_semi")
            .select("campaign_id").filter(F.col("campaign_id").isNotNull()).distinct())


def current_bids_budgets(current: DataFrame, hierarchy: DataFrame, active: DataFrame) -> DataFrame:
    """Current settings of enabled campaigns and of stopped ones still active recently."""
    enabled = (hierarchy.filter(F.col("campaign_status") == "ENABLED").select("campaign_id")
               .filter(F.col("campaign_id").isNotNull()))
    wanted = enabled.unionByName(active.select("campaign_id")).distinct()
    return current.join(wanted, "campaign_id", "left_semi").select("campaign_id", *FIELDS)


def dramatic_changes(snapshots: DataFrame, as_of: _dt.date, days: int = 7, threshold: float = 0.2) -> DataFrame:
    """Steps of budget, CPA and ROAS whose ratio to the previous snapshot leaves [1-t, 1+t].

    The date filter comes before the comparison with the previous row. Bid
    steps count only when both values are positive; the bid count is the CPA
    count when the campaign has a positive CPA in range, else the ROAS count.
    """
    rows = (snapshots.filter(F.col("day").between(F.lit(as_of - _dt.timedelta(days=days)), F.lit(as_of)))
            .select("campaign_id", "day", *FIELDS).dropDuplicates(["campaign_id", "day"]))
    w = Window.partitionBy("campaign_id").orderBy("day")
    hi, lo = 1 + threshold, 1 - threshold

    def jump(c: str, positive: bool) -> Column:
        cur, prev = F.col(c).cast("double"), F.lag(c).over(w).cast("double")
        ok = cur.isNotNull() & prev.isNotNull() & (prev != 0)
        if positive:
            ok = ok & (cur > 0) & (prev > 0)
        ratio = cur / prev
        return F.when(ok & ((ratio > hi) | (ratio < lo)), 1).otherwise(0)

    steps = rows.select("campaign_id", "target_cpa",
                        jump("budget_amount", False).alias("b"), jump("target_cpa", True).alias("c"),
                        jump("target_roas", True).alias("r"))
    return steps.groupBy("campaign_id").agg(
        F.sum("b").cast("long").alias("dramatic_budget_changes"),
        F.sum("c").cast("long").alias("dramatic_cpa_changes"),
        F.sum("r").cast("long").alias("dramatic_roas_changes"),
        F.max(F.col("target_cpa") > 0).alias("_has_cpa"),
    ).select("campaign_id", "dramatic_budget_changes", "dramatic_cpa_changes", "dramatic_roas_changes",
             F.when(F.coalesce("_has_cpa", F.lit(False)), F.col("dramatic_cpa_changes"))
              .otherwise(F.col("dramatic_roas_changes")).alias("dramatic_bid_changes"))


def campaign_daily_cost(traffic: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Cost per campaign and day; traffic is summed to ad group first, then mapped."""
    per_ad_group = traffic.groupBy("date", "ad_group_id").agg(F.sum("cost").alias("cost"))
    return (per_ad_group.join(hierarchy.select("ad_group_id", "campaign_id"), "ad_group_id")
            .groupBy("campaign_id", "date").agg(F.sum("cost").alias("cost")))


def bid_budget_stats(snapshots: DataFrame, daily_cost: DataFrame, as_of: _dt.date, days: int = 7) -> DataFrame:
    """Mean and total budget, mean bid and overspent days over ``[as_of - days, as_of]``."""
    rows = (snapshots.filter(F.col("day").between(F.lit(as_of - _dt.timedelta(days=days)), F.lit(as_of)))
            .select("campaign_id", "day", *FIELDS).dropDuplicates(["campaign_id", "day"]))
    cost = daily_cost.select("campaign_id", F.col("date").alias("day"), "cost")
    joined = rows.join(cost, ["campaign_id", "day"], "left")
    positive_cpa = F.col("target_cpa") > 0
    return joined.groupBy("campaign_id").agg(
        F.avg("budget_amount").alias("average_budget_7_days"),
        F.sum("budget_amount").alias("sum_budget_7_days"),
        F.avg(F.when(positive_cpa, F.col("target_cpa"))).alias("_avg_cpa"),
        F.max(positive_cpa).alias("_has_cpa"),
        F.avg("target_roas").alias("_avg_roas"),
        F.sum(F.when(F.col("cost") > F.col("budget_amount"), 1).otherwise(0)).cast("long").alias("budget_overspend_7_days"),
    ).select("campaign_id", "average_budget_7_days", "sum_budget_7_days",
             F.when(F.coalesce("_has_cpa", F.lit(False)), F.col("_avg_cpa")).otherwise(F.col("_avg_roas"))
              .alias("average_bid_7_days"),
             "budget_overspend_7_days")


def budget_sufficiency(current: DataFrame) -> DataFrame:
    """Whether the budget covers 50 (installs) or 10 (actions) times the target CPA."""
    r = F.try_divide(F.col("budget_amount").cast("double"),
                     F.when(F.col("target_cpa") != 0, F.col("target_cpa")).cast("double"))
    goal = F.col("bidding_strategy")
    verdict = (F.when((goal == "OPTIMIZE_INSTALLS_TARGET_INSTALL_COST") & r.isNotNull(),
                      F.when(r >= 50, "OK").otherwise("50x needed"))
                .when((goal == "OPTIMIZE_IN_APP_CONVERSIONS_TARGET_CONVERSION_COST") & r.isNotNull(),
                      F.when(r >= 10, "OK").otherwise("10x needed"))
                .otherwise("Not Applicable"))
    return current.select("campaign_id", "budget_amount", "target_cpa", verdict.alias("enough_budget"))


def pacing_flags(cost: Column, budget: Column, conversions: Column, target_cpa: Column) -> list[Column]:
    """0/1 pacing flags; NULL inputs give 0."""
    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")
    cpa = F.try_divide(cost.cast("double"), conversions)
    return [
        flag(cost > budget).alias("is_budget_limited"),
        flag(cost > budget * 1.2).alias("is_budget_overshooting"),
        flag(cost < budget * 0.5).alias("is_budget_underspend"),
        flag(cpa > target_cpa * 1.1).alias("is_cpa_overshooting"),
    ]


def change_flag(c: str, w: Window) -> Column:
    """1 when the value differs from the previous row; value to NULL counts, NULL to value not."""
    prev = F.lag(c).over(w)
    return F.when(prev.isNotNull() & (F.col(c).isNull() | (F.col(c) != prev)), 1).otherwise(0).cast("long")
