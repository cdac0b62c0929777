"""Conversion splits, the conversion-lag curve and lag-adjusted conversions.

Conversions of a day keep arriving for weeks after the ad interaction. The lag
curve is fitted from older days (whose conversions are complete): for each
network and conversion action, the share of all conversions known ``d`` days
after the interaction. Recent conversions are then divided by that share to
estimate what they will come to.

Everything stays inside Spark: the histogram is a grouped sum, the curve is a
running sum over at most nineteen buckets per group followed by an
``explode(sequence)``, and the adjustment is an equi-join on
(network, conversion_id, lag_day). No group is ever collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels

# Bounds of the default training range, in days before the run day.
TRAINING_FIRST_DAYS_AGO = 180
TRAINING_LAST_DAYS_AGO = 30
# The longest lag bucket: a day older than this gets no further conversions.
OPEN_DAYS = 90

DAY_GRAIN = ["date", "ad_group_id", "network"]


def is_install(category: str = "conversion_category") -> Column:
    return F.col(category) == "DOWNLOAD"


def is_inapp(category: str = "conversion_category") -> Column:
    return F.col(category).isNotNull() & (F.col(category) != "DOWNLOAD")


def split_conversions(rows: DataFrame, keys: Sequence[str], measure: str = "conversions",
                      prefix: str = "") -> DataFrame:
    """Total, install and in-app sums of ``measure`` per ``keys``.

    A NULL category counts only in the total. Installs and in-apps are 0 for a
    group without such rows.
    """
    m = F.col(measure)
    return rows.groupBy(*keys).agg(
        F.sum(m).alias(f"{prefix}conversions"),
        F.sum(F.when(is_install(), m).otherwise(F.lit(0.0))).alias(f"{prefix}installs"),
        F.sum(F.when(is_inapp(), m).otherwise(F.lit(0.0))).alias(f"{prefix}inapps"),
    )


def attach_conversions(performance: DataFrame, conversions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of conversions, summed to the performance grain first, onto a performance fact.

    A performance row without conversions keeps NULL conversion columns;
    conversions without a performance row are dropped.
    """
    measures = [c for c in conversions.columns if c not in keys]
    summed = conversions.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])
    return performance.join(summed, list(keys), "left")


def ad_group_conversion_split(lag_rows: DataFrame) -> DataFrame:
    """Conversions and values per day, ad group, network and action, over lags and countries.

    The name and category are those stored with the action; a NULL category on
    some rows does not form another group.
    """
    return lag_rows.groupBy(*DAY_GRAIN, "conversion_id").agg(
        F.max("conversion_name").alias("conversion_name"),
        F.max("conversion_category").alias("conversion_category"),
        F.sum("conversions").alias("conversions"),
        F.sum("all_conversions").alias("all_conversions"),
        F.sum("conversions_value").alias("conversions_value"),
        F.sum("all_conversions_value").alias("all_conversions_value"),
    )


def custom_conversion_columns(lag_rows: DataFrame, aliases: Mapping[str, Sequence[str]],
                              keys: Sequence[str] = DAY_GRAIN) -> DataFrame:
    """Per alias, all-conversions and their value over a list of action names.

    Names match exactly as stored. Lists may overlap: a row counts in every
    alias that lists its name. All aliases are computed in one aggregation.
    """
    aggs = []
    for alias, names in aliases.items():
        hit = F.col("conversion_name").isin(list(names))
        aggs.append(F.sum(F.when(hit, F.col("all_conversions")).otherwise(F.lit(0.0))).alias(f"conversions_{alias}"))
        aggs.append(F.sum(F.when(hit, F.col("all_conversions_value")).otherwise(F.lit(0.0)))
                    .alias(f"conversions_value_{alias}"))
    if not aggs:
        return lag_rows.select(*keys).distinct()
    return lag_rows.groupBy(*keys).agg(*aggs)


def lag_histogram(training: DataFrame, *by: str) -> DataFrame:
    """All-conversions per lag-bucket upper bound, per network and action (and ``by``).

    Unknown buckets are dropped. The grouped sum aggregates map-side first, so a
    hot action costs one small partial row per task, not a hot partition.
    """
    return merged_histogram(
        training.select(*by, "network", "conversion_id", labels.lag_bucket_bound("conversion_lag").alias("lag_number"),
                        "all_conversions").filter(F.col("lag_number").isNotNull()), *by)


def merged_histogram(histograms: DataFrame, *by: str) -> DataFrame:
    """Histograms of several days, or other parts of the rows, added up into one."""
    return histograms.groupBy(*by, "network", "conversion_id", "lag_number").agg(
        F.sum("all_conversions").alias("all_conversions"))


def conversion_lag_curve(histogram: DataFrame) -> DataFrame:
    """Cumulative share of conversions known by each lag day, per network and action.

    With observed bounds n1 < n2 < ..., bucket sums ci, running sums Ci, total T
    and n0 = C0 = 0, every day d in (n(i-1), ni] gets
    ``(C(i-1) + ci * (d - n(i-1)) / (ni - n(i-1))) / T``. Groups whose total is 0
    are dropped. The window spans at most nineteen rows per group.
    """
    group = ["network", "conversion_id"]
    ordered = Window.partitionBy(*group).orderBy("lag_number")
    whole = Window.partitionBy(*group)
    buckets = histogram.select(
        *group, "lag_number", F.col("all_conversions").alias("c"),
        F.coalesce(F.lag("lag_number").over(ordered), F.lit(0)).alias("prev_bound"),
        (F.sum("all_conversions").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("all_conversions")).alias("prev_total"),
        F.sum("all_conversions").over(whole).alias("total"),
    ).filter(F.col("total") != 0)
    days = buckets.withColumn("lag_day", F.explode(F.sequence(F.col("prev_bound") + 1, F.col("lag_number"))))
    share = (F.col("prev_total") + F.col("c") * (F.col("lag_day") - F.col("prev_bound"))
             / (F.col("lag_number") - F.col("prev_bound"))) / F.col("total")
    return days.select(*group, F.col("lag_day").cast("int").alias("lag_day"), share.alias("lag_adjustment"))


def lag_adjustment_calendar(curve: DataFrame, as_of: _dt.date) -> DataFrame:
    """Date the curve: each curve day applies to interactions on ``as_of - lag_day``."""
    return curve.select(
        "network", "conversion_id", "lag_day",
        F.date_sub(F.lit(as_of), F.col("lag_day")).alias("adjustment_date"),
        "lag_adjustment",
    )


def adjust(conversions: Column, share: Column) -> Column:
    """conversions / share rounded half away from zero; raw when there is no usable share."""
    return F.when(share.isNull() | (share == 0), conversions).otherwise(F.round(conversions / share, 0))


def lag_adjusted_rows(lag_rows: DataFrame, curve: DataFrame, as_of: _dt.date,
                      keys: Sequence[str] = DAY_GRAIN) -> DataFrame:
    """Per ``keys`` x action x category: raw and lag-adjusted conversions.

    Each action's conversions are summed over lags and countries, divided by the
    curve share at ``lag_day = as_of - date`` and rounded before any further
    summing. The curve is joined on equal keys; Spark broadcasts it when its
    stored size is under the broadcast threshold.

    Tasks sum their own rows before the shuffle, so a hot ad group arrives as one
    row per task, day and action and not as all its rows.
    """
    per_action = lag_rows.groupBy(*keys, "conversion_id", "conversion_category").agg(
        F.sum("conversions").alias("conversions"))
    dated = per_action.withColumn("lag_day", F.datediff(F.lit(as_of), F.col("date")))
    shares = curve.select("network", "conversion_id", "lag_day", "lag_adjustment")
    joined = dated.join(shares, ["network", "conversion_id", "lag_day"], "left")
    return joined.withColumn("conversions_adjusted", adjust(F.col("conversions"), F.col("lag_adjustment")))


def lag_adjusted_conversions(lag_rows: DataFrame, curve: DataFrame | None, as_of: _dt.date,
                             keys: Sequence[str] = DAY_GRAIN) -> DataFrame:
    """Raw and lag-adjusted installs and in-apps per ``keys``.

    Without a curve all rows are of days older than ``OPEN_DAYS``. No curve reaches
    them, so they are summed as they are, in one step.
    """
    if curve is None:
        sums = split_conversions(lag_rows, keys)
        return sums.select(*keys, "conversions", "installs", F.col("installs").alias("installs_adjusted"),
                           "inapps", F.col("inapps").alias("inapps_adjusted"))
    rows = lag_adjusted_rows(lag_rows, curve, as_of, keys)
    zero = F.lit(0.0)
    return rows.groupBy(*keys).agg(
        F.sum("conversions").alias("conversions"),
        F.sum(F.when(is_install(), F.col("conversions")).otherwise(zero)).alias("installs"),
        F.sum(F.when(is_install(), F.col("conversions_adjusted")).otherwise(zero)).alias("installs_adjusted"),
        F.sum(F.when(is_inapp(), F.col("conversions")).otherwise(zero)).alias("inapps"),
        F.sum(F.when(is_inapp(), F.col("conversions_adjusted")).otherwise(zero)).alias("inapps_adjusted"),
    )


def lag_adjustment_backtest(lag_rows: DataFrame, curve: DataFrame, backtest_day: _dt.date,
                            keys: Sequence[str] = ("date", "network")) -> DataFrame:
    """Held-out check of the lag adjustment.

    ``lag_rows`` cover days before ``backtest_day`` that have matured since.
    The estimate uses only conversions already known on ``backtest_day`` (rows
    whose lag bucket ends by then) and the curve fitted as of that day; the
    actual value is what the days came to. Both are summed per ``keys``.
    """
    bound = labels.lag_bucket_bound("conversion_lag")
    known = lag_rows.filter(bound <= F.datediff(F.lit(backtest_day), F.col("date")))
    estimated = lag_adjusted_rows(known, curve, backtest_day).groupBy(*keys).agg(
        F.sum("conversions").alias("observed"), F.sum("conversions_adjusted").alias("estimate"))
    actual = lag_rows.groupBy(*keys).agg(F.sum("conversions").alias("actual"))
    zero = F.lit(0.0)
    out = actual.join(estimated, list(keys), "left").select(
        *keys, F.coalesce("observed", zero).alias("observed"), F.coalesce("estimate", zero).alias("estimate"),
        "actual")
    return out.withColumns({
        "observed_error": F.col("observed") - F.col("actual"),
        "estimate_error": F.col("estimate") - F.col("actual"),
    })
