"""Dashboard metrics as table operators.

Ratios always divide sums (never average ratios) and are NULL when the divisor
is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import scalars


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def skan_install_metrics(history: DataFrame, keys: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Postback coverage, cost per postback and per install, rates and CTR."""
    sums = history.groupBy(*keys).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
        F.sum(scalars.micros_to_units("cost")).alias("cost"), F.sum("conversions").alias("conversions"),
        F.sum("skan_postbacks").alias("skan_postbacks"))
    c = F.col
    return sums.select(
        *keys, "clicks", "impressions", "cost", "conversions", "skan_postbacks",
        ratio(c("skan_postbacks"), c("conversions")).alias("coverage"),
        ratio(c("cost"), c("skan_postbacks")).alias("cost_per_postback"),
        ratio(c("cost"), c("conversions")).alias("cost_per_install"),
        ratio(c("skan_postbacks"), c("clicks")).alias("postback_rate"),
        ratio(c("conversions"), c("clicks")).alias("install_rate"),
        ratio(c("clicks"), c("impressions")).alias("ctr"))


def skan_inapp_metrics(decoded: DataFrame, history: DataFrame, events: Sequence[str] | None = None,
                       keys: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Metrics for chosen SKAN events: CPA, conversion rate, in-app coverage, ROAS range, bid use.

    Decoded event counts and values are weighted by the number of postbacks
    (each postback reports one occurrence of its conversion value). Campaign
    cost, clicks, in-apps and target CPA come from the change history.
    """
    rows = decoded.filter(F.col("skan_mapped_event").isNotNull())
    if events:
        rows = rows.filter(F.col("skan_mapped_event").isin(list(events)))
    pb = F.col("skan_postbacks")
    per_day = rows.groupBy("campaign_id", "date").agg(
        F.sum(pb).alias("event_postbacks"),
        F.sum(pb * F.col("skan_event_count")).alias("events"),
        F.sum(pb * F.col("skan_event_value_low")).alias("value_low"),
        F.sum(pb * F.col("skan_event_value_mean")).alias("value_mean"),
        F.sum(pb * F.col("skan_event_value_high")).alias("value_high"))
    base = history.select("campaign_id", "date", "clicks", "cost", "inapps", "target_cpa")
    joined = base.join(per_day, ["campaign_id", "date"], "left")
    sums = joined.groupBy(*keys).agg(
        F.sum(scalars.micros_to_units("cost")).alias("cost"), F.sum("clicks").alias("clicks"),
        F.sum("inapps").alias("inapps"),
        F.avg(scalars.micros_to_units("target_cpa")).alias("target_cpa"),
        *[F.coalesce(F.sum(x), F.lit(0.0)).alias(x) for x in
          ("event_postbacks", "events", "value_low", "value_mean", "value_high")])
    c = F.col
    cpa = ratio(c("cost"), c("event_postbacks"))
    return sums.select(
        *keys, "cost", "clicks", "inapps", "event_postbacks", "events",
        cpa.alias("cpa"),
        ratio(c("event_postbacks"), c("clicks")).alias("conversion_rate"),
        ratio(c("event_postbacks"), c("inapps")).alias("inapp_coverage"),
        ratio(c("value_low"), c("cost")).alias("roas_low"),
        ratio(c("value_mean"), c("cost")).alias("roas_mean"),
        ratio(c("value_high"), c("cost")).alias("roas_high"),
        # The campaign's own cost per in-app action against its target, not that of the decoded events.
        ratio(ratio(c("cost"), c("inapps")), c("target_cpa")).alias("bid_utilisation"))
