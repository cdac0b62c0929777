"""Compatibility views: the reports under their older column names and labels.

Dashboards built on the older layout keep working over the new reports. Each
view is a projection (renames, label maps, constant columns) over a report, so
it costs nothing beyond the report itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels, scalars
from adpulse.operators.assets import describe_assets
from adpulse.operators.dimensions import enrich_campaign_context

# Columns that the older views expose as empty strings or constants.
EMPTY_HASHES = ["cannibalization_hash_strict", "cannibalization_hash_medium", "cannibalization_hash_flex",
                "cannibalization_hash_broad"]


def _uac_type(bidding_label: Column) -> Column:
    """Bidding label (as in campaign settings) to the older campaign type."""
    by_label = {row[0]: row[2] for row in labels.BIDDING_GOALS.values()}
    return F.coalesce(labels.lookup(bidding_label, by_label), F.lit("Unknown"))


def english(languages: Column) -> Column:
    """True when the languages string mentions ``en`` or ``All`` (case-sensitive)."""
    lang = F.coalesce(languages, F.lit("All"))
    return lang.contains("en") | lang.contains("All")


def _campaign_columns(df: DataFrame) -> list[Column]:
    return [
        F.col("account_name").alias("AccountName"), F.col("ocid").alias("CID"), "account_id",
        F.col("currency").alias("Currency"),
        F.col("campaign_sub_type").alias("CampaignSubType") if "campaign_sub_type" in df.columns
        else F.lit(None).cast("string").alias("CampaignSubType"),
        F.col("campaign_name").alias("CampaignName"), F.col("campaign_id").alias("CampaignID"),
        labels.store_label("app_store").alias("Store"), F.col("app_id").alias("AppId"),
        labels.status_label("campaign_status").alias("CampaignStatus"),
        _uac_type(F.col("bidding_strategy")).alias("UACType"),
        F.col("target_conversions").alias("TargetConversions"),
        F.col("geos").alias("country_code"), F.col("languages").alias("Language"),
    ]


def compat_network_split(report: DataFrame) -> DataFrame:
    """The network split report (with context) under the older names."""
    return report.select(
        F.col("date").alias("Day"), *_campaign_columns(report),
        F.col("ad_group_name").alias("AdGroupName"), F.col("ad_group_id").alias("AdGroupId"),
        F.col("network").alias("Network"), *[F.lit("").alias(c) for c in EMPTY_HASHES],
        "clicks", "impressions", "cost", "conversions", "installs", "installs_adjusted", "inapps",
        "inapps_adjusted", "video_views", F.col("conversions_value").alias("conversion_value"))


def compat_geo_performance(report: DataFrame) -> DataFrame:
    return report.select(
        F.col("date").alias("Day"), *_campaign_columns(report),
        F.col("ad_group_name").alias("AdGroupName"), F.col("ad_group_id").alias("AdGroupId"),
        F.col("country_code").alias("Country"), F.col("network").alias("Network"),
        "clicks", "impressions", "cost", "installs", "inapps", F.col("conversions_value").alias("conversion_value"))


def compat_change_history(history: DataFrame) -> DataFrame:
    """Change history under the older names, with CPA; asset and postback columns when present."""
    cols = history.columns
    zero = F.lit(0).cast("long")

    def opt(name: str) -> Column:
        return F.col(name) if name in cols else zero

    out = [
        F.col("date").alias("Day"), *_campaign_columns(history),
        F.col("start_date").alias("StartDate"), F.lit(False).alias("VideoModeOnly"),
        english(F.col("languages")).alias("English"), "n_of_target_conversions",
        *[F.lit("").alias(c) for c in EMPTY_HASHES],
        F.col("days_since_start_date").alias("Ndays"), F.col("current_budget_amount").alias("CurrentBudget"),
        F.col("target_cpa").alias("targetCPA"), F.col("current_target_cpa").alias("currentTargetCPA"),
        F.col("current_target_cpa").alias("LastTCPA"), F.col("current_target_cpa").alias("CurrentTCPA"),
        F.col("target_roas").alias("targetROAS"), F.col("current_target_roas").alias("currentTROAS"),
        F.col("budget").alias("Budget"), F.col("bid_changes").alias("BidChanges"),
        F.col("budget_changes").alias("BudgetChanges"),
        "clicks", "impressions", "cost", "installs", "installs_adjusted", "inapps", "inapps_adjusted",
        F.col("conversions_value").alias("conversion_value") if "conversions_value" in cols
        else F.lit(None).cast("double").alias("conversion_value"),
        "conversions", "conversions_adjusted",
        F.col("is_budget_limited").alias("Limited"), F.col("is_budget_overshooting").alias("Overshooting"),
        F.col("is_budget_underspend").alias("Underspend"), F.col("is_cpa_overshooting").alias("CPAOvershooting"),
        zero.alias("GeoChanges"),
        opt("image_changes").alias("ImageChanges"), opt("text_changes").alias("TextChanges"),
        opt("html5_changes").alias("HTML5Changes"), opt("video_changes").alias("VideoChanges"),
        zero.alias("ad_groups_added"), zero.alias("ad_groups_resumed"), zero.alias("ad_groups_paused"),
        zero.alias("ad_groups_deleted"),
        F.try_divide(F.col("cost").cast("double"), F.col("conversions")).alias("CPA"),
    ]
    if "skan_postbacks" in cols:
        out.append("skan_postbacks")
    return history.select(*out)


def compat_assets(report: DataFrame, catalog_sizes: DataFrame, cohort_days=(1, 3, 5, 7, 14, 30)) -> DataFrame:
    """Asset performance under the older names, with size, ratio and length bins.

    ``catalog_sizes`` has per asset and field type: ``width``, ``height``,
    ``refined_size``; ratio and size come from the asset's pixel size.
    """
    rows = report.join(catalog_sizes, ["asset_id", "field_type"], "left")
    ratio = scalars.size_ratio("width", "height")
    cohort = []
    for n in cohort_days:
        if f"inapps_{n}_day" in report.columns:
            cohort += [F.col(f"inapps_{n}_day").alias(f"InApp_day_{n}"),
                       F.col(f"conversions_value_{n}_day").alias(f"conversion_value_day_{n}")]
    return rows.select(
        F.col("day").alias("Day"), *_campaign_columns(rows),
        F.col("campaign_cost").alias("CampaignCost"), F.col("ad_group_id").alias("AdGroupId"),
        F.col("ad_group_name").alias("AdGroup"), labels.status_label("ad_group_status").alias("AdGroupStatus"),
        english(F.col("languages")).alias("English"),
        labels.field_type_label("field_type").alias("AssetType"), F.col("asset").alias("AdAsset"),
        F.col("asset_id").alias("FeedDataOriginal"), F.col("asset").alias("FeedData"),
        F.col("performance_label").alias("PerformanceGrouping"),
        F.col("asset_preview_link").alias("sourceUrl"),
        F.when(F.col("asset_type") == "YOUTUBE_VIDEO", F.col("asset_link")).otherwise(F.lit("")).alias("Link"),
        F.when(F.col("video_duration") > 0, F.col("video_duration").cast("string"))
         .when(F.col("asset_type") == "TEXT", F.length("asset").cast("string"))
         .when(F.col("width").isNotNull(), scalars.pixel_size("width", "height")).alias("ImageSize"),
        F.col("asset_orientation").alias("VideoOrientation"),
        scalars.aspect_ratio_label(ratio).alias("video_aspect_ratio"),
        scalars.video_length_bucket(F.col("video_duration")).alias("video_length_bucket"),
        F.col("refined_size").alias("RefinedImageSize"),
        labels.asset_status_label("asset_status").alias("Status"),
        "network", "clicks", "impressions", "cost",
        F.col("cost_non_install_campaigns").alias("CostNonInstalls"),
        (F.col("inapps") + F.col("installs")).alias("conversions"), "view_through_conversions",
        "installs", "installs_adjusted", F.col("inapps").alias("InApp"), "inapps_adjusted",
        F.col("conversions_value").alias("conversion_value"), *cohort)


# Conversion categories folded for the older asset conversion view.
FOLDED_CATEGORIES = {"DOWNLOAD": "Download", "PURCHASE": "Purchase", "PAGE_VIEW": "Page View"}


def fold_category(c: Column) -> Column:
    return F.coalesce(labels.lookup(c, FOLDED_CATEGORIES), F.lit("Other"))


def compat_asset_conversions(rows: DataFrame, catalog: DataFrame, context: DataFrame) -> DataFrame:
    """Conversions per asset, action and folded category beside the asset's cost, with campaign context.

    ``rows`` are those of ``plans.assets.conversions_beside_costs``. An action
    without a category counts as Other; an asset without conversions has none.
    """
    named = enrich_campaign_context(describe_assets(rows, catalog), context)
    category = F.when(F.col("conversion_id").isNotNull(), fold_category(F.col("conversion_category")))
    return named.select(
        F.col("date").alias("Day"), *_campaign_columns(named), F.col("ad_group_name").alias("AdGroupName"),
        F.col("ad_group_id").cast("string").alias("AdGroupId"),
        F.col("asset_id").alias("FeedDataOriginal"), F.col("asset").alias("FeedData"),
        labels.field_type_label("field_type").alias("AssetType"), labels.network_label("network").alias("network"),
        "conversion_name", category.alias("conversion_category"), "cost", "all_conversions", "conversions_value",
        "all_conversions_value", "view_through_conversions")


def compat_hygiene(report: DataFrame) -> DataFrame:
    """Creative excellence under the older names."""
    return report.select(
        F.col("account_id"), F.col("ocid").alias("CID"), F.col("account_name").alias("AccountName"),
        F.col("campaign_id").alias("CampaignID"), F.col("campaign_name").alias("CampaignName"),
        labels.status_label("campaign_status").alias("CampaignStatus"),
        F.col("ad_group_id").alias("AdGroupId"), F.col("ad_group_name").alias("AdGroup"),
        labels.status_label("ad_group_status").alias("AdGroupStatus"),
        _uac_type(F.col("bidding_strategy")).alias("UACType"), "firebase_bidding_status",
        labels.store_label("app_store").alias("Store"), F.col("app_id").alias("App"),
        F.col("target_conversions").alias("ConvNames"), "n_of_target_conversions",
        F.col("budget_amount").alias("BudgetAmount"), F.col("target_cpa").alias("TargetCPA"),
        F.col("enough_budget").alias("EnoughBudget"), F.col("conversions_last_7_days").alias("conversions"),
        F.when(F.col("enough_conversions").eqNullSafe(True), "OK").otherwise(">10/day needed")
         .alias("EnoughConversions"),
        "n_images", "n_videos", "n_headlines", "n_descriptions", "n_html5",
        F.lit(False).alias("VideoModeOnly"), "ad_strength",
        F.col("cost_last_7_days").alias("Cost"), F.col("installs_last_7_days").alias("Installs"),
        F.col("inapps_last_7_days").alias("InApps"), F.col("budget_overspend_7_days").alias("NDaysLimited"),
        F.col("budget_overspend_ratio").alias("LimitRatio"), F.col("sum_budget_7_days").alias("Budget7Days"),
        F.col("cost_last_7_days").alias("Cost7Days"), F.col("average_budget_7_days").alias("AverageBudget7Days"),
        F.col("average_bid_7_days").alias("AverageBid7Days"),
        F.col("dramatic_bid_changes").alias("DramaticBidChanges"),
        F.col("dramatic_budget_changes").alias("DramaticBudgetChanges"))


def compat_performance_grouping(report: DataFrame) -> DataFrame:
    return report.select(
        F.col("day").alias("Day"), *_campaign_columns(report),
        F.col("ad_group_id").alias("AdGroupId"), F.col("ad_group_name").alias("AdGroupName"),
        F.col("performance_label").alias("PerformanceGrouping"), F.col("n").alias("N"))


def compat_policy_topics(report: DataFrame) -> DataFrame:
    """Approval statuses under the older names; the approval status is shown as the topic type."""
    return report.select(
        F.col("day").alias("Day"), *_campaign_columns(report),
        F.col("ad_group_name").alias("AdGroup"), F.col("ad_group_id").alias("AdGroupId"),
        labels.status_label("ad_group_status").alias("AdGroupStatus"),
        F.col("disapproval_level").alias("AffectedCreative"), F.lit("").alias("LinkToCampaign"),
        F.col("evidences").alias("evidence_list"), F.col("asset").alias("AdAsset"), "asset_id",
        F.col("asset_link").alias("Link"), F.col("approval_status").alias("PolicyTopicType"),
        F.lit("").alias("PolicyURL"), F.col("policy_topics").alias("PolicyTopic"))


def compat_skan_decoder(report: DataFrame, current: DataFrame) -> DataFrame:
    """The SKAN decoder report with the campaign's app id appended as ``AppId``."""
    apps = current.select("campaign_id", F.col("app_id").alias("AppId"))
    return report.join(apps, "campaign_id", "left").select(*report.columns, "AppId")
