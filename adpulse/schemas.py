"""Declared schemas of the landed extracts.

Every table is read with its declared schema so that a file written by a
different exporter (or a column that drifted type) fails loudly at read time
instead of silently changing a report. Money is in micros (``long``), dates are
``date`` and zone-less times are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DT, TS, B = StringType(), LongType(), DoubleType(), DateType(), TimestampNTZType(), BooleanType()

AD_GROUP_MAPPING = _schema(
    ("ad_group_id", L), ("ad_group_name", S), ("ad_group_status", S),
    ("campaign_id", L), ("campaign_name", S), ("campaign_status", S),
    ("campaign_start_date", TS), ("account_id", L), ("account_name", S), ("currency", S),
)

CAMPAIGN_SNAPSHOTS = _schema(
    ("campaign_id", L), ("day", DT), ("campaign_sub_type", S), ("app_id", S), ("app_store", S),
    ("bidding_strategy", S), ("start_date", TS), ("target_conversions", ArrayType(S)),
    ("budget_amount", L), ("target_cpa", L), ("target_roas", D),
    ("geo_targets", ArrayType(L)), ("languages", ArrayType(S)),
)

BID_CHANGES = _schema(
    ("change_date_time", TS), ("campaign_id", L),
    ("old_budget_amount", L), ("new_budget_amount", L),
    ("old_target_cpa", L), ("new_target_cpa", L),
    ("old_target_roas", D), ("new_target_roas", D),
)

AD_GROUP_STATS = _schema(
    ("date", DT), ("network", S), ("ad_group_id", L), ("country_id", L),
    ("clicks", L), ("impressions", L), ("cost", L), ("engagements", L), ("interactions", L),
    ("view_through_conversions", L), ("video_views", L), ("conversions_value", D),
)

CONVERSION_LAG_STATS = _schema(
    ("date", DT), ("network", S), ("ad_group_id", L), ("country_id", L),
    ("conversion_id", S), ("conversion_name", S), ("conversion_category", S), ("conversion_lag", S),
    ("conversions", D), ("all_conversions", D), ("conversions_value", D), ("all_conversions_value", D),
)

ASSET_STATS = _schema(
    ("loaded_on", DT), ("date", DT), ("network", S), ("campaign_id", L), ("ad_group_id", L),
    ("asset_id", L), ("field_type", S), ("clicks", L), ("impressions", L), ("cost", L),
    ("installs", D), ("inapps", D), ("view_through_conversions", L), ("conversions_value", D),
)

ASSET_CONVERSION_STATS = _schema(
    ("date", DT), ("network", S), ("ad_group_id", L), ("asset_id", L), ("field_type", S), ("conversion_id", S),
    ("conversions", D), ("all_conversions", D), ("conversions_value", D), ("all_conversions_value", D),
    ("view_through_conversions", L),
)

ASSET_CATALOG = _schema(
    ("asset_id", L), ("asset_type", S), ("asset_name", S), ("text", S), ("width", L), ("height", L),
    ("url", S), ("orientation", S), ("mime_type", S), ("youtube_video_id", S),
    ("youtube_video_title", S), ("video_duration_ms", L), ("deep_link_uri", S),
)

AD_ASSET_ENTRY = StructType([
    StructField("asset_id", L), StructField("field_type", S), StructField("enabled", B),
    StructField("performance_label", S), StructField("approval_status", S),
    StructField("review_status", S), StructField("policy_topics", ArrayType(S)),
])

AD_SNAPSHOTS = _schema(
    ("ad_id", L), ("day", DT), ("ad_group_id", L), ("ad_type", S), ("ad_strength", S),
    ("approval_status", S), ("review_status", S), ("policy_topic_type", ArrayType(S)),
    ("policy_topics", ArrayType(S)), ("assets", ArrayType(AD_ASSET_ENTRY)),
)

SKAN_POSTBACKS = _schema(
    ("date", DT), ("campaign_id", L), ("skan_conversion_value", L), ("skan_source_app_id", S),
    ("skan_user_type", S), ("skan_ad_event_type", S), ("skan_ad_network_attribution_credit", S),
    ("skan_postbacks", L),
)

SKAN_SCHEMA = _schema(
    ("app_id", S), ("skan_conversion_value", L), ("skan_mapped_event", S), ("skan_event_count", L),
    ("skan_event_value_low", D), ("skan_event_value_high", D), ("skan_event_value_mean", D),
)

GEO_TARGET_CONSTANT = _schema(
    ("constant_id", L), ("country_code", S), ("name", S), ("target_type", S),
)

CONVERSION_ACTIONS = _schema(
    ("conversion_id", S), ("conversion_name", S), ("conversion_category", S),
    ("conversion_source", S), ("conversion_status", S), ("counting_type", S),
    ("include_in_conversions", B), ("click_through_lookback_days", L),
    ("view_through_lookback_days", L), ("event_name", S), ("provider_name", S),
)

ACCOUNT_LINKS = _schema(("account_id", L), ("ocid", L))

TABLES: dict[str, StructType] = {
    "ad_group_mapping": AD_GROUP_MAPPING,
    "campaign_snapshots": CAMPAIGN_SNAPSHOTS,
    "bid_changes": BID_CHANGES,
    "ad_group_stats": AD_GROUP_STATS,
    "conversion_lag_stats": CONVERSION_LAG_STATS,
    "asset_stats": ASSET_STATS,
    "asset_conversion_stats": ASSET_CONVERSION_STATS,
    "asset_catalog": ASSET_CATALOG,
    "ad_snapshots": AD_SNAPSHOTS,
    "skan_postbacks": SKAN_POSTBACKS,
    "skan_schema": SKAN_SCHEMA,
    "geo_target_constant": GEO_TARGET_CONSTANT,
    "conversion_actions": CONVERSION_ACTIONS,
    "account_links": ACCOUNT_LINKS,
}

# Output schema of the stored lag curve and of the cohort snapshot series.
LAG_CURVE = _schema(
    ("network", S), ("conversion_id", S), ("lag_day", IntegerType()),
    ("lag_adjustment", D),
)
