"""Creative structure: placements of assets in ads, their descriptions, labels,
changes over time and policy state.

Daily ad snapshots hold each ad's asset slots as an array of structs. Most
operators flatten it with ``inline`` (a generator inside the same codegen stage)
and aggregate per ad group and day; nothing is collected beyond one ad group's
slots for one day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import labels, scalars
from adpulse.sources.landed import dealt_out, distinct_rows

# Creative groups compared by the asset-change count, and their field types.
CHANGE_GROUPS = {
    "text": ["HEADLINE", "DESCRIPTION"],
    "image": ["MARKETING_IMAGE"],
    "html5": ["MEDIA_BUNDLE"],
    "video": ["YOUTUBE_VIDEO"],
}

# About how many rows of a fact take as much room as one ad snapshot with its asset slots.
SNAPSHOT_SIZE = 10

# Field types counted per ad group.
COUNTED_FIELDS = {
    "n_headlines": "HEADLINE",
    "n_descriptions": "DESCRIPTION",
    "n_images": "MARKETING_IMAGE",
    "n_videos": "YOUTUBE_VIDEO",
    "n_html5": "MEDIA_BUNDLE",
}


def ad_snapshot_rows(ad_snapshots: DataFrame) -> DataFrame:
    """Snapshots with re-delivered copies removed.

    Copies share ad and day (and so ad group). Snapshots are dealt out by these
    first, so a task sorts one shuffle partition and not all that its part of a
    file unpacks to. Where there are many, all of an ad group come to one task, and
    what compares its days and assets needs no further shuffle.
    """
    keys = ["ad_id", "day", "ad_group_id"]
    return dealt_out(ad_snapshots, keys, ["ad_group_id"], SNAPSHOT_SIZE * ad_snapshots.count()).dropDuplicates(keys)


def joined_topics(c: Column) -> Column:
    return F.coalesce(F.array_join(c, ", "), F.lit(""))


def flatten_ad_assets(ads: DataFrame) -> DataFrame:
    """One row per ad, day and asset entry; empty or NULL lists give no row."""
    return ads.select("day", "ad_id", "ad_group_id", F.inline("assets")).select(
        "day", "ad_id", "ad_group_id", "asset_id", "field_type", "enabled", "performance_label",
        "approval_status", "review_status", joined_topics(F.col("policy_topics")).alias("policy_topics"))


def asset_counts(ads: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per ad group, its ad on the latest day (smallest ad id): asset counts and ad strength."""
    latest = (ads.filter(F.col("day") <= F.lit(as_of))
              .groupBy("ad_group_id")
              .agg(F.max_by(F.struct("ad_id", "day", "assets", "ad_strength"),
                            F.struct(F.col("day"), -F.col("ad_id"))).alias("ad")))
    counts = [F.size(F.filter(F.coalesce(F.col("ad.assets"), F.array()), _of_field_type(ft)))
              .cast("long").alias(name) for name, ft in COUNTED_FIELDS.items()]
    return latest.select("ad_group_id", F.col("ad.ad_id").alias("ad_id"), F.col("ad.day").alias("day"), *counts,
                         F.coalesce(F.col("ad.ad_strength"), F.lit("UNSPECIFIED")).alias("ad_strength"))


def _of_field_type(field_type: str):
    return lambda entry: entry["field_type"] == field_type


def snapshot_days(ads: DataFrame) -> DataFrame:
    """The snapshot days of each ad group."""
    return ads.select("ad_group_id", "day").distinct()


def asset_holdings(ads: DataFrame) -> DataFrame:
    """How many of an ad group's ads hold each compared asset, per snapshot day. ``ads`` may hold exact copies."""
    field_type, groups = F.col("field_type"), F.lit(None).cast("string")
    for group, field_types in CHANGE_GROUPS.items():
        groups = F.when(field_type.isin(field_types), group).otherwise(groups)
    return (ad_snapshot_rows(ads).select("ad_group_id", "day", F.inline("assets"))
            .select("ad_group_id", "day", groups.alias("asset_group"), "asset_id")
            .filter(F.col("asset_group").isNotNull() & F.col("asset_id").isNotNull())
            .groupBy("ad_group_id", "day", "asset_group", "asset_id").agg(F.count(F.lit(1)).alias("holders")))


def holding_changes(holdings: DataFrame, days: DataFrame, start: _dt.date | None = None) -> DataFrame:
    """Changes of each asset since the ad group's previous snapshot day, from ``start`` on.

    Each day's holdings are carried to the ad group's next snapshot day, so days
    are compared by sums per asset and no list of an ad group's assets is built.
    Days without any change still give a row, without an asset group.
    """
    every_day = Window.partitionBy("ad_group_id").orderBy("day")
    days = days.select("ad_group_id", "day", F.lead("day").over(every_day).alias("_next"),
                       F.lag("day").over(every_day).isNotNull().alias("_compared"))
    inside = F.lit(True) if start is None else F.col("day") >= F.lit(start)
    needed = days if start is None else days.filter(inside | (F.col("_next") >= F.lit(start)))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.when(F.col("_compared"), F.col("day")).alias("day"), F.col("holders").alias("_now"), none.alias("_before")),
        F.struct(F.col("_next").alias("day"), none.alias("_now"), F.col("holders").alias("_before")))
    # Ids and days take so little room in files that the planner would broadcast millions of them.
    per_asset = (holdings.join(needed.hint("merge"), ["ad_group_id", "day"])
                 .select("ad_group_id", "asset_group", "asset_id", F.inline(sides)).filter(F.col("day").isNotNull())
                 .groupBy("ad_group_id", "day", "asset_group", "asset_id")
                 .agg(F.sum("_now").alias("_now"), F.sum("_before").alias("_before"))
                 .filter((F.col("_now") == 0) | (F.col("_before") == 0))
                 .select("ad_group_id", "day", "asset_group", (F.col("_now") + F.col("_before")).alias("changes")))
    quiet = days.select("ad_group_id", "day", F.lit(None).cast("string").alias("asset_group"), none.alias("changes"))
    return per_asset.unionByName(quiet).filter(inside)


def changes_by_campaign(changes: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Rows (ad_group_id, day, asset_group, changes) summed per campaign and day, one column per asset group."""
    none = F.lit(0).cast("long")
    return (changes.join(hierarchy.select("ad_group_id", "campaign_id"), "ad_group_id")
            .filter(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id", "day")
            .agg(*[F.sum(F.when(F.col("asset_group") == g, F.col("changes")).otherwise(none)).alias(f"{g}_changes")
                   for g in CHANGE_GROUPS]))


def asset_changes(ads: DataFrame, hierarchy: DataFrame, start: _dt.date | None = None,
                  end: _dt.date | None = None) -> DataFrame:
    """Assets added plus removed since each ad group's previous snapshot day.

    An asset counts as often as the ad group's ads hold it on the one day and
    none of them does on the other. With a window, only its days and each ad
    group's last day before it are compared. ``ads`` may hold exact copies.
    """
    if end is not None:
        ads = ads.filter(F.col("day") <= F.lit(end))
    return changes_by_campaign(holding_changes(asset_holdings(ads), snapshot_days(ads), start), hierarchy)


def last_holdings(holdings: DataFrame, days: DataFrame) -> DataFrame:
    """Each ad group's holdings on its last snapshot day; one that held nothing then has a row without an asset."""
    last = days.groupBy("ad_group_id").agg(F.max("day").alias("day"))
    return last.join(holdings, ["ad_group_id", "day"], "left").select(
        "ad_group_id", "day", "asset_group", "asset_id", "holders")


def catalog_rows(catalog: DataFrame) -> DataFrame:
    """One row per asset (copies share the id)."""
    return catalog.dropDuplicates(["asset_id"])


def placed_assets(ads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct asset x field type among ad asset entries, with catalog columns (NULL when absent)."""
    placed = ads.select(F.inline("assets")).select("asset_id", "field_type").distinct()
    return placed.join(catalog_rows(catalog), "asset_id", "left")


def asset_size_labels(placed: DataFrame) -> DataFrame:
    """Text length bin, banner shape, aspect ratio and video length bucket."""
    is_visual = F.col("asset_type").isin("IMAGE", "MEDIA_BUNDLE")
    seconds = scalars.ms_to_seconds("video_duration_ms")
    return placed.select(
        "asset_id", "field_type",
        F.when(F.col("asset_type") == "TEXT", scalars.text_length_bin("field_type", "text")).alias("text_bin"),
        F.when(is_visual, scalars.banner_shape("width", "height")).alias("banner_shape"),
        scalars.aspect_ratio_label(scalars.size_ratio("width", "height")).alias("aspect_ratio"),
        seconds.alias("video_seconds"),
        scalars.video_length_bucket(seconds).alias("video_length"),
    )


def canonical_asset_size(placed: DataFrame) -> DataFrame:
    """Standard banner size, text length bin, raw size or orientation."""
    size = scalars.pixel_size("width", "height")
    is_visual = F.col("asset_type").isin("IMAGE", "MEDIA_BUNDLE")
    n = F.length("text")
    ft = F.col("field_type")
    text_bin = (F.when(ft == "HEADLINE", F.when(n <= 20, "0-20 symbols").when(n > 20, "20+ symbols"))
                 .when(ft == "DESCRIPTION",
                       F.when(n <= 30, "0-30 symbols").when(n <= 60, "31-60 symbols").when(n > 60, "60+ symbols")))
    refined = F.coalesce(
        F.when(is_visual, scalars.standard_banner(size)),
        text_bin,
        F.when(is_visual, size),
        F.when(F.col("asset_type") == "YOUTUBE_VIDEO", F.col("orientation")),
    )
    return placed.select("asset_id", "field_type", refined.alias("refined_size"))


def performance_grouping(placements: DataFrame) -> DataFrame:
    """Distinct placements per day, ad group and performance label."""
    return (placements.select("day", "ad_group_id", "performance_label", "asset_id", "field_type").distinct()
            .groupBy("day", "ad_group_id", "performance_label")
            .agg(F.count(F.lit(1)).alias("n")))


def asset_display_name(catalog_prefix: str = "") -> Column:
    t = F.col(f"{catalog_prefix}asset_type")
    return (F.when(t == "TEXT", F.col(f"{catalog_prefix}text"))
             .when(t.isin("IMAGE", "MEDIA_BUNDLE"), F.col(f"{catalog_prefix}asset_name"))
             .when(t == "YOUTUBE_VIDEO", F.col(f"{catalog_prefix}youtube_video_title")))


def approval_statuses(ads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct daily policy state of ads (asset_id -1) and of their asset entries.

    Each snapshot yields one array holding its ad-level entry followed by its
    asset entries, flattened in a single pass over the snapshots. The many entries
    are told apart without their names, which are added to the distinct ones. Entries
    of ads have no name to look up and are spread by ad group.
    """
    def entry(level: Column, asset_id: Column, approval: Column, review: Column, topics: Column) -> Column:
        return F.struct(level.alias("disapproval_level"), asset_id.alias("asset_id"),
                        approval.alias("approval_status"), review.alias("review_status"),
                        joined_topics(topics).alias("policy_topics"))

    ad_entry = entry(F.lit("Ad"), F.lit(-1).cast("long"), F.col("approval_status"), F.col("review_status"),
                     F.col("policy_topics"))
    asset_entries = F.transform(F.coalesce(F.col("assets"), F.array()), lambda a: entry(
        labels.field_type_label(a["field_type"]), a["asset_id"], a["approval_status"], a["review_status"],
        a["policy_topics"]))
    flat = ads.select("day", "ad_group_id", F.inline(F.concat(F.array(ad_entry), asset_entries)))
    named_by = F.when(F.col("disapproval_level") != "Ad", F.col("asset_id")).otherwise(F.col("ad_group_id"))
    names = catalog_rows(catalog).select(F.col("asset_id").alias("_named_by"), asset_display_name().alias("_name"))
    entries = distinct_rows(flat.withColumn("_named_by", named_by), ["_named_by"], SNAPSHOT_SIZE * ads.count())
    named = entries.join(names, "_named_by", "left")
    return named.select(
        "day", "ad_group_id", "disapproval_level", "asset_id",
        F.when(F.col("disapproval_level") != "Ad", F.col("_name")).alias("asset"),
        "approval_status", "review_status", "policy_topics", F.lit("").alias("evidences"))


def youtube_watch_url(video_id: Column) -> Column:
    return F.concat(F.lit("https://www.youtube.com/watch?v="), video_id)


def youtube_thumbnail_url(video_id: Column) -> Column:
    return F.concat(F.lit("https://img.youtube.com/vi/"), video_id, F.lit("/hqdefault.jpg"))


def describe_assets(placements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Display name, link, preview, dimensions, duration and type of each placement.

    ``placements`` has ``asset_id`` and ``field_type``; other columns pass through.
    """
    cat = catalog_rows(catalog).select(
        "asset_id", "asset_type", "asset_name", "text", "width", "height", "url", "orientation",
        "youtube_video_id", "youtube_video_title", "video_duration_ms", "deep_link_uri")
    t = F.col("asset_type")
    return placements.join(cat, "asset_id", "left").select(
        *placements.columns,
        F.when(t == "TEXT", F.col("text")).when(t.isin("IMAGE", "MEDIA_BUNDLE"), F.col("asset_name"))
         .when(t == "YOUTUBE_VIDEO", F.col("youtube_video_title"))
         .when(t == "APP_DEEP_LINK", F.col("deep_link_uri")).alias("asset"),
        F.when(t == "IMAGE", F.col("url")).when(t == "YOUTUBE_VIDEO", youtube_watch_url(F.col("youtube_video_id")))
         .when(t == "APP_DEEP_LINK", F.col("deep_link_uri")).otherwise(F.lit("")).alias("asset_link"),
        F.when(t == "IMAGE", F.col("url"))
         .when(t == "YOUTUBE_VIDEO", youtube_thumbnail_url(F.col("youtube_video_id"))).alias("asset_preview_link"),
        F.col("orientation").alias("asset_orientation"),
        scalars.ms_to_seconds("video_duration_ms").alias("video_duration"),
        t.alias("asset_type"),
        F.when(t == "TEXT", scalars.text_length_bin("field_type", "text"))
         .when(t.isin("IMAGE", "MEDIA_BUNDLE"), scalars.banner_shape("width", "height"))
         .when(t == "YOUTUBE_VIDEO", F.col("orientation")).alias("asset_dimensions"),
    )


def placement_status(flat: DataFrame) -> DataFrame:
    """Per ad group, asset and field type: label and status on the ad group's latest day.

    ``ENABLED`` when an enabled entry exists on that day, otherwise ``DELETED``.
    """
    last = flat.groupBy("ad_group_id", "asset_id", "field_type").agg(
        F.max(F.struct("day", "enabled")).alias("_state"), F.max(F.struct("day", "performance_label")).alias("_label"))
    current = F.col("_state.day") == F.max("_state.day").over(Window.partitionBy("ad_group_id"))
    return last.withColumn("_current", current).select(
        "ad_group_id", "asset_id", "field_type", F.when(F.col("_current"), F.col("_label.performance_label")).alias("performance_label"),
        F.when(F.col("_current") & F.col("_state.enabled"), "ENABLED").otherwise("DELETED").alias("asset_status"))


def disapproval_share(ads: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each account's share of all disapproved ads and assets, per day.

    An ad counts once a day, and so does an asset in one role of an ad group.
    """
    no_ad, no_asset = F.lit(None).cast("long"), F.lit(None).cast("long")
    ad = F.struct(F.col("ad_id").cast("long").alias("_ad"), no_asset.alias("_asset"),
                  F.lit(None).cast("string").alias("_role"), F.col("approval_status").alias("_status"))
    placed = F.transform(F.coalesce(F.col("assets"), F.array()), lambda a: F.struct(
        no_ad.alias("_ad"), a["asset_id"].cast("long").alias("_asset"), a["field_type"].alias("_role"),
        a["approval_status"].alias("_status")))
    disapproved = (ads.select("day", "ad_group_id", F.inline(F.concat(F.array(ad), placed)))
                   .filter(F.col("_status") == "DISAPPROVED").distinct())
    per_account = (disapproved.join(hierarchy.select("ad_group_id", "account_id"), "ad_group_id", "left")
                   .groupBy("day", "account_id").agg(
                       F.count(F.lit(1)).alias("disapprovals"),
                       F.count("_ad").alias("disapproved_ads"), F.count("_asset").alias("disapproved_assets")))
    per_day = Window.partitionBy("day")
    return per_account.select("day", "account_id", "disapprovals", "disapproved_ads", "disapproved_assets",
                              (F.col("disapprovals") / F.sum("disapprovals").over(per_day)).alias("share"))
