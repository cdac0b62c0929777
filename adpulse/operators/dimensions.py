"""Current-state dimensions: hierarchy, campaign settings, targeting, context join.

Dimensions are small next to the facts but are not bounded by a constant, so
they are reduced to one row per key with partial aggregation in each task and
joined with plain joins: Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
otherwise. Only the fixed geo constants carry an explicit broadcast hint.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import labels

HIERARCHY_COLUMNS = [
    "ad_group_name", "ad_group_status", "campaign_id", "campaign_name", "campaign_status",
    "campaign_start_date", "account_id", "account_name", "currency",
]


def one_row_per_key(df: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """Reduce ``df`` to one row per key, deterministically.

    Without ``order_by`` the smallest row (as a struct) wins; with it, the row
    with the greatest ``order_by`` values wins. Uses a hash/sort aggregate with
    partial aggregation instead of a window, so no full sort of the input.
    """
    rest = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in rest])
    if order_by:
        picked = F.max_by(payload, F.struct(*[F.col(c) for c in order_by]))
    else:
        picked = F.min(payload)
    return df.groupBy(*keys).agg(picked.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def entity_hierarchy(mapping: DataFrame) -> DataFrame:
    """One row per ad group with its campaign and account, values as stored."""
    return one_row_per_key(mapping.select("ad_group_id", *HIERARCHY_COLUMNS), ["ad_group_id"])


def campaign_hierarchy(mapping: DataFrame) -> DataFrame:
    """One row per campaign with its account (from the ad-group hierarchy).

    Where ad groups of a campaign state different values, the smallest one counts;
    a value that only some of them state is kept.
    """
    cols = ["campaign_name", "campaign_status", "campaign_start_date", "account_id", "account_name", "currency"]
    return (mapping.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id")
            .agg(*[F.min(c).alias(c) for c in cols]))


def with_account_links(hierarchy: DataFrame, links: DataFrame) -> DataFrame:
    """The hierarchy with `ocid`, the id by which URLs name the account; NULL for accounts without one."""
    return hierarchy.join(one_row_per_key(links, ["account_id"]), "account_id", "left")


def latest_campaign_state(snapshots: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Each campaign's row on its latest snapshot day (on or before ``as_of``)."""
    if as_of is not None:
        snapshots = snapshots.filter(F.col("day") <= F.lit(as_of))
    return one_row_per_key(snapshots, ["campaign_id"], order_by=["day"])


def campaign_age(current: DataFrame, as_of: _dt.date) -> DataFrame:
    """Whole days from each campaign's start date to the run day."""
    return current.select("campaign_id", F.datediff(F.lit(as_of), F.to_date("start_date")).cast("int")
                          .alias("days_since_start_date"))


def conversion_id_of(resource: Column) -> Column:
    """The action id in ``customers/<account>/conversionActions/<id>``."""
    return F.get(F.split(resource, "/"), 3)


def campaign_conversion_targets(current: DataFrame, actions: DataFrame) -> DataFrame:
    """One distinct row per campaign and target action, resolved to the action catalogue.

    ``current`` is the latest campaign state. A NULL or empty target list gives a
    single row with a NULL action.
    """
    targets = (current.select("campaign_id", F.explode_outer("target_conversions").alias("resource"))
               .select("campaign_id", conversion_id_of(F.col("resource")).alias("conversion_id")))
    catalogue = actions.select(
        "conversion_id", "conversion_name", "conversion_category", "conversion_source").dropDuplicates(["conversion_id"])
    return targets.join(catalogue, "conversion_id", "left").select(
        "campaign_id", "conversion_id", "conversion_name", "conversion_category", "conversion_source",
    ).distinct()


def _joined_sorted(c: Column, sep: str) -> Column:
    collected = F.array_sort(F.collect_set(c))
    return F.when(F.size(collected) > 0, F.array_join(collected, sep))


def campaign_settings(current: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per campaign: app, store, bidding label, start, target-action summary."""
    is_install = F.col("conversion_category") == "DOWNLOAD"
    is_inapp = F.col("conversion_category").isNotNull() & ~is_install
    summary = targets.groupBy("campaign_id").agg(
        _joined_sorted(F.when(is_install, F.col("conversion_id")), ",").alias("install_conversion_ids"),
        _joined_sorted(F.when(is_inapp, F.col("conversion_id")), ",").alias("inapp_conversion_ids"),
        _joined_sorted(F.when(is_install, F.col("conversion_name")), " | ").alias("_install_names"),
        _joined_sorted(F.when(is_inapp, F.col("conversion_name")), " | ").alias("_inapp_names"),
        _joined_sorted(F.when(is_install, F.col("conversion_source")), " | ").alias("_install_sources"),
        _joined_sorted(F.when(is_inapp, F.col("conversion_source")), " | ").alias("_inapp_sources"),
        F.count_distinct(F.when(is_install, F.col("conversion_id"))).alias("_n_install"),
        F.count_distinct(F.when(is_inapp, F.col("conversion_id"))).alias("_n_inapp"),
    )
    has_inapp = F.col("_n_inapp") > 0
    has_install = F.col("_n_install") > 0
    return current.select(
        "campaign_id", "campaign_sub_type", "app_id", "app_store",
        labels.bidding_strategy_label("bidding_strategy").alias("bidding_strategy"), "start_date",
    ).join(summary, "campaign_id", "left").select(
        "campaign_id", "campaign_sub_type", "app_id", "app_store", "bidding_strategy", "start_date",
        "install_conversion_ids", "inapp_conversion_ids",
        F.when(has_inapp, F.col("_inapp_names")).when(has_install, F.col("_install_names")).alias("target_conversions"),
        F.when(has_inapp, F.col("_inapp_sources")).when(has_install, F.col("_install_sources")).alias("conversion_sources"),
        F.when(has_inapp, F.col("_n_inapp")).when(has_install, F.col("_n_install")).cast("long").alias("n_of_target_conversions"),
    )


def campaign_geo_language(current: DataFrame, geo_constants: DataFrame) -> DataFrame:
    """Sorted distinct country codes and languages per campaign as ``' | '`` strings.

    Each side is aggregated on its own before the two meet, so countries and
    languages are never multiplied together. A campaign with neither gets no row.
    """
    countries = F.broadcast(geo_constants.select(F.col("constant_id").alias("geo_target"), "country_code"))
    geos = (current.select("campaign_id", F.explode("geo_targets").alias("geo_target"))
            .join(countries, "geo_target")
            .groupBy("campaign_id")
            .agg(F.array_join(F.array_sort(F.collect_set("country_code")), " | ").alias("geos")))
    languages = (current.select("campaign_id", F.explode("languages").alias("language"))
                 .filter(F.col("language").isNotNull())
                 .groupBy("campaign_id")
                 .agg(F.array_join(F.array_sort(F.collect_set("language")), " | ").alias("languages")))
    return geos.join(languages, "campaign_id", "full").select("campaign_id", "geos", "languages")


def app_campaign_accounts(mapping: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Accounts owning at least one app campaign (one with snapshots)."""
    campaigns = snapshots.select("campaign_id").distinct()
    return (mapping.select("account_id", "campaign_id")
            .join(campaigns, "campaign_id", "left_semi")
            .select("account_id").filter(F.col("account_id").isNotNull()).distinct())


def campaign_context(hierarchy: DataFrame, settings: DataFrame, geo_language: DataFrame) -> DataFrame:
    """Per-ad-group context columns: hierarchy, app settings and targeting."""
    return (hierarchy
            .join(settings.select("campaign_id", "campaign_sub_type", "app_id", "app_store", "bidding_strategy",
                                  "target_conversions"), "campaign_id", "left")
            .join(geo_language, "campaign_id", "left"))


CONTEXT_COLUMNS = [
    "account_id", "account_name", "currency", "campaign_id", "campaign_name", "campaign_status",
    "ad_group_name", "ad_group_status", "app_id", "app_store", "bidding_strategy", "target_conversions",
    "geos", "languages", "firebase_bidding_status",
]
# Context of the published reports: the above plus the account's link id and the campaign's sub type.
REPORT_CONTEXT_COLUMNS = [*CONTEXT_COLUMNS[:2], "ocid", *CONTEXT_COLUMNS[2:6], "campaign_sub_type", *CONTEXT_COLUMNS[6:]]


def enrich_campaign_context(fact: DataFrame, context: DataFrame) -> DataFrame:
    """Add account, campaign, ad-group, app and targeting columns to an ad-group fact.

    A left join keeps orphan facts (their added columns are NULL, targeting
    ``All``). ``context`` holds one row per ad group, so row count and metric
    totals are unchanged.
    """
    ctx = context.select(
        "ad_group_id", "account_id", "account_name", "ocid", "currency", "campaign_id", "campaign_name",
        "campaign_status", "campaign_sub_type", "ad_group_name", "ad_group_status", "app_id", "app_store",
        "bidding_strategy", "target_conversions", "geos", "languages",
    )
    drop = [c for c in ctx.columns if c != "ad_group_id" and c in fact.columns]
    return (fact.drop(*drop).join(ctx, "ad_group_id", "left")
            .withColumn("geos", F.coalesce("geos", F.lit("All")))
            .withColumn("languages", F.coalesce("languages", F.lit("All")))
            .withColumn("firebase_bidding_status", F.lit("")))
