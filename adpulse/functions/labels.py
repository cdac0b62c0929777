"""Display labels for platform codes, as native column expressions.

All lookups are literal maps evaluated inside whole-stage codegen; nothing here
calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Network codes and their display labels.
NETWORK_LABELS = {
    "CONTENT": "Display",
    "SEARCH": "Search",
    "SEARCH_PARTNERS": "Search Partners",
    "YOUTUBE_SEARCH": "YouTube Search",
    "YOUTUBE_WATCH": "YouTube Videos",
    "YOUTUBE": "YouTube",
    "CONNECTED_TV": "Connected TV",
}

# Asset field types and their display labels.
FIELD_TYPE_LABELS = {
    "DESCRIPTION": "Description",
    "HEADLINE": "Headline",
    "MARKETING_IMAGE": "Image",
    "MEDIA_BUNDLE": "Html5",
    "YOUTUBE_VIDEO": "Video",
}

# Bidding goals (the part after the OPTIMIZE_ prefix), their labels, their SKAN
# strategy family and their label in the older compatibility views.
BIDDING_GOALS = {
    "INSTALLS_TARGET_INSTALL_COST": ("Installs", "tcpi", "UAC Installs"),
    "IN_APP_CONVERSIONS_TARGET_INSTALL_COST": ("Installs Advanced", "tcpi_advanced", "UAC Installs Advanced"),
    "IN_APP_CONVERSIONS_TARGET_CONVERSION_COST": ("Actions", "tcpa", "UAC Actions"),
    "INSTALLS_WITHOUT_TARGET_INSTALL_COST": ("Maximize Conversions", "tcpa", "UAC Maximize Conversions"),
    "RETURN_ON_ADVERTISING_SPEND": ("Target ROAS", "troas", "UAC ROAS"),
    "PRE_REGISTRATION_CONVERSION_VOLUME": ("Preregistrations", None, "UAC Pre-Registrations"),
}
GOAL_PREFIX = "OPTIMIZE_"
INSTALLS_GOAL = GOAL_PREFIX + "INSTALLS_TARGET_INSTALL_COST"
INSTALLS_ADVANCED_GOAL = GOAL_PREFIX + "IN_APP_CONVERSIONS_TARGET_INSTALL_COST"
ACTIONS_GOAL = GOAL_PREFIX + "IN_APP_CONVERSIONS_TARGET_CONVERSION_COST"
ROAS_GOAL = GOAL_PREFIX + "RETURN_ON_ADVERTISING_SPEND"
SKAN_FAMILIES = ("tcpi", "tcpi_advanced", "tcpa", "troas")

# App stores and their labels.
STORE_LABELS = {"ANDROID_APP_STORE": "Android Store", "APPLE_APP_STORE": "App Store"}

# Entity statuses and their labels in the compatibility views.
STATUS_LABELS = {"ENABLED": "Active", "PAUSED": "Paused", "REMOVED": "Deleted"}

# Conversion-lag bucket codes and their upper bound in days.
LAG_BUCKET_BOUNDS = {
    "LESS_THAN_ONE_DAY": 1,
    "ONE_TO_TWO_DAYS": 2,
    "TWO_TO_THREE_DAYS": 3,
    "THREE_TO_FOUR_DAYS": 4,
    "FOUR_TO_FIVE_DAYS": 5,
    "FIVE_TO_SIX_DAYS": 6,
    "SIX_TO_SEVEN_DAYS": 7,
    "SEVEN_TO_EIGHT_DAYS": 8,
    "EIGHT_TO_NINE_DAYS": 9,
    "NINE_TO_TEN_DAYS": 10,
    "TEN_TO_ELEVEN_DAYS": 11,
    "ELEVEN_TO_TWELVE_DAYS": 12,
    "TWELVE_TO_THIRTEEN_DAYS": 13,
    "THIRTEEN_TO_FOURTEEN_DAYS": 14,
    "FOURTEEN_TO_TWENTY_ONE_DAYS": 21,
    "TWENTY_ONE_TO_THIRTY_DAYS": 30,
    "THIRTY_TO_FORTY_FIVE_DAYS": 45,
    "FORTY_FIVE_TO_SIXTY_DAYS": 60,
    "SIXTY_TO_NINETY_DAYS": 90,
}

# Conversion-lag bucket codes and their range labels; anything else is "45+ Days".
LAG_RANGE_LABELS = {
    "LESS_THAN_ONE_DAY": "< 1 Day",
    "ONE_TO_TWO_DAYS": "1-2 Days",
    "TWO_TO_THREE_DAYS": "2-3 Days",
    "THREE_TO_FOUR_DAYS": "3-4 Days",
    "FOUR_TO_FIVE_DAYS": "4-5 Days",
    "FIVE_TO_SIX_DAYS": "5-6 Days",
    "SIX_TO_SEVEN_DAYS": "6-7 Days",
    "SEVEN_TO_EIGHT_DAYS": "7-8 Days",
    "EIGHT_TO_NINE_DAYS": "8-9 Days",
    "NINE_TO_TEN_DAYS": "9-10 Days",
    "TEN_TO_ELEVEN_DAYS": "10-11 Days",
    "ELEVEN_TO_TWELVE_DAYS": "11-12 Days",
    "TWELVE_TO_THIRTEEN_DAYS": "12-13 Days",
    "THIRTEEN_TO_FOURTEEN_DAYS": "13-14 Days",
    "FOURTEEN_TO_TWENTY_ONE_DAYS": "14-21 Days",
    "TWENTY_ONE_TO_THIRTY_DAYS": "21-30 Days",
    "THIRTY_TO_FORTY_FIVE_DAYS": "30-45 Days",
}
LAG_RANGE_OTHER = "45+ Days"


def lookup(c: Column | str, mapping: Mapping[str, object]) -> Column:
    """Value of ``c`` in a literal map; NULL for unknown or NULL codes."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), F.col(c) if isinstance(c, str) else c)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def network_label(c: Column | str) -> Column:
    """Network code to display label; unknown codes pass through unchanged."""
    return F.coalesce(lookup(c, NETWORK_LABELS), _c(c))


def field_type_label(c: Column | str) -> Column:
    """Asset field type to display label, ``Unknown`` otherwise."""
    return F.coalesce(lookup(c, FIELD_TYPE_LABELS), F.lit("Unknown"))


def _goal_lookup(c: Column | str, position: int) -> Column:
    return lookup(c, {GOAL_PREFIX + goal: row[position] for goal, row in BIDDING_GOALS.items()
                      if row[position] is not None})


def bidding_strategy_label(c: Column | str) -> Column:
    """Bidding goal code to its label, ``Unknown`` otherwise."""
    return F.coalesce(_goal_lookup(c, 0), F.lit("Unknown"))


def skan_family(c: Column | str) -> Column:
    """Bidding goal code to its SKAN strategy family; NULL when it has none."""
    return _goal_lookup(c, 1)


def campaign_type_label(c: Column | str) -> Column:
    """Bidding goal code to the compatibility campaign type, ``Unknown`` otherwise."""
    return F.coalesce(_goal_lookup(c, 2), F.lit("Unknown"))


def store_label(c: Column | str) -> Column:
    return F.coalesce(lookup(c, STORE_LABELS), F.lit("Other"))


def status_label(c: Column | str) -> Column:
    return lookup(c, STATUS_LABELS)


def asset_status_label(c: Column | str) -> Column:
    """Asset status label; assets no longer placed are marked ``DELETED``."""
    return lookup(c, {**STATUS_LABELS, "DELETED": "Deleted"})


def lag_bucket_bound(c: Column | str) -> Column:
    """Lag bucket code to its upper bound in days; NULL for unknown buckets."""
    return lookup(c, LAG_BUCKET_BOUNDS).cast("int")


def lag_range_label(c: Column | str) -> Column:
    return F.coalesce(lookup(c, LAG_RANGE_LABELS), F.lit(LAG_RANGE_OTHER))
