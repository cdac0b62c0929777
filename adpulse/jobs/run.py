"""Shared context of one daily run: the landed tables, the run day and the window."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import dimensions as dims
from adpulse.sources.landed import Landed, dealt_out, distinct_rows, resolve_day
from adpulse.sources.storage import Warehouse

# Days restated by every daily run.
WINDOW_DAYS = 90
# Facts that several reports of a run read.
SHARED_FACTS = ("ad_group_stats", "conversion_lag_stats", "asset_conversion_stats")
# What reports group facts by, beside columns of their own.
FACT_KEYS = ("date", "ad_group_id", "campaign_id", "network")


def days(n: int) -> _dt.timedelta:
    return _dt.timedelta(days=n)


@dataclass(frozen=True)
class StagedFacts:
    """Facts stored without repeats, from ``first`` to ``last``."""

    first: _dt.date
    last: _dt.date
    tables: dict[str, DataFrame]

    def covers(self, name: str, start: _dt.date, end: _dt.date) -> bool:
        return name in self.tables and self.first <= start and end <= self.last


class Run:
    """One run: ``as_of`` is the run day; the report window is ``[start, end]``.

    The run day is resolved on first use (explicit value, else the day after
    the newest landed traffic date), so jobs that do not need it never scan.
    """

    def __init__(self, spark: SparkSession, landed: Landed, as_of=None, start=None, end=None,
                 window_days: int = WINDOW_DAYS, warehouse: Warehouse | None = None):
        self.spark = spark
        self.landed = landed
        self._as_of = resolve_day(as_of) if as_of is not None else None
        self._start = resolve_day(start) if start is not None else None
        self._end = resolve_day(end) if end is not None else None
        self.window_days = window_days
        self._warehouse = warehouse
        self.stored_curve: DataFrame | None = None
        self.stored_split: DataFrame | None = None
        self.stored_backfill: DataFrame | None = None
        # A run that builds many reports stages its shared dimensions once
        # (written under the warehouse) instead of recomputing them per report.
        self.stage_dimensions = False
        self._staged: dict[str, DataFrame] = {}
        self._facts: StagedFacts | None = None

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None,
             window_days: int = WINDOW_DAYS, warehouse: Warehouse | None = None) -> Run:
        return cls(spark, Landed(spark, tables_dir), as_of, start, end, window_days, warehouse)

    @property
    def as_of(self) -> _dt.date:
        if self._as_of is None:
            self._as_of = resolve_day(None, self.landed)
        return self._as_of

    @property
    def start(self) -> _dt.date:
        return self._start if self._start is not None else self.as_of - days(self.window_days)

    @property
    def end(self) -> _dt.date:
        return self._end if self._end is not None else self.as_of - days(1)

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            self._warehouse = Warehouse(self.spark)
        return self._warehouse

    def facts(self, name: str, start: _dt.date | None = None, end: _dt.date | None = None,
              column: str = "date") -> DataFrame:
        """A fact table limited to ``[start, end]`` (the run window by default), repeats once.

        The date filter reaches the Parquet scan before the de-duplicating shuffle.
        Days that are staged are read as staged, without that shuffle.
        """
        lo = self.start if start is None else start
        hi = self.end if end is None else end
        inside = F.col(column).between(F.lit(lo), F.lit(hi))
        if self._facts is not None and column == "date" and self._facts.covers(name, lo, hi):
            return self._facts.tables[name].filter(inside)
        rows = self.landed.raw(name).filter(inside)
        return distinct_rows(rows, [c for c in FACT_KEYS if c in rows.columns])

    def stage_facts(self, first: _dt.date, last: _dt.date, names: Sequence[str] = SHARED_FACTS) -> None:
        """Store the distinct rows of facts from ``first`` to ``last`` once, for all that reads them later.

        Rows of a day, ad group and network are stored together, so what sums them
        later does most of it before its shuffle.
        """
        inside = F.col("date").between(F.lit(first), F.lit(last))
        self._facts = StagedFacts(first, last, {name: self.warehouse.cut(
            dealt_out(self.landed.raw(name).filter(inside), ["date", "ad_group_id", "network"]).dropDuplicates(),
            f"facts/{name}") for name in names})

    def table(self, name: str) -> DataFrame:
        return self.landed.table(name)

    # Shared dimensions -------------------------------------------------------------

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Rows that several reports read: stored once by a run that builds many, else built anew."""
        if name not in self._staged and self.stage_dimensions:
            self._staged[name] = self.warehouse.cut(build(), f"dimensions/{name}")
        return self._staged[name] if name in self._staged else build()

    def hierarchy(self) -> DataFrame:
        return self.shared("hierarchy", lambda: dims.entity_hierarchy(self.landed.raw("ad_group_mapping")))

    def current_campaigns(self) -> DataFrame:
        return self.shared("current_campaigns", lambda: dims.latest_campaign_state(
            self.landed.raw("campaign_snapshots"), self.as_of))

    def settings(self) -> DataFrame:
        def build():
            current = self.current_campaigns()
            targets = dims.campaign_conversion_targets(current, self.landed.raw("conversion_actions"))
            return dims.campaign_settings(current, targets)
        return self.shared("settings", build)

    def geo_language(self) -> DataFrame:
        return self.shared("geo_language", lambda: dims.campaign_geo_language(
            self.current_campaigns(), self.landed.raw("geo_target_constant")))

    def context(self) -> DataFrame:
        return self.shared("context", lambda: dims.campaign_context(
            dims.with_account_links(self.hierarchy(), self.landed.raw("account_links")), self.settings(), self.geo_language()))
