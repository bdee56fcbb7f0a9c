"""The model graph: every table of the pipeline as a lazily built DataFrame.

``EventModels`` wires the operators together once, so a job or a report
asks for ``models.gold_daily_metrics`` and gets the whole lineage from
bronze as one logical plan that Catalyst optimises end to end.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from eventcraft.operators import gold, marts, validation


class EventModels:
    """Silver, marts and gold tables derived from one bronze DataFrame.

    ``products`` is the current catalog (needed only by ``dim_products``).
    ``hot_rows`` / ``sample_fraction`` tune the skew routing of the duplicate
    ranking.
    """

    def __init__(
        self,
        bronze: DataFrame | None,
        products: DataFrame | None = None,
        run_ts: dt.datetime | None = None,
        hot_rows: int = 1_000_000,
        sample_fraction: float = 0.01,
    ):
        self.bronze = bronze
        self.products = products
        self.run_ts = run_ts
        self.hot_rows = hot_rows
        self.sample_fraction = sample_fraction

    def use(self, **tables: DataFrame) -> "EventModels":
        """Pin already published tables so downstream models read them instead of recomputing."""
        for name, df in tables.items():
            self.__dict__[name] = df
        return self

    @cached_property
    def ranked(self) -> DataFrame:
        return validation.rank_duplicates(self.bronze, self.hot_rows, self.sample_fraction)

    @cached_property
    def validated(self) -> DataFrame:
        return validation.validate_events(self.ranked)

    @cached_property
    def clean(self) -> DataFrame:
        if "validated" in self.__dict__:
            return validation.silver_events_clean(self.validated, self.run_ts)
        newest = validation.validate_events(validation.newest_copies(self.bronze))
        return validation.silver_events_clean(newest, self.run_ts)

    @cached_property
    def rejected(self) -> DataFrame:
        return validation.silver_events_rejected(self.validated, self.run_ts)

    @cached_property
    def fact_events(self) -> DataFrame:
        return marts.fact_events(self.clean, self.run_ts)

    @cached_property
    def fact_purchases(self) -> DataFrame:
        return marts.fact_purchases(self.clean, self.run_ts)

    @cached_property
    def latest_user_event(self) -> DataFrame:
        return marts.latest_user_event(self.clean)

    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.dim_users(self.clean, self.run_ts)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return marts.dim_dates(self.clean, self.run_ts)

    @cached_property
    def dim_products(self) -> DataFrame:
        if self.products is None:
            raise ValueError("dim_products needs the product catalog")
        return marts.dim_products(self.clean, self.products, self.run_ts)

    @cached_property
    def gold_daily_metrics(self) -> DataFrame:
        return gold.gold_daily_metrics(self.fact_events, self.fact_purchases, self.run_ts)

    @cached_property
    def gold_events_by_type_daily(self) -> DataFrame:
        return gold.gold_events_by_type_daily(self.fact_events, self.run_ts)

    @cached_property
    def gold_revenue_by_country_daily(self) -> DataFrame:
        return gold.gold_revenue_by_country_daily(self.fact_purchases, self.run_ts)

    @cached_property
    def user_daily_flags(self) -> DataFrame:
        return gold.user_daily_flags(self.fact_events)

    @cached_property
    def gold_conversion_funnel_daily(self) -> DataFrame:
        return gold.gold_conversion_funnel_daily(self.user_daily_flags, self.run_ts)

    @cached_property
    def daily_metrics_single_pass(self) -> DataFrame:
        return gold.daily_metrics_single_pass(self.clean, self.run_ts)

    @cached_property
    def revenue_by_country_all_activity(self) -> DataFrame:
        return gold.revenue_by_country_all_activity(self.clean, self.run_ts)
