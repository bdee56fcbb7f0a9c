"""eventcraft: a Spark-native ELT engine for product analytics events.

Raw JSON event lines are landed into a raw table, typed into bronze rows,
validated and de-duplicated into clean and rejected silver tables, modelled
into a star schema (facts and dimensions) and rolled up into daily reports.
Catalog history, profiling, data-quality checks and streaming variants of the
hot paths round it off.  Every transform is a function from DataFrames to a
DataFrame; only ``sources`` and ``plans`` touch storage.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
