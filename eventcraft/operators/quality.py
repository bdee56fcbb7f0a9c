"""Data-quality checks: each returns the violating rows (or counts); empty means passed.

Checks run after tables are published and read the published tables, so
they test what consumers see.  ``quality_report`` runs the whole declared
suite and returns one status row per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcraft.operators.ranking import repeated_keys
from eventcraft.operators.validation import (
    ACCEPTED_COUNTRIES,
    ACCEPTED_DEVICES,
    ACCEPTED_EVENT_TYPES,
    PRODUCT_EVENT_TYPES,
    REJECTION_REASONS,
)

REQUIRED_CLEAN_COLUMNS = ("event_id", "user_id", "session_id", "event_type", "event_timestamp", "event_date")
ACCEPTED_EVENT_VALUES = {
    "event_type": ACCEPTED_EVENT_TYPES,
    "country": ACCEPTED_COUNTRIES,
    "device": ACCEPTED_DEVICES,
}
PRICE_CHECK_COLUMNS = ("event_id", "event_type", "product_id", "price", "source_filename", "loaded_at")

# Freshness limits on the newest load, in hours.
WARN_AFTER_HOURS = 12
ERROR_AFTER_HOURS = 24


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULL count per column (one scan), in the given column order."""
    counts = df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in columns))
    stacked = counts.select(
        F.inline(F.array(*(
            F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
            for i, c in enumerate(columns)
        )))
    )
    return stacked.orderBy("_pos").select(
        "column_name", "null_rows", (F.col("null_rows") == 0).alias("passed")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, accepted: Mapping[str, Sequence[str]] = ACCEPTED_EVENT_VALUES) -> DataFrame:
    """Non-NULL values outside each column's accepted list, with row counts (one scan for all columns)."""
    columns = list(accepted)
    pairs = df.select(*columns).unpivot([], columns, "column_name", "value")
    outside = None
    for column, values in accepted.items():
        cond = (F.col("column_name") == column) & ~F.col("value").isin(*values)
        outside = cond if outside is None else outside | cond
    return (
        pairs.where(F.col("value").isNotNull() & outside)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def count_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """One-row count of non-NULL child keys with no parent (a left anti join)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    orphans = child.where(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("_parent_key"), "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))


def check_relationships(relationships: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Orphan counts for foreign keys given as (child_table, child_df, child_col, parent_table, parent_df, parent_col)."""
    parts = [
        count_orphans(child, ccol, parent, pcol).select(
            F.lit(f"{cname}.{ccol}->{pname}.{pcol}").alias("relationship"), "orphan_rows"
        )
        for cname, child, ccol, pname, parent, pcol in relationships
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def _price_rows(df: DataFrame, cond: Column) -> DataFrame:
    return df.where(cond).select(*PRICE_CHECK_COLUMNS)


def purchase_without_price(df: DataFrame) -> Column:
    return (F.col("event_type") == "purchase") & F.col("price").isNull()


def purchase_price_not_positive(df: DataFrame) -> Column:
    return (F.col("event_type") == "purchase") & F.col("price").isNotNull() & (F.col("price") <= 0)


def non_purchase_with_price(df: DataFrame) -> Column:
    return F.col("event_type").isNotNull() & (F.col("event_type") != "purchase") & F.col("price").isNotNull()


def product_event_without_product(df: DataFrame) -> Column:
    return F.col("event_type").isin(*PRODUCT_EVENT_TYPES) & F.col("product_id").isNull()


def check_purchase_has_price(events: DataFrame) -> DataFrame:
    """Purchases with a NULL price."""
    return _price_rows(events, purchase_without_price(events))


def check_purchase_price_positive(events: DataFrame) -> DataFrame:
    """Purchases whose price is zero or negative."""
    return _price_rows(events, purchase_price_not_positive(events))


def check_non_purchase_has_no_price(events: DataFrame) -> DataFrame:
    """Events other than purchases that carry a price."""
    return _price_rows(events, non_purchase_with_price(events))


def check_product_event_has_product(events: DataFrame) -> DataFrame:
    """View, cart or purchase events with no product."""
    return _price_rows(events, product_event_without_product(events))


def check_rejected_has_reason(rejected: DataFrame) -> DataFrame:
    """Rejected rows without a rejection reason."""
    return rejected.where(F.col("rejection_reason").isNull()).select(
        "event_id", "source_filename", "loaded_at", "rejection_reason"
    )


def source_freshness(
    raw: DataFrame,
    as_of: dt.datetime,
    column: str = "loaded_at",
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Age of the newest load graded pass / warn / error; an empty table is an error.

    Bounds are strict: exactly ``warn_after_hours`` still passes and exactly
    ``error_after_hours`` is still a warning.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    newest = raw.agg(F.max(column).alias("max_loaded_at"))
    age = (F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), as_of_col) / F.lit(1_000_000.0)).cast("double")
    status = (
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_seconds") > error_after_hours * 3600, "error")
        .when(F.col("age_seconds") > warn_after_hours * 3600, "warn")
        .otherwise("pass")
    )
    return (
        newest.select(as_of_col.alias("as_of"), "max_loaded_at", age.alias("age_seconds"))
        .withColumn("status", status)
    )


# ---------------------------------------------------------------- the declared suite

NOT_NULL = {
    "raw_events": ("raw_event",),
    "silver_events_clean": REQUIRED_CLEAN_COLUMNS,
    "silver_events_rejected": ("rejection_reason",),
    "dim_users": ("user_id",),
    "dim_products": ("product_id", "missing_from_catalog"),
    "dim_dates": ("event_date",),
    "fact_events": ("event_id", "user_id", "event_date", "event_type"),
    "fact_purchases": ("purchase_event_id", "user_id", "product_id", "event_date", "purchase_amount"),
    "gold_daily_metrics": ("event_date", "total_events", "daily_active_users"),
    "gold_events_by_type_daily": ("event_date", "event_type", "event_count"),
    "gold_revenue_by_country_daily": ("event_date", "country"),
    "gold_conversion_funnel_daily": ("event_date",),
}
UNIQUE = {
    "silver_events_clean": "event_id",
    "dim_users": "user_id",
    "dim_products": "product_id",
    "dim_dates": "event_date",
    "fact_events": "event_id",
    "fact_purchases": "purchase_event_id",
    "gold_daily_metrics": "event_date",
    "gold_conversion_funnel_daily": "event_date",
}
# Tables with a row for each event, the largest ones.
EVENT_TABLES = ("silver_events_clean", "fact_events", "fact_purchases")
ACCEPTED = {
    "silver_events_clean": {
        "event_type": ACCEPTED_EVENT_TYPES,
        "country": ACCEPTED_COUNTRIES,
        "device": ACCEPTED_DEVICES,
    },
    "silver_events_rejected": {"rejection_reason": REJECTION_REASONS},
    "fact_events": {"event_type": ACCEPTED_EVENT_TYPES},
    "gold_events_by_type_daily": {"event_type": ACCEPTED_EVENT_TYPES},
    "gold_revenue_by_country_daily": {"country": ACCEPTED_COUNTRIES},
}
RELATIONSHIPS = (
    ("fact_events", "user_id", "dim_users", "user_id"),
    ("fact_events", "event_date", "dim_dates", "event_date"),
    ("fact_purchases", "user_id", "dim_users", "user_id"),
    ("fact_purchases", "product_id", "dim_products", "product_id"),
    ("fact_purchases", "event_date", "dim_dates", "event_date"),
)
ROW_TESTS = (
    ("assert_purchase_events_have_price", "silver_events_clean", purchase_without_price),
    ("assert_purchase_price_positive", "silver_events_clean", purchase_price_not_positive),
    ("assert_non_purchase_events_have_no_price", "silver_events_clean", non_purchase_with_price),
    ("assert_product_events_have_product_id", "silver_events_clean", product_event_without_product),
    ("assert_rejected_events_have_reason", "silver_events_rejected", lambda df: F.col("rejection_reason").isNull()),
)

_REPORT_COLUMNS = ("table_name", "check_name", "column_name", "failures")


def _row_checks(name: str, df: DataFrame) -> DataFrame | None:
    """Not-null, accepted-value and row tests of one table as one aggregate over one scan."""
    specs: list[tuple[str, str, Column]] = []
    for col in NOT_NULL.get(name, ()):
        specs.append(("not_null", col, F.col(col).isNull()))
    for col, values in ACCEPTED.get(name, {}).items():
        specs.append(("accepted_values", col, F.col(col).isNotNull() & ~F.col(col).isin(*values)))
    for test, table, cond in ROW_TESTS:
        if table == name:
            specs.append((test, None, cond(df)))
    if not specs:
        return None
    counts = df.agg(*(F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(specs)))
    rows = F.array(*(
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.lit(col).cast("string").alias("column_name"),
            F.col(f"c{i}").alias("failures"),
        )
        for i, (check, col, _) in enumerate(specs)
    ))
    return counts.select(F.inline(rows))


def _possible_repeats(name: str, df: DataFrame, column: str) -> DataFrame:
    """The rows of an event table whose id may repeat, found by hash so that the ids are not shuffled; other tables whole."""
    if name not in EVENT_TABLES:
        return df
    hashed = df.select(column, F.xxhash64(column).alias("_hash"))
    return hashed.join(repeated_keys(df, column), "_hash", "left_semi")


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every declared check over the given tables; one row per check with failures and status.

    Row-level checks of a table share one scan; uniqueness is a grouped
    count and relationships are anti joins.  ``failures`` is the number of
    violating rows (for uniqueness: of values that repeat).
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        part = _row_checks(name, df)
        if part is not None:
            parts.append(part)
    for name, col in UNIQUE.items():
        if name in tables:
            dupes = check_unique(_possible_repeats(name, tables[name], col), col).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dupes.select(
                F.lit(name).alias("table_name"), F.lit("unique").alias("check_name"),
                F.lit(col).alias("column_name"), "failures",
            ))
    for child, ccol, parent, pcol in RELATIONSHIPS:
        if child in tables and parent in tables:
            orphans = count_orphans(tables[child], ccol, tables[parent], pcol)
            parts.append(orphans.select(
                F.lit(child).alias("table_name"), F.lit(f"relationships:{parent}.{pcol}").alias("check_name"),
                F.lit(ccol).alias("column_name"), F.col("orphan_rows").alias("failures"),
            ))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(
        *_REPORT_COLUMNS,
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
