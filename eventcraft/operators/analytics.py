"""Product analytics reports over the star schema and silver tables.

Activity by product, country/device and hour; sessions and cart
abandonment; new users, weekly retention cohorts; top products per
category; buyer summaries; catalog comparisons and rejection breakdowns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.functions import exact_mean, safe_ratio, week_start
from eventcraft.operators.marts import CATALOG_COLUMNS
from eventcraft.operators.validation import REJECTION_REASONS

_REVENUE = "decimal(20,2)"


def _purchase_revenue(is_purchase, price="price"):
    return F.coalesce(F.sum(F.when(is_purchase, F.col(price))), F.lit(0)).cast(_REVENUE)


def product_daily_activity(fact_events: DataFrame) -> DataFrame:
    """Per event date and product: views, cart adds, purchases, buyers and revenue."""
    t = F.col("event_type")
    is_purchase = t == "purchase"
    return (
        fact_events.where(F.col("product_id").isNotNull())
        .groupBy("event_date", "product_id")
        .agg(
            F.count_if(t == "view_product").alias("views"),
            F.count_if(t == "add_to_cart").alias("cart_adds"),
            F.count_if(is_purchase).alias("purchases"),
            F.countDistinct(F.when(is_purchase, F.col("user_id"))).alias("buyers"),
            _purchase_revenue(is_purchase).alias("revenue"),
        )
    )


def country_device_daily(fact_events: DataFrame) -> DataFrame:
    """Per event date, country and device: events, distinct users and distinct sessions."""
    return fact_events.groupBy("event_date", "country", "device").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
    )


def hourly_activity(fact_events: DataFrame) -> DataFrame:
    """Per event date and hour of day: events, distinct users, purchases and revenue."""
    return (
        fact_events.withColumn("hour", F.hour("event_timestamp").cast("int"))
        .groupBy("event_date", "hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("users"),
            F.count_if(F.col("is_purchase")).alias("purchases"),
            _purchase_revenue(F.col("is_purchase")).alias("revenue"),
        )
    )


def session_summary(fact_events: DataFrame) -> DataFrame:
    """One row per session id: user, span, length in whole seconds, step counts and revenue."""
    t = F.col("event_type")
    is_purchase = t == "purchase"
    sessions = fact_events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.countDistinct("user_id").alias("user_count"),
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(t == "view_product").alias("views"),
        F.count_if(t == "add_to_cart").alias("cart_adds"),
        F.count_if(is_purchase).alias("purchases"),
        _purchase_revenue(is_purchase).alias("revenue"),
    )
    return sessions.select(
        "session_id", "user_id", "user_count", "started_at", "ended_at",
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")).cast("bigint").alias("duration_seconds"),
        "events", "views", "cart_adds", "purchases", "revenue",
    )


def cart_abandonment_daily(sessions: DataFrame) -> DataFrame:
    """Per session start date: sessions with a cart add, those without a purchase, and the rate."""
    daily = (
        sessions.where(F.col("cart_adds") > 0)
        .groupBy(F.to_date("started_at").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("cart_sessions"),
            F.count_if(F.col("purchases") == 0).alias("abandoned_sessions"),
        )
    )
    return daily.withColumn(
        "abandonment_rate", safe_ratio(F.col("abandoned_sessions"), F.col("cart_sessions"), 4)
    )


def daily_new_users(dim_users: DataFrame) -> DataFrame:
    """New users per first-seen date and the running total.

    The running sum is a window over the per-date counts, one row per
    calendar date, so its single ordered partition stays tiny.
    """
    daily = dim_users.groupBy("first_seen_date").agg(F.count(F.lit(1)).alias("new_users"))
    running = Window.orderBy("first_seen_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_users", F.sum("new_users").over(running).cast("bigint"))


def weekly_retention_cohorts(clean: DataFrame) -> DataFrame:
    """Users grouped by the Monday-based week of their first clean event, active per following week.

    Each user's active weeks are gathered as a set (bounded by the number of
    weeks in the data, not by the user's rows), so one aggregation gives both
    the cohort and the activity; the grid of offsets is zero-filled.
    """
    users = (
        clean.where(F.col("user_id").isNotNull())
        .select("user_id", week_start(F.col("event_date")).alias("week"))
        .groupBy("user_id")
        .agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    )
    activity = (
        users.select("cohort_week", F.explode("weeks").alias("week"))
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    last_week = clean.select(F.max(week_start(F.col("event_date")))).scalar()
    cohorts = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    grid = cohorts.select(
        "cohort_week", "cohort_users",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int"))).alias("week_offset"),
    )
    return grid.join(activity, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", "week_offset", "cohort_users",
        F.coalesce(F.col("active_users"), F.lit(0).cast("bigint")).alias("active_users"),
        (F.coalesce(F.col("active_users"), F.lit(0)) / F.col("cohort_users")).cast("double").alias("retention"),
    )


def top_products_by_category(fact_purchases: DataFrame, dim_products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by clean purchase revenue within each catalog category.

    Purchases are reduced to one row per product before the join; the
    rank filter lets Spark keep only ``top`` rows per category on each side
    of the shuffle, so a huge uncategorised group does not gather in one task.
    """
    revenue = fact_purchases.groupBy("product_id").agg(
        F.sum("purchase_amount").cast(_REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
    )
    categories = dim_products.select(
        "product_id", F.when(~F.col("missing_from_catalog"), F.col("category")).alias("category")
    )
    ranked = revenue.join(categories, "product_id", "left").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")).cast("int"),
    )
    return ranked.where(F.col("rank") <= top).select("category", "rank", "product_id", "revenue", "purchases")


def user_purchase_summary(fact_purchases: DataFrame) -> DataFrame:
    """Per buying user: purchases, revenue, first and last purchase, distinct products, average order value."""
    users = fact_purchases.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("purchase_amount").cast(_REVENUE).alias("revenue"),
        F.min("purchase_timestamp").alias("first_purchase_at"),
        F.max("purchase_timestamp").alias("last_purchase_at"),
        F.countDistinct("product_id").alias("distinct_products"),
    )
    return users.withColumn("avg_order_value", exact_mean(F.col("revenue"), F.col("purchases")))


def purchase_price_vs_catalog(fact_purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product with purchases: mean paid amount against the catalog base price.

    ``catalog`` has one row per product id (see ``marts.current_catalog``).
    """
    base = catalog.select("product_id", "base_price")
    priced = fact_purchases.select("product_id", "purchase_amount").join(base, "product_id")
    grouped = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("purchase_amount").alias("_paid"),
        F.first("base_price").alias("base_price"),
        F.count_if(F.col("purchase_amount") < F.col("base_price")).alias("below_base"),
    )
    mean_over_base = F.try_divide(
        F.col("_paid").cast("decimal(20,2)"),
        (F.col("purchases").cast("decimal(20,0)") * F.col("base_price")),
    )
    return grouped.select(
        "product_id", "purchases",
        exact_mean(F.col("_paid"), F.col("purchases")).alias("avg_paid"),
        "base_price",
        F.when(F.col("base_price") != 0, mean_over_base).cast("double").alias("paid_to_base"),
        "below_base",
    )


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason, largest first."""
    return (
        rejected.groupBy("rejection_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .orderBy(F.desc("rejected_rows"), "rejection_reason")
    )


def rejections_by_file(rejected: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rejected rows per source file and reason, with the file's bronze rows and the rejected share."""
    per_reason = rejected.groupBy("source_filename", "rejection_reason").agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )
    per_file = bronze.groupBy("source_filename").agg(F.count(F.lit(1)).alias("file_rows"))
    return per_reason.join(per_file, "source_filename").select(
        "source_filename", "rejection_reason", "rejected_rows", "file_rows",
        (F.col("rejected_rows") / F.col("file_rows")).cast("double").alias("reject_share"),
    )


def rejection_trend_daily(rejected: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rejected rows per load date and reason, and their share of the rows loaded that day.

    Every date with a load has a row for each reason, so a defect that stops shows as 0.
    """
    load_date = F.to_date("loaded_at").alias("load_date")
    per_reason = rejected.groupBy(load_date, "rejection_reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
    per_date = bronze.groupBy(load_date).agg(F.count(F.lit(1)).alias("loaded_rows"))
    reasons = F.explode(F.array(*map(F.lit, REJECTION_REASONS))).alias("rejection_reason")
    rejected_rows = F.coalesce("rejected_rows", F.lit(0).cast("bigint"))
    return per_date.select("*", reasons).join(per_reason, ["load_date", "rejection_reason"], "left").select(
        "load_date", "rejection_reason", rejected_rows.alias("rejected_rows"), "loaded_rows",
        (rejected_rows / F.col("loaded_rows")).alias("reject_share"),
    )


def catalog_loads(product_loads: DataFrame, products: DataFrame) -> DataFrame:
    """All catalog loads as one table: the earlier loads, then the current catalog as the newest load.

    Identical rows within one load collapse to one.
    """
    earlier = product_loads.select("load_id", *CATALOG_COLUMNS)
    newest_id = product_loads.select(F.coalesce(F.max("load_id"), F.lit(0)) + 1).scalar()
    current = products.select(newest_id.cast("bigint").alias("load_id"), *CATALOG_COLUMNS)
    return earlier.unionByName(current).distinct()


def catalog_changes_by_load(loads: DataFrame) -> DataFrame:
    """Per load after the first: products added, removed, changed and unchanged against the previous load."""
    order = loads.select("load_id").distinct().withColumn(
        "_seq", F.row_number().over(Window.orderBy("load_id"))
    )
    rows = loads.join(order, "load_id")
    attrs = CATALOG_COLUMNS[1:]
    cur = rows.select("_seq", "product_id", *(F.col(c).alias(f"cur_{c}") for c in attrs), F.lit(True).alias("_cur"))
    prev = rows.select((F.col("_seq") + 1).alias("_seq"), "product_id",
                       *(F.col(c).alias(f"prev_{c}") for c in attrs), F.lit(True).alias("_prev"))
    pairs = cur.join(prev, ["_seq", "product_id"], "full")
    both = F.col("_cur").isNotNull() & F.col("_prev").isNotNull()
    same = None
    for c in attrs:
        eq = F.col(f"cur_{c}").eqNullSafe(F.col(f"prev_{c}"))
        same = eq if same is None else same & eq
    newer = F.col("cur_catalog_updated_at") > F.col("prev_catalog_updated_at")
    last_seq = order.select(F.max("_seq")).scalar()
    per_load = (
        pairs.where((F.col("_seq") >= 2) & (F.col("_seq") <= last_seq))
        # A product with several rows in one load counts once, as changed if any of them differs.
        .groupBy("_seq", "product_id")
        .agg(
            F.bool_and(F.col("_prev").isNull()).alias("_added"),
            F.bool_and(F.col("_cur").isNull()).alias("_removed"),
            F.bool_or(both & ~same).alias("_changed"),
            F.bool_or(both & ~same & F.coalesce(newer, F.lit(False))).alias("_newer"),
        )
        .groupBy("_seq")
        .agg(
            F.count_if("_added").alias("added"),
            F.count_if("_removed").alias("removed"),
            F.count_if("_changed").alias("changed"),
            F.count_if(~F.col("_added") & ~F.col("_removed") & ~F.col("_changed")).alias("unchanged"),
            F.count_if("_newer").alias("newer_timestamp"),
        )
    )
    return per_load.join(order, "_seq").select(
        F.col("load_id").cast("bigint").alias("load_id"), "added", "removed", "changed", "unchanged", "newer_timestamp"
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Event dates whose total events or revenue differ between two builds of the daily metrics.

    A date missing on one side counts as 0 events and 0.00 revenue there.
    """
    zero = F.lit(0).cast("bigint")
    zero_revenue = F.lit(0).cast(_REVENUE)
    b = before.select("event_date", F.col("total_events").alias("events_before"),
                      F.col("total_revenue").alias("revenue_before"))
    a = after.select("event_date", F.col("total_events").alias("events_after"),
                     F.col("total_revenue").alias("revenue_after"))
    joined = b.join(a, "event_date", "full").select(
        "event_date",
        F.coalesce("events_before", zero).alias("events_before"),
        F.coalesce("events_after", zero).alias("events_after"),
        F.coalesce("revenue_before", zero_revenue).cast(_REVENUE).alias("revenue_before"),
        F.coalesce("revenue_after", zero_revenue).cast(_REVENUE).alias("revenue_after"),
    )
    return joined.where(
        (F.col("events_before") != F.col("events_after")) | (F.col("revenue_before") != F.col("revenue_after"))
    )
