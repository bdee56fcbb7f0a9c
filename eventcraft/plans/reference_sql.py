"""Reference SQL (DuckDB dialect) stating what the named queries return.

It is a second, independent formulation of the pipeline used by the tests:
the input tables are registered as views under their own names, each query
below is run, and its rows are compared with the Spark query of the same
name.  Ratios are rounded half up with integer arithmetic, because DuckDB
divides decimals as doubles.
"""

from __future__ import annotations

# Build time stamped by the named queries (see eventcraft.plans.queries.DEFAULT_RUN_TS).
RUN_TS = "TIMESTAMP '2026-01-22 08:00:00'"
# Boundary between "already built" and "new" raw loads (queries.DEFAULT_SPLIT).
SPLIT = "TIMESTAMP '2026-01-01 00:00:00'"

_TS_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_DECIMAL_TEXT = r"-?[0-9]+(\.[0-9]+)?"


def ratio(num: str, den: str, scale: int) -> str:
    """round(num / den, scale) half up, NULL when den is 0; num * 10**scale must be a whole number >= 0."""
    a = f"CAST(({num}) * {10 ** scale} AS HUGEINT)"
    b = f"CAST(({den}) AS HUGEINT)"
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"CAST(CASE WHEN {b} = 0 THEN NULL ELSE CAST((2 * {a} + {b}) // (2 * {b}) AS DECIMAL(38,0)) "
        f"* CAST({unit} AS DECIMAL({scale + 1},{scale})) END AS DECIMAL(20,{scale}))"
    )


def bronze_from(source: str) -> str:
    """CTEs typing raw rows of ``source`` into a relation named ``bronze``."""
    fields = ",\n    ".join(
        f"json_extract_string(j, '$.{f}') AS {f}"
        for f in ("event_id", "user_id", "session_id", "event_type", "country", "device", "product_id")
    )
    return f"""
payload AS (
  SELECT CASE WHEN json_valid(raw_event) THEN raw_event END AS j, source_filename, loaded_at FROM {source}
),
fields AS (
  SELECT {fields}, j,
    json_extract_string(j, '$.event_timestamp') AS ts_text,
    json_extract_string(j, '$.price') AS price_text,
    source_filename, loaded_at
  FROM payload
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '{_TS_TEXT}') THEN TRY_CAST(replace(ts_text, 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(price_text, '{_DECIMAL_TEXT}') THEN TRY_CAST(price_text AS DECIMAL(10,2)) END AS p
  FROM fields
),
bronze AS (
  SELECT event_id, user_id, session_id, event_type, ts AS event_timestamp, CAST(ts AS DATE) AS event_date,
    country, device, product_id, p AS price, source_filename, loaded_at, {RUN_TS} AS bronze_created_at
  FROM typed
)"""


BRONZE_COLUMNS = (
    "event_id, user_id, session_id, event_type, event_timestamp, event_date, country, device, product_id, "
    "price, source_filename, loaded_at, bronze_created_at"
)

_RANK_ORDER = (
    "loaded_at DESC NULLS LAST, event_timestamp DESC NULLS LAST, source_filename ASC NULLS LAST, "
    "user_id ASC NULLS LAST, session_id ASC NULLS LAST, event_type ASC NULLS LAST, country ASC NULLS LAST, "
    "device ASC NULLS LAST, product_id ASC NULLS LAST, price ASC NULLS LAST"
)

ROW_RULES = """
    WHEN event_id IS NULL THEN 'missing_event_id'
    WHEN user_id IS NULL THEN 'missing_user_id'
    WHEN session_id IS NULL THEN 'missing_session_id'
    WHEN event_type IS NULL THEN 'missing_event_type'
    WHEN event_timestamp IS NULL THEN 'missing_event_timestamp'
    WHEN event_type NOT IN ('view_product', 'add_to_cart', 'purchase', 'login', 'logout', 'search') THEN 'invalid_event_type'
    WHEN device NOT IN ('ios', 'android', 'web') THEN 'invalid_device'
    WHEN country NOT IN ('IL', 'US', 'GB', 'DE', 'FR', 'ES') THEN 'invalid_country'
    WHEN event_type = 'purchase' AND price IS NULL THEN 'purchase_missing_price'
    WHEN event_type = 'purchase' AND price <= 0 THEN 'purchase_invalid_price'
    WHEN event_type IN ('view_product', 'add_to_cart', 'purchase') AND product_id IS NULL THEN 'product_event_missing_product_id'"""


def silver_from(bronze: str = "bronze") -> str:
    """CTEs ranked, validated, clean, rejected, fact_events, fact_purchases over ``bronze``."""
    return f"""
ranked AS (
  SELECT {BRONZE_COLUMNS}, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY {_RANK_ORDER}) AS row_num FROM {bronze}
),
validated AS (
  SELECT *, CASE {ROW_RULES}
    WHEN row_num > 1 THEN 'duplicate_event_id' END AS rejection_reason
  FROM ranked
),
clean AS (
  SELECT event_id, user_id, session_id, event_type, event_timestamp, event_date, country, device, product_id,
    CASE WHEN event_type = 'purchase' THEN price END AS price, source_filename, loaded_at, bronze_created_at,
    {RUN_TS} AS silver_created_at
  FROM validated WHERE rejection_reason IS NULL
),
rejected AS (
  SELECT {BRONZE_COLUMNS}, row_num, rejection_reason, {RUN_TS} AS rejected_at
  FROM validated WHERE rejection_reason IS NOT NULL
),
fact_events AS (
  SELECT event_id, user_id, session_id, product_id, event_date, event_timestamp, event_type, country, device,
    coalesce(event_type = 'purchase', false) AS is_purchase,
    coalesce(event_type = 'view_product', false) AS is_product_view,
    coalesce(event_type = 'add_to_cart', false) AS is_add_to_cart,
    price, source_filename, loaded_at, silver_created_at, {RUN_TS} AS fact_created_at
  FROM clean
),
fact_purchases AS (
  SELECT event_id AS purchase_event_id, user_id, session_id, product_id, event_date,
    event_timestamp AS purchase_timestamp, country, device, price AS purchase_amount, source_filename, loaded_at,
    silver_created_at, {RUN_TS} AS fact_created_at
  FROM clean WHERE event_type = 'purchase'
)"""


def _with(body: str, *ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


def _pipeline(body: str, source: str = "raw_events") -> str:
    return _with(body, bronze_from(source), silver_from())


CATALOG = """
catalog AS (
  SELECT product_id, product_name, category, brand, base_price, is_active, catalog_updated_at FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY catalog_updated_at DESC NULLS LAST,
    product_name NULLS LAST, category NULLS LAST, brand NULLS LAST, base_price NULLS LAST, is_active NULLS LAST) = 1
)"""

GOLD_DAILY = f"""
daily AS (
  SELECT event_date, count(*) AS total_events, count(DISTINCT user_id) AS daily_active_users,
    count(DISTINCT session_id) AS total_sessions,
    count(*) FILTER (WHERE event_type = 'view_product') AS product_views,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_events,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events
  FROM fact_events GROUP BY event_date
),
daily_purchases AS (
  SELECT event_date, count(*) AS n, sum(purchase_amount) AS revenue FROM fact_purchases GROUP BY event_date
),
gold_daily_metrics AS (
  SELECT d.event_date, CAST(total_events AS BIGINT) AS total_events,
    CAST(daily_active_users AS BIGINT) AS daily_active_users, CAST(total_sessions AS BIGINT) AS total_sessions,
    CAST(product_views AS BIGINT) AS product_views, CAST(add_to_cart_events AS BIGINT) AS add_to_cart_events,
    CAST(purchase_events AS BIGINT) AS purchase_events,
    CAST(coalesce(n, 0) AS BIGINT) AS purchase_transactions,
    CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS total_revenue,
    {ratio("coalesce(revenue, 0)", "coalesce(n, 0)", 2)} AS avg_order_value,
    {ratio("coalesce(n, 0)", "total_sessions", 4)} AS purchase_events_per_session,
    {RUN_TS} AS gold_created_at
  FROM daily d LEFT JOIN daily_purchases p ON d.event_date = p.event_date
)"""


def single_pass(clean: str = "clean") -> str:
    return f"""
sp AS (
  SELECT event_date, count(*) AS total_events, count(DISTINCT user_id) AS daily_active_users,
    count(DISTINCT session_id) AS total_sessions,
    count(*) FILTER (WHERE event_type = 'view_product') AS product_views,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_events,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events,
    coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
  FROM {clean} GROUP BY event_date
),
daily_metrics_single_pass AS (
  SELECT event_date, CAST(total_events AS BIGINT) AS total_events,
    CAST(daily_active_users AS BIGINT) AS daily_active_users, CAST(total_sessions AS BIGINT) AS total_sessions,
    CAST(product_views AS BIGINT) AS product_views, CAST(add_to_cart_events AS BIGINT) AS add_to_cart_events,
    CAST(purchase_events AS BIGINT) AS purchase_events, CAST(revenue AS DECIMAL(20,2)) AS total_revenue,
    {ratio("revenue", "purchase_events", 2)} AS avg_order_value,
    {ratio("purchase_events", "total_sessions", 4)} AS purchase_events_per_session,
    {RUN_TS} AS gold_created_at
  FROM sp
)"""


FLAGS = """
user_daily_flags AS (
  SELECT event_date, user_id,
    CAST(max(CASE WHEN is_product_view THEN 1 ELSE 0 END) AS INTEGER) AS viewed_product,
    CAST(max(CASE WHEN is_add_to_cart THEN 1 ELSE 0 END) AS INTEGER) AS added_to_cart,
    CAST(max(CASE WHEN is_purchase THEN 1 ELSE 0 END) AS INTEGER) AS purchased
  FROM fact_events GROUP BY event_date, user_id
)"""


def _funnel_rates() -> str:
    return (
        f"{ratio('users_added_to_cart', 'users_viewed_product', 4)} AS view_to_cart_rate, "
        f"{ratio('users_purchased', 'users_added_to_cart', 4)} AS cart_to_purchase_rate, "
        f"{ratio('users_purchased', 'users_viewed_product', 4)} AS view_to_purchase_rate"
    )


_FUNNEL_COUNTS = (
    "CAST(count(*) AS BIGINT) AS active_users, CAST(sum(viewed_product) AS BIGINT) AS users_viewed_product, "
    "CAST(sum(added_to_cart) AS BIGINT) AS users_added_to_cart, CAST(sum(purchased) AS BIGINT) AS users_purchased"
)


def _funnel_by(attribute: str) -> str:
    return f"""
,flags AS (
  SELECT event_date, {attribute}, user_id, max(CASE WHEN is_product_view THEN 1 ELSE 0 END) AS viewed_product,
    max(CASE WHEN is_add_to_cart THEN 1 ELSE 0 END) AS added_to_cart,
    max(CASE WHEN is_purchase THEN 1 ELSE 0 END) AS purchased
  FROM fact_events GROUP BY ALL
),
f AS (SELECT event_date, {attribute}, {_FUNNEL_COUNTS} FROM flags GROUP BY event_date, {attribute})
SELECT event_date, {attribute}, active_users, users_viewed_product, users_added_to_cart, users_purchased,
  {_funnel_rates()} FROM f"""


REJECTION_TREND = """
SELECT load_date, rejection_reason, count(r.reason) AS rejected_rows, loaded_rows, count(r.reason) / loaded_rows AS reject_share
FROM (SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS loaded_rows FROM bronze GROUP BY ALL) d
CROSS JOIN (SELECT unnest(['missing_event_id', 'missing_user_id', 'missing_session_id', 'missing_event_type',
  'missing_event_timestamp', 'invalid_event_type', 'invalid_device', 'invalid_country', 'purchase_missing_price',
  'purchase_invalid_price', 'product_event_missing_product_id', 'duplicate_event_id']) AS rejection_reason) x
LEFT JOIN (SELECT CAST(loaded_at AS DATE) AS day, rejection_reason AS reason FROM rejected) r
  ON r.day = load_date AND r.reason = rejection_reason
GROUP BY load_date, rejection_reason, loaded_rows"""

PURCHASES_AS_OF = """
SELECT f.purchase_event_id, f.user_id, f.product_id, f.event_date, f.purchase_timestamp, f.purchase_amount,
  s.product_name, s.category, s.brand, s.base_price, s.is_active, s.valid_from, s.valid_to
FROM fact_purchases f ASOF LEFT JOIN products_snapshot s
  ON f.product_id = s.product_id AND f.purchase_timestamp >= s.valid_from"""

CAMPAIGN_REVENUE = f"""
,touches AS (
  SELECT user_id, touched_at, max(campaign) AS campaign FROM (
    SELECT json_extract_string(raw_event, '$.user_id') AS user_id, json_extract_string(raw_event, '$.props.campaign') AS campaign,
      CASE WHEN regexp_full_match(json_extract_string(raw_event, '$.event_timestamp'), '{_TS_TEXT}')
        THEN TRY_CAST(replace(json_extract_string(raw_event, '$.event_timestamp'), 'T', ' ') AS TIMESTAMP) END AS touched_at
    FROM (SELECT CASE WHEN json_valid(raw_event) THEN raw_event END AS raw_event FROM raw_events)
    WHERE json_type(raw_event, '$.props.campaign') = 'VARCHAR')
  WHERE user_id IS NOT NULL AND touched_at IS NOT NULL GROUP BY user_id, touched_at
)
SELECT t.campaign, count(*) AS purchases, count(DISTINCT f.user_id) AS buyers,
  CAST(sum(f.purchase_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_purchases f ASOF LEFT JOIN touches t ON f.user_id = t.user_id AND f.purchase_timestamp >= t.touched_at
GROUP BY t.campaign"""

BOUGHT_TOGETHER = """
,bought AS (SELECT DISTINCT user_id, product_id FROM fact_purchases),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both, x.n AS buyers_a, y.n AS buyers_b,
  count(*) * (SELECT count(DISTINCT user_id) FROM bought) / CAST(x.n * y.n AS DOUBLE) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id, x.n, y.n"""

RECOVERED = f"""
,repaired AS (
  SELECT * REPLACE (lower(trim(event_type, ' ')) AS event_type, lower(trim(device, ' ')) AS device,
    upper(trim(country, ' ')) AS country) FROM rejected
),
sound AS (
  SELECT * FROM repaired WHERE CASE {ROW_RULES} END IS NULL AND event_id NOT IN (SELECT event_id FROM clean)
)
SELECT event_id, user_id, session_id, event_type, event_timestamp, event_date, country, device, product_id,
  CASE WHEN event_type = 'purchase' THEN price END AS price, source_filename, loaded_at, rejection_reason
FROM sound QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY row_num) = 1"""

DIM_USERS = f"""
latest AS (
  SELECT user_id, event_id, event_timestamp, country, device FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
    FROM clean WHERE user_id IS NOT NULL) WHERE rn = 1
),
dim_users AS (
  SELECT c.user_id, l.country AS latest_country, l.device AS latest_device,
    min(c.event_timestamp) AS first_seen_at, max(c.event_timestamp) AS last_seen_at,
    min(c.event_date) AS first_seen_date, max(c.event_date) AS last_seen_date,
    CAST(count(*) AS BIGINT) AS total_events, CAST(count(DISTINCT c.session_id) AS BIGINT) AS total_sessions,
    CAST(count(DISTINCT c.country) AS BIGINT) AS countries_count,
    CAST(count(DISTINCT c.device) AS BIGINT) AS devices_count, {RUN_TS} AS dim_created_at
  FROM clean c JOIN latest l ON c.user_id = l.user_id
  GROUP BY c.user_id, l.country, l.device
)"""

DIM_PRODUCTS = f"""
activity AS (
  SELECT product_id, min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at,
    min(event_date) AS first_seen_date, max(event_date) AS last_seen_date, count(*) AS total_product_events,
    count(*) FILTER (WHERE event_type = 'view_product') AS view_events,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_events,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events,
    sum(price) FILTER (WHERE event_type = 'purchase') AS price_sum,
    count(price) FILTER (WHERE event_type = 'purchase') AS price_n
  FROM clean WHERE product_id IS NOT NULL GROUP BY product_id
),
dim_products AS (
  SELECT coalesce(a.product_id, c.product_id) AS product_id,
    CAST(round(TRY_CAST(replace(coalesce(a.product_id, c.product_id), 'product_', '') AS DECIMAL(38,6)), 0) AS BIGINT) AS product_number,
    c.product_name, c.category, c.brand, c.base_price, c.is_active,
    a.first_seen_at, a.last_seen_at, a.first_seen_date, a.last_seen_date,
    CAST(coalesce(a.total_product_events, 0) AS BIGINT) AS total_product_events,
    CAST(coalesce(a.view_events, 0) AS BIGINT) AS view_events,
    CAST(coalesce(a.add_to_cart_events, 0) AS BIGINT) AS add_to_cart_events,
    CAST(coalesce(a.purchase_events, 0) AS BIGINT) AS purchase_events,
    {ratio("a.price_sum", "a.price_n", 2)} AS avg_purchase_price,
    c.catalog_updated_at, c.product_id IS NULL AS missing_from_catalog, {RUN_TS} AS dim_created_at
  FROM activity a FULL OUTER JOIN catalog c ON a.product_id = c.product_id
)"""

DIM_DATES = f"""
dim_dates AS (
  SELECT event_date, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
    CAST(day(event_date) AS INTEGER) AS day_of_month, CAST(dayofweek(event_date) AS INTEGER) AS day_of_week,
    CAST(weekofyear(event_date) AS INTEGER) AS week_of_year, CAST(quarter(event_date) AS INTEGER) AS quarter,
    dayofweek(event_date) IN (0, 6) AS is_weekend, {RUN_TS} AS dim_created_at
  FROM (SELECT DISTINCT event_date FROM clean WHERE event_date IS NOT NULL)
)"""

SESSIONS = """
session_summary AS (
  SELECT session_id, min(user_id) AS user_id, CAST(count(DISTINCT user_id) AS BIGINT) AS user_count,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    CAST(epoch_us(max(event_timestamp) - min(event_timestamp)) // 1000000 AS BIGINT) AS duration_seconds,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(*) FILTER (WHERE event_type = 'view_product') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_adds,
    CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
    CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS revenue
  FROM fact_events GROUP BY session_id
)"""

_PRICE_CHECK_COLUMNS = "event_id, event_type, product_id, price, source_filename, loaded_at"

LOADS = """
loads AS (
  SELECT DISTINCT load_id, product_id, product_name, category, brand, base_price, is_active, catalog_updated_at
  FROM (
    SELECT load_id, product_id, product_name, category, brand, base_price, is_active, catalog_updated_at FROM product_loads
    UNION ALL
    SELECT (SELECT coalesce(max(load_id), 0) + 1 FROM product_loads), product_id, product_name, category, brand,
      base_price, is_active, catalog_updated_at FROM products)
)"""

SNAPSHOT = """
accepted AS (
  SELECT * FROM (
    SELECT *, max(catalog_updated_at) OVER (PARTITION BY product_id ORDER BY load_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM loads)
  WHERE prior IS NULL OR catalog_updated_at > prior
),
products_snapshot AS (
  SELECT product_id, product_name, category, brand, base_price, is_active, catalog_updated_at,
    catalog_updated_at AS valid_from,
    lead(catalog_updated_at) OVER (PARTITION BY product_id ORDER BY load_id) AS valid_to,
    catalog_updated_at AS updated_at,
    md5(product_id || '|' || strftime(catalog_updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id
  FROM accepted
)"""


def reference_sql() -> dict[str, str]:
    """DuckDB SQL per query name, over views named after the input tables."""
    p = _pipeline
    sql = {
        "build_bronze_full": _with(f"SELECT {BRONZE_COLUMNS} FROM bronze", bronze_from("raw_events")),
        "rank_duplicates": p("SELECT * FROM ranked"),
        "validate_events": p("SELECT * FROM validated"),
        "silver_events_clean": p("SELECT * FROM clean"),
        "silver_events_rejected": p("SELECT * FROM rejected"),
        "fact_events": p("SELECT * FROM fact_events"),
        "fact_purchases": p("SELECT * FROM fact_purchases"),
        "rejection_summary": p(
            "SELECT rejection_reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM rejected "
            "GROUP BY rejection_reason ORDER BY rejected_rows DESC, rejection_reason"),
        "rejections_by_file": p(
            "SELECT r.source_filename, r.rejection_reason, CAST(r.n AS BIGINT) AS rejected_rows, "
            "CAST(f.n AS BIGINT) AS file_rows, CAST(r.n AS DOUBLE) / f.n AS reject_share FROM "
            "(SELECT source_filename, rejection_reason, count(*) AS n FROM rejected GROUP BY ALL) r JOIN "
            "(SELECT source_filename, count(*) AS n FROM bronze GROUP BY ALL) f USING (source_filename)"),
        "rejection_trend_daily": p(REJECTION_TREND),
        "recover_rejected_events": p(RECOVERED),
        "revenue_by_campaign": p(CAMPAIGN_REVENUE),
        "products_bought_together": p(BOUGHT_TOGETHER),
        "latest_user_event": p(
            "SELECT user_id, event_id, event_timestamp, country, device FROM ("
            "SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_timestamp DESC, event_id DESC) AS rn "
            "FROM clean WHERE user_id IS NOT NULL) WHERE rn = 1"),
        "dim_users": p("," + DIM_USERS + "\nSELECT * FROM dim_users") ,
        "dim_dates": p("," + DIM_DATES + "\nSELECT * FROM dim_dates"),
        "dim_products": p("," + CATALOG + "," + DIM_PRODUCTS + "\nSELECT * FROM dim_products"),
        "gold_daily_metrics": p("," + GOLD_DAILY + "\nSELECT * FROM gold_daily_metrics"),
        "gold_events_by_type_daily": p(
            f"SELECT event_date, event_type, CAST(count(*) AS BIGINT) AS event_count, "
            f"CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users, {RUN_TS} AS gold_created_at "
            "FROM fact_events GROUP BY event_date, event_type"),
        "gold_revenue_by_country_daily": p(
            f"SELECT event_date, country, CAST(count(*) AS BIGINT) AS purchase_events, "
            f"CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS total_revenue, "
            f"CAST(count(DISTINCT user_id) AS BIGINT) AS purchasing_users, "
            f"{ratio('sum(purchase_amount)', 'count(DISTINCT user_id)', 2)} AS revenue_per_purchasing_user, "
            f"{RUN_TS} AS gold_created_at FROM fact_purchases GROUP BY event_date, country"),
        "user_daily_flags": p("," + FLAGS + "\nSELECT * FROM user_daily_flags"),
        "gold_conversion_funnel_daily": p(
            "," + FLAGS + f",\nf AS (SELECT event_date, {_FUNNEL_COUNTS} FROM user_daily_flags GROUP BY event_date)\n"
            f"SELECT event_date, active_users, users_viewed_product, users_added_to_cart, users_purchased, "
            f"{_funnel_rates()}, {RUN_TS} AS gold_created_at FROM f"),
        "funnel_by_country_daily": p(_funnel_by("country")),
        "funnel_by_device_daily": p(_funnel_by("device")),
        "daily_metrics_single_pass": p("," + single_pass() + "\nSELECT * FROM daily_metrics_single_pass"),
        "revenue_by_country_all_activity": p(
            ",\nrc AS (SELECT event_date, country, count(*) FILTER (WHERE event_type = 'purchase') AS n, "
            "coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS revenue, "
            "count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers FROM clean GROUP BY ALL)\n"
            "SELECT event_date, country, CAST(n AS BIGINT) AS purchase_events, "
            "CAST(revenue AS DECIMAL(20,2)) AS total_revenue, CAST(buyers AS BIGINT) AS purchasing_users, "
            f"{ratio('revenue', 'buyers', 2)} AS revenue_per_purchasing_user, {RUN_TS} AS gold_created_at FROM rc"),
        "layer_row_counts": p(
            "," + GOLD_DAILY + "\nSELECT (SELECT count(*) FROM bronze)::BIGINT AS bronze_rows, "
            "(SELECT count(*) FROM clean)::BIGINT AS clean_rows, (SELECT count(*) FROM rejected)::BIGINT AS rejected_rows, "
            "(SELECT count(*) FROM fact_events)::BIGINT AS fact_event_rows, "
            "(SELECT count(*) FROM fact_purchases)::BIGINT AS fact_purchase_rows, "
            "(SELECT count(*) FROM gold_daily_metrics)::BIGINT AS daily_metric_rows"),
        "product_daily_activity": p(
            "SELECT event_date, product_id, "
            "CAST(count(*) FILTER (WHERE event_type = 'view_product') AS BIGINT) AS views, "
            "CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_adds, "
            "CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases, "
            "CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buyers, "
            "CAST(coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS revenue "
            "FROM fact_events WHERE product_id IS NOT NULL GROUP BY event_date, product_id"),
        "country_device_daily": p(
            "SELECT event_date, country, device, CAST(count(*) AS BIGINT) AS events, "
            "CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions "
            "FROM fact_events GROUP BY event_date, country, device"),
        "hourly_activity": p(
            "SELECT event_date, CAST(hour(event_timestamp) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS events, "
            "CAST(count(DISTINCT user_id) AS BIGINT) AS users, "
            "CAST(count(*) FILTER (WHERE is_purchase) AS BIGINT) AS purchases, "
            "CAST(coalesce(sum(price) FILTER (WHERE is_purchase), 0) AS DECIMAL(20,2)) AS revenue "
            "FROM fact_events GROUP BY ALL"),
        "session_summary": p("," + SESSIONS + "\nSELECT * FROM session_summary"),
        "cart_abandonment_daily": p(
            "," + SESSIONS + ",\nca AS (SELECT CAST(started_at AS DATE) AS session_date, count(*) AS cart_sessions, "
            "count(*) FILTER (WHERE purchases = 0) AS abandoned FROM session_summary WHERE cart_adds > 0 GROUP BY 1)\n"
            "SELECT session_date, CAST(cart_sessions AS BIGINT) AS cart_sessions, "
            "CAST(abandoned AS BIGINT) AS abandoned_sessions, "
            f"{ratio('abandoned', 'cart_sessions', 4)} AS abandonment_rate FROM ca"),
        "daily_new_users": p(
            "," + DIM_USERS + ",\nnu AS (SELECT first_seen_date, count(*) AS n FROM dim_users GROUP BY 1)\n"
            "SELECT first_seen_date, CAST(n AS BIGINT) AS new_users, "
            "CAST(sum(n) OVER (ORDER BY first_seen_date) AS BIGINT) AS cumulative_users FROM nu"),
        "user_purchase_summary": p(
            "SELECT user_id, CAST(count(*) AS BIGINT) AS purchases, "
            "CAST(sum(purchase_amount) AS DECIMAL(20,2)) AS revenue, min(purchase_timestamp) AS first_purchase_at, "
            "max(purchase_timestamp) AS last_purchase_at, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products, "
            f"{ratio('sum(purchase_amount)', 'count(*)', 2)} AS avg_order_value FROM fact_purchases GROUP BY user_id"),
        "weekly_retention_cohorts": p(
            ",\nuw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM clean "
            "WHERE user_id IS NOT NULL),\n"
            "cohort AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),\n"
            "sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohort GROUP BY 1),\n"
            "lastw AS (SELECT max(week) AS w FROM uw),\n"
            "grid AS (SELECT cohort_week, cohort_users, CAST(o AS INTEGER) AS week_offset FROM sizes, lastw, "
            "range(0, CAST((w - cohort_week) / 7 AS BIGINT) + 1) t(o)),\n"
            "act AS (SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS n "
            "FROM uw JOIN cohort c USING (user_id) GROUP BY 1, 2)\n"
            "SELECT g.cohort_week, g.week_offset, CAST(g.cohort_users AS BIGINT) AS cohort_users, "
            "CAST(coalesce(a.n, 0) AS BIGINT) AS active_users, CAST(coalesce(a.n, 0) AS DOUBLE) / g.cohort_users AS retention "
            "FROM grid g LEFT JOIN act a USING (cohort_week, week_offset)"),
        "top_products_by_category": p(
            "," + CATALOG + ",\nrev AS (SELECT product_id, sum(purchase_amount) AS revenue, count(*) AS purchases "
            "FROM fact_purchases GROUP BY product_id),\n"
            "ranked_products AS (SELECT c.category, r.product_id, r.revenue, r.purchases, ROW_NUMBER() OVER ("
            "PARTITION BY c.category ORDER BY r.revenue DESC, r.product_id) AS rank FROM rev r "
            "LEFT JOIN catalog c USING (product_id))\n"
            "SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(20,2)) AS revenue, "
            "CAST(purchases AS BIGINT) AS purchases FROM ranked_products WHERE rank <= 5"),
        "purchase_price_vs_catalog": p(
            "," + CATALOG + ",\npp AS (SELECT f.product_id, count(*) AS n, sum(purchase_amount) AS paid, "
            "any_value(c.base_price) AS base_price, count(*) FILTER (WHERE purchase_amount < c.base_price) AS below "
            "FROM fact_purchases f JOIN catalog c USING (product_id) GROUP BY f.product_id)\n"
            f"SELECT product_id, CAST(n AS BIGINT) AS purchases, {ratio('paid', 'n', 2)} AS avg_paid, base_price, "
            "CASE WHEN base_price <> 0 THEN CAST(paid AS DOUBLE) / n / CAST(base_price AS DOUBLE) END AS paid_to_base, "
            "CAST(below AS BIGINT) AS below_base FROM pp"),
        "profile_totals": _with(
            "SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) "
            "AS missing_product_id, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS missing_price, "
            "CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) AS price_sum FROM bronze", bronze_from("raw_events")),
        "profile_value_counts": _with(
            "SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM ("
            "SELECT 'event_type' AS column_name, event_type AS value FROM bronze UNION ALL "
            "SELECT 'country', country FROM bronze UNION ALL SELECT 'device', device FROM bronze) "
            "GROUP BY ALL ORDER BY column_name, rows DESC, value ASC NULLS LAST", bronze_from("raw_events")),
        "hot_users": _with(
            "SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, "
            "CAST(n AS BIGINT) AS rows, CAST(n AS DOUBLE) / (SELECT count(*) FROM bronze) AS share FROM ("
            "SELECT user_id, count(*) AS n FROM bronze WHERE user_id IS NOT NULL GROUP BY user_id) "
            "ORDER BY n DESC, user_id LIMIT 20", bronze_from("raw_events")),
        "late_arrival_report": p(
            "SELECT CAST(CAST(loaded_at AS DATE) - event_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows, "
            "CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM clean) "
            "AS share FROM clean GROUP BY 1"),
        "load_audit": (
            "SELECT loaded_at, CAST(count(DISTINCT source_filename) AS BIGINT) AS file_count, "
            "CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT e) AS BIGINT) AS distinct_event_ids, "
            "CAST(count(*) FILTER (WHERE e IS NULL) AS BIGINT) AS rows_without_event_id FROM ("
            "SELECT loaded_at, source_filename, CASE WHEN json_valid(raw_event) THEN "
            "json_extract_string(raw_event, '$.event_id') END AS e FROM raw_events) GROUP BY loaded_at"),
        "check_not_null": _with(
            "SELECT column_name, CAST(n AS BIGINT) AS null_rows, n = 0 AS passed FROM (" + " UNION ALL ".join(
                f"SELECT {i} AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n FROM bronze"
                for i, c in enumerate(
                    ("event_id", "user_id", "session_id", "event_type", "event_timestamp", "event_date"))
            ) + ") ORDER BY pos", bronze_from("raw_events")),
        "check_unique": _with(
            "SELECT event_id, CAST(count(*) AS BIGINT) AS occurrences FROM bronze WHERE event_id IS NOT NULL "
            "GROUP BY event_id HAVING count(*) > 1", bronze_from("raw_events")),
        "check_accepted_values": _with(
            "SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM ("
            "SELECT 'event_type' AS column_name, event_type AS value FROM bronze WHERE event_type NOT IN "
            "('view_product', 'add_to_cart', 'purchase', 'login', 'logout', 'search') UNION ALL "
            "SELECT 'country', country FROM bronze WHERE country NOT IN ('IL', 'US', 'GB', 'DE', 'FR', 'ES') UNION ALL "
            "SELECT 'device', device FROM bronze WHERE device NOT IN ('ios', 'android', 'web')) GROUP BY ALL",
            bronze_from("raw_events")),
        "check_purchase_has_price": _with(
            f"SELECT {_PRICE_CHECK_COLUMNS} FROM bronze WHERE event_type = 'purchase' AND price IS NULL",
            bronze_from("raw_events")),
        "check_purchase_price_positive": _with(
            f"SELECT {_PRICE_CHECK_COLUMNS} FROM bronze WHERE event_type = 'purchase' AND price <= 0",
            bronze_from("raw_events")),
        "check_non_purchase_has_no_price": _with(
            f"SELECT {_PRICE_CHECK_COLUMNS} FROM bronze WHERE event_type <> 'purchase' AND price IS NOT NULL",
            bronze_from("raw_events")),
        "check_product_event_has_product": _with(
            f"SELECT {_PRICE_CHECK_COLUMNS} FROM bronze WHERE event_type IN ('view_product', 'add_to_cart', "
            "'purchase') AND product_id IS NULL", bronze_from("raw_events")),
        "check_rejected_has_reason": p(
            "SELECT event_id, source_filename, loaded_at, rejection_reason FROM rejected WHERE rejection_reason IS NULL"),
        "catalog_changes_by_load": _with(
            ",\nseqs AS (SELECT load_id, ROW_NUMBER() OVER (ORDER BY load_id) AS seq FROM (SELECT DISTINCT load_id FROM loads)),\n"
            "l AS (SELECT * FROM loads JOIN seqs USING (load_id)),\n"
            "pairs AS (SELECT coalesce(c.seq, p.seq + 1) AS seq, coalesce(c.product_id, p.product_id) AS pid, c.product_id IS NOT NULL AS cur, "
            "p.product_id IS NOT NULL AS prev, "
            "c.product_name IS NOT DISTINCT FROM p.product_name AND c.category IS NOT DISTINCT FROM p.category AND "
            "c.brand IS NOT DISTINCT FROM p.brand AND c.base_price IS NOT DISTINCT FROM p.base_price AND "
            "c.is_active IS NOT DISTINCT FROM p.is_active AND c.catalog_updated_at IS NOT DISTINCT FROM "
            "p.catalog_updated_at AS same, c.catalog_updated_at > p.catalog_updated_at AS newer "
            "FROM l c FULL OUTER JOIN l p ON c.seq = p.seq + 1 AND c.product_id = p.product_id),\n"
            "ids AS (SELECT seq, pid, bool_or(cur) AS cur, bool_or(prev) AS prev, "
            "bool_and(coalesce(same, false)) AS same, bool_or(NOT same AND coalesce(newer, false)) AS newer "
            "FROM pairs GROUP BY seq, pid)\n"
            "SELECT CAST(s.load_id AS BIGINT) AS load_id, "
            "CAST(count(*) FILTER (WHERE cur AND NOT prev) AS BIGINT) AS added, "
            "CAST(count(*) FILTER (WHERE prev AND NOT cur) AS BIGINT) AS removed, "
            "CAST(count(*) FILTER (WHERE cur AND prev AND NOT same) AS BIGINT) AS changed, "
            "CAST(count(*) FILTER (WHERE cur AND prev AND same) AS BIGINT) AS unchanged, "
            "CAST(count(*) FILTER (WHERE cur AND prev AND NOT same AND newer) AS BIGINT) AS newer_timestamp "
            "FROM ids JOIN seqs s USING (seq) WHERE seq >= 2 GROUP BY s.load_id", LOADS),
        "source_freshness": (
            "SELECT TIMESTAMP '2026-01-22 08:00:00' AS as_of, max(loaded_at) AS max_loaded_at, "
            "epoch_us(TIMESTAMP '2026-01-22 08:00:00' - max(loaded_at)) / 1e6 AS age_seconds, "
            "CASE WHEN max(loaded_at) IS NULL THEN 'error' "
            "WHEN epoch_us(TIMESTAMP '2026-01-22 08:00:00' - max(loaded_at)) > 24 * 3600 * 1e6 THEN 'error' "
            "WHEN epoch_us(TIMESTAMP '2026-01-22 08:00:00' - max(loaded_at)) > 12 * 3600 * 1e6 THEN 'warn' "
            "ELSE 'pass' END AS status FROM raw_events"),
    }
    sql.update(_incremental_sql())
    sql.update(_user_report_sql())
    sql.update(_change_sql())
    return sql


def _incremental_sql() -> dict[str, str]:
    """Split, merge and replay forms of bronze, and the reports that read them."""
    split_bronze = (
        bronze_from("raw_events")
        + f",\nold_rows AS (SELECT * FROM bronze WHERE loaded_at < {SPLIT}),\n"
        "bound AS (SELECT coalesce(max(loaded_at), TIMESTAMP '1900-01-01 00:00:00') AS m FROM old_rows),\n"
        "new_rows AS (SELECT * FROM bronze WHERE loaded_at > (SELECT m FROM bound))"
    )
    merge = (
        ",\nsrc_keys AS (SELECT DISTINCT event_id FROM new_rows WHERE event_id IS NOT NULL),\n"
        "tgt_keys AS (SELECT DISTINCT event_id FROM old_rows WHERE event_id IS NOT NULL),\n"
        f"best AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY {_RANK_ORDER}) "
        "AS rn FROM new_rows WHERE event_id IS NOT NULL) WHERE rn = 1),\n"
        f"merged AS (\n"
        f"  SELECT {BRONZE_COLUMNS} FROM old_rows WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM src_keys)\n"
        f"  UNION ALL SELECT b.* FROM old_rows o JOIN best b ON o.event_id = b.event_id\n"
        f"  UNION ALL SELECT {BRONZE_COLUMNS} FROM new_rows WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM tgt_keys)\n"
        ")"
    )
    replay = (
        bronze_from("raw_events")
        + ",\nspans AS (SELECT event_id, min(loaded_at) AS f, max(loaded_at) AS l FROM bronze WHERE event_id IS NOT NULL GROUP BY 1),\n"
        f"last_best AS (SELECT * EXCLUDE (rn) FROM (SELECT b.*, ROW_NUMBER() OVER (PARTITION BY b.event_id ORDER BY {_RANK_ORDER}) AS rn "
        "FROM bronze b JOIN spans s ON b.event_id = s.event_id AND b.loaded_at = s.l) WHERE rn = 1),\n"
        "replayed AS (\n"
        "  SELECT b.* FROM bronze b JOIN spans s ON b.event_id = s.event_id AND b.loaded_at = s.f WHERE s.f = s.l\n"
        "  UNION ALL SELECT lb.* FROM bronze b JOIN spans s ON b.event_id = s.event_id AND b.loaded_at = s.f "
        "JOIN last_best lb ON lb.event_id = b.event_id WHERE s.f < s.l\n"
        f"  UNION ALL SELECT {BRONZE_COLUMNS} FROM bronze WHERE event_id IS NULL\n"
        ")"
    )
    full_pipeline = _with("SELECT * FROM daily_metrics_single_pass", bronze_from("raw_events"), silver_from(), single_pass())
    before_after = (
        bronze_from("raw_events")
        + ",\nbefore_bronze AS (SELECT * FROM bronze WHERE loaded_at < " + SPLIT + ")"
    )
    before = silver_from("before_bronze").replace("ranked AS", "b_ranked AS").replace("FROM ranked", "FROM b_ranked") \
        .replace("validated AS", "b_validated AS").replace("FROM validated", "FROM b_validated") \
        .replace("clean AS", "b_clean AS").replace("rejected AS", "b_rejected AS") \
        .replace("fact_events AS", "b_fact_events AS").replace("fact_purchases AS", "b_fact_purchases AS") \
        .replace("FROM clean", "FROM b_clean")
    before_single = single_pass("b_clean").replace("sp AS", "b_sp AS").replace("FROM sp", "FROM b_sp") \
        .replace("daily_metrics_single_pass AS", "b_daily AS")
    restated = _with(
        "SELECT event_date, CAST(coalesce(b.total_events, 0) AS BIGINT) AS events_before, "
        "CAST(coalesce(a.total_events, 0) AS BIGINT) AS events_after, "
        "CAST(coalesce(b.total_revenue, 0) AS DECIMAL(20,2)) AS revenue_before, "
        "CAST(coalesce(a.total_revenue, 0) AS DECIMAL(20,2)) AS revenue_after "
        "FROM b_daily b FULL OUTER JOIN daily_metrics_single_pass a USING (event_date) "
        "WHERE coalesce(b.total_events, 0) <> coalesce(a.total_events, 0) "
        "OR coalesce(b.total_revenue, 0) <> coalesce(a.total_revenue, 0)",
        before_after, before, before_single, silver_from(), single_pass(),
    )
    return {
        "filter_new_loads": _with(f"SELECT {BRONZE_COLUMNS} FROM new_rows", split_bronze),
        "run_full_refresh": full_pipeline,
        "restated_days": restated,
    }


_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def _user_report_sql() -> dict[str, str]:
    """Journeys, searches and identities, each stated through the rows that belong together."""
    return {
        "purchase_journeys": _pipeline("""
, p AS (
  SELECT *, (SELECT max(q.event_timestamp) FROM fact_events q WHERE q.is_purchase AND q.user_id = f.user_id
    AND q.product_id = f.product_id AND q.event_timestamp < f.event_timestamp) AS earlier
  FROM fact_events f WHERE is_purchase
)
SELECT p.event_id, p.user_id, p.product_id, p.event_timestamp, count(*) FILTER (WHERE s.is_product_view),
  count(*) FILTER (WHERE s.is_add_to_cart), min(s.event_timestamp) FILTER (WHERE s.is_product_view),
  min(s.event_timestamp) FILTER (WHERE s.is_add_to_cart),
  epoch_us(p.event_timestamp - min(s.event_timestamp)) // 1000000
FROM p LEFT JOIN fact_events s ON s.user_id = p.user_id AND s.product_id = p.product_id
  AND (s.is_product_view OR s.is_add_to_cart) AND s.event_timestamp <= p.event_timestamp
  AND (p.earlier IS NULL OR s.event_timestamp > p.earlier)
GROUP BY p.event_id, p.user_id, p.product_id, p.event_timestamp"""),
        "search_conversion": _pipeline(f"""
, texts AS (
  SELECT *, trim(regexp_replace(json_extract_string(j, '$.query'), ' +', ' ', 'g'), ' ') AS words FROM typed
  WHERE json_type(j, '$.query') = 'VARCHAR'
), searches AS (
  SELECT DISTINCT user_id, session_id, ts, translate(words, {_LOWER}) AS term FROM texts
  WHERE event_type = 'search' AND user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND words <> ''
)
SELECT term, count(*), count(DISTINCT user_id),
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact_events f WHERE f.is_product_view AND f.user_id = s.user_id
    AND f.session_id = s.session_id AND f.event_timestamp >= s.ts)),
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact_events f WHERE f.is_purchase AND f.user_id = s.user_id
    AND f.session_id = s.session_id AND f.event_timestamp >= s.ts))
FROM searches s GROUP BY term"""),
        "link_user_identities": _pipeline("""
, seen AS (SELECT DISTINCT user_id, session_id FROM clean WHERE trim(user_id, ' ') <> ''),
shared AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM seen a JOIN seen b USING (session_id) WHERE trim(session_id, ' ') <> ''),
reached AS (
  SELECT DISTINCT user_id AS a, user_id AS b FROM seen UNION SELECT r.a, s.b FROM reached r JOIN shared s ON r.b = s.a
)
SELECT a, min(b), count(*) FROM reached GROUP BY a""").replace("WITH", "WITH RECURSIVE", 1),
    }


def _change_sql() -> dict[str, str]:
    """The clean events after every load, each built from all rows up to it, and how they differ from load to load."""
    payload = "user_id, session_id, event_type, event_timestamp, country, device, product_id, price"
    states = f"""
, loads AS (SELECT loaded_at AS load, row_number() OVER (ORDER BY loaded_at) AS n FROM (SELECT DISTINCT loaded_at FROM bronze)),
copies AS (
  SELECT l.n, b.*, row_number() OVER (PARTITION BY l.n, event_id ORDER BY {_RANK_ORDER}) AS copy
  FROM loads l JOIN bronze b ON b.loaded_at <= l.load
),
states AS (
  SELECT n, event_id, event_date, user_id, session_id, event_type, event_timestamp, country, device, product_id,
    CASE WHEN event_type = 'purchase' THEN price END AS price, source_filename, loaded_at
  FROM copies WHERE copy = 1 AND CASE {ROW_RULES} END IS NULL
),
earlier AS (SELECT * REPLACE (n + 1 AS n) FROM states)"""
    now, before = (", ".join(f"{t}.{c}" for c in payload.split(", ")) for t in ("a", "b"))
    return {
    }
