"""Dimensions and reports on hand-built events (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eventcraft.functions import date_parts, id_number, safe_ratio
from eventcraft.operators import bronze, gold, marts
from eventcraft.plans.models import EventModels
from tests.helpers import event, raw_rows


def _models(spark, events, products=None):
    return EventModels(bronze.bronze_events(raw_rows(spark, events)), products=products)


def test_date_parts_sunday_zero_and_iso_week(spark):
    days = spark.createDataFrame(
        [(dt.date(2026, 6, 12),), (dt.date(2026, 6, 13),), (dt.date(2026, 6, 14),), (dt.date(2027, 1, 1),),
         (dt.date(2025, 12, 29),)], "d date")
    parts = date_parts(F.col("d"))
    got = {r["d"]: r for r in days.select("d", *(v.alias(k) for k, v in parts.items())).collect()}
    assert [got[dt.date(2026, 6, d)]["day_of_week"] for d in (12, 13, 14)] == [5, 6, 0]
    assert [got[dt.date(2026, 6, d)]["is_weekend"] for d in (12, 13, 14)] == [False, True, True]
    assert got[dt.date(2027, 1, 1)]["week_of_year"] == 53 and got[dt.date(2027, 1, 1)]["year"] == 2027
    assert got[dt.date(2025, 12, 29)]["week_of_year"] == 1 and got[dt.date(2025, 12, 29)]["year"] == 2025


def test_ratio_rounds_exactly_half_up(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("30201.00"), 20001), (Decimal("5"), 0)],
                               "n decimal(20,2), d bigint")
    got = [r[0] for r in df.select(safe_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("1.51"), None]
    many = spark.createDataFrame([(Decimal("1.01"),)] * 10000 + [(Decimal("1.00"),)] * 10001, "p decimal(10,2)")
    mean = many.agg(safe_ratio(F.sum("p"), F.count("p"), 2)).first()[0]
    assert mean == Decimal("1.00")


def test_id_number(spark):
    df = spark.createDataFrame([("product_007",), ("sku_x",), ("product_12.5",), ("PRODUCT_7",)], "p string")
    assert [r[0] for r in df.select(id_number(F.col("p"))).collect()] == [7, None, 13, None]


def test_day_with_only_logins(spark):
    m = _models(spark, [event(event_id=f"l{i}", event_type="login", price=None, product_id=None) for i in range(3)])
    daily = m.gold_daily_metrics.first()
    assert daily["total_revenue"] == Decimal("0.00") and daily["avg_order_value"] is None
    assert m.gold_revenue_by_country_daily.count() == 0
    funnel = m.gold_conversion_funnel_daily.first()
    assert funnel["view_to_cart_rate"] is None
    country = m.revenue_by_country_all_activity.first()
    assert country["purchase_events"] == 0 and country["revenue_per_purchasing_user"] is None


def test_funnel_rates_are_not_clamped(spark):
    m = _models(spark, [
        event(event_id="v", user_id="u1", event_type="view_product", price=None),
        event(event_id="c1", user_id="u2", event_type="add_to_cart", price=None),
        event(event_id="c2", user_id="u3", event_type="add_to_cart", price=None),
    ])
    assert m.gold_conversion_funnel_daily.first()["view_to_cart_rate"] == Decimal("2.0000")


def test_latest_attributes_are_not_filled_from_older_events(spark):
    m = _models(spark, [
        event(event_id="a", event_timestamp="2026-06-14T10:00:00", device="ios"),
        event(event_id="b", event_timestamp="2026-06-14T11:00:00", device=None),
    ])
    row = m.dim_users.first()
    assert row["latest_device"] is None and row["devices_count"] == 1 and row["total_events"] == 2


def test_catalog_only_product_and_newest_row(spark):
    products = spark.createDataFrame(
        [("product_9", "Lamp", "home", "Acme", Decimal("10.00"), True, dt.datetime(2026, 1, 1))] * 2,
        "product_id string, product_name string, category string, brand string, base_price decimal(10,2), "
        "is_active boolean, catalog_updated_at timestamp_ntz")
    m = _models(spark, [event()], products)
    rows = {r["product_id"]: r for r in m.dim_products.collect()}
    assert rows["product_9"]["total_product_events"] == 0 and rows["product_9"]["first_seen_at"] is None
    assert rows["product_9"]["missing_from_catalog"] is False
    assert rows["product_1"]["missing_from_catalog"] is True
    newer = products.withColumns({"brand": F.lit("Other"), "catalog_updated_at": F.lit(dt.datetime(2026, 2, 1)).cast("timestamp_ntz")})
    assert [r["brand"] for r in marts.current_catalog(products.unionByName(newer)).collect()] == ["Other"]


def test_script_and_model_forms_agree(spark):
    m = _models(spark, [event(event_id=f"e{i}", user_id=f"user_{i % 3}", price=10 + i) for i in range(9)])
    shared = ["event_date", "total_events", "daily_active_users", "total_revenue", "avg_order_value"]
    assert m.gold_daily_metrics.select(shared).collect() == m.daily_metrics_single_pass.select(shared).collect()
    a6 = {tuple(r) for r in m.gold_revenue_by_country_daily.drop("gold_created_at").collect()}
    a10 = {tuple(r) for r in m.revenue_by_country_all_activity.where("purchase_events > 0").drop("gold_created_at").collect()}
    assert a6 == a10
    assert gold.fact_flags(m.clean).count() == 9
