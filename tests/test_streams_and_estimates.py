"""Streams that stop and go on with new files, estimates within their error, and file reports.  All events are made up."""

import datetime as dt

from eventcraft.operators import approx, bronze, quality
from eventcraft.plans.models import EventModels
from eventcraft.sources.warehouse import Warehouse
from eventcraft.streaming import raw_stream
from tests.helpers import LOAD_1, LOAD_2, RAW_SCHEMA, event, raw_rows


def test_streams_go_on_with_new_files(spark, tmp_path):
    source = str(tmp_path / "raw")
    partials = {
        "rules": (raw_stream.rule_counts_partial, raw_stream.rule_counts_fold),
        "first": (raw_stream.first_seen_partial, raw_stream.first_seen_fold),
        "users": (raw_stream.user_totals_partial, raw_stream.user_totals_fold),
    }
    sample = bronze.bronze_events(raw_rows(spark, [event()]))
    wh = Warehouse.isolated(spark, f"{tmp_path}/warehouse", "streams")

    def run():
        found = {}
        stream = spark.readStream.schema(RAW_SCHEMA).parquet(source)
        raw_stream.stream_bronze_append(stream, f"{tmp_path}/bronze", f"{tmp_path}/bronze-log").awaitTermination()
        raw_stream.stream_event_counts_daily(
            bronze.bronze_events(stream), wh, f"{tmp_path}/daily-log").awaitTermination()
        for name, (partial, fold) in partials.items():
            sink = f"{tmp_path}/{name}"
            raw_stream.write_partials(bronze.bronze_events(stream), partial, sink, f"{sink}-log").awaitTermination()
            found[name] = [tuple(r) for r in fold(raw_stream.read_partials(spark, sink, partial(sample).schema)).collect()]
        found["bronze"] = spark.read.parquet(f"{tmp_path}/bronze").count()
        found["daily"] = [tuple(r) for r in wh.table("gold", "event_counts_daily").collect()]
        return found

    day = dt.date(2026, 6, 14)
    raw_rows(spark, [event(), event(event_id="e2", device="tv")], LOAD_1).coalesce(1).write.mode("append").parquet(source)
    first = run()
    assert first["bronze"] == 2 and first["daily"] == [(day, "purchase", 1, LOAD_1)]
    assert run() == first
    raw_rows(spark, [event(price=5)], LOAD_2).coalesce(1).write.mode("append").parquet(source)
    second = run()
    assert second["bronze"] == 3 and second["daily"] == [(day, "purchase", 2, LOAD_2)]
    assert sorted(second["rules"]) == [(LOAD_1, "invalid_device", 1), (LOAD_1, "passed", 1), (LOAD_2, "passed", 1)]
    assert sorted(second["first"]) == [("e1", LOAD_1, LOAD_2, 2, 2), ("e2", LOAD_1, LOAD_1, 1, 1)]
    assert [(r[0], r[1], r[2], float(r[3])) for r in second["users"]] == [("user_1", 2, 2, 25.0)]


def test_estimates_stay_within_their_error(spark):
    m = EventModels(bronze.bronze_events(raw_rows(spark, [
        event(event_id=str(i), user_id=str(i), session_id=str(i % 1000), price=i + 1) for i in range(4000)])))
    users = approx.approx_daily_active_users(m.fact_events).first()["est_active_users"]
    sessions = approx.approx_daily_sessions(m.fact_events).first()["est_sessions"]
    assert abs(users - 4000) < 4000 * 4 * approx.DISTINCT_RSD and abs(sessions - 1000) < 1000 * 4 * approx.DISTINCT_RSD
    quantiles = [float(x) for x in approx.approx_purchase_quantiles(m.fact_purchases).first() if not isinstance(x, dt.date)]
    for exact in (2000, 3600, 3960):
        assert any(abs(q - exact) <= 4000 / approx.QUANTILE_ACCURACY + 1 for q in quantiles)
    views = [event(event_id=str(i), event_type="view_product", price=None, product_id="top" if i < 150 else f"p{i}") for i in range(300)]
    heavy = approx.approx_heavy_viewed_products(EventModels(bronze.bronze_events(raw_rows(spark, views))).fact_events)
    assert [r["product_id"] for r in heavy.collect()] == ["top"]


def test_orphans_are_counted(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    row = quality.check_relationships([("child", child, "k", "parent", parent, "k")]).first()
    assert (row["relationship"], row["orphan_rows"], row["passed"]) == ("child.k->parent.k", 2, False)
