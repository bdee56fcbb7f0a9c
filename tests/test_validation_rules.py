"""Bronze typing and validation rules on hand-built events (all made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from eventcraft.operators import bronze, validation
from eventcraft.operators.ranking import number_within_groups
from eventcraft.plans.models import EventModels
from tests.helpers import DROP, LOAD_1, LOAD_2, event, raw_rows


def _reasons(spark, events, loaded_at=LOAD_1):
    models = EventModels(bronze.bronze_events(raw_rows(spark, events, loaded_at)))
    return {r["event_id"]: r["rejection_reason"] for r in models.validated.collect()}


def test_first_rule_wins_and_exact_matching(spark):
    got = _reasons(spark, [
        event(event_id="a", user_id=None, device="smart_tv"),
        event(event_id="b", country="us"),
        event(event_id="c", user_id=""),
        event(event_id="d", country=None),
        event(event_id="e", device=" web"),
        event(event_id="f", event_type="Purchase"),
    ])
    assert got == {
        "a": "missing_user_id",
        "b": "invalid_country",
        "c": None,
        "d": None,
        "e": "invalid_device",
        "f": "invalid_event_type",
    }


def test_price_and_timestamp_typing(spark):
    rows = raw_rows(spark, [
        event(event_id="p1", price="12.345"),
        event(event_id="p2", price=0.004),
        event(event_id="p3", price=100000000),
        event(event_id="p4", price="abc"),
        event(event_id="p5", price="1,299.00"),
        event(event_id="p6", price="-0.005"),
        event(event_id="t1", event_timestamp="2026-02-30T00:00:00"),
        event(event_id="t2", event_timestamp="2026-01-04 12:43:39.530914"),
        event(event_id="t3", event_timestamp="14/12/2025 10:11"),
        event(event_id="t4", event_timestamp="2026"),
        event(event_id="t5", event_timestamp=" 2026-01-04T12:43:39"),
    ])
    got = {r["event_id"]: (r["price"], r["event_timestamp"]) for r in bronze.bronze_events(rows).collect()}
    assert got["p1"][0] == Decimal("12.35")
    assert got["p2"][0] == Decimal("0.00")
    assert got["p3"][0] is None
    assert got["p4"][0] is None
    assert got["p5"][0] is None
    assert got["p6"][0] == Decimal("-0.01")
    assert got["t1"][1] is None
    assert got["t2"][1] == dt.datetime(2026, 1, 4, 12, 43, 39, 530914)
    assert got["t3"][1] is None and got["t4"][1] is None and got["t5"][1] is None


def test_payload_shapes(spark):
    rows = raw_rows(spark, [
        '[{"event_id": "x1"}, {"event_id": "x2"}]',
        '{"EVENT_ID": "upper", "user_id": 12}',
        '{"event_id": null, "user_id": {"a": 1}}',
    ])
    got = bronze.bronze_events(rows).orderBy("user_id").collect()
    assert [r["event_id"] for r in got] == [None, None, None]
    assert sorted(r["user_id"] or "" for r in got) == ["", "12", '{"a":1}']


def test_prices_on_non_purchases_are_cleared_in_clean(spark):
    models = EventModels(bronze.bronze_events(raw_rows(spark, [event(event_type="login", price=5)])))
    row = models.clean.collect()[0]
    assert row["price"] is None and row["product_id"] == "product_1"


def test_invalid_newest_copy_rejects_older_valid_copy(spark):
    old = raw_rows(spark, [event()], LOAD_1)
    new = raw_rows(spark, [event(price=-10)], LOAD_2)
    models = EventModels(bronze.bronze_events(old.unionByName(new)))
    reasons = sorted(r["rejection_reason"] for r in models.validated.collect())
    assert reasons == ["duplicate_event_id", "purchase_invalid_price"]
    assert models.clean.count() == 0


def test_same_load_copies_keep_the_later_event_time(spark):
    rows = raw_rows(spark, [
        event(event_timestamp="2026-06-14T10:00:00"),
        event(event_timestamp="2026-06-14T11:00:00"),
    ]).repartition(3)
    clean = EventModels(bronze.bronze_events(rows)).clean.collect()
    assert [r["event_timestamp"].hour for r in clean] == [11]


def test_hot_groups_are_numbered_like_the_window(spark):
    rows = [event(event_id=None if i % 3 == 0 else f"k{i % 4}", user_id=f"user_{i}",
                  event_timestamp=f"2026-06-14T10:{i % 60:02d}:00") for i in range(120)]
    b = bronze.bronze_events(raw_rows(spark, rows)).repartition(4)
    routed = validation.rank_duplicates(b, hot_rows=1, sample_fraction=1.0)
    plain = validation.rank_duplicates(b, hot_rows=10**9, sample_fraction=1.0)
    key = ["event_id", "user_id", "row_num"]
    assert sorted(map(tuple, routed.select(key).collect()), key=str) == sorted(
        map(tuple, plain.select(key).collect()), key=str)
    nulls = routed.where(F.col("event_id").isNull()).select("row_num").collect()
    assert sorted(r[0] for r in nulls) == list(range(1, 41))


def test_copies_are_numbered_after_one_more_pass_over_the_table(spark):
    rows = [("a", 1), ("a", 3), ("a", 3), ("b", 1), ("", 1), (None, 1), (None, 2)]
    spark.createDataFrame(rows, "event_id string, place int").createOrReplaceTempView("rows_to_number")
    for hot_rows in (1, 10**9):
        numbered = number_within_groups(spark.table("rows_to_number"), "event_id", [F.col("place").desc()], hot_rows=hot_rows, sample_fraction=1.0)
        assert sorted(map(tuple, numbered.collect()), key=str) == sorted([
            ("a", 3, 1), ("a", 3, 2), ("a", 1, 3), ("b", 1, 1), ("", 1, 1), (None, 2, 1), (None, 1, 2)], key=str)
        # Only rows whose id occurs once are still to be read from the table.
        assert numbered._jdf.queryExecution().analyzed().toString().count("SubqueryAlias rows_to_number") == 1


def test_each_payload_field_is_read_once(spark):
    typed = bronze.bronze_events(raw_rows(spark, [event(user_id=12.5), "[]", "not json", "null"]).repartition(2))
    assert sorted(str(r["user_id"]) for r in typed.collect()) == ["12.5", "None", "None", "None"]
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.user_id, StringType") == 1


def test_only_array_payloads_are_searched_for_objects_of_users(spark):
    gone, kept = event(user_id="gone"), event(user_id="kept")
    lists = [json.dumps([gone, kept]), " \n\t[" + json.dumps(gone) + "]", json.dumps([kept]), "[]"]
    others = [json.dumps(gone), json.dumps(kept), "[not json", "", json.dumps({"users": [gone]})]
    raw = raw_rows(spark, lists + others).unionByName(raw_rows(spark, ["{}"]).withColumn("raw_event", F.lit(None).cast("string")))
    left = bronze.without_users(raw, ["gone"])
    assert sorted(r["raw_event"] for r in left.collect()) == sorted(
        [json.dumps([kept], separators=(",", ":"), sort_keys=True).replace("20.0", "20"), *lists[2:], *others[1:]])
    assert r"RLIKE(raw_event" in left._jdf.queryExecution().optimizedPlan().toString()


def test_every_bronze_row_lands_once(spark):
    rows = raw_rows(spark, [event(event_id=f"e{i % 7}", price=(-1 if i % 5 == 0 else 3)) for i in range(40)])
    models = EventModels(bronze.bronze_events(rows))
    assert models.clean.count() + models.rejected.count() == 40
    assert models.clean.select("event_id").distinct().count() == models.clean.count()
