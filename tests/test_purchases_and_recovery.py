"""Purchases beside catalog versions, campaigns and other purchases; recovery of rejected events.  All events are made up."""

import datetime as dt
from decimal import Decimal

from eventcraft.operators import bronze, purchases, validation
from eventcraft.plans.models import EventModels
from tests.helpers import event, raw_rows

CATALOG_LOADS = ("load_id long, product_id string, product_name string, category string, brand string, "
                 "base_price decimal(10,2), is_active boolean, catalog_updated_at timestamp_ntz")


def models(spark, events):
    return EventModels(bronze.bronze_events(raw_rows(spark, events)))


def test_purchases_go_to_the_last_campaign_across_hours(spark):
    def touch(at, campaign, user="user_1"):
        return {"user_id": user, "event_timestamp": f"2026-06-{at}", "props": {"campaign": campaign}}

    rows = [
        touch("10T09:00:00", "old"), touch("12T09:00:00", "b"), touch("12T09:00:00", "a"), touch("12T09:00:00", "b"),
        touch("14T13:30:00", "same time"), touch("14T14:00:00", 7), [touch("14T14:00:00", "in an array")],
        event(event_id="p0", event_timestamp="2026-06-10T08:59:59"),
        event(event_id="p1", event_timestamp="2026-06-11T00:00:00"),
        event(event_id="p2", event_timestamp="2026-06-14T13:29:59"),
        event(event_id="p3", event_timestamp="2026-06-14T13:30:00"),
        event(event_id="p4", event_timestamp="2026-06-15T00:00:00"),
        event(event_id="p5", event_timestamp="2026-06-15T00:00:00", user_id="user_2", props={"campaign": "own"}),
    ]
    raw = raw_rows(spark, rows)
    result = purchases.revenue_by_campaign(models(spark, rows).fact_purchases, purchases.campaign_touches(raw)).collect()
    assert {r["campaign"]: (r["purchases"], r["buyers"]) for r in result} == {
        None: (1, 1), "old": (1, 1), "b": (1, 1), "same time": (2, 1), "own": (1, 1)}
    assert sum(r["revenue"] for r in result) == Decimal("120.00")


def test_lift_counts_each_buyer_once(spark):
    bought = [("u1", "p1"), ("u1", "p1"), ("u1", "p2"), ("u2", "p1"), ("u2", "p2"), ("u3", "p2"), ("u4", "p3")]
    facts = models(spark, [event(event_id=str(i), user_id=u, product_id=p) for i, (u, p) in enumerate(bought)]).fact_purchases
    assert [tuple(r) for r in purchases.products_bought_together(facts).collect()] == [("p1", "p2", 2, 2, 3, 4 * 2 / 6)]


def test_recovery_repairs_case_and_padding_only(spark):
    m = models(spark, [
        event(event_id="padded", event_type=" Purchase", device="WEB ", country="us"),
        event(event_id="tab", device="web\t"),
        event(event_id="fine"), event(event_id="fine", country="us"),
        event(event_id="price", event_type="LOGIN", price=3),
    ])
    older = bronze.bronze_events(raw_rows(spark, [event(event_id="newer is bad")]))
    newer = bronze.bronze_events(raw_rows(spark, [event(event_id="newer is bad", price=-1)], dt.datetime(2026, 7, 1)))
    m = EventModels(m.bronze.unionByName(older).unionByName(newer))
    found = {r["event_id"]: r for r in validation.recover_rejected_events(m.rejected, m.clean).collect()}
    assert {k: r["rejection_reason"] for k, r in found.items()} == {
        "padded": "invalid_event_type", "price": "invalid_event_type", "newer is bad": "duplicate_event_id"}
    assert "tab" not in found and found["price"]["price"] is None and found["padded"]["country"] == "US"
    assert not set(found) & {r["event_id"] for r in m.clean.collect()}
