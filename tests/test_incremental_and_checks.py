"""Merge, replay, snapshot, freshness and loader rules on hand-built rows (made up for the tests)."""

import datetime as dt
import gzip
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventcraft.operators import bronze, faults, quality
from eventcraft.plans.models import EventModels
from tests.helpers import LOAD_1, LOAD_2, event, raw_rows

KEYED = "event_id string, v string, loaded_at timestamp_ntz, event_timestamp timestamp_ntz, source_filename string, " \
        "user_id string, session_id string, event_type string, country string, device string, product_id string, " \
        "price decimal(10,2)"


def _keyed(spark, rows, loaded_at=LOAD_1):
    return spark.createDataFrame(
        [(k, v, loaded_at, None, None, None, None, None, None, None, None, None) for k, v in rows], KEYED)


CATALOG = "product_id string, product_name string, category string, brand string, base_price decimal(10,2), " \
          "is_active boolean, catalog_updated_at timestamp_ntz"
T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def test_freshness_bounds(spark):
    raw = raw_rows(spark, [event()], dt.datetime(2026, 1, 1, 0, 0, 0))
    base = dt.datetime(2026, 1, 1)
    cases = {
        dt.timedelta(hours=12): "pass",
        dt.timedelta(hours=12, seconds=1): "warn",
        dt.timedelta(hours=24): "warn",
        dt.timedelta(hours=24, seconds=1): "error",
    }
    for age, status in cases.items():
        assert quality.source_freshness(raw, base + age).first()["status"] == status
    assert quality.source_freshness(raw.limit(0), base).first()["status"] == "error"


def test_new_rows_skip_an_equal_load_time(spark):
    target = raw_rows(spark, [event()], LOAD_1)
    source = raw_rows(spark, [event(event_id="x")], LOAD_1).unionByName(raw_rows(spark, [event(event_id="y")], LOAD_2))
    assert [r["raw_event"].count('"y"') for r in bronze.filter_new_rows(source, target).collect()] == [1]


def _write_gz(folder, name, lines):
    with gzip.open(os.path.join(folder, name), "wt") as fh:
        fh.write("\n".join(lines) + "\n")


def test_injected_faults_are_rejected_for_their_label(spark):
    kinds = ("purchase", "view_product", "login")
    clean = EventModels(bronze.bronze_events(raw_rows(spark, [
        event(event_id=f"e{i}", user_id=f"user_{i % 50}", event_type=kinds[i % 3], price=5 if i % 3 == 0 else None)
        for i in range(3000)]))).clean
    faulted = faults.inject_faults(clean, rate=0.2, seed=3)
    summary = {r["fault_type"]: r["faulted_rows"] for r in faults.fault_summary(faulted).collect()}
    assert set(summary) == set(faults.FAULT_TYPES) and 450 < sum(summary.values()) < 750
    assert faulted.count() == 3000
    # The label travels through validation in a column that no rule reads.
    labelled = faulted.withColumn("source_filename", F.coalesce("fault_type", F.lit("untouched")))
    rejected = EventModels(labelled.drop("fault_type")).rejected
    reasons = {(r["source_filename"], r["rejection_reason"]): r["count"]
               for r in rejected.groupBy("source_filename", "rejection_reason").count().collect()}
    assert reasons == {(name, name): n for name, n in summary.items()}

