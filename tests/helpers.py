"""Small hand-built inputs for rule tests.  All events here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = "raw_event string, source_filename string, loaded_at timestamp_ntz"
LOAD_1 = dt.datetime(2026, 6, 15, 7, 30)
LOAD_2 = dt.datetime(2026, 6, 16, 7, 30)

# A valid purchase event; tests change one field at a time.
VALID = {
    "event_id": "e1", "user_id": "user_1", "session_id": "s1", "event_type": "purchase",
    "event_timestamp": "2026-06-14T13:42:10", "country": "US", "device": "web",
    "product_id": "product_1", "price": 20.00,
}


def event(**changes) -> dict:
    row = dict(VALID)
    for key, value in changes.items():
        if value is _DROP:
            row.pop(key, None)
        else:
            row[key] = value
    return row


_DROP = object()
DROP = _DROP


def raw_rows(spark: SparkSession, events, loaded_at: dt.datetime = LOAD_1,
             file: str = "events_2026-06-14_0000.jsonl.gz") -> DataFrame:
    rows = [
        (e if isinstance(e, str) else json.dumps(e), file, loaded_at)
        for e in events
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)
