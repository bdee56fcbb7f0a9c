"""Bronze: typed event rows from the raw JSON payload.

Nothing is dropped here; a value that does not type becomes NULL and the
validation layer decides what to do with the row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventcraft.functions import (
    EVENT_FIELDS,
    audit_stamp,
    exact_json_field,
    json_field,
    parse_payload,
    to_event_date,
    try_event_timestamp,
    try_price,
)

BRONZE_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "event_timestamp",
    "event_date",
    "country",
    "device",
    "product_id",
    "price",
    "source_filename",
    "loaded_at",
    "bronze_created_at",
)

# loaded_at lower bound used when the target table holds no row yet.
EMPTY_TABLE_FLOOR = dt.datetime(1900, 1, 1)


def bronze_events(
    raw: DataFrame,
    run_ts: dt.datetime | None = None,
    payload_col: str = "raw_event",
) -> DataFrame:
    """Type every raw row into one bronze row (nine payload fields, event date, load metadata).

    The payload is parsed once per row, and each of the nine fields is read once
    from the parsed value.  Text fields are kept exactly as sent.
    """
    parsed = raw.select(
        F.col(payload_col).alias("_text"),
        parse_payload(payload_col).alias("_payload"),
        "source_filename",
        "loaded_at",
    )
    payload = F.col("_payload")
    fields = parsed.select("*", *(json_field(payload, name).alias(name) for name in EVENT_FIELDS))
    texts = fields.select(
        *(exact_json_field(F.col("_text"), payload, name, F.col(name)).alias(name) for name in EVENT_FIELDS if name != "event_timestamp"),
        "event_timestamp", "source_filename", "loaded_at")
    typed = texts.withColumns({
        "event_timestamp": try_event_timestamp(F.col("event_timestamp")), "price": try_price(F.col("price"))})
    return typed.select(
        "event_id",
        "user_id",
        "session_id",
        "event_type",
        "event_timestamp",
        to_event_date(F.col("event_timestamp")).alias("event_date"),
        "country",
        "device",
        "product_id",
        "price",
        "source_filename",
        "loaded_at",
        audit_stamp(run_ts).alias("bronze_created_at"),
    )


def newest_value(target: DataFrame, col: str = "loaded_at", floor: dt.datetime = EMPTY_TABLE_FLOOR) -> Column:
    """Scalar subquery: the greatest ``col`` of ``target``, or ``floor`` when it is empty."""
    return target.select(F.coalesce(F.max(col), F.lit(floor).cast("timestamp_ntz"))).scalar()


def filter_new_rows(
    source: DataFrame,
    target: DataFrame | None,
    col: str = "loaded_at",
    floor: dt.datetime = EMPTY_TABLE_FLOOR,
) -> DataFrame:
    """Rows of ``source`` strictly newer than anything already in ``target``.

    On the first run (no target) every row passes.  The bound is a scalar
    subquery, so it is evaluated on the cluster and the comparison is pushed
    into the source scan.
    """
    if target is None:
        return source
    return source.where(F.col(col) > newest_value(target, col, floor))


def without_users(raw: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """Raw rows without the events of the given users.

    An array payload loses the objects of these users, and its row goes when
    nothing is left of it.  All other rows keep their text.
    """
    payload = parse_payload("raw_event")

    def erased(value: Column) -> Column:
        user = exact_json_field(F.col("raw_event"), value, "user_id")
        return F.coalesce(user.isin(*user_ids), F.lit(False))

    events = F.try_variant_get(payload, "$", "array<variant>")
    kept = F.filter(events, lambda event: ~erased(event))
    # Only texts that begin as an array are parsed again for their objects.
    shrunk = F.col("raw_event").rlike(r"^\s*\[") & F.coalesce(F.size(kept) < F.size(events), F.lit(False))
    rest = F.when(shrunk, F.when(F.size(kept) > 0, F.to_json(kept))).otherwise(F.col("raw_event"))
    return raw.where(~erased(payload)).withColumn("raw_event", rest).where(F.col("raw_event").isNotNull())


def added_by(loaded_at: Column) -> Column:
    """The load that first brought a row, as microseconds: bronze is partitioned by it."""
    return F.unix_micros(loaded_at.cast("timestamp"))
