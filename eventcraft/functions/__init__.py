"""Column-level building blocks shared by every layer."""

from eventcraft.functions.payload import (
    EVENT_FIELDS,
    json_field,
    parse_payload,
    exact_json_field,
    try_event_timestamp,
    try_price,
    to_event_date,
)
from eventcraft.functions.calendar import date_parts, week_start
from eventcraft.functions.numeric import (
    exact_mean,
    id_number,
    safe_ratio,
    zero_fill,
)
from eventcraft.functions.flags import audit_stamp, case_flag
from eventcraft.functions.distinct import count_distinct_ids

__all__ = [
    "EVENT_FIELDS",
    "json_field",
    "parse_payload",
    "exact_json_field",
    "try_event_timestamp",
    "try_price",
    "to_event_date",
    "date_parts",
    "week_start",
    "exact_mean",
    "id_number",
    "safe_ratio",
    "zero_fill",
    "audit_stamp",
    "case_flag",
    "count_distinct_ids",
]
