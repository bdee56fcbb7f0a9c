"""Boolean flags and audit stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_flag(cond: Column) -> Column:
    """A never-NULL boolean: true when ``cond`` holds, false when it is false or unknown."""
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def audit_stamp(run_ts: dt.datetime | None) -> Column:
    """The build time stamped on every output row.

    Passing ``run_ts`` in keeps reruns reproducible; without it the current
    time of the query is used.  Naive datetimes are taken as UTC.
    """
    if run_ts is None:
        return F.current_timestamp()
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(run_ts).cast("timestamp")
