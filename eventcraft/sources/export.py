"""Export of clean events as gzip JSONL, one folder per event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcraft.functions import EVENT_FIELDS, json_field, parse_payload, try_event_timestamp, try_price


def _iso_timestamp(ts):
    """yyyy-MM-ddTHH:mm:ss, with the fraction only when it is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(fraction)


def write_jsonl_daily(
    events: DataFrame, path: str, day_col: str = "event_date", max_records_per_file: int = 5_000_000
) -> None:
    """Write the nine event fields as gzip JSONL under ``path/<day_col>=<date>/``.

    Null fields are written as JSON null.  Only the dates present in
    ``events`` are replaced (dynamic partition overwrite); other date
    folders stay as they were.  Rows are gathered by date first; a large day is
    split over several tasks.  Files hold ``max_records_per_file`` rows at most.
    """
    out = events.select(
        *(
            _iso_timestamp(F.col(c)).alias(c) if c == "event_timestamp" else F.col(c)
            for c in EVENT_FIELDS
        ),
        day_col,
    )
    (
        out.hint("rebalance", day_col).write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .option("ignoreNullFields", False)
        .partitionBy(day_col)
        .json(path)
    )


def read_jsonl_daily(spark: SparkSession, path: str, day_col: str = "event_date") -> DataFrame:
    """Read an export back: one row per line, the date from its folder, fields typed as in bronze."""
    lines = spark.read.format("text").load(path)
    payload = parse_payload(F.col("value"))
    fields = {name: json_field(payload, name) for name in EVENT_FIELDS}
    return lines.select(
        F.col(day_col).cast("date").alias(day_col),
        *(
            try_event_timestamp(fields[c]).alias(c) if c == "event_timestamp"
            else try_price(fields[c]).alias(c) if c == "price"
            else fields[c].alias(c)
            for c in EVENT_FIELDS
        ),
    )
