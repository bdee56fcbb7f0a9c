"""Loading staged files day by day, and the daily job over a real landing folder.  All events are made up."""

import datetime as dt
import glob
import gzip
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventcraft.functions.distinct import count_distinct_ids
from eventcraft.functions.numeric import id_number
from eventcraft.functions.payload import try_event_timestamp, try_price
from eventcraft.operators import analytics, bronze, marts
from eventcraft.plans import jobs
from eventcraft.plans.models import EventModels
from eventcraft.sources.warehouse import Warehouse
from tests.helpers import event, raw_rows

CATALOG = ("product_id string, product_name string, category string, brand string, base_price decimal(10,2), "
           "is_active boolean, catalog_updated_at timestamp_ntz")
AS_OF = dt.datetime(2026, 6, 15, 8)


def put(folder, name, *lines):
    with gzip.open(folder / f"events_{name}.jsonl.gz", "wt") as file:
        file.write("\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines) + "\n")


def holding(text, folder):
    """Files below ``folder`` whose rows hold ``text`` in any column."""
    files = [f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if os.path.isfile(f)]
    return [f for f in files if text in str(pq.ParquetFile(f).read().to_pylist())]


def ids(raw):
    return sorted(json.loads(r["raw_event"])["event_id"] for r in raw.collect())


def test_daily_job_takes_late_files_and_stops_on_stale_data(spark, tmp_path):
    staged = tmp_path / "landing"
    staged.mkdir()
    wh = Warehouse.isolated(spark, str(tmp_path / "wh"), "daily")
    catalog = spark.createDataFrame([("product_1", "Cup", "home", "x", None, True, AS_OF)], CATALOG)

    def run(as_of=AS_OF):
        jobs.run_incremental(spark, wh, None, catalog, as_of.replace(tzinfo=dt.timezone.utc), as_of, landing=str(staged))
        rows = wh.table("gold", "gold_daily_metrics").orderBy("event_date").collect()
        return [(r["event_date"].day, r["total_events"]) for r in rows]

    put(staged, "2026-06-14_0000", event(event_id="a"), event(event_id="b"))
    assert run() == [(14, 2)]
    assert run() == [(14, 2)]
    put(staged, "2026-06-12_0007", event(event_id="late", event_timestamp="2026-06-12T10:00:00"))
    assert run() == [(12, 1), (14, 2)]
    with pytest.raises(jobs.StaleSourceError):
        run(AS_OF + dt.timedelta(days=3))


def test_partitioned_tables_have_few_files(spark, tmp_path):
    wh = Warehouse.isolated(spark, str(tmp_path), "files")
    rows = spark.range(0, 4000, 1, 40).select("id", (F.col("id") % 5).alias("day"))
    assert wh.publish(rows, "silver", "spread", partition_by=["day"]).count() == 4000
    assert len(glob.glob(f"{tmp_path}/silver/spread/*/day=*/*.parquet")) <= 10


def test_clean_rows_need_no_ranking_of_rows_without_id(spark):
    rows = [event(event_id=None), event(event_id=None), event(event_id="a"), event(event_id="a", price=-1), event(event_id="b")]
    table = bronze.bronze_events(raw_rows(spark, rows), AS_OF)
    models, full = EventModels(table, run_ts=AS_OF), EventModels(table, run_ts=AS_OF)
    assert full.validated is not None
    assert sorted(map(str, models.clean.collect())) == sorted(map(str, full.clean.collect()))
    assert "WindowGroupLimit" in models.clean._jdf.queryExecution().executedPlan().toString()


def test_strict_texts_and_numbers(spark):
    texts = spark.createDataFrame([("12.5\n", "2026-01-01 00:00:00\n", "product_12.4999999"), ("12.5", "2026-01-01 00:00:00", "product_12.5")],
                                  "price string, at string, id string")
    rows = texts.select(try_price(F.col("price")), try_event_timestamp(F.col("at")), id_number(F.col("id"))).collect()
    assert [x is None for x in rows[0]] == [True, True, False] and None not in rows[1]
    assert [r[2] for r in rows] == [12, 13]
    exact = ['{"event_id": 12.50, "user_id": 1E2, "price": 0.125%s1}' % ("0" * 40), '{"event_id": 7, "props": {"price": 9.0}, "price": "1.5"}']
    rows = bronze.bronze_events(raw_rows(spark, exact)).orderBy("event_id").collect()
    assert [(r["event_id"], r["user_id"], str(r["price"])) for r in rows] == [("12.50", "1E2", "0.13"), ("7", None, "1.50")]
    raw = raw_rows(spark, ['{"event_id": "a", "price": 1e3}', '{"event_id": "b", "price": 1000.0}'])
    assert [r["price"] is None for r in bronze.bronze_events(raw).orderBy("event_id").collect()] == [True, False]


def test_catalog_conflicts_and_changes(spark):
    row = ("product_1", "Cup", "home", "x", None, True, AS_OF)
    other = ("product_1", "Cup", "Home", "x", None, True, AS_OF)
    catalog = spark.createDataFrame([row, row, other], CATALOG)
    assert [r["category"] for r in marts.current_catalog(catalog).collect()] == ["Home"]
    assert [tuple(r) for r in marts.catalog_conflicts(catalog).collect()] == [("product_1", 2)]
    assert marts.catalog_conflicts(spark.createDataFrame([row, row], CATALOG)).isEmpty()
    loads = spark.createDataFrame([(1, *row), (2, *row), (2, *other)], "load_id long, " + CATALOG)
    changes = analytics.catalog_changes_by_load(loads).first()
    assert (changes["added"], changes["removed"], changes["changed"], changes["unchanged"]) == (0, 0, 1, 0)


def test_erased_users_stay_away_and_loading_goes_on(spark, tmp_path):
    staged = tmp_path / "landing"
    staged.mkdir()
    wh = Warehouse.isolated(spark, str(tmp_path / "wh"), "erase")
    catalog = spark.createDataFrame([("product_1", "Cup", "home", "x", None, True, AS_OF)], CATALOG)

    def run():
        result = jobs.run_incremental(spark, wh, None, catalog, AS_OF, AS_OF, landing=str(staged))
        assert result.checks.count() == 55 and not result.failed_checks
        return sorted(r["event_id"] for r in wh.table("silver", "silver_events_clean").collect())

    put(staged, "2026-06-14_0000", event(event_id="a"), event(event_id="b", user_id="gone"),
        [event(user_id="gone"), event(event_id="kept")], [event(user_id="gone")], [])
    assert run() == ["a", "b"]
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in jobs.erase_users(spark, wh, ["gone"], AS_OF).collect()}
    assert len(counts) == 13 and counts["raw_events"] == (5, 3) and counts["dim_users"] == (2, 1)
    again = jobs.erase_users(spark, wh, ["gone"], AS_OF).collect()
    assert all(r["rows_before"] == r["rows_after"] == counts[r["table_name"]][1] for r in again)
    stored = " ".join(r["raw_event"] for r in wh.table("raw", "raw_events").collect())
    assert "gone" not in stored and "kept" in stored
    assert not holding("gone", tmp_path / "wh")
    put(staged, "2026-06-15_0000", event(event_id="c"))
    assert run() == ["a", "c"]


def parquet_files(folder):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_large_tables_are_written_where_they_lie(spark, tmp_path, monkeypatch):
    wh = Warehouse.isolated(spark, str(tmp_path), "large")
    rows = spark.range(0, 40, 1, 4).select("id", F.spark_partition_id().alias("day"), (F.col("id") % 2).alias("odd"))
    monkeypatch.setattr("eventcraft.sources.warehouse.LARGE_ROWS", 40)
    for by, files in (("day", 4), ("odd", 8)):
        assert wh.publish(rows, "silver", by, [by], laid_out=rows).count() == 40
        assert len(glob.glob(f"{tmp_path}/silver/{by}/*/{by}=*/*.parquet")) == files


def test_large_and_small_builds_are_equal_after_an_erasure(spark, tmp_path, monkeypatch):
    lines = [event(event_id=f"e{i % 7}", user_id=f"user_{i % 3}", session_id=f"s{i}", country=("US", "XX")[i % 5 == 0]) for i in range(20)]
    catalog = spark.createDataFrame([("product_1", "Cup", "home", "x", None, True, AS_OF)], CATALOG)
    found = []
    for limit in (10**6, 0):
        monkeypatch.setattr("eventcraft.sources.warehouse.LARGE_ROWS", limit)
        wh = Warehouse.isolated(spark, str(tmp_path / str(limit)), "sizes")
        wh.publish(raw_rows(spark, lines, AS_OF), "raw", "raw_events")
        wh.publish(catalog, "seeds", "products")
        jobs.publish_from_raw(wh, AS_OF)
        counts = jobs.erase_users(spark, wh, ["user_1"], AS_OF).collect()
        assert not holding("user_1", tmp_path / str(limit))
        found.append([sorted(map(str, rows)) for rows in (
            counts, *[wh.table("silver", name).collect() for name in ("silver_events_clean", "silver_events_rejected")],
            wh.table("marts", "dim_users").collect())])
    assert found[0] == found[1]


def test_clean_events_and_their_facts_share_files(spark, tmp_path):
    wh = Warehouse.isolated(spark, str(tmp_path), "shared")
    rows = [event(event_id="a", user_id="gone"), event(event_id="b", event_type="login"), event(event_id="c"), event(event_id="c"), event(country="XX")]
    wh.publish(raw_rows(spark, rows), "raw", "raw_events")
    wh.publish(spark.createDataFrame([], CATALOG), "seeds", "products")
    # Facts in a folder of their own, which must not keep the user.
    own = EventModels(bronze.bronze_events(raw_rows(spark, rows), AS_OF), run_ts=AS_OF).fact_events
    wh.publish(own, "marts", "fact_events", ["event_date"])
    jobs.publish_from_raw(wh, AS_OF)
    for left in (3, 2):
        clean, facts = wh.table("silver", "silver_events_clean"), wh.table("marts", "fact_events").select(*marts.FACT_EVENT_COLUMNS)
        assert sorted(map(str, facts.collect())) == sorted(map(str, marts.fact_events(clean, AS_OF).collect())) and facts.count() == left
        assert set(facts.inputFiles()) == set(clean.inputFiles())
        jobs.erase_users(spark, wh, ["gone"], AS_OF)
    assert not holding("gone", tmp_path)


def test_writing_by_partition_needs_no_sort(spark, tmp_path):
    wh = Warehouse.isolated(spark, str(tmp_path), "unsorted")
    wh.publish(spark.range(4).selectExpr("id", "id % 2 AS odd"), "gold", "numbers", ["odd"])
    plan = spark.sql(f"EXPLAIN INSERT INTO {wh.name('gold', 'numbers')} SELECT id, id % 2 FROM range(4)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan


def test_distinct_ids_are_counted_by_short_hashes(spark):
    ids = spark.createDataFrame([("a" * 36,), ("a" * 36,), ("a" * 35 + "b",), ("",), (None,)], "id string")
    counted = ids.agg(count_distinct_ids(F.col("id")))
    assert counted.first()[0] == 3
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "sha2" in plan


def test_replaced_copies_do_not_pile_up(spark, tmp_path):
    for n in range(4):
        wh = Warehouse(spark, str(tmp_path), prefix="copies_")
        wh.publish(spark.range(n, n + 1), "gold", "numbers")
        wh.publish_split(spark.range(n, n + 2).selectExpr("id", "id = 3 AS odd"), "gold", "odd", {"true": ("three", ["id"]), "false": ("rest", ["id"])})
        assert wh.table("gold", "numbers").first()[0] == n
        assert wh.table("gold", "three").count() + wh.table("gold", "rest").count() == 2
        wh.clear_replaced()
        files = [f for f in glob.glob(f"{tmp_path}/gold/numbers/*/*.parquet") if pq.ParquetFile(f).metadata.num_rows]
        assert len(files) == 1
