"""Plan shape: built-in expressions only, pruned scans, and no whole-table window in the ranking."""

from eventcraft.operators import bronze, quality
from eventcraft.plans.models import EventModels
from eventcraft.sources.warehouse import Warehouse
from tests.helpers import event, raw_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_bronze(spark, tmp_path):
    rows = raw_rows(spark, [event(event_id=f"e{i % 5}", user_id=f"user_{i}") for i in range(30)])
    return Warehouse(spark, str(tmp_path), prefix="plans_").publish(bronze.bronze_events(rows), "bronze", "bronze_events")


def test_reports_use_no_python_udfs(spark, tmp_path):
    models = EventModels(_stored_bronze(spark, tmp_path))
    for df in (models.gold_daily_metrics, models.dim_users, models.gold_conversion_funnel_daily):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, tmp_path):
    stored = _stored_bronze(spark, tmp_path)
    plan = _plan(quality.check_unique(stored, "event_id"))
    assert "ReadSchema: struct<event_id:string>" in plan


def test_ranking_window_is_partitioned_by_event_id(spark, tmp_path):
    models = EventModels(_stored_bronze(spark, tmp_path))
    plan = models.ranked._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "event_id" in line.split("windowspecdefinition(")[1].split(",")[0]
