"""Sources, sinks, persistent tables and streams, each checked by a round trip."""

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetline.plans import capacity, package_state, weekly_report
from fleetline.sources import tables
from fleetline.streaming import jobs
from tests.conftest import rows_of, scale_dir

ROOT = scale_dir("sf0.001")


def test_forecast_headers_in_either_spelling(spark, scratch):
    # Made-up export with the capitalised headers and a NaN.
    pdf = pd.DataFrame({"Date": pd.to_datetime(["2022-01-01"]).date, "Hour": [3],
                        "Warehouse": ["DS-A "], "ForecastedOrders": [float("nan")]})
    path = os.path.join(scratch, "fc.csv")
    pdf.to_csv(path, index=False)
    df = tables.read_forecast(spark, path, "csv")
    assert df.columns == ["date", "hour", "warehouse", "forecasted_orders"]
    row = df.collect()[0]
    assert row.warehouse == "DS-A " and row.forecasted_orders is None and row.hour == 3


def test_productivity_misspelt_header(spark):
    df = tables.read_productivity(spark, tables.table_path(ROOT, "rider_productivity"))
    assert df.columns == ["warehouse", "city", "potential_utilization"]
    assert dict(df.dtypes)["potential_utilization"] == "double"


def test_report_reads_only_its_partitions(spark):
    plan = weekly_report.weekly_terminal_report(spark, ROOT)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ds,20220102)" in plan and "EqualTo(ds,20220103)" in plan and "EqualTo(hh,03)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_capacity_plan_job_writes_summary_and_sorted_details(spark, scratch):
    t = tables.Tables(spark, ROOT)
    out = capacity.run_capacity_plan(
        spark, t.path("hourly_forecast"), t.path("rider_productivity"), t.path("shift_templates"), scratch)
    summary = spark.read.parquet(out["summary"])
    expected = capacity.capacity_plan_for(spark, ROOT)
    assert rows_of(summary.select(*expected.columns).collect()) == rows_of(expected.collect())
    store_dirs = glob.glob(os.path.join(out["details"], "date=*", "warehouse=*"))
    assert store_dirs
    for d in store_dirs[:5]:
        hours = [r.hour for r in spark.read.parquet(d).collect()]
        assert hours == sorted(hours)
    capacity.run_capacity_plan(
        spark, t.path("hourly_forecast"), t.path("rider_productivity"), t.path("shift_templates"), scratch)
    assert spark.read.parquet(out["summary"]).count() == expected.count()


def test_capacity_plan_job_for_chosen_stores_and_dates(spark, scratch):
    t = tables.Tables(spark, ROOT)
    whole = capacity.capacity_plan_for(spark, ROOT)
    first, last = whole.agg(F.min(F.struct("warehouse", "date")), F.max(F.struct("warehouse", "date"))).first()
    stores, days = [first.warehouse, last.warehouse], [first.date]
    out = capacity.run_capacity_plan(
        spark, t.path("hourly_forecast"), t.path("rider_productivity"), t.path("shift_templates"), scratch,
        warehouses=stores, dates=days)
    expected = whole.where(F.col("warehouse").isin(stores) & F.col("date").isin(days)).collect()
    assert expected
    assert rows_of(spark.read.parquet(out["summary"]).select(*whole.columns).collect()) == rows_of(expected)
    details = spark.read.parquet(out["details"]).select("warehouse", "date").distinct().collect()
    assert {tuple(r) for r in details} == {(r.warehouse, r.date) for r in expected}


def test_invalid_template_fails(spark, scratch):
    t = tables.Tables(spark, ROOT)
    with pytest.raises(ValueError, match="invalid"):
        capacity.run_capacity_plan(spark, t.path("hourly_forecast"), t.path("rider_productivity"),
                                   t.path("shift_templates"), scratch, template="night_cover")


def test_weekly_report_table_and_csv(spark, scratch):
    table, csv = os.path.join(scratch, "report"), os.path.join(scratch, "csv")
    written = weekly_report.run_weekly_terminal_report(spark, ROOT, "2022-01-05", table, csv)
    expected = weekly_report.weekly_terminal_report(spark, ROOT)
    assert rows_of(written.collect()) == rows_of(expected.collect())
    files = glob.glob(os.path.join(csv, "*.csv"))
    text = open(files[0]).read().splitlines()
    assert text[0].split(",")[:3] == ["venture", "courier_name", "current_lm_node_name"]
    assert len(text) == expected.count() + 1
    again = weekly_report.run_weekly_terminal_report(spark, ROOT, "2022-01-05", table)
    assert again.count() == expected.count()


def test_resume_plans_only_missing_dates(spark, scratch):
    t = tables.Tables(spark, ROOT)
    shifts = capacity.sh.template_shifts(t.shift_templates(), "three_overlap")
    plan = capacity.capacity_plan(t.forecast(), t.productivity(), shifts)
    days = sorted(r.date for r in plan.select("date").distinct().collect())
    path = os.path.join(scratch, "summary")
    plan.where(F.col("date").isin(days[:3])).unionByName(
        plan.where((F.col("date") == days[3]) & (F.col("shift_no") == 1))
    ).write.partitionBy("date").parquet(path)
    kept = sorted(os.listdir(os.path.join(path, f"date={days[0]}")))
    out = capacity.resume_capacity_plan(spark, t.forecast(), t.productivity(), shifts, path)
    assert rows_of(out.select(*plan.columns).collect()) == rows_of(plan.collect())
    assert sorted(os.listdir(os.path.join(path, f"date={days[0]}"))) == kept


def test_state_upsert_any_order_and_idempotent(spark, scratch):
    packages = tables.Tables(spark, ROOT).packages()
    target = os.path.join(scratch, "state")
    for ds in ["20220102", "20211226", "20220102"]:
        state = package_state.apply_snapshot_partition(spark, target, packages, ds)
    latest = packages.groupBy("package_id").agg(F.max("ds").alias("ds"))
    expected = packages.join(latest, ["package_id", "ds"]).distinct()
    assert rows_of(state.select(*package_state.STATE_COLUMNS).collect()) == rows_of(
        expected.select(*package_state.STATE_COLUMNS).collect())


def test_history_replaces_only_its_week(spark, scratch):
    history = os.path.join(scratch, "history")
    other = spark.createDataFrame([("2021-12-20", "PX", "DEX", None, 1, "BD")],
                                  "week_start string, package_id string, lmsp string, terminal_status timestamp_ntz, "
                                  "delivered_packages int, venture string").withColumn(
        "week_start", F.col("week_start").cast("date"))
    other.write.partitionBy("week_start").parquet(history)
    report = weekly_report.weekly_terminal_report(spark, ROOT)
    package_state.replace_report_week(spark, history, report, "2022-01-05")
    out = package_state.replace_report_week(spark, history, report, "2022-01-05")
    assert out.where(F.col("package_id") == "PX").count() == 1
    assert out.count() == report.count() + 1


def test_streams_restart_from_checkpoint(spark, scratch):
    t = tables.Tables(spark, ROOT)
    log = t.status_log("20220103", "03")
    a, b = log.randomSplit([0.5, 0.5], seed=1)
    src, ckpt, table = (os.path.join(scratch, n) for n in ("src", "ckpt", "table"))
    a.write.mode("append").parquet(src)
    jobs.streaming_first_closure(spark, src, table, ckpt)
    b.unionByName(a).write.mode("append").parquet(src)
    out = jobs.streaming_first_closure(spark, src, table, ckpt)
    expected = weekly_report.first_closure(spark, ROOT)
    assert rows_of(out.select(*expected.columns).collect()) == rows_of(expected.collect())

    fc = t.forecast()
    f1, f2 = fc.randomSplit([0.5, 0.5], seed=2)
    src2, ckpt2, sink = (os.path.join(scratch, n) for n in ("src2", "ckpt2", "sink"))
    f1.write.mode("append").parquet(src2)
    jobs.streaming_required_riders(spark, src2, t.productivity(), sink, ckpt2)
    f2.unionByName(f1).write.mode("append").parquet(src2)
    out = jobs.streaming_required_riders(spark, src2, t.productivity(), sink, ckpt2)
    assert out.count() == out.distinct().count()
    keys = out.select("warehouse", "date", "hour")
    assert keys.count() == keys.distinct().count()


def test_folded_change_log_reads_as_before(spark, scratch):
    log = tables.Tables(spark, ROOT).status_log("20220103", "03")
    src, ckpt, table = (os.path.join(scratch, n) for n in ("src", "ckpt", "table"))
    for part in log.randomSplit([0.4, 0.3, 0.3], seed=3):
        part.write.mode("append").parquet(src)
        jobs.streaming_hourly_action_counts(spark, src, table, ckpt, max_files=2)
        jobs.fold_change_log(spark, table, jobs._latest_count, after=2)
    assert glob.glob(os.path.join(table, "_folded", "upto=*"))
    expected = log.select("event_id", "action", "create_at").distinct().groupBy(
        F.date_trunc("hour", "create_at").alias("window_start"), "action").agg(F.count(F.lit(1)).alias("events"))
    out = jobs.hourly_action_counts_table(spark, table)
    assert rows_of(out.collect()) == rows_of(expected.select(*out.columns).collect())
    assert not any("/batch_id=0/" in file for file in out.inputFiles())


def test_capacity_plan_shuffles_the_forecast_once(spark):
    df = capacity.capacity_plan_for(spark, ROOT)
    plan = df._jdf.queryExecution().executedPlan().toString()
    pinned = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    # The forecast rows once by warehouse, then the small store-day rows
    # spread by (warehouse, date) for the search.
    assert len(pinned) == 2
    assert sum("hashpartitioning(warehouse#" in line and "date#" not in line for line in pinned) == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan
