"""Guarded runs, replanning and one-step publishing."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from fleetline.plans import capacity, planning_inputs
from fleetline.plans.stored_plan import store_plan, stored_plan
from fleetline.sources import published, sinks
from fleetline.sources.tables import Tables
from tests.conftest import rows_of, scale_dir

ROOT = scale_dir("sf0.001")
UNFINISHED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@pytest.fixture(scope="module")
def inputs(spark):
    t = Tables(spark, ROOT)
    shifts = capacity.sh.template_shifts(t.shift_templates(), "three_overlap")
    plan = capacity.capacity_plan(t.forecast(), t.productivity(), shifts).cache()
    yield t, shifts, plan
    plan.unpersist()


# Made up for the test: a store without faults, one that has orders but no productivity, and rows with several faults.
FORECAST = [(dt.date(2022, 1, 3), h, store, orders) for store, hour_orders in {
    "good": {8: 10.0, 9: 4.0}, "zero": {8: 5.0, 9: 0.0}, "null": {8: None, 9: 3.0}, "unknown": {8: None},
}.items() for h, orders in hour_orders.items()] + [(dt.date(2022, 1, 3), 8, "good", 10.0)]
PRODUCTIVITY = [("good", "A", 2.0), ("good", "A", 2.0), ("zero", "A", 0.0), ("null", None, None)]


def write_inputs(spark, folder):
    paths = [os.path.join(folder, n) for n in ("forecast", "productivity", "templates")]
    spark.createDataFrame(FORECAST, "date date, hour int, warehouse string, forecasted_orders double").write.parquet(paths[0])
    spark.createDataFrame(PRODUCTIVITY, "warehouse string, city string, potential_utilization double").write.parquet(paths[1])
    spark.createDataFrame([("day", 0, "8,15"), ("bad", 0, "9;12")], "template_id string, shift_no int, hours string").write.parquet(paths[2])
    return paths


def test_guarded_run_sets_faulty_rows_apart_and_plans_the_rest(spark, scratch):
    paths = write_inputs(spark, scratch)
    out = os.path.join(scratch, "out")
    account = {r.warehouse: tuple(r)[2:] for r in planning_inputs.run_guarded_plan(spark, *paths, out, "day").collect()}
    assert account == {"good": (2, 14.0, 0, 0.0, 1), "zero": (1, 0.0, 1, 5.0, None), "null": (0, 0.0, 2, 3.0, None),
                       "unknown": (0, 0.0, 1, 0.0, None)}
    apart = spark.read.parquet(f"{out}/checked/forecast").where("set_apart = 'true'").collect()
    assert {(r.warehouse, r.hour): set(r.reasons) for r in apart} == {
        ("zero", 8): {"zero_productivity_with_orders"}, ("null", 8): {"missing_orders", "null_productivity"},
        ("null", 9): {"null_productivity"}, ("unknown", 8): {"missing_orders", "no_productivity_row"}}
    assert [r.warehouse for r in spark.read.parquet(f"{out}/checked/productivity_problems").collect()] == ["good"]
    details = glob.glob(f"{out}/plan/details/run=0/*=*")
    assert [os.path.basename(d) for d in details] == ["date=2022-01-03"] and not glob.glob(f"{details[0]}/*=*")
    assert {r.warehouse for r in spark.read.parquet(*details).collect()} == {"good"}
    with pytest.raises(Exception, match="zero productivity"):
        capacity.run_capacity_plan(spark, *paths, f"{out}/plain", "day")


def test_guarded_run_fails_on_an_invalid_template_before_writing(spark, scratch):
    with pytest.raises(ValueError, match="invalid"):
        planning_inputs.run_guarded_plan(spark, *write_inputs(spark, scratch), f"{scratch}/out", "bad")
    assert not os.path.exists(f"{scratch}/out")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_set_apart_agree_with_the_validation_counts(spark, scratch, scale):
    t = Tables(spark, scale_dir(scale))
    checked = planning_inputs.write_checked_inputs(t.forecast(), t.productivity(), scratch)
    written = checked.select("warehouse", F.explode("reasons").alias("check_name")).groupBy("check_name", "warehouse").count()
    counts = planning_inputs.planning_input_validation(spark, scale_dir(scale)).where(
        F.col("check_name").isin(planning_inputs.REASONS)).select("check_name", "warehouse", "row_count")
    assert rows_of(written.collect()) == rows_of(counts.collect()) and counts.count()


def test_replanning_changes_only_the_chosen_store_days(spark, scratch, inputs):
    t, shifts, plan = inputs
    store_plan(plan, scratch)
    days = sorted(r.date for r in plan.select("date").distinct().collect())
    stores = plan.select("warehouse").distinct().orderBy("warehouse").limit(2)
    tighter = capacity.capacity_plan(t.forecast(), t.productivity(), shifts, 0.5)
    names = [r.warehouse for r in stores.collect()]
    chosen = F.col("warehouse").isin(names) & F.col("date").isin(days[2:4])
    expected = rows_of(plan.where(~chosen).collect()) + rows_of(tighter.where(chosen).collect())
    for _ in range(2):
        after = capacity.replan(spark, t.forecast(), t.productivity(), shifts, scratch, stores, days[2:4], buffer=0.5)
        assert rows_of(after.collect()) == expected != rows_of(plan.collect())
    assert len(glob.glob(f"{scratch}/run=1/scope=dates/date=*")) == 2
    everything = capacity.replan(spark, t.forecast(), t.productivity(), shifts, scratch, buffer=0.5)
    assert rows_of(everything.collect()) == rows_of(tighter.collect())


def test_a_replanned_day_without_rows_is_emptied(spark, scratch, inputs):
    t, shifts, plan = inputs
    store_plan(plan, scratch)
    day = plan.agg(F.min("date")).first()[0]
    gone = t.forecast().where(F.col("date") != F.lit(day))
    after = capacity.replan(spark, gone, t.productivity(), shifts, scratch, dates=[day])
    assert rows_of(after.collect()) == rows_of(plan.where(F.col("date") != F.lit(day)).collect())


def test_stopped_runs_leave_the_old_outputs(spark, scratch, inputs):
    _, _, plan = inputs
    store_plan(plan, f"{scratch}/plan")
    sinks.replace_table(spark, plan, f"{scratch}/table")
    # Runs without their success mark were stopped midway.
    plan.limit(3).write.options(**UNFINISHED).partitionBy("date").parquet(f"{scratch}/plan/run=1/scope=all")
    plan.limit(3).write.options(**UNFINISHED).parquet(f"{scratch}/table/run=1")
    assert stored_plan(spark, f"{scratch}/plan").count() == plan.count()
    assert published.published(spark, f"{scratch}/table").count() == plan.count()
    sinks.replace_table(spark, plan.limit(5), f"{scratch}/table")
    assert published.published(spark, f"{scratch}/table").count() == 5
    with pytest.raises(FileNotFoundError):
        published.published(spark, f"{scratch}/none")


def test_catalog_tables_switch_to_the_newest_run(spark, scratch):
    spark.sql(f"CREATE DATABASE made_up LOCATION '{scratch}'")
    for n in (3, 2):
        assert sinks.replace_table(spark, spark.range(n).toDF("n"), "made_up.report").count() == n
    assert spark.table("made_up.report").count() == 2
    spark.sql("DROP DATABASE made_up CASCADE")


def test_csv_parts_follow_the_order(spark, scratch):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(" a,b ").alias("text")).repartition(5)
    # So small an export would be merged into one part.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sinks.export_csv(rows, f"{scratch}/csv", ["k"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(f"{scratch}/csv/part-*.csv"))
    lines = [open(f).read().splitlines() for f in files]
    assert len(files) > 1 and {part[0] for part in lines} == {"k,text"}
    assert [line for part in lines for line in part[1:]] == [f'{k}," a,b "' for k in sorted(map(str, range(1000)))]
