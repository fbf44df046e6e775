"""Stored tables after stopped and repeated runs."""

from pyspark.sql import functions as F

from fleetline.plans import package_state as state
from fleetline.plans import weekly_report
from tests.conftest import scale_dir


def test_history_keeps_other_weeks_and_empties_a_rerun_week(spark, scratch):
    report = weekly_report.weekly_terminal_report(spark, scale_dir("sf0.001")).cache()
    history = f"{scratch}/history"
    state.replace_report_week(spark, history, report, "2022-01-05")
    both = state.replace_report_week(spark, history, report.limit(3), "2021-12-29")
    assert both.count() == report.count() + 3
    assert state.replace_report_week(spark, history, report.limit(0), "2022-01-05").count() == 3
    # A run without its success mark was stopped midway.
    report.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{history}/week_start=2021-12-20/run=7")
    assert state.report_history(spark, history).count() == 3


def test_state_ignores_a_version_that_was_not_finished(spark, scratch):
    packages = spark.read.parquet(f"{scale_dir('sf0.001')}/package_snapshot.parquet")
    first, second = state.snapshot_days(packages)
    whole = state.apply_snapshot_partition(spark, scratch, packages, first)
    n = whole.count()
    whole.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/version=1")
    assert state.current_state(spark, scratch).count() == n
    after = state.apply_snapshot_partition(spark, scratch, packages, second)
    assert after.count() == packages.select(F.count_distinct("package_id")).first()[0]


def test_carrier_class_reads_only_its_columns(spark):
    plan = weekly_report.package_carrier_class(spark, scale_dir("sf0.001"))._jdf.queryExecution().toString()
    read = plan[plan.rindex("ReadSchema:"):].split("\n")[0]
    assert "lm_3pl_name" in read and "seller_name" not in read and "courier_name" not in read
