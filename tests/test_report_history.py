"""Report rules as arguments, several weeks in one plan, and exact medians."""

import dataclasses
import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from fleetline.functions.rules import IN_FORCE, ReportRules
from fleetline.operators.medians import exact_medians
from fleetline.plans import report_history, weekly_report
from tests.conftest import rows_of, scale_dir

ROOT = scale_dir("sf0.01")


def test_equal_rules_change_nothing(spark):
    assert report_history.report_rule_change_impact(spark, ROOT, after=ReportRules()).count() == 0


def test_every_rule_reaches_the_report(spark):
    """The comparison agrees with two whole reports for a set of rules that differs everywhere."""
    changed = dataclasses.replace(
        IN_FORCE, offset_minutes={"BD": 0, "PK": 600}, late_closing_from=dt.datetime(2022, 1, 1),
        return_cutover=dt.datetime(2021, 12, 29), partner_nodes=("APR",), own_seller_patterns=("a",),
        fleet_pattern="LMP", foreign_fleet_patterns=(), warehouse_fleet_patterns=("3PL",), partner_patterns=("DEX",))
    t = weekly_report.Tables(spark, ROOT)
    tables = t.packages(), t.items(), t.status_log(), t.legacy_status_log()
    sides = []
    for rule_set in (IN_FORCE, changed):
        rows = weekly_report.weekly_terminal_report_of(*tables, rule_set=rule_set).collect()
        sides.append({r.package_id: (r.lmsp, r.terminal_status) for r in rows})
    before, after = sides
    expected = {p: (before.get(p), after.get(p)) for p in before | after if before.get(p) != after.get(p)}
    found = {r.package_id: (r.lmsp_before and (r.lmsp_before, r.terminal_before), r.lmsp_after and (r.lmsp_after, r.terminal_after))
             for r in report_history.report_rule_change_impact(spark, ROOT, after=changed).collect()}
    assert found == expected and {x[0] is None for x in found.values()} == {x[1] is None for x in found.values()} == {True, False}


def test_named_cities_are_an_argument(spark):
    df = spark.createDataFrame([("Old Colombo-7",), ("Dhaka-1",), (None,)], "a string")
    cities = df.select(weekly_report.rules.destination_city("a", ReportRules(named_cities=("Dhaka",)))).collect()
    assert [r[0] for r in cities] == ["Old Colombo", "Dhaka", None]


def test_the_newest_week_is_not_restated_and_tables_are_read_once(spark):
    found = report_history.terminal_report_restatement(spark, ROOT)
    assert found.where(F.col("week_start") == F.lit(report_history.WEEKS[-1])).count() == 0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 3


def test_medians_of_busy_and_odd_groups(spark):
    rng = random.Random(8)
    groups = {"busy": [rng.randint(-50, 5000) for _ in range(3000)] + [7] * 2000, "one": [3], "two": [-9, 4000],
              "same": [5] * 10, None: [1, 2, 3], "far": [0] * 3 + [10**6] * 3}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("empty", None)]
    rng.shuffle(rows)
    found = exact_medians(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", 100).collect()
    assert rows_of(found) == rows_of((g, len(v), statistics.mean(v), statistics.median(v)) for g, v in groups.items())
