"""The terminal report over several weeks, or under several sets of rules, in one plan.

Packages and closing times are joined once.  Each package's outcome (reported or not,
when settled, by which carrier class) is then a column for every set of rules, and
weeks are told apart by the partition that a row comes from, so no table is read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.functions import rules
from fleetline.functions.localtime import week_anchors
from fleetline.functions.rules import IN_FORCE, ReportRules
from fleetline.operators import packages as pk
from fleetline.operators.medians import exact_medians
from fleetline.plans.weekly_report import DEFAULT_AS_OF, LOG_HOUR, eligible_packages
from fleetline.sources.tables import Tables

#: Mondays of the weeks that the weekly tables hold.
WEEKS = [dt.date(2021, 11, 22) + dt.timedelta(weeks=n) for n in range(6)]
#: Rules under discussion: no partner nodes in Sri Lanka, and returns settled anew from the last week of 2021 on.
PROPOSED = ReportRules(partner_nodes=(), return_cutover=dt.datetime(2021, 12, 27))


def _week(partition_days: int) -> Column:
    """The Monday of the reported week, which began so many days before the partition's day."""
    return F.date_sub(F.to_date("ds", "yyyyMMdd"), partition_days).alias("week_start")


def _outcome(rule_set: ReportRules, current: Column, legacy: Column) -> Column:
    """What the report says of a package under ``rule_set``; ``current`` and ``legacy`` hold its closing times."""
    local = pk.milestone_columns(rule_set)
    _, settled = rules.terminal_rule(
        "lvl1_current_status", local["delivered_date"], local["delivery_failed_updated"], local["back_to_shipper"],
        local["returned_to_shipper"], rules.closure_time(current["closed"], legacy["closed"]),
        rules.closure_time(current["cancelled"], legacy["cancelled"]), rule_set.return_cutover)
    return F.struct(
        settled.alias("terminal_status"), local["created_date"].alias("order_created_at"),
        rules.carrier_class("venture", "lm_3pl_name", "lm_node_name", rule_set).alias("lmsp"),
        (rules.seller_class("seller_name", rule_set) == F.lit("Normal")).alias("normal"))


def report_outcomes(packages: DataFrame, history: DataFrame, legacy: DataFrame, weeks: list[dt.date],
                    **rule_sets: ReportRules) -> DataFrame:
    """Packages in the report's scope for each of ``weeks`` (Mondays), with their outcome under each set of rules.

    Each week's packages come from the Sunday that ends it and the logs from the Monday
    after.  Returns week_start, package_id, delivered_packages and a struct per set of
    rules; rows aren't limited to those settled in their week.
    """
    sundays = [(w + dt.timedelta(days=6)).strftime("%Y%m%d") for w in weeks]
    mondays = [(w + dt.timedelta(days=7)).strftime("%Y%m%d") for w in weeks]

    def closures(log: DataFrame, package: str, action: str, created: str, events: list[str], side: str) -> DataFrame:
        rows = log.where(F.col("ds").isin(mondays) & (F.col("hh") == F.lit(LOG_HOUR)) & F.col(action).isin(events))
        times = []
        for name, rule_set in rule_sets.items():
            closed, cancelled = pk.closure_columns(action, created, rule_set)
            times.append(F.struct(closed.alias("closed"), cancelled.alias("cancelled")).alias(f"{side}_{name}"))
        return rows.groupBy(_week(7), F.col(package).alias("package_id")).agg(*times)

    columns = ["package_id", "venture", "lm_3pl_name", "lm_node_name", "seller_name", "lvl1_current_status",
               *pk.MILESTONES.values()]
    scope = eligible_packages(packages.where(F.col("ds").isin(sundays))).where(F.col("package_type") == F.lit("Sales_order"))
    key = ["week_start", "package_id"]
    joined = (
        scope.select(_week(6), *columns).distinct()
        .join(closures(history, "unit_code", "action", "create_at", pk.CLOSING_EVENTS, "current"), key, "left")
        .join(closures(legacy, "package_id", "status", "created_at", pk.LEGACY_CLOSING_EVENTS, "legacy"), key, "left"))
    return joined.select(*key, rules.delivered_flag("lvl1_current_status").alias("delivered_packages"), *[
        _outcome(rule_set, F.col(f"current_{name}"), F.col(f"legacy_{name}")).alias(name)
        for name, rule_set in rule_sets.items()])


def _reported(outcome: str, week: Column) -> Column:
    """Whether a package is in the report of ``week``: of an ordinary seller, and settled in it, both ends included."""
    start = week.cast("timestamp_ntz")
    time = F.col(outcome)["terminal_status"]
    return F.col(outcome)["normal"] & F.coalesce(
        time.between(start, F.timestamp_add("DAY", F.lit(7), start)), F.lit(False))


def rule_change_impact(packages: DataFrame, history: DataFrame, legacy: DataFrame, as_of: dt.date | str,
                       before: ReportRules, after: ReportRules) -> DataFrame:
    """Packages that only one set of rules reports, or that both report with another carrier class or time."""
    week = week_anchors(as_of).last_monday
    rows = report_outcomes(packages, history, legacy, [week], before=before, after=after)
    sides = {}
    for side in ("before", "after"):
        sides[side] = F.when(_reported(side, F.col("week_start")), F.struct(f"{side}.lmsp", f"{side}.terminal_status"))
    old, new = F.col("old"), F.col("new")
    change = (F.when(old.isNull() & new.isNotNull(), F.lit("added")).when(old.isNotNull() & new.isNull(), F.lit("removed"))
              .when(old != new, F.lit("changed")))
    return rows.select("package_id", sides["before"].alias("old"), sides["after"].alias("new")).select(
        "package_id", change.alias("change"), old["lmsp"].alias("lmsp_before"), new["lmsp"].alias("lmsp_after"),
        old["terminal_status"].alias("terminal_before"), new["terminal_status"].alias("terminal_after"),
    ).where(F.col("change").isNotNull())


def restatement(packages: DataFrame, history: DataFrame, legacy: DataFrame, weeks: list[dt.date] = WEEKS,
                rule_set: ReportRules = IN_FORCE) -> DataFrame:
    """Where past reports differ from what the newest of ``weeks`` knows about the same weeks."""
    rows = report_outcomes(packages, history, legacy, weeks, found=rule_set)
    own = F.col("week_start")
    every = F.array(*[F.lit(w) for w in weeks])
    # A package's own week as published, and from the newest partitions every week that it was settled in.
    reports = F.concat(
        F.when(_reported("found", own), F.array(F.struct(own.alias("week"), F.lit(True).alias("published"))))
        .otherwise(F.array()),
        F.when(own == F.lit(max(weeks)), F.transform(
            F.filter(every, lambda w: _reported("found", w)),
            lambda w: F.struct(w.alias("week"), F.lit(False).alias("published")))).otherwise(F.array()))
    fact = F.struct(F.col("found.terminal_status").alias("time"), F.col("delivered_packages").alias("delivered"))
    both = rows.select("package_id", fact.alias("fact"), F.inline(reports)).groupBy(
        F.col("week").alias("week_start"), "package_id").agg(
        F.max(F.when(F.col("published"), F.col("fact"))).alias("published"),
        F.max(F.when(~F.col("published"), F.col("fact"))).alias("restated"))
    old, new = F.col("published"), F.col("restated")
    change = F.when(old.isNull(), F.lit("missed")).when(new.isNull(), F.lit("withdrawn")).when(old != new, F.lit("changed"))
    return both.select(
        "week_start", "package_id", change.alias("change"), old["time"].alias("published_time"),
        new["time"].alias("restated_time"), old["delivered"].alias("published_delivered"),
        new["delivered"].alias("restated_delivered")).where(F.col("change").isNotNull())


def lead_times(packages: DataFrame, history: DataFrame, legacy: DataFrame, weeks: list[dt.date] = WEEKS,
               rule_set: ReportRules = IN_FORCE) -> DataFrame:
    """Packages, mean and exact median hours from order to final state, per report week and carrier class."""
    rows = report_outcomes(packages, history, legacy, weeks, found=rule_set).where(_reported("found", F.col("week_start")))
    # Local times have whole seconds.
    seconds = F.timestamp_diff("SECOND", F.col("found.order_created_at"), F.col("found.terminal_status"))
    found = exact_medians(rows.select("week_start", "found.lmsp", seconds.alias("lead")), ["week_start", "lmsp"], "lead", 3600)
    return found.select("week_start", "lmsp", F.col("rows").alias("packages"), (F.col("mean") / 3600).alias("mean_hours"),
                        (F.col("median") / 3600).alias("median_hours"))


# ---------------------------------------------------------------- published outputs


def report_rule_change_impact(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, before: ReportRules = IN_FORCE,
                              after: ReportRules = PROPOSED) -> DataFrame:
    """Packages of last week's report that the rules ``after`` would add, remove or change."""
    t = Tables(spark, root)
    return rule_change_impact(t.packages(), t.status_log(), t.legacy_status_log(), as_of, before, after)


def _weekly_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, root)
    return t.weekly_packages(), t.weekly_status_log(), t.weekly_legacy_status_log()


def terminal_report_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Packages that past weekly reports missed, wrongly held or settled differently."""
    return restatement(*_weekly_tables(spark, root))


def carrier_lead_time_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Hours from order to final state per carrier class and report week."""
    return lead_times(*_weekly_tables(spark, root))
