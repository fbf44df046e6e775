"""Weekly terminal report: which packages reached a final state last week.

A run on ``as_of`` reads last Sunday's package snapshot and order items and
this Monday's hour-03 partition of both status logs; the partition keys and
the Monday-to-Monday window come from ``as_of`` and fold into literal filters
that reach the scans.  The plan is keyed on package id throughout: the
snapshot is deduplicated by package id, the logs are aggregated per package
before the joins, and the report is a projection of the joined rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetline.functions import rules
from fleetline.functions.localtime import ntz_literal, week_anchors
from fleetline.functions.rules import IN_FORCE, ReportRules
from fleetline.operators import packages as pk
from fleetline.sources.sinks import export_csv, replace_table
from fleetline.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2022, 1, 5)
LOG_HOUR = "03"

REPORT_COLUMNS = [
    "venture", "courier_name", "current_lm_node_name", "shipping_type", "shipping_category",
    "fulfillment_type", "origin_type", "fmsp", "lmsp", "lvl1_current_status", "tracking_number",
    "package_id", "terminal_status", "destination_city", "order_created_at", "shipped_date",
    "delivered_updated", "delivery_failed_updated", "seller_type", "delivered_packages",
]


def report_inputs(
    packages: DataFrame, items: DataFrame, history: DataFrame, legacy: DataFrame,
    as_of: dt.date | str, log_hour: str = LOG_HOUR,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four inputs restricted to the partitions a run on ``as_of`` reads."""
    w = week_anchors(as_of)
    ds = F.col("ds")
    return (
        packages.where(ds == F.lit(w.snapshot_ds)),
        items.where(ds == F.lit(w.snapshot_ds)),
        history.where((ds == F.lit(w.log_ds)) & (F.col("hh") == F.lit(log_hour))),
        legacy.where((ds == F.lit(w.log_ds)) & (F.col("hh") == F.lit(log_hour))),
    )


def eligible_packages(packages: DataFrame) -> DataFrame:
    """Not pre-migration, and a reported status once lower-cased (not trimmed)."""
    return packages.where(
        (F.col("is_pre_apollo") == F.lit(0))
        & F.lower(F.col("lvl1_current_status")).isin(rules.REPORTED_STATUSES)
    )


def report_scope(df: DataFrame) -> DataFrame:
    """Sales orders of ordinary sellers only."""
    return df.where((F.col("package_type") == F.lit("Sales_order")) & (F.col("seller_type") == F.lit("Normal")))


def in_previous_week(df: DataFrame, as_of: dt.date | str, column: str = "terminal_status") -> DataFrame:
    """Rows whose time lies from last Monday 00:00 to this Monday 00:00, both inclusive."""
    w = week_anchors(as_of)
    return df.where(F.col(column).between(ntz_literal(w.window_start), ntz_literal(w.window_end)))


def report_rows(
    packages: DataFrame, items: DataFrame, history: DataFrame, legacy: DataFrame,
    as_of: dt.date | str, log_hour: str = LOG_HOUR, rule_set: ReportRules = IN_FORCE,
) -> DataFrame:
    """Every report row with all derived columns (rule_no and closure times included)."""
    snap, its, cur, old = report_inputs(packages, items, history, legacy, as_of, log_hour)
    base = pk.local_milestones(pk.distinct_packages(eligible_packages(snap)), rule_set)
    base = pk.attach_item_rollup(base, pk.package_item_rollup(its))
    closed = pk.closure_times(base, pk.first_closure(cur, rule_set), pk.first_closure_legacy(old, rule_set))
    settled = pk.report_attributes(pk.terminal_time(closed, rule_set), rule_set).withColumn(
        "lmsp", rules.carrier_class("venture", "lm_3pl_name", "lm_node_name", rule_set)
    )
    return in_previous_week(report_scope(settled), as_of)


def project_report(rows: DataFrame) -> DataFrame:
    """The 20 published columns, in order."""
    return rows.select(
        "venture",
        F.col("courier_name_clean").alias("courier_name"),
        "current_lm_node_name", "shipping_type", "shipping_category", "fulfillment_type",
        "origin_type",
        F.col("fm_3pl_name").alias("fmsp"),
        "lmsp", "lvl1_current_status", "tracking_number", "package_id", "terminal_status",
        "destination_city",
        F.col("created_date").alias("order_created_at"),
        "shipped_date",
        F.col("delivered_date").alias("delivered_updated"),
        "delivery_failed_updated", "seller_type", "delivered_packages",
    )


def weekly_terminal_report_of(
    packages: DataFrame, items: DataFrame, history: DataFrame, legacy: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF, rule_set: ReportRules = IN_FORCE,
) -> DataFrame:
    """The weekly terminal report for a run on ``as_of``."""
    return project_report(report_rows(packages, items, history, legacy, as_of, rule_set=rule_set))


def run_weekly_terminal_report(
    spark: SparkSession, root: str, as_of: dt.date | str, table_path: str, csv_path: str | None = None,
    quarantine_path: str | None = None, rule_set: ReportRules = IN_FORCE,
) -> DataFrame:
    """Build the report for ``as_of`` from the tables in ``root`` and replace the report table whole.

    Optionally exports it as CSV, by package id, and writes the snapshot rows that break
    one of the report's assumptions to ``quarantine_path``.  Returns the table as written.
    """
    from fleetline.plans.package_quality import quarantine_packages

    t = Tables(spark, root)
    w = week_anchors(as_of)
    packages = t.packages(w.snapshot_ds)
    if quarantine_path is not None:
        quarantine_packages(packages, quarantine_path)
    report = weekly_terminal_report_of(
        packages, t.items(w.snapshot_ds),
        t.status_log(w.log_ds, LOG_HOUR), t.legacy_status_log(w.log_ds, LOG_HOUR), as_of, rule_set,
    )
    written = replace_table(spark, report, table_path)
    if csv_path is not None:
        export_csv(written, csv_path, ["package_id"])
    return written


# ---------------------------------------------------------------- published outputs


def _tables_rows(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return report_rows(t.packages(), t.items(), t.status_log(), t.legacy_status_log(), as_of)


def weekly_terminal_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 20-column weekly terminal report."""
    return project_report(_tables_rows(spark, root, as_of))


def weekly_success_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered share per country and carrier class."""
    return _rate(weekly_terminal_report(spark, root, as_of), ["venture", "lmsp"])


def _rate(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("packages"),
        F.sum("delivered_packages").cast("long").alias("delivered"),
    ).withColumn("success_rate", F.col("delivered").cast("double") / F.col("packages").cast("double"))


def cod_success_rate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered share of cash-on-delivery against prepaid packages, per country."""
    return _rate(_tables_rows(spark, root, as_of), ["venture", "payment_class"])


def daily_terminal_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Packages settled per local day, country and final status."""
    return (
        weekly_terminal_report(spark, root, as_of)
        .groupBy("venture", F.to_date("terminal_status").alias("terminal_day"), "lvl1_current_status")
        .agg(F.count(F.lit(1)).alias("packages"))
    )


def terminal_rule_mix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which rule and which log settled the reported packages, per country."""
    source = (
        F.when(F.col("closed_current").isNotNull(), F.lit("current"))
        .when(F.col("closed_legacy").isNotNull(), F.lit("legacy"))
        .otherwise(F.lit("none"))
    )
    return (
        _tables_rows(spark, root, as_of)
        .groupBy("venture", F.col("rule_no").cast("int").alias("rule_no"), source.alias("closing_source"))
        .agg(F.count(F.lit(1)).alias("packages"))
    )


def node_failure_top10(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, top: int = 10) -> DataFrame:
    """The last-mile nodes with the most failed deliveries in the report."""
    counts = (
        weekly_terminal_report(spark, root, as_of)
        .where((F.col("lvl1_current_status") == F.lit("delivery_failed")) & F.col("current_lm_node_name").isNotNull())
        .groupBy(F.col("current_lm_node_name").alias("node"))
        .agg(F.count(F.lit(1)).alias("failed"))
    )
    # The top rows are taken first (per-partition top-k, then a merge), so the
    # ranking window only ever sees `top` rows.
    best = counts.orderBy(F.col("failed").desc(), F.col("node").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("failed").desc(), F.col("node").asc()))
    return best.select(rank.cast("int").alias("top_rank"), "node", "failed")


def unsettled_packages(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Packages passing every report filter but the window, for lack of a terminal time."""
    t = Tables(spark, root)
    w = week_anchors(as_of)
    snap, _, cur, old = report_inputs(t.packages(), t.items(), t.status_log(), t.legacy_status_log(), as_of)
    settled = pk.settled_packages(eligible_packages(snap), cur, old)
    return report_scope(pk.report_attributes(settled)).where(F.col("terminal_status").isNull()).select("package_id", "venture", "lvl1_current_status", F.col("rule_no").cast("int").alias("rule_no"))


# ---------------------------------------------------------------- per-package outputs


def _snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pk.distinct_packages(Tables(spark, root).packages(week_anchors(as_of).snapshot_ds))


def package_local_milestones(spark: SparkSession, root: str) -> DataFrame:
    return pk.package_local_milestones(_snapshot(spark, root))


def package_carrier_class(spark: SparkSession, root: str) -> DataFrame:
    return pk.package_carrier_class(_snapshot(spark, root))


def package_report_attributes(spark: SparkSession, root: str) -> DataFrame:
    return pk.package_report_attributes(_snapshot(spark, root))


def package_item_rollup(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pk.package_item_rollup(Tables(spark, root).items(week_anchors(as_of).snapshot_ds))


def first_closure(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pk.first_closure(Tables(spark, root).status_log(week_anchors(as_of).log_ds, LOG_HOUR))


def first_closure_legacy(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pk.first_closure_legacy(Tables(spark, root).legacy_status_log(week_anchors(as_of).log_ds, LOG_HOUR))


def _closures(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    w = week_anchors(as_of)
    return pk.closure_times(
        _snapshot(spark, root, as_of),
        pk.first_closure(t.status_log(w.log_ds, LOG_HOUR)),
        pk.first_closure_legacy(t.legacy_status_log(w.log_ds, LOG_HOUR)),
    )


def package_closure_times(spark: SparkSession, root: str) -> DataFrame:
    return _closures(spark, root).select(
        "package_id", "closed_current", "cancelled_current", "closed_legacy", "cancelled_legacy",
        "closing_time", "cancelling_time",
    )


def package_terminal_time(spark: SparkSession, root: str) -> DataFrame:
    return pk.terminal_time(pk.local_milestones(_closures(spark, root))).select(
        "package_id", "lvl1_current_status", "terminal_status", F.col("rule_no").cast("int").alias("rule_no")
    )


def closure_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per country: packages closed by the current log only, the legacy log only, or both."""
    cur, old = F.col("closed_current"), F.col("closed_legacy")

    def count_if(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return (
        _closures(spark, root)
        .where(cur.isNotNull() | old.isNotNull())
        .groupBy("venture")
        .agg(
            count_if(cur.isNotNull() & old.isNull()).alias("current_only"),
            count_if(cur.isNull() & old.isNotNull()).alias("legacy_only"),
            count_if(cur.isNotNull() & old.isNotNull() & (cur <= old)).alias("both_current_not_later"),
            count_if(cur.isNotNull() & old.isNotNull() & (old < cur)).alias("both_legacy_earlier"),
        )
    )
